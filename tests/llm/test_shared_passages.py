"""Tests for decontamination, substring dedup and line dedup on synthetic texts with varied repetition patterns."""

import random

import pytest

from meterspark.llm import decontamination
from meterspark.llm.decontamination import (
    OverlapSearchSettings,
    drop_contaminated,
    find_contamination,
)
from meterspark.llm.line_dedup import remove_repeated_lines
from meterspark.llm.substring_dedup import TILE_WORDS, remove_repeated_passages
from meterspark.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df
from tests.support import get_executed_plan, collect_sorted_rows


def generate_small_vocab_texts(
    seed, count, length_limit, vocabulary="ab", separator=" "
):
    """Generate texts from a tiny vocabulary to trigger coincidental anchor matches and tied or overlapping windows."""
    rng = random.Random(seed)
    return {
        doc_id: separator.join(rng.choices(vocabulary, k=rng.randrange(length_limit)))
        for doc_id in range(count)
    }


def make_number_sequence(start, end):
    return " ".join(map(str, range(start, end)))


def create_items_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("min_words, anchor_words", [(13, 6), (14, 2), (12, 12)])
def test_substring_dedup_is_exact_when_first_anchor_has_different_context(
    spark, min_words, anchor_words
):
    texts = generate_small_vocab_texts(0, 40, 3 * TILE_WORDS)
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, texts.items()), min_words, anchor_words
    )
    actual = [
        (*row[:3], brute_force.sha256(row[4]))
        for row in collect_sorted_rows(deduped_df)
    ]
    assert actual == brute_force.substring_dedup(texts, min_words)


def test_substring_dedup_removes_maximal_spans_and_preserves_remaining_whitespace(
    spark,
):
    texts = {
        1: make_number_sequence(0, 400),
        2: f" head\n\n{make_number_sequence(5, 305)}\tmiddle  {make_number_sequence(320, 332)}\n{make_number_sequence(350, 363)}\n",
        3: f"{make_number_sequence(500, 520)} {make_number_sequence(500, 520)}",
    }
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, texts.items()))
    ) == [
        (1, 400, 0, [], texts[1]),
        (
            2,
            327,
            313,
            [(1, 301), (314, 327)],
            f" head\n\nmiddle  {make_number_sequence(320, 332)}",
        ),
        (3, 40, 0, [], texts[3]),
    ]


@pytest.mark.parametrize(
    "search",
    [
        OverlapSearchSettings(),
        OverlapSearchSettings(gram_words=2),
        OverlapSearchSettings(shard_bytes=300),
    ],
)
def test_decontamination_finds_all_overlaps_regardless_of_ngram_and_shard_size(
    spark, search, monkeypatch
):
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", 50)
    texts = generate_small_vocab_texts(1, 200, 30)
    items = [
        item
        for item in generate_small_vocab_texts(2, 40, 20).items()
        if len(item[1]) > 12
    ]
    documents_df = create_documents_df(spark, texts.items())
    benchmark_df = create_items_df(spark, items)
    expected = brute_force.decontamination(texts, items)
    assert [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            brute_force.sha256(",".join(ids)),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in collect_sorted_rows(
            find_contamination(documents_df, benchmark_df, search)
        )
    ] == expected
    clean_rows = [(row[0], texts[row[0]]) for row in expected if not row[-1]]
    assert collect_sorted_rows(
        drop_contaminated(documents_df, benchmark_df, search)
    ) == clean_rows and 0 < len(clean_rows) < len(texts)


def test_decontamination_applies_ten_word_threshold_without_shuffle(spark):
    templated_items = [
        (item_id, f"{make_number_sequence(0, 20)} own{item_id}")
        for item_id in range(12)
    ]
    texts = {
        1: make_number_sequence(3, 12),
        2: f"x, {make_number_sequence(3, 13).replace(' ', '-')}!",
        3: "the SHORT item",
        4: "item short",
    }
    contamination_df = find_contamination(
        create_documents_df(spark, texts.items()),
        create_items_df(spark, [*templated_items, (50, "Short item.")]),
    )
    assert collect_sorted_rows(contamination_df) == [
        (1, 9, [], []),
        (2, 11, list(range(1, 11)), sorted(map(str, range(12)))),
        (3, 3, [1, 2], ["50"]),
        (4, 2, [], []),
    ]
    assert "Exchange" not in get_executed_plan(contamination_df)


@pytest.mark.parametrize("window_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, window_lines):
    texts = generate_small_vocab_texts(
        3, 60, 12, ["a", "b", " b\r", "c d", "e", "f", "", "\t"], "\n"
    )
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts.items()), window_lines)
    )
    assert actual == [
        (*row[:2], *row[3:]) for row in brute_force.line_dedup(texts, window_lines)
    ]


def test_line_dedup_merges_overlapping_windows_and_keeps_two_line_matches(spark):
    texts = {1: "a\nb\nc\nd", 2: "own\na\n\nb\n c\nd\n\nend\n", 3: "a\nb\nown\nc\nd"}
    deduped_df = remove_repeated_lines(create_documents_df(spark, texts.items()))
    assert collect_sorted_rows(deduped_df) == [
        (1, 4, [], texts[1]),
        (2, 9, [1, 2, 3, 4, 5], "own\n\nend\n"),
        (3, 5, [], texts[3]),
    ]
    assert "Python" not in get_executed_plan(deduped_df)


def test_line_dedup_handles_long_documents_in_linear_time(spark):
    text = make_number_sequence(0, 100_000).replace(" ", "\n")
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, [(1, text), (2, f"{text}\nend")])
    )
    assert collect_sorted_rows(deduped_df, "text") == [(text,), ("end",)]
