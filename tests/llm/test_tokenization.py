"""Test encoding, decoding and token counts against the tokenizers library on synthetic edge cases."""

import json
import os
import random
import string
import sys
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from meterspark.llm.bpe import decode_documents, encode_documents
from meterspark.llm.kernels import tokenizer as tokenizer_module
from meterspark.llm.kernels.tokenizer import BpeTokenizer, MergeTable
from meterspark.llm.kernels.words import Words
from meterspark.llm.tables import load_tokenizer
from meterspark.llm.token_counts import TokenCountTable, count_tokens
from meterspark.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_reference_tokenizer,
)
from tests.support import get_executed_plan, collect_sorted_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" '  \n\tsStdm!.7aaé 　́İΣ中",
    "ll",
    "re",
    "ve",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "|>",
]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(count)
    ]


def assert_matches_reference_tokenizer(file_name, texts):
    tokenizer = load_tokenizer(file_name)
    reference = load_reference_tokenizer(file_name)
    ids = tokenizer.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(expected_ids, skip_special_tokens=False)
        for expected_ids in expected
    ]


@pytest.mark.parametrize("file_name", [WORD_LEVEL, BYTE_LEVEL])
def test_contractions_spaces_special_tokens_and_long_words(file_name):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=5000))
    assert_matches_reference_tokenizer(
        file_name, [*generate_edge_case_texts(4000), long_word, "a" * 10_001]
    )


@pytest.mark.parametrize("file_name", [WORD_LEVEL, BYTE_LEVEL])
def test_matches_reference_across_unicode_ranges(file_name):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xF900, 0x12000),
        *range(0x12000, sys.maxunicode, 97),
    ]
    samples = [f"a{chr(code)}̣!{chr(code)}" for code in code_points]
    assert_matches_reference_tokenizer(
        file_name,
        [" ".join(samples[start : start + 16]) for start in range(0, len(samples), 16)],
    )


def test_merges_lowest_rank_first_and_left_to_right():
    table = MergeTable(np.array([[1, 2, 5], [0, 1, 6], [0, 0, 7], [7, 7, 8]]))
    ids, counts = table.apply(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1]), np.array([3, 5, 1, 4])
    )
    assert (ids.tolist(), counts.tolist()) == ([0, 5, 8, 0, 1, 7, 6], [2, 2, 1, 2])


@pytest.mark.parametrize("seed", range(40))
def test_vectorized_merges_match_sequential_merges_in_rank_order(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 8:
        merges.setdefault(
            (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges))),
            3 + len(merges),
        )
    runs = [[symbol] * length for symbol in range(3) for length in (1, 1, 1, 2, 3, 31)]
    words = [sum(rng.choices(runs, k=size), []) for size in (1, 300, 4, 90)]

    expected = [bytes(word) for word in words]
    for pair, token in merges.items():
        expected = [word.replace(bytes(pair), bytes([token])) for word in expected]
    table = MergeTable(np.array([[*pair, token] for pair, token in merges.items()]))
    ids, counts = table.apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert (ids.tolist(), counts.tolist()) == (
        list(b"".join(expected)),
        [len(word) for word in expected],
    )


def test_long_word_needs_far_fewer_merge_passes_than_distinct_tokens():
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    with patch.object(
        tokenizer_module, "_lowest_nearby", wraps=tokenizer_module._lowest_nearby
    ) as merge_pass_spy:
        ids = load_tokenizer().encode([word.encode()])[0].as_py()
    assert (
        ids
        == load_reference_tokenizer(WORD_LEVEL)
        .encode(word, add_special_tokens=False)
        .ids
    )
    assert merge_pass_spy.call_count < len(set(ids)) / 10


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "CACHE_ENTRIES", 30)
    tokenizer = load_tokenizer()
    texts = [text.encode() for text in generate_edge_case_texts(50)]
    assert [tokenizer.encode([text])[0].as_py() for text in texts] == tokenizer.encode(
        texts
    ).to_pylist()


def test_rejects_unsupported_config_and_invalid_merge_order():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], WORD_LEVEL).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer(config | {"normalizer": {"type": "NFKC"}})
    with pytest.raises(ValueError, match="must follow"):
        MergeTable(np.array([[5, 2, 6], [0, 1, 5]]))


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = load_tokenizer(BYTE_LEVEL)
    texts = list(enumerate(generate_edge_case_texts(200)))
    assert (
        collect_sorted_rows(
            decode_documents(
                encode_documents(create_documents_df(spark, texts), tokenizer),
                tokenizer,
            )
        )
        == texts
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [0, None, -1, 10**6, 1])]
    encoded_df = create_literal_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_sorted_rows(decode_documents(encoded_df, load_tokenizer())) == [
        (1, ""),
        (2, ""),
        (3, '! "'),
    ]


def test_token_count_lookup_matches_only_exact_keys():
    keys = [str(i).encode() for i in range(1000)] + [b"x" * 15]
    table = TokenCountTable(keys, np.arange(len(keys)) % 15 + 1)
    actual = table.lookup(
        Words.split([b" ".join([*keys, b"1000", b"1\x00", b"x" * 16])])
    )
    assert actual.tolist() == [i % 15 + 1 for i in range(len(keys))] + [0, 0, 0]


@pytest.mark.parametrize(
    "file_name, table_entries",
    [(WORD_LEVEL, 0), (WORD_LEVEL, 20), (BYTE_LEVEL, 10_000)],
)
def test_token_counts_are_exact_without_shuffle_for_any_lookup_size(
    spark, file_name, table_entries
):
    texts = generate_edge_case_texts(200)
    reference = load_reference_tokenizer(file_name)
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        load_tokenizer(file_name),
        table_entries,
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
