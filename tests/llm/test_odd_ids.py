"""Tests for how each operator and pipeline stage handles null IDs, duplicate IDs and duplicate rows."""

from functools import partial

import pytest

import corpus_pipeline
from meterspark.concurrency import run_concurrently
from meterspark.llm import queries
from meterspark.llm.tables import read_table
from tests.llm.brute_force import sha256
from tests.llm.corpora import write_corpus
from tests.support import collect_sorted_rows

# Synthetic texts. TEXT sorts after OTHER_TEXT.
OTHER_TEXT = "another text"
TEXT = "one two three four five\nsix seven eight nine ten\neleven twelve thirteen"
ROWS = [
    (None, TEXT),
    (None, TEXT),
    (1, TEXT),
    (1, TEXT),
    (2, OTHER_TEXT),
    (2, TEXT),
    (2, None),
]

PER_ROW_REPORTS = [
    "secret_scan",
    "quality_classifier",
    "decontamination",
    "bpe_round_trip",
    "token_counts",
    "language_id",
]
DEDUP_REPORTS = ["exact_dedup", "simhash_dedup", "substring_dedup", "line_dedup"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    documents = [(*row, "aa") for row in ROWS]
    labels = [(None, 0), (1, 1), (1, 1), (2, 1), (2, 7)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_ids"),
        documents,
        labels,
        [(5, OTHER_TEXT), (5, OTHER_TEXT), (None, None)],
    )


@pytest.fixture(scope="module")
def reports(spark, folder):
    def run_report(name):
        return name, collect_sorted_rows(getattr(queries, name)(spark, folder))

    return dict(
        run_concurrently(
            spark,
            [partial(run_report, name) for name in DEDUP_REPORTS + PER_ROW_REPORTS],
        )
    )


@pytest.mark.parametrize("name", PER_ROW_REPORTS)
def test_per_row_operators_return_one_row_per_input_row(reports, name):
    rows = reports[name]
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert [row[1:] for row in rows[:4]] == [pytest.approx(rows[0][1:])] * 4


def test_null_id_rows_are_not_deduplicated_and_duplicate_ids_count_once(reports):
    null_id_row = (None, None, 1, True)
    assert [row[:4] for row in reports["exact_dedup"]] == [
        null_id_row,
        null_id_row,
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    assert [row[::2] for row in reports["simhash_dedup"]] == [(None, None)] * 2 + [
        (1, 1),
        (2, 1),
    ]


def test_null_id_rows_are_unchanged_and_duplicate_rows_do_not_self_match(reports):
    unchanged_ids = [None, None, 1]
    assert reports["substring_dedup"] == [
        (key, 13, 0, sha256(" ".join(TEXT.split()))) for key in unchanged_ids
    ] + [(2, 13, 13, sha256(""))]
    assert reports["line_dedup"] == [(key, 3, 0, [], TEXT) for key in unchanged_ids] + [
        (2, 3, 3, [0, 1, 2], "")
    ]


def test_every_stage_handles_null_and_duplicate_ids(spark, folder):
    def collect_output_ids(stage):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                stage(spark, read_table(spark, folder, "documents"), folder), "doc_id"
            )
        ]

    all_ids = [None, None, 1, 1, 2, 2, 2]
    null_ids = [None, None]
    assert run_concurrently(
        spark,
        [partial(collect_output_ids, stage) for _, stage in corpus_pipeline.STAGES],
    ) == [
        all_ids,
        [*null_ids, 2],
        [*null_ids, 1],
        all_ids[:-1],
        all_ids,
    ]
