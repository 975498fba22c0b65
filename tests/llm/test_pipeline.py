"""Check that each corpus pipeline stage processes the full output of the previous stage."""

import pytest

import corpus_pipeline
from meterspark.llm.tables import read_table
from meterspark.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import load_reference_tokenizer, read_columns
from tests.support import NO_BROADCAST, configured, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark, awkward_corpus_dir):
    """Return the input DataFrame followed by each stage's output, in pipeline order."""
    stage_dfs = [read_table(spark, awkward_corpus_dir, "documents")]
    with configured(spark, NO_BROADCAST):
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(
                materialize(stage(spark, stage_dfs[-1], awkward_corpus_dir))
            )
    return stage_dfs


@pytest.fixture(scope="module")
def texts(tables):
    return [dict(collect_sorted_rows(df, "doc_id", "text")) for df in tables[:-1]]


def test_filter_stages_preserve_schema_and_return_strict_subset(tables):
    for input_df, output_df in zip(tables, tables[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(collect_sorted_rows(output_df)) < set(collect_sorted_rows(input_df))


def test_quality_filter_keeps_only_high_quality_documents(texts, awkward_corpus_dir):
    labels = read_columns(awkward_corpus_dir, "labels", "doc_id", "quality")
    assert all(
        (doc_id in texts[1]) == quality
        for doc_id, quality in labels
        if quality is not None
    )


def test_exact_dedup_keeps_highest_doc_id(texts):
    assert list(texts[2]) == [
        doc_id
        for doc_id, _, _, is_kept, _ in brute_force.exact_dedup(texts[1])
        if is_kept
    ]


def test_near_dedup_keeps_lowest_doc_id(texts):
    assert list(texts[3]) == [
        doc_id
        for doc_id, _, root_id in brute_force.simhash_dedup(texts[2])
        if doc_id == root_id
    ]


def test_drops_contaminated_documents(texts, awkward_corpus_dir):
    benchmark_items = read_columns(awkward_corpus_dir, "benchmark", "item_id", "text")
    assert list(texts[4]) == [
        row[0]
        for row in brute_force.decontamination(texts[3], benchmark_items)
        if not row[-1]
    ]


def test_pipeline_tokenizes_remaining_documents(
    spark, texts, tables, awkward_corpus_dir
):
    tokenizer = load_reference_tokenizer()
    rows = collect_sorted_rows(corpus_pipeline.run(spark, awkward_corpus_dir))
    assert rows == collect_sorted_rows(tables[-1])
    assert {row[0]: row[2] for row in rows} == {
        key: tokenizer.encode(text or "").ids for key, text in texts[4].items()
    }


def test_pipeline_handles_empty_input(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
        0,
    )
