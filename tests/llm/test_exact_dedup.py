"""Tests for incremental deduplication against sealed snapshots, with byte-level verification. Texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from meterspark.llm import exact_dedup
from meterspark.llm.exact_dedup import Snapshot, add_batch
from meterspark.sources.files import MissingInputError
from meterspark.sources.scratch import ScratchScope
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df
from tests.support import (
    NO_BROADCAST,
    configured,
    get_executed_plan,
    collect_sorted_rows,
)


def add_batch_and_open_snapshot(spark, path, rows, prior_snapshots=(), buckets=8):
    with configured(spark, {"spark.sql.shuffle.partitions": str(buckets)}):
        return add_batch(
            create_documents_df(spark, rows), str(path), prior_snapshots
        ), Snapshot.open(spark, str(path))


def test_deduplicates_against_all_prior_batches_regardless_of_bucket_count(
    spark, tmp_path
):
    seen, snapshots = {}, []
    for batch_index, buckets in enumerate([3, 8, 2]):
        batch = {
            doc_id: f"text {doc_id % (20 + 10 * batch_index)}"
            for doc_id in range(batch_index, 150, 3)
        }
        result_df, snapshot = add_batch_and_open_snapshot(
            spark,
            tmp_path / f"it's batch {batch_index}",
            batch.items(),
            snapshots,
            buckets,
        )
        seen, snapshots = seen | batch, [*snapshots, snapshot]
        assert collect_sorted_rows(result_df) == [
            row for row in brute_force.exact_dedup(seen) if row[0] in batch
        ]
    assert not spark.catalog.listTables(pattern="snapshot_*")


def test_bucketed_join_uses_only_prefilter_matches_and_does_not_shuffle_text(
    spark, tmp_path
):
    _, old_snapshot = add_batch_and_open_snapshot(
        spark, tmp_path / "old", [(i, str(i)) for i in range(5000)]
    )
    _, new_snapshot = add_batch_and_open_snapshot(
        spark, tmp_path / "new", [(-i, str(i)) for i in range(4900, 10_000)]
    )
    assert (
        100 < exact_dedup._prefilter_digests(new_snapshot, old_snapshot).count() < 150
    )
    with configured(spark, NO_BROADCAST), ScratchScope(spark) as scratch:
        matches_df = exact_dedup._find_matching_groups(
            new_snapshot, old_snapshot, scratch
        )
        plan = get_executed_plan(matches_df)
        assert matches_df.count() == 100
    assert (plan.count("Bucketed: true"), plan.count("Exchange hashpartitioning")) == (
        2,
        2,
    )


def test_filters_are_sharded_by_size_even_with_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 100)
    texts = {doc_id: str(doc_id % 800) for doc_id in range(1000)}
    old_batch = list(texts.items())[:300]
    new_batch = list(texts.items())[300:]
    _, old_snapshot = add_batch_and_open_snapshot(
        spark, tmp_path / "old", old_batch, buckets=1
    )
    result_df, new_snapshot = add_batch_and_open_snapshot(
        spark, tmp_path / "new", new_batch, [old_snapshot], buckets=1
    )
    assert (
        (old_snapshot.filters.count(), new_snapshot.filters.count())
        == (old_snapshot.shards, new_snapshot.shards)
        == (3, 7)
    )
    assert collect_sorted_rows(result_df) == brute_force.exact_dedup(texts)[300:]


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: F.length("text").cast("string").cast("binary")
    )
    _, old_snapshot = add_batch_and_open_snapshot(
        spark, tmp_path / "old", [(8, "abc"), (9, "same")]
    )
    result_df, _ = add_batch_and_open_snapshot(
        spark, tmp_path / "new", [(1, "xyz"), (2, "same")], [old_snapshot]
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [(1, 1), (2, 9)]
    with pytest.raises(Exception, match="different texts share a digest"):
        add_batch_and_open_snapshot(spark, tmp_path / "both", [(3, "abc"), (4, "xyz")])


def test_snapshot_cannot_be_overwritten_or_read_while_incomplete(spark, tmp_path):
    with pytest.raises(FileExistsError, match="never rewritten"):
        add_batch_and_open_snapshot(spark, tmp_path, [(1, "text")])
    with pytest.raises(MissingInputError, match="no sealed snapshot"):
        Snapshot.open(spark, str(tmp_path))
