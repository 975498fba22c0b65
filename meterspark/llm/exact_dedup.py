"""Incremental exact deduplication for a corpus that grows in batches.

Each batch is committed as an immutable snapshot containing its distinct texts, bucketed by SHA-256 digest,
and binary fuse filters over those digests. Writing the snapshot groups the duplicates within the batch. Its
digests are then probed against each previous snapshot's filters, and only the candidates are joined to that
snapshot's buckets and verified byte for byte. Stored texts are never shuffled again.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.corpus import (
    drop_null_ids,
    deduplicate_by_id,
    step,
    select_unique_id_texts,
    exclude_documents,
)
from meterspark.llm.kernels.fuse_filter import FuseFilter
from meterspark.llm.workers import text_bytes
from meterspark.operators.lookup import join_lookup
from meterspark.sources.files import MissingInputError, SharedPath
from meterspark.sources.scratch import ScratchScope, materialize

# A task keeps one shard's digests in memory to build or probe a filter, so scale the shard count, not the size.
DIGESTS_PER_SHARD = 2**20

_TEXTS_SCHEMA = "digest binary, text binary, keep_id long, group_size long"
_FILTERS_SCHEMA = "shard long, seed long, segment_bits long, table binary"
_GROUP_COLUMNS = ["digest", "keep_id", "group_size"]


@dataclass(frozen=True)
class Snapshot:
    """Immutable snapshot of one committed batch.

    Attributes:
        texts: One row per distinct ``text``, with its ``digest``, largest id (``keep_id``) and ``group_size``.
        filters: One binary fuse filter per ``shard`` of the digests.
        shards: Number of filter shards.
    """

    texts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Open a committed snapshot. A partial snapshot left by an interrupted job is treated as missing."""
        commit_marker = SharedPath(spark, f"{path}/sealed.json")
        if not commit_marker.exists():
            raise MissingInputError(f"no sealed snapshot in {path}")
        metadata = json.loads(commit_marker.read_text())
        buckets = int(metadata["buckets"])
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        return cls(
            _read_bucketed_table(spark, f"{path}/texts", buckets),
            filters,
            int(metadata.get("shards", buckets)),
        )


def add_batch(
    documents: DataFrame, path: str, previous_snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Commit a batch as a snapshot in the new directory ``path`` and match it against ``previous_snapshots``.

    Returns the result of :func:`group_exact_duplicates` over all the batches, restricted to this batch's
    documents. The bucket count is taken from ``spark.sql.shuffle.partitions``, which should suit the batch size.
    """
    texts = select_unique_id_texts(documents)
    with step(documents.sparkSession) as scratch:
        batch = _write_snapshot(texts, path)
        matching_groups = [
            _find_matching_groups(batch, snapshot, scratch)
            for snapshot in previous_snapshots
        ]
        return _build_dedup_results(
            texts, materialize(_merge_group_stats(batch, matching_groups))
        )


def group_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.

    Among byte-identical texts, the document with the largest ``doc_id`` is kept. The corpus is split by id
    into two batches, and the newer half is matched against a temporary snapshot of the older half.

    Null text is treated as an empty string. Rows that share an id are first reduced to the one with the greatest
    text. Each row with a null id is kept as its own group. Empty input returns an empty result.
    """
    texts = select_unique_id_texts(documents)
    is_older = F.col("doc_id") < F.lit(
        texts.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    )
    with step(documents.sparkSession) as scratch:
        older, newer = (
            _write_snapshot(texts.filter(condition), scratch.new_path())
            for condition in (is_older, ~is_older)
        )
        matched = scratch.materialize(_find_matching_groups(newer, older, scratch))
        only_older = older.texts.select(_GROUP_COLUMNS).join(
            matched, "digest", "left_anti"
        )
        return _build_dedup_results(
            texts,
            materialize(_merge_group_stats(newer, [matched]).unionByName(only_older)),
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`group_exact_duplicates` marks as kept, with all columns unchanged."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        materialize(
            group_exact_duplicates(documents).filter(~F.col("kept")).select("doc_id")
        ),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _filter_key() -> Column:
    return F.xxhash64("digest")


def _write_snapshot(texts: DataFrame, path: str) -> Snapshot:
    spark = texts.sparkSession
    if SharedPath(spark, path).exists():
        raise FileExistsError(
            f"{path} exists already, and a snapshot is never rewritten"
        )
    # Match the bucket count to the shuffle partitions so that the groupBy puts each bucket in a single task.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct_texts = F.collect_set(F.coalesce("text", F.lit("")))
    text = F.when(F.size(distinct_texts) == 1, distinct_texts[0]).otherwise(
        F.raise_error("different texts share a digest")
    )
    groups = (
        drop_null_ids(texts)
        .groupBy(_digest().alias("digest"))
        .agg(
            text.cast("binary").alias("text"),
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
    )
    with _temp_table_name(spark) as table_name:
        location = SharedPath(spark, f"{path}/texts").qualified()
        groups.write.bucketBy(buckets, "digest").saveAsTable(
            table_name, "parquet", path=location
        )

    keys = _read_bucketed_table(spark, f"{path}/texts", buckets).select(
        _filter_key().alias("key")
    )
    num_shards = max(buckets, math.ceil(keys.count() / DIGESTS_PER_SHARD))
    sharded = keys.withColumn("shard", F.pmod("key", F.lit(num_shards)))
    sharded.groupBy("shard").applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
        f"{path}/filters"
    )
    SharedPath(spark, f"{path}/sealed.json").create_text(
        json.dumps({"buckets": buckets, "shards": num_shards})
    )
    return Snapshot.open(spark, path)


def _build_filter(keys: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "shard": keys["shard"][0].as_py(),
                **asdict(FuseFilter.of(keys["key"].to_numpy())),
            }
        ]
    )


def _read_bucketed_table(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    location = (
        SharedPath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    storage_clause = f"USING parquet CLUSTERED BY (digest) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({_TEXTS_SCHEMA}) {storage_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since Spark reads bucketing metadata only from the catalog.

    The table is dropped on exit, but its data files are kept.
    """
    table_name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _find_matching_groups(
    batch: Snapshot, snapshot: Snapshot, scratch: ScratchScope
) -> DataFrame:
    """Return the groups in ``snapshot`` whose text also appears in ``batch``."""
    candidates = scratch.materialize(_prefilter_digests(batch, snapshot)).hint(
        "shuffle_hash"
    )
    batch_texts, snapshot_texts = (
        side.texts.join(candidates, "digest", "left_semi") for side in (batch, snapshot)
    )
    pairs = snapshot_texts.join(
        batch_texts.select("digest", F.col("text").alias("our_text")).hint("merge"),
        "digest",
    )
    # A plain equality predicate would become a join key and force a shuffle of the bucketed texts.
    is_same_text = F.array_contains(F.array("text"), F.col("our_text"))
    return pairs.filter(is_same_text).select(_GROUP_COLUMNS)


def _prefilter_digests(batch: Snapshot, snapshot: Snapshot) -> DataFrame:
    """Return the digests in ``batch`` that pass the binary fuse filters of ``snapshot``.

    A small snapshot's filters are replicated so that a large batch is still probed across many partitions.
    """
    num_partitions = math.ceil(batch.shards / snapshot.shards) * snapshot.shards
    digests = batch.texts.select("digest", _filter_key().alias("key")).withColumn(
        "part", F.pmod("key", F.lit(num_partitions))
    )
    target_partitions = F.explode(
        F.sequence("shard", F.lit(num_partitions - 1), F.lit(snapshot.shards))
    )
    filters = snapshot.filters.withColumn("part", target_partitions).drop("shard")
    return (
        digests.groupBy("part")
        .cogroup(filters.groupBy("part"))
        .applyInArrow(_probe_filter, "digest binary")
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(digests) or not len(filters):
        return pa.table({"digest": pa.array([], pa.binary())})
    fuse_filter = FuseFilter(**filters.drop_columns("part").to_pylist()[0])
    return digests.select(["digest"]).filter(
        fuse_filter.may_contain(digests["key"].to_numpy())
    )


def _merge_group_stats(
    batch: Snapshot, matching_groups: Sequence[DataFrame]
) -> DataFrame:
    """Merge a batch's groups with matching groups from other snapshots, updating ``keep_id`` and ``group_size``."""
    all_groups = reduce(
        DataFrame.unionByName, matching_groups, batch.texts.select(_GROUP_COLUMNS)
    )
    return all_groups.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _build_dedup_results(texts: DataFrame, groups: DataFrame) -> DataFrame:
    has_id = F.col("doc_id").isNotNull()
    return join_lookup(
        texts.select("doc_id", _digest().alias("digest")), groups, ["digest"]
    ).select(
        "doc_id",
        F.when(has_id, F.col("keep_id")).alias("keep_id"),
        F.when(has_id, F.col("group_size")).otherwise(1).alias("group_size"),
        (~has_id | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
