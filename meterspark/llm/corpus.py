"""Shared helpers for operators that compare documents with each other."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.workers import text_bytes
from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import ScratchScope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active steps per session. Steps may be nested or run in multiple threads.
_active_step_counts: Counter[SparkSession] = Counter()
_saved_cleanup_conf: dict[SparkSession, str] = {}
_steps_lock = Lock()


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, which cannot be compared, ordered or referenced."""
    return documents.filter(F.col("doc_id").isNotNull())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the greatest text. All rows with a null id are kept.

    The ids are checked first, to avoid shuffling the text when there are no duplicates.
    """
    with_id = drop_null_ids(documents)
    if with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return documents
    rows = with_id.select(
        "doc_id", text_bytes().alias("text"), F.struct("*").alias("row")
    )
    deduped = rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.col("row").cast("string"))).alias("row")
    )
    return deduped.select("row.*").union(documents.filter(F.col("doc_id").isNull()))


def select_unique_id_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, preserving all columns."""
    excluded_ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def find_duplicate_occurrences(
    occurrences: DataFrame, scratch: ScratchScope, shared_only: bool = False
) -> DataFrame:
    """Return all but the first occurrence of each ``key``, ordered by ``doc_id`` and ``position``.

    The location of the first occurrence is added as ``first_id`` and ``first_position``. It is computed by
    partial aggregation and joined back, so hot keys cause no large groups or pairwise comparisons.
    With ``shared_only``, keys that occur in only one document are excluded.
    """
    first = F.min(F.struct("doc_id", "position"))
    has_duplicates = (
        first["doc_id"] < F.max("doc_id") if shared_only else F.count("*") > 1
    )
    key_stats = occurrences.groupBy("key").agg(
        first.alias("first"), has_duplicates.alias("repeats")
    )
    duplicate_keys = key_stats.filter("repeats").select(
        "key",
        F.col("first.doc_id").alias("first_id"),
        F.col("first.position").alias("first_position"),
    )
    joined = join_lookup(
        occurrences, scratch.materialize(duplicate_keys), ["key"], "inner"
    )
    return joined.filter(
        (F.col("doc_id") != F.col("first_id"))
        | (F.col("position") != F.col("first_position"))
    )


@contextmanager
def step(spark: SparkSession) -> Iterator[ScratchScope]:
    """Yield a scratch scope for one step of a long job, cleaning up its temporary tables and shuffle files.

    By default, Spark keeps the shuffle files of a completed write until a later garbage collection.
    """
    with _steps_lock:
        _active_step_counts[spark] += 1
        _saved_cleanup_conf.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchScope(spark) as scratch:
            yield scratch
    finally:
        with _steps_lock:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_conf.pop(spark))
