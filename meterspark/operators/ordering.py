"""Distributed cumulative sums and ranking for data too large to sort in a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import materialize

# Number of leading hash bits used to assign a row to a slice of the hash range.
_SLICE_BITS = 12


def with_exclusive_cumsum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each group, which is 0 for the first row.

    ``order`` must be unique within a group. The rows are range-partitioned so that a large group
    is spread over many tasks. Each partition computes a local cumulative sum and adds the total of
    the preceding partitions, taken from an offset table with one row per group and partition.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    partitioned = materialize(
        partitioned.withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    )
    partition_keys = [*keys, "_range"]
    totals = partitioned.groupBy(partition_keys).agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        *partition_keys, _exclusive_weight_sum(keys, ["_range"]).alias("_start")
    )
    local_sums = partitioned.withColumn(
        name, _exclusive_weight_sum(partition_keys, order)
    )
    return join_lookup(local_sums, offsets, partition_keys).select(
        *rows.columns, (F.col("_start") + F.col(name)).alias(name)
    )


def with_position(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row number by the unique ``order``, without moving all rows to one partition."""
    return with_exclusive_cumsum(
        rows.withColumn("_all", F.lit(0)), ["_all"], order, F.lit(1), name
    ).drop("_all")


def with_tier(
    rows: DataFrame, draw: Column, sizes: Sequence[int], name: str
) -> DataFrame:
    """Add a tier number such that tiers 0 to ``n`` contain exactly the first ``sizes[n]`` rows ordered by ``draw``.

    ``draw`` must be a 64-bit hash, and ``sizes`` must be ascending and less than the row count. Rows with equal hashes
    must be interchangeable. Rows are counted per hash slice, and only slices containing a tier boundary are sorted.
    """
    hashed = rows.withColumn("_draw", draw).withColumn(
        "_slice", F.shiftright("_draw", 64 - _SLICE_BITS)
    )
    counts = dict(sorted(hashed.groupBy("_slice").count().collect()))
    slice_ids = list(counts)
    cumulative_counts = list(accumulate(counts.values()))
    boundary_slices = [
        slice_ids[bisect_right(cumulative_counts, size)] for size in sizes
    ]
    interior_counts = {
        slice_id: count
        for slice_id, count in counts.items()
        if slice_id not in boundary_slices
    }
    boundary_positions = [
        size
        - sum(
            count for slice_id, count in interior_counts.items() if slice_id < boundary
        )
        for size, boundary in zip(sizes, boundary_slices)
    ]

    def assign_tiers(
        df: DataFrame, column: str, thresholds: Sequence[int]
    ) -> DataFrame:
        tier = sum(
            ((F.col(column) >= threshold).cast("int") for threshold in thresholds),
            F.lit(0),
        )
        return df.select(*rows.columns, tier.alias(name))

    is_boundary = F.col("_slice").isin(boundary_slices)
    boundary_rows = materialize(
        hashed.filter(is_boundary).withColumn("_copy", F.monotonically_increasing_id())
    )
    ranked = with_position(boundary_rows, ["_draw", "_copy"], "_place")
    return assign_tiers(
        hashed.filter(~is_boundary), "_slice", boundary_slices
    ).unionByName(assign_tiers(ranked, "_place", boundary_positions))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in the column ``name``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows
    for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= n)


def _exclusive_weight_sum(keys: Sequence[str], order: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(cumulative_window) - F.col("_weight")
