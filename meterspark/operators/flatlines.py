"""Flatline detection: periods in which a meter is stuck at a constant value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterspark.functions.calendar import day_bucket
from meterspark.sources.schemas import READING_KEY, SERIES_KEY

BLOCK_DAYS = 64

_RUN_KEYS = [*SERIES_KEY, "_block", "_run", "stuck_value"]


def flatline_periods(readings: DataFrame, min_points: int = 24) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive equal values in each series.

    Readings are deduplicated to the maximum value per series and timestamp. A run ends only when the
    value changes; time gaps don't end it.

    To avoid scanning a whole series in one task, runs are detected within blocks of days. Only the
    first and last run of each block are candidates for merging with adjacent blocks.
    """
    points = (
        readings.dropna(subset="meter_reading")
        .groupBy(READING_KEY)
        .agg(F.max("meter_reading").alias("stuck_value"))
    )
    return (
        _merge_runs_across_blocks(_find_runs_within_blocks(points, min_points))
        .filter(F.col("point_count") >= min_points)
        .select(*SERIES_KEY, "start_ts", "end_ts", "point_count", "stuck_value")
    )


def _find_runs_within_blocks(points: DataFrame, min_points: int) -> DataFrame:
    """Return the runs in each block that reach ``min_points``, or that touch a boundary and may extend past it."""
    block_window = Window.partitionBy(*SERIES_KEY, "_block").orderBy("ts")
    value = F.col("stuck_value")
    prev_value = F.lag(value).over(block_window)
    next_value = F.lead(value).over(block_window)
    flags = {
        "_starts": ~value.eqNullSafe(prev_value),
        "_ends": ~value.eqNullSafe(next_value),
        "_at_edge": prev_value.isNull() | next_value.isNull(),
    }
    flagged = points.withColumn("_block", day_bucket("ts", BLOCK_DAYS)).withColumns(
        flags
    )
    if min_points > 1:
        # Most points are single-point runs, so filter them out before assigning run IDs and grouping.
        flagged = flagged.filter(
            F.col("_at_edge") | ~(F.col("_starts") & F.col("_ends"))
        )
    return (
        flagged.withColumn("_run", _run_id(block_window))
        .groupBy(_RUN_KEYS)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("point_count"),
            F.bool_or("_at_edge").alias("_at_edge"),
        )
        .filter(F.col("_at_edge") | (F.col("point_count") >= min_points))
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Merge the first run of each block with the preceding run if their values are equal."""
    window = Window.partitionBy(*SERIES_KEY, "_block").orderBy("start_ts")
    is_continuation = (F.col("_run") == 1) & F.col("stuck_value").eqNullSafe(
        F.lag("stuck_value").over(window)
    )
    return (
        # Interior runs are final and stay partitioned by block. Only boundary runs share a partition per series.
        runs.withColumn("_block", F.when(~F.col("_at_edge"), F.col("_block")))
        .withColumn("_starts", ~is_continuation)
        .withColumn("_run", _run_id(window))
        .groupBy(_RUN_KEYS)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("point_count").alias("point_count"),
        )
    )


def _run_id(window: WindowSpec) -> Column:
    return F.count_if("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
