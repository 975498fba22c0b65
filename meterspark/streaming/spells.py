"""Sessionize meter readings into spells: periods in which a meter reports without a long gap."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.functions.calendar import period_key, parse_timestamp_ntz
from meterspark.operators.lookup import join_lookup
from meterspark.settings import StreamSettings
from meterspark.sources.partitioned import PeriodPartitioning, PartitionedTable
from meterspark.sources.schemas import SERIES_KEY
from meterspark.sources.scratch import materialize
from meterspark.sources.store import Store
from meterspark.streaming.feeds import RunningStream, start_batches

MAX_GAP_HOURS = 48


def reporting_spells(
    stream_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
    max_gap_hours: int = MAX_GAP_HOURS,
) -> RunningStream:
    """Maintain a table of spells: sessions of a series' readings with gaps of at most ``max_gap_hours``.

    Each reading starts as a zero-length spell and is merged with the stored ones, so a late
    reading can bridge two spells. A micro-batch reads only the spells that end late enough to
    merge with it, and writes only those that change.
    """
    point_spells_df = stream_df.dropna(subset="meter_reading").select(
        *SERIES_KEY,
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.lit(1).cast("long").alias("reading_count"),
    )
    keys = [*SERIES_KEY, "start_ts", "end_ts"]
    table = PartitionedTable(
        store,
        "reporting_spells",
        point_spells_df.schema,
        PeriodPartitioning("end_ts", settings.period),
        keys,
    )
    merge = partial(merge_spells, max_gap_hours=max_gap_hours)

    def write_batch(spells_df: DataFrame, batch_id: str) -> None:
        cutoff = F.min("start_ts") - F.make_dt_interval(hours=F.lit(max_gap_hours))
        min_period, min_end_ts = spells_df.agg(
            period_key(cutoff, settings.period), cutoff.cast("string")
        ).first()
        recent_df = table.read(
            partition
            for partition in table.partitions()
            if int(partition) >= min_period
        )
        existing_df = join_lookup(
            recent_df.filter(F.col("end_ts") >= parse_timestamp_ntz(min_end_ts)),
            spells_df,
            SERIES_KEY,
            "left_semi",
        )
        merged_df = materialize(merge(existing_df.unionByName(spells_df)))
        table.append(
            merged_df.join(existing_df, merged_df.columns, "left_anti"),
            batch_id,
            existing_df.join(merged_df, keys, "left_anti"),
        )

    return start_batches(point_spells_df, merge, write_batch, table, settings)


def merge_spells(spells_df: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Merge the spells of each series that overlap or are at most ``max_gap_hours`` apart.

    Spells that start on the same day (or in the same hour, for gaps under 24 hours) always merge.
    Pre-aggregating them limits the window input to one row per time bucket, however skewed a series is.
    """
    if max_gap_hours < 1:
        raise ValueError("the longest gap within a spell must be at least an hour")
    time_bucket = [F.to_date("start_ts")] + (
        [F.hour("start_ts")] if max_gap_hours < 24 else []
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.col("start_ts") > prev_max_end_ts + F.make_dt_interval(
        hours=F.lit(max_gap_hours)
    )
    sessionized_df = (
        _merged(spells_df, *time_bucket)
        .withColumn("_breaks", is_new_spell)
        .withColumn(
            "_spell",
            F.count_if("_breaks").over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return _merged(sessionized_df, F.col("_spell"))


def _merged(spells_df: DataFrame, *group_keys: Column) -> DataFrame:
    merged_df = spells_df.groupBy(*SERIES_KEY, *group_keys).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("reading_count").alias("reading_count"),
    )
    return merged_df.select(*SERIES_KEY, "start_ts", "end_ts", "reading_count")
