"""Resample readings to the regular hourly frequency that time-series tools expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterspark.functions.calendar import to_epoch_hour, from_epoch_hour
from meterspark.sources.schemas import SERIES_KEY

MAX_HOLE_HOURS = 6


def regular_hourly_readings(
    readings: DataFrame, max_gap_hours: int = MAX_HOLE_HOURS
) -> DataFrame:
    """Return one row per series and hour, with the mean and count of that hour's non-negative readings.

    Gaps of up to ``max_gap_hours`` are filled by linear interpolation, in rows flagged ``estimated`` with a
    ``reading_count`` of 0. Longer gaps are left unfilled. Readings are aggregated by hour before sorting, so
    even a high-frequency series has at most one row per hour in its window partition.
    """
    hourly = (
        readings.filter(F.col("meter_reading") >= 0)
        .groupBy(*SERIES_KEY, to_epoch_hour("ts").alias("hour"))
        .agg(F.avg("meter_reading").alias("mean"), F.count("*").alias("reading_count"))
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("hour")
    hours_to_next = F.col("distance")
    step = F.col("step")
    mean = F.col("mean")
    last_step = F.when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(
        0
    )
    return (
        hourly.withColumn(
            "distance", F.lead("hour").over(series_window) - F.col("hour")
        )
        .withColumn("next", F.lead(mean).over(series_window))
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))
        .select(
            *SERIES_KEY,
            from_epoch_hour(F.col("hour") + step).alias("ts"),
            F.when(step == 0, mean)
            .otherwise(mean + (F.col("next") - mean) * step / hours_to_next)
            .alias("meter_reading"),
            F.when(step == 0, F.col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
            (step > 0).alias("estimated"),
        )
    )
