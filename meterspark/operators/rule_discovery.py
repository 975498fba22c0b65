"""Infer excluded periods and hour offsets from the data; cleaning otherwise takes them from configuration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup, with_site
from meterspark.operators.profiles import is_active
from meterspark.operators.weather import observations
from meterspark.rules import DEFAULT_RULES, CleaningRules
from meterspark.sources.schemas import SERIES_KEY
from meterspark.sources.scratch import materialize

# Approximate local hour at which air temperature peaks.
WARMEST_HOUR = 15
MIN_HOURS_PER_DAY = 20


def dormant_site_months(
    readings: DataFrame,
    buildings: DataFrame,
    inactive_threshold: float = 0.5,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Find calendar months where the inactive fraction of a site's meters of one type exceeds ``inactive_threshold``.

    A series is inactive in a month with no active reading, whether it has zeros, nulls or no rows at all.
    Every month in which any building has a row is evaluated. The results are candidates for excluded
    periods, unless seasonality explains them, e.g. heating meters in summer.
    """
    monthly_activity = materialize(
        readings.groupBy(*SERIES_KEY, F.month("ts").alias("month")).agg(
            F.count_if(is_active(rules)).alias("active_rows")
        )
    )
    months = [
        row.month for row in monthly_activity.select("month").distinct().collect()
    ]
    active_months = F.collect_list(
        F.when(F.col("active_rows") > 0, F.col("month"))
    ).alias("active_months")
    is_inactive = ~F.array_contains("active_months", F.col("month"))
    return (
        with_site(
            monthly_activity.groupBy(SERIES_KEY).agg(active_months), buildings, "inner"
        )
        .withColumn("month", F.explode(F.lit(months).cast("array<int>")))
        .groupBy("site_id", "meter", "month")
        .agg(
            F.count("*").alias("series_count"),
            F.count_if(is_inactive).alias("silent_count"),
        )
        .filter(F.col("silent_count") > inactive_threshold * F.col("series_count"))
    )


def estimate_hour_offsets(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate the offset that shifts each site's temperature peak to mid-afternoon, alongside the configured offset.

    ``peak_hour`` is the peak of the 24-hour harmonic of the site's temperatures. The harmonic is computed
    within each nearly complete day, so that seasonality and outages do not bias it. Sites without
    a nearly complete day of non-constant temperature are omitted.
    """
    temperature = F.col("air_temperature")
    angle = F.hour("ts") * (math.tau / 24)
    distinct_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("ts")))
    )
    daily_harmonics = (
        observations(weather, "air_temperature")
        .groupBy("site_id", F.to_date("ts"))
        .agg(
            F.covar_pop(temperature, F.sin(angle)).alias("sine"),
            F.covar_pop(temperature, F.cos(angle)).alias("cosine"),
            (
                (distinct_hours >= MIN_HOURS_PER_DAY)
                & (F.min(temperature) < F.max(temperature))
            ).alias("usable"),
        )
    )
    peak_hour = F.pmod(F.atan2(F.sum("sine"), F.sum("cosine")) * (24 / math.tau), 24)
    peaks = (
        daily_harmonics.filter("usable")
        .groupBy("site_id")
        .agg(F.count("*").alias("day_count"), peak_hour.alias("peak_hour"))
    )
    offset = (
        F.pmod(F.round(WARMEST_HOUR - F.col("peak_hour")).try_cast("int") + 12, 24) - 12
    )
    estimates = peaks.withColumn("estimated_offset", offset)
    return join_lookup(estimates, sites.select("site_id", "hour_offset"), ["site_id"])
