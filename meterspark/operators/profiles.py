"""Summary statistics for meter series and buildings: level, dispersion, usage and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.functions.calendar import BETWEEN_SEASONS, SUMMER, WINTER, season_code
from meterspark.operators.lookup import join_lookup, materialize_lookup, with_site
from meterspark.operators.packing import packed_quantiles, filter_packs_above
from meterspark.operators.quantiles import MEDIAN, counts_around_median, exact_quantiles
from meterspark.operators.readings import flag_excluded
from meterspark.rules import DEFAULT_RULES, ELECTRICITY, CleaningRules
from meterspark.sources.schemas import SERIES_KEY

SERIES_MEAN = "mean_meter_reading_building"
SERIES_STD = "std_meter_reading_building"
MOMENT_COLUMNS = [*SERIES_KEY, "reading_count", SERIES_MEAN, SERIES_STD]
USAGE_COLUMNS = [*SERIES_KEY, "row_count", "active_count", "meter_usage"]


def is_active(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether the reading exceeds the activity threshold, or null if the reading is null."""
    return F.col("meter_reading") > rules.active_above


def series_mean_std(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation (null for a single reading) of each series."""
    return (
        readings.dropna(subset="meter_reading")
        .groupBy(SERIES_KEY)
        .agg(*_moment_aggregates(F.col("meter_reading")))
    )


def series_statistics(
    moments: DataFrame, packs: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the median active reading (0 if there are none) to the ``moments`` from :func:`series_mean_std`.

    ``packs`` must be built from the same readings as ``moments``.
    """
    medians = packed_quantiles(
        filter_packs_above(packs, rules.active_above), [], MEDIAN
    )
    return moments.join(medians, SERIES_KEY, "left").select(
        *MOMENT_COLUMNS, F.coalesce("median", F.lit(0.0)).alias("median_non_zero")
    )


def meter_usage(readings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Compute the percentage of active readings per series, counting null readings in the denominator."""
    return readings.groupBy(SERIES_KEY).agg(*_usage_aggregates(rules))


def usage_and_moments(
    readings: DataFrame, buildings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`meter_usage` over all readings and :func:`series_mean_std` over non-excluded ones, in one pass."""
    valid_reading = F.when(~F.col("excluded"), F.col("meter_reading"))
    return (
        flag_excluded(readings, buildings, rules)
        .groupBy(SERIES_KEY)
        .agg(*_usage_aggregates(rules), *_moment_aggregates(valid_reading))
    )


def seasonal_median(packs: DataFrame) -> DataFrame:
    """Compute the median per series and season. The ``summer`` column holds the season code."""
    by_season = packs.withColumn("summer", season_code(F.col("month")))
    medians = packed_quantiles(by_season, ["summer"], {"median_reading": 0.5})
    return medians.withColumnRenamed("value_count", "reading_count")


def airco_flag(
    packs: DataFrame, usage: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Flag buildings in ``usage`` whose summer electricity use exceeds ``rules.airco_ratio`` times their winter use.

    The comparison uses seasonal medians. A building missing electricity readings for either season gets 0.
    """
    is_seasonal_electricity = (F.col("meter") == ELECTRICITY) & (
        season_code(F.col("month")) != BETWEEN_SEASONS
    )

    def median_for_season(season: int) -> Column:
        return F.max(F.when(F.col("summer") == season, F.col("median_reading")))

    medians = (
        seasonal_median(packs.filter(is_seasonal_electricity))
        .groupBy("building_id")
        .agg(
            median_for_season(SUMMER).alias("summer_median"),
            median_for_season(WINTER).alias("winter_median"),
        )
    )
    has_airco = F.col("summer_median") > F.col("winter_median") * rules.airco_ratio
    return (
        usage.select("building_id")
        .distinct()
        .join(medians, "building_id", "left")
        .withColumn("airco", F.when(has_airco, 1).otherwise(0))
    )


def site_median(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute the exact median reading per site and meter type, ignoring unknown buildings."""
    keys = ["site_id", "meter"]
    counts = counts_around_median(
        with_site(readings, buildings, "inner"), keys, "meter_reading"
    )
    return exact_quantiles(counts, keys, {"site_median": 0.5}).drop("value_count")


def relative_reading() -> Column:
    """Return the reading divided by its series mean, or null if the mean is 0."""
    return F.try_divide("meter_reading", SERIES_MEAN).alias("relative_reading")


def with_relative_reading(readings: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add :func:`relative_reading`, which is also null for series missing from ``statistics``."""
    means = materialize_lookup(statistics.select(*SERIES_KEY, SERIES_MEAN))
    return join_lookup(readings, means, SERIES_KEY).select(
        *readings.columns, relative_reading()
    )


def _moment_aggregates(reading: Column) -> list[Column]:
    return [
        F.count(reading).alias("reading_count"),
        F.avg(reading).alias(SERIES_MEAN),
        F.stddev_samp(reading).alias(SERIES_STD),
    ]


def _usage_aggregates(rules: CleaningRules) -> list[Column]:
    row_count = F.count("*")
    active_count = F.count_if(is_active(rules))
    return [
        row_count.alias("row_count"),
        active_count.alias("active_count"),
        (100.0 * active_count / row_count).alias("meter_usage"),
    ]
