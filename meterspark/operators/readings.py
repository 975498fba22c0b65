"""Clean meter readings by filtering out excluded periods and monthly outliers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.functions.numbers import truncate
from meterspark.operators.lookup import join_lookup, materialize_lookup
from meterspark.operators.packing import (
    filter_skewed_packs,
    filter_regular_packs,
    packed_quantiles,
    unpack_readings,
    with_quantiles,
)
from meterspark.operators.quantiles import QUARTILES
from meterspark.rules import (
    DEFAULT_RULES,
    CleaningRules,
    ExcludedPeriod,
    OutlierFactors,
)
from meterspark.sources.schemas import (
    READING_COLUMNS,
    READING_KEY,
    SERIES_KEY,
    SERIES_MONTH_KEY,
)
from meterspark.sources.scratch import materialize

# Possible cleaning outcomes for a reading, in order of precedence.
REASONS = ("missing", "excluded", "low", "high", "kept")


def is_excluded(
    site_id: Column, month: Column, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Return whether the row's building and meter fall in an excluded period. Never null."""
    conditions = (
        _in_period(period, site_id, month) for period in rules.excluded_periods
    )
    return reduce(operator.or_, conditions, F.lit(False))


def flag_excluded(
    readings: DataFrame, buildings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add an ``excluded`` flag marking readings, or monthly packs, that fall in an excluded period.

    Only buildings at sites referenced by a period are joined. Unknown buildings have no
    site, so site-wide exclusions do not apply to them.
    """
    affected_buildings = buildings.filter(
        F.col("site_id").isin(rules.named_sites)
    ).select("building_id", F.col("site_id").alias("_named_site"))
    excluded = is_excluded(F.col("_named_site"), _month_column(readings), rules).alias(
        "excluded"
    )
    return join_lookup(
        readings, materialize_lookup(affected_buildings), ["building_id"]
    ).select(*readings.columns, excluded)


def exclude_periods(
    readings: DataFrame, buildings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop readings that fall in an excluded period."""
    return (
        flag_excluded(readings, buildings, rules)
        .filter(~F.col("excluded"))
        .drop("excluded")
    )


def filter_valid_readings(
    readings: DataFrame, buildings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the non-null readings outside excluded periods, which are used to compute statistics."""
    return exclude_periods(readings.dropna(subset="meter_reading"), buildings, rules)


def monthly_median_iqr(packs: DataFrame) -> DataFrame:
    """Compute the median and interquartile range per series and calendar month, pooled across years."""
    return packed_quantiles(packs, ["month"], QUARTILES).select(
        *SERIES_MONTH_KEY,
        F.col("value_count").alias("reading_count"),
        "median",
        _iqr().alias("iqr"),
    )


def outlier_bounds(
    monthly_stats: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lower and upper outlier bounds per series and month, for meter types with active outlier factors."""
    eligible_stats = monthly_stats.filter(
        F.col("meter").isin(
            [factors.meter for factors in _active_outlier_factors(rules)]
        )
    )
    return eligible_stats.withColumns(_bound_columns(rules)).select(
        *SERIES_MONTH_KEY, "lower_bound", "upper_bound"
    )


def flag_outliers(readings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join ``bounds`` to each reading and add ``side``: 'low' or 'high' for outliers, otherwise null."""
    with_month = readings.withColumn("month", F.month("ts"))
    return join_lookup(with_month, bounds, SERIES_MONTH_KEY, stored=True).select(
        *readings.columns, "lower_bound", "upper_bound", _outlier_side().alias("side")
    )


def remove_outliers(
    readings: DataFrame, monthly_stats: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop readings outside their monthly bounds. Readings without bounds are kept."""
    flagged = flag_outliers(
        readings, materialize_lookup(outlier_bounds(monthly_stats, rules))
    )
    return flagged.filter(F.col("side").isNull()).select(readings.columns)


def clean_readings(
    readings: DataFrame,
    buildings: DataFrame,
    monthly_stats: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    packs: DataFrame | None = None,
) -> DataFrame:
    """Drop null readings, excluded periods and outliers. Rows are not deduplicated.

    If ``monthly_stats`` was computed from ``packs`` of these readings built with ``timed=True``, pass them to avoid
    a shuffle: a regular pack's quartiles come from its own values, so only skewed series need a join to their bounds.
    """
    if packs is None:
        return remove_outliers(
            filter_valid_readings(readings, buildings, rules), monthly_stats, rules
        )
    packs_with_bounds = _with_pack_bounds(
        exclude_periods(packs, buildings, rules), rules
    )
    exploded = F.inline(F.arrays_zip("taken_at", "values")).alias("ts", "meter_reading")
    cleaned_regular = (
        packs_with_bounds.select(*SERIES_KEY, "lower_bound", "upper_bound", exploded)
        .filter(_outlier_side().isNull())
        .select(READING_COLUMNS)
    )
    skewed_keys = materialize(filter_skewed_packs(packs).select(SERIES_KEY).distinct())
    readings, monthly_stats = (
        join_lookup(df, skewed_keys, SERIES_KEY, "left_semi")
        for df in (readings, monthly_stats)
    )
    return cleaned_regular.unionByName(
        clean_readings(readings, buildings, monthly_stats, rules).select(
            READING_COLUMNS
        )
    )


def cleaned_monthly_totals(
    packs: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and sum of readings per series and month, excluding outliers.

    This avoids rescanning or reshuffling the readings. A regular pack covers a whole month of a series, so its
    bounds are computed from its own values; only skewed packs need a join to their bounds.
    """
    skewed_packs = filter_skewed_packs(packs)
    skewed_packs = join_lookup(
        skewed_packs,
        outlier_bounds(monthly_median_iqr(skewed_packs), rules),
        SERIES_MONTH_KEY,
    )
    regular_packs = _with_pack_bounds(packs, rules)
    total = F.sum(F.col("meter_reading") * F.col("times"))
    return (
        unpack_readings(
            skewed_packs.unionByName(regular_packs.select(skewed_packs.columns))
        )
        .filter(_outlier_side().isNull())
        .groupBy(SERIES_MONTH_KEY)
        .agg(F.sum("times").alias("reading_count"), total.alias("total_reading"))
    )


def classify_readings(
    readings: DataFrame,
    buildings: DataFrame,
    monthly_stats: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Label each reading with a ``reason``, the first of :data:`REASONS` that applies."""
    flagged = flag_outliers(
        flag_excluded(readings, buildings, rules),
        materialize_lookup(outlier_bounds(monthly_stats, rules)),
    )
    reason = (
        F.when(F.col("meter_reading").isNull(), "missing")
        .when(F.col("excluded"), "excluded")
        .otherwise(F.coalesce("side", F.lit("kept")))
    )
    return flagged.select(*READING_COLUMNS, reason.alias("reason"))


def raw_vs_cleaned(classified_readings: DataFrame) -> DataFrame:
    """Return the raw and cleaned value of each classified reading side by side."""
    is_kept = F.col("reason") == "kept"
    return classified_readings.select(
        *READING_KEY,
        F.col("meter_reading").alias("raw_reading"),
        F.when(is_kept, F.col("meter_reading")).alias("cleaned_reading"),
        (~is_kept).alias("removed"),
        "reason",
    )


def _month_column(readings_or_packs: DataFrame) -> Column:
    return F.month("ts") if "ts" in readings_or_packs.columns else F.col("month")


def _iqr() -> Column:
    return F.col("q3") - F.col("q1")


def _active_outlier_factors(rules: CleaningRules) -> list[OutlierFactors]:
    return [
        factors
        for factors in rules.outlier_factors
        if factors.meter not in rules.exempt_meters
    ]


def _bound_columns(rules: CleaningRules) -> dict[str, Column]:
    """Build the outlier bounds from ``median`` and ``iqr``; null for meter types without active outlier factors."""
    lower_factor = _factor_by_meter(
        {factors.meter: factors.below for factors in _active_outlier_factors(rules)}
    )
    upper_factor = _factor_by_meter(
        {factors.meter: factors.above for factors in _active_outlier_factors(rules)}
    )
    median, iqr = F.col("median"), F.col("iqr")
    bounds = {
        "lower_bound": median - lower_factor * iqr,
        "upper_bound": median + upper_factor * iqr,
    }
    return (
        {name: truncate(bound) for name, bound in bounds.items()}
        if rules.truncate_bounds
        else bounds
    )


def _with_pack_bounds(packs: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the regular packs with outlier bounds computed from their own values."""
    return (
        with_quantiles(filter_regular_packs(packs), QUARTILES)
        .withColumn("iqr", _iqr())
        .withColumns(_bound_columns(rules))
    )


def _outlier_side() -> Column:
    reading = F.col("meter_reading")
    return F.when(reading < F.col("lower_bound"), "low").when(
        reading > F.col("upper_bound"), "high"
    )


def _in_period(period: ExcludedPeriod, site_id: Column, month: Column) -> Column:
    condition = month.between(period.first_month, period.last_month)
    if period.site_id is not None:
        condition = site_id.eqNullSafe(period.site_id) & condition
    if period.building_ids:
        condition = F.col("building_id").isin(*period.building_ids) & condition
    if period.meter is not None:
        condition = (F.col("meter") == period.meter) & condition
    return condition


def _factor_by_meter(factors: dict[int, float]) -> Column:
    cases = [
        F.when(F.col("meter") == meter, float(factor))
        for meter, factor in factors.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("double"))
