"""Weather imputation, so that every reading or request joins to exactly one row with no missing values.

A missing value is imputed from the first available source: the mean observed by peer sites at the
same timestamp, the site's previous value (forward fill), its next value (backward fill), the global median.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterspark.functions.calendar import day_bucket, shifted_hour, workday_flag
from meterspark.functions.humidity import relative_humidity
from meterspark.operators.lookup import join_lookup, with_site
from meterspark.operators.quantiles import column_medians
from meterspark.sources.schemas import ALL_MEASURES, FILLED_MEASURES, WEATHER_KEY
from meterspark.sources.scratch import materialize

# Hash of peer group and week. A DataFrame with this column is partitioned by it and already has the peer group joined.
_BATCH_COLUMN = "_lot"


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Keep one row per site and timestamp. Rows with the same key are assumed to be exact duplicates."""
    return weather.dropDuplicates(WEATHER_KEY)


def observations(weather: DataFrame, measure: str) -> DataFrame:
    """Return ``site_id``, ``ts`` and the non-null values of ``measure``, deduplicated by site and timestamp."""
    return deduplicate_weather(
        weather.select(*WEATHER_KEY, measure).dropna(subset=measure)
    )


def weather_gaps(
    facts: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the sites and timestamps that occur in readings or requests but have no weather row.

    Both tables are unioned and aggregated once. Joining separate counts would sort all the keys twice.
    """
    required_keys = with_site(facts, buildings, "inner").select(
        *WEATHER_KEY, F.lit(True).alias("is_gap")
    )
    existing_keys = weather.dropna(subset=WEATHER_KEY).select(
        *WEATHER_KEY, F.lit(False).alias("is_gap")
    )
    return (
        required_keys.unionByName(existing_keys)
        .groupBy(WEATHER_KEY)
        .agg(F.count("*").alias("reading_count"), F.bool_and("is_gap").alias("is_gap"))
        .filter("is_gap")
        .drop("is_gap")
    )


def append_gap_rows(
    weather: DataFrame, gaps: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the weather and append one row of null measures per gap, flagged by ``is_gap``.

    A gap whose weather has since arrived adds no row. The rows are repartitioned by timestamp only, so that
    :func:`impute_from_peers` needs no further shuffle. If ``sites`` is given, they are repartitioned by peer group
    and week instead, which :func:`fill_in_time` can reuse too.
    """
    existing_rows = weather.select(
        *WEATHER_KEY, F.lit(False).alias("is_gap"), *ALL_MEASURES
    )
    gap_rows = gaps.select(*WEATHER_KEY, F.lit(True).alias("is_gap"))
    rows = existing_rows.unionByName(gap_rows, allowMissingColumns=True)
    if sites is None:
        by_key = rows.repartition("ts").groupBy(WEATHER_KEY)
    else:
        rows = with_peer_group(rows, sites).withColumn(
            _BATCH_COLUMN, F.hash(F.coalesce("peer_group", "site_id"), _week_index())
        )
        by_key = rows.repartition(_BATCH_COLUMN).groupBy(
            *WEATHER_KEY, _BATCH_COLUMN, "peer_group", "is_donor"
        )
    return by_key.agg(
        F.bool_and("is_gap").alias("is_gap"),
        *(F.max(name).alias(name) for name in ALL_MEASURES),
    )


def with_peer_group(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``peer_group`` and ``is_donor``, both null for a site that is not in ``sites``."""
    return join_lookup(
        weather, sites.select("site_id", "peer_group", "is_donor"), ["site_id"]
    )


def peer_window(*partition_columns: str) -> WindowSpec:
    """Return a window partitioned by peer group and timestamp. Each partition has at most one row per site."""
    return Window.partitionBy(*partition_columns, "peer_group", "ts")


def donor_value(measure: str) -> Column:
    """Return the measure if the row's site is an imputation donor, otherwise null."""
    return F.when(F.col("is_donor"), F.col(measure))


def impute_from_peers(
    weather: DataFrame,
    sites: DataFrame,
    measures: Sequence[str] = tuple(FILLED_MEASURES),
) -> DataFrame:
    """Fill missing values with the mean observed by the peer group's donors at the same timestamp.

    ``weather`` must have one row per site and timestamp. All measures are filled in one shuffle, and
    imputed values are never used to impute others.
    """
    batch_columns = _batch_columns(weather)
    imputed = {
        name: F.coalesce(
            name, F.avg(donor_value(name)).over(peer_window(*batch_columns))
        )
        for name in measures
    }
    return (
        (weather if batch_columns else with_peer_group(weather, sites))
        .withColumns(imputed)
        .select(weather.columns)
    )


def impute_rows_and_gaps(
    weather: DataFrame, gaps: DataFrame, sites: DataFrame
) -> DataFrame:
    """Append the gap rows and impute all rows from peers. Wind direction is imputed only for gap rows."""
    rows = append_gap_rows(weather, gaps).withColumn(
        "_direction", F.col("wind_direction")
    )
    direction = F.when(F.col("is_gap"), F.col("_direction")).otherwise(
        F.col("wind_direction")
    )
    imputed = impute_from_peers(rows, sites, [*FILLED_MEASURES, "_direction"])
    return imputed.withColumn("wind_direction", direction).drop("_direction")


def fill_in_time(
    weather: DataFrame,
    measures: Sequence[str] = tuple(FILLED_MEASURES),
    backward: bool = True,
    last_resort: Callable[[DataFrame], dict[str, float]] | None = None,
) -> DataFrame:
    """Forward-fill each site's values and, if ``backward`` is set, backward-fill its leading nulls.

    ``weather`` must have one row per site and timestamp. No task holds a site's whole history: rows are
    forward-filled within their week, and the remaining nulls are filled from a lookup table with one row
    per site and week. ``last_resort`` receives the rows after the within-week fill, and returns a
    fallback value for each measure that must end up with no nulls.
    """
    week_key = ["site_id", "_week"]
    ffill_window = (
        Window.partitionBy(*_batch_columns(weather), *week_key)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_non_null = {name: F.last(name, True).over(ffill_window) for name in measures}
    filled_within_week = materialize(
        weather.withColumn("_week", _week_index()).withColumns(last_non_null)
    )
    rows = filled_within_week.dropna(subset=WEATHER_KEY)
    boundary_values = materialize(_weekly_boundary_values(rows, measures, backward))
    has_null = reduce(operator.or_, (F.col(name).isNull() for name in measures))
    imputed = join_lookup(
        rows.filter(has_null), boundary_values, week_key, "inner", stored=True
    ).withColumns({name: F.coalesce(name, f"_carried_{name}") for name in measures})
    if last_resort and (fallback_values := last_resort(filled_within_week)):
        imputed = imputed.fillna(fallback_values)
    return (
        rows.filter(~has_null)
        .select(weather.columns)
        .unionByName(imputed.select(weather.columns))
    )


def with_shifted_hour(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``hour``, the hour of day shifted by the site's offset to align it across sites."""
    offsets = sites.select("site_id", "hour_offset")
    hour = shifted_hour(F.hour("ts"), "hour_offset").alias("hour")
    return join_lookup(rows, offsets, ["site_id"]).select(*rows.columns, hour)


def with_humidity(weather: DataFrame) -> DataFrame:
    """Add the relative humidity ``rh``."""
    return weather.withColumn(
        "rh", relative_humidity(F.col("air_temperature"), F.col("dew_temperature"))
    )


def clean_weather(weather: DataFrame, gaps: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one fully imputed row per site and timestamp, gaps included, with calendar features and humidity."""
    observed_flags = {
        f"_observed_{name}": F.col(name).isNotNull() for name in FILLED_MEASURES
    }
    peer_imputed = impute_from_peers(
        append_gap_rows(weather, gaps, sites).withColumns(observed_flags), sites
    )
    return (
        fill_in_time(
            peer_imputed.select(
                _BATCH_COLUMN, *WEATHER_KEY, *FILLED_MEASURES, *observed_flags
            ),
            last_resort=_observed_medians,
        )
        .select(*WEATHER_KEY, *FILLED_MEASURES)
        .transform(with_shifted_hour, sites)
        .withColumns({"month": F.month("ts"), "work": workday_flag("ts")})
        .transform(with_humidity)
    )


def _week_index() -> Column:
    return day_bucket("ts", 7)


def _batch_columns(weather: DataFrame) -> list[str]:
    return [_BATCH_COLUMN] if _BATCH_COLUMN in weather.columns else []


def _observed_medians(weather: DataFrame) -> dict[str, float]:
    """Return the median of the observed (not imputed) values of each measure that some site lacks entirely."""
    missing_measures = _measures_missing_for_any_site(weather)
    observed = (
        F.when(F.col(f"_observed_{name}"), F.col(name)).alias(name)
        for name in missing_measures
    )
    return (
        column_medians(weather.select(*observed), missing_measures)
        if missing_measures
        else {}
    )


def _measures_missing_for_any_site(weather: DataFrame) -> list[str]:
    """Return the measures that are all null for some site, and so cannot be forward- or backward-filled there."""
    counts_by_site = weather.groupBy("site_id").agg(
        *(F.count(name).alias(name) for name in FILLED_MEASURES)
    )
    min_counts = counts_by_site.agg(*map(F.min, FILLED_MEASURES)).first()
    return [name for name, count in zip(FILLED_MEASURES, min_counts) if count == 0]


def _weekly_boundary_values(
    rows: DataFrame, measures: Sequence[str], backward: bool
) -> DataFrame:
    """Return, per site and week, the fill values for rows with no earlier value in the same week."""
    by_week = Window.partitionBy("site_id").orderBy("_week")
    previous_weeks = by_week.rowsBetween(Window.unboundedPreceding, -1)
    all_weeks = by_week.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_aggs, fill_columns = [], []
    for name in measures:
        non_null_ts = F.when(F.col(name).isNotNull(), F.col("ts"))
        boundary_aggs.append(F.min_by(name, non_null_ts).alias(f"_first_{name}"))
        boundary_aggs.append(F.max_by(name, non_null_ts).alias(f"_last_{name}"))
        fill_value = F.last(f"_last_{name}", True).over(previous_weeks)
        if backward:
            fill_value = F.coalesce(
                fill_value, F.first(f"_first_{name}", True).over(all_weeks)
            )
        fill_columns.append(fill_value.alias(f"_carried_{name}"))
    return (
        rows.groupBy("site_id", "_week")
        .agg(*boundary_aggs)
        .select("site_id", "_week", *fill_columns)
    )
