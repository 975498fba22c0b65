"""Feature engineering for readings and forecast requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.functions.calendar import season_code, workday_flag
from meterspark.functions.numbers import weighted_mean
from meterspark.operators.lookup import join_lookup, materialize_lookup, with_site
from meterspark.operators.profiles import SERIES_MEAN, SERIES_STD, relative_reading
from meterspark.operators.weather import deduplicate_weather, with_shifted_hour
from meterspark.sources.schemas import (
    ALL_MEASURES,
    READING_COLUMNS,
    SERIES_KEY,
    WEATHER_KEY,
)
from meterspark.sources.scratch import materialize
from meterspark.sources.sizes import can_broadcast

SERIES_FEATURES = [SERIES_MEAN, SERIES_STD, "meter_usage"]
CALENDAR_FEATURES = ["hour", "month", "work"]
WEATHER_FEATURES = [
    "air_temperature",
    "rh",
    "wind_speed",
    "sea_level_pressure",
    "precip_depth_1_hr",
    "cloud_coverage",
]
# Features read directly from tables, without the weather model.
TABLE_FEATURES = [*SERIES_FEATURES, *CALENDAR_FEATURES, "airco"]
FEATURE_COLUMNS = ["site_id", *TABLE_FEATURES, *WEATHER_FEATURES]
# Optional features, joined to the fact table only when a model requires them.
BUILDING_ATTRIBUTES = ["use_code", "square_feet", "year_built", "floor_count", "volume"]
SERIES_ATTRIBUTES = ["median_non_zero", "reading_count", "row_count", "active_count"]
OPTIONAL_FEATURES = [
    *BUILDING_ATTRIBUTES,
    *SERIES_ATTRIBUTES,
    "dew_temperature",
    "site_median",
]

# Number of days of a site's data that are aggregated together in one task.
_DAYS_PER_BUCKET = 16


def join_buildings_and_weather(
    facts: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Left join the building attributes and the weather for each row's site and timestamp."""
    building_cols = [name for name in buildings.columns if name != "building_id"]
    observations = deduplicate_weather(weather).withColumn("has_weather", F.lit(True))
    joined = join_lookup(
        join_lookup(facts, buildings, ["building_id"]), observations, WEATHER_KEY
    )
    has_weather = F.col("has_weather").isNotNull().alias("has_weather")
    return joined.select(*facts.columns, *building_cols, has_weather, *ALL_MEASURES)


def with_calendar(
    facts: DataFrame, buildings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add calendar features derived from each row's timestamp. The site's offset applies only to ``hour``."""
    return with_shifted_hour(with_site(facts, buildings), sites).select(
        *facts.columns,
        "hour",
        F.month("ts").alias("month"),
        F.dayofyear("ts").alias("day_of_year"),
        workday_flag("ts").alias("work"),
        season_code(F.month("ts")).alias("summer"),
    )


def building_profiles(
    buildings: DataFrame,
    statistics: DataFrame,
    usage: DataFrame,
    airco: DataFrame,
    site_medians: DataFrame | None = None,
) -> DataFrame:
    """Materialize all per-building features in one denormalized scratch table, so facts need only one join.

    The table has the columns of ``buildings``, plus ``airco`` and ``series``, a small map from meter type to
    the features of that series. ``site_medians`` is also stored as a map keyed by meter type. Each column is
    null if the building is missing from its source table.
    """

    def collect_by_meter(value: Column | str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("meter", value)))

    features = F.struct(*SERIES_FEATURES, *SERIES_ATTRIBUTES)
    series = (
        usage.join(statistics, SERIES_KEY, "left")
        .groupBy("building_id")
        .agg(collect_by_meter(features).alias("series"))
    )
    meter_features = series.join(
        airco.select("building_id", "airco"), "building_id", "left"
    )
    if site_medians is not None:
        medians_by_site = site_medians.groupBy("site_id").agg(
            collect_by_meter("site_median").alias("site_medians")
        )
        buildings = join_lookup(buildings, medians_by_site, ["site_id"])
    return materialize(
        buildings.drop("primary_use").join(meter_features, "building_id", "full")
    )


def attach_features(
    facts: DataFrame,
    profiles: DataFrame,
    weather: DataFrame,
    input_cols: Sequence[str] = (),
    hourly_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add all :data:`FEATURE_COLUMNS` and any optional features listed in ``input_cols``.

    Features are left joined from :func:`building_profiles` and the cleaned weather, so unmatched rows are kept
    with null features. The ``hourly_exprs`` columns are evaluated once per weather row and added as well.
    """

    def get_feature(name: str) -> Column:
        if name in (*SERIES_FEATURES, *SERIES_ATTRIBUTES):
            return F.try_element_at("series", "meter")[name]
        return (
            F.try_element_at("site_medians", "meter")
            if name == "site_median"
            else F.col(name)
        )

    names = [
        *FEATURE_COLUMNS,
        *(name for name in OPTIONAL_FEATURES if name in input_cols),
    ]
    hourly_cols = [
        name
        for name in names
        if name in (*CALENDAR_FEATURES, *WEATHER_FEATURES, "dew_temperature")
    ]
    if hourly_exprs:
        weather, names, hourly_cols = (
            weather.withColumns(dict(hourly_exprs)),
            [*names, *hourly_exprs],
            [*hourly_cols, *hourly_exprs],
        )
    weather, profiles = weather.select(
        *WEATHER_KEY, *hourly_cols
    ), _prune_profile_columns(profiles, names)

    def with_profile(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, profiles, ["building_id"], stored=True)
        return joined.select(
            *df.columns,
            *(
                get_feature(name).alias(name)
                for name in names
                if name not in hourly_cols
            ),
        )

    def with_weather(df: DataFrame) -> DataFrame:
        return join_lookup(df, weather, WEATHER_KEY, stored=True)

    # If only the weather join needs a shuffle, run it first, before the profile columns widen the rows.
    if not can_broadcast(weather) and can_broadcast(profiles):
        return with_profile(
            with_weather(with_site(facts, profiles)).drop("site_id")
        ).select(*facts.columns, *names)
    return with_weather(with_profile(facts)).select(*facts.columns, *names)


def training_features(
    readings: DataFrame,
    buildings: DataFrame,
    profiles: DataFrame,
    weather: DataFrame,
    input_cols: Sequence[str] = (),
    hourly_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return features for the cleaned readings whose cleaned building and weather rows contain no nulls."""
    complete_profiles = profiles.join(buildings.dropna(), "building_id", "left_semi")
    features = attach_features(
        readings.select(READING_COLUMNS),
        complete_profiles,
        weather.dropna(),
        input_cols,
        hourly_exprs,
    )
    return features.filter(F.col("hour").isNotNull())


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with missing values, like ``dropna`` but with a separate filter per column.

    Spark can push these predicates below joins and avoid shuffling columns that nothing else reads.
    """
    for name in df.columns:
        df = df.dropna(subset=[name])
    return df


def daily_weather_profile(
    readings: DataFrame, buildings: DataFrame, statistics: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute mean relative energy use and mean weather per site, meter type and day of the year.

    Means are taken over readings, so hours with more readings carry more weight. ``weather`` must have one row per
    site and timestamp. It is combined with the readings in one shuffle by site and day bucket, which both
    aggregations reuse. Readings are divided by their series mean only after the shuffle, because runs of raw
    readings and means compress well and their ratios don't.
    """
    series_means = materialize_lookup(
        with_site(statistics.select(*SERIES_KEY, SERIES_MEAN), buildings, "inner")
    )
    enriched = join_lookup(readings, series_means, SERIES_KEY, "inner", stored=True)
    observations = weather.dropna(subset=WEATHER_KEY).select(
        *WEATHER_KEY, F.struct(*WEATHER_FEATURES).alias("weather")
    )
    partition_keys = ["site_id", "_stretch"]
    site_ts_window = Window.partitionBy("ts", *partition_keys)
    hourly = (
        enriched.select(*WEATHER_KEY, "meter", SERIES_MEAN, "meter_reading")
        .unionByName(observations, allowMissingColumns=True)
        .withColumn("_stretch", F.floor(F.dayofyear("ts") / _DAYS_PER_BUCKET))
        .select(*partition_keys, "meter", SERIES_MEAN, "weather", "meter_reading", "ts")
        .repartition(*partition_keys)
        .select("*", relative_reading())
        .groupBy(*partition_keys, "ts", "meter")
        .agg(
            F.count("meter").alias("rows"),
            F.count("relative_reading").alias("relative_rows"),
            F.sum("relative_reading").alias("relative_total"),
            *(F.max(F.col("weather")[name]).alias(name) for name in WEATHER_FEATURES),
        )
        .withColumns(
            {name: F.max(name).over(site_ts_window) for name in WEATHER_FEATURES}
        )
    )
    return (
        hourly.filter(F.col("rows") > 0)
        .groupBy(*partition_keys, "meter", F.dayofyear("ts").alias("day_of_year"))
        .agg(
            F.sum("rows").alias("reading_count"),
            F.try_divide(F.sum("relative_total"), F.sum("relative_rows")).alias(
                "relative_reading"
            ),
            *(
                weighted_mean(F.col(name), F.col("rows")).alias(name)
                for name in WEATHER_FEATURES
            ),
        )
        .drop("_stretch")
    )


def with_site_median(
    facts: DataFrame, buildings: DataFrame, site_medians: DataFrame
) -> DataFrame:
    """Add the ``site_id`` and the ``site_median`` of each row's site and meter type."""
    joined = join_lookup(
        with_site(facts, buildings),
        materialize_lookup(site_medians),
        ["site_id", "meter"],
    )
    return joined.select(*facts.columns, "site_id", "site_median")


def _prune_profile_columns(profiles: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named features, so that unused ones don't count towards the broadcast threshold."""
    series_fields = [
        name for name in (*SERIES_FEATURES, *SERIES_ATTRIBUTES) if name in names
    ]
    series = F.transform_values(
        "series",
        lambda _, v: F.struct(*(v[name].alias(name) for name in series_fields)),
    )
    selected_cols = [
        name
        for name in profiles.columns
        if name in ("building_id", "site_medians", *names)
    ]
    return profiles.select(*selected_cols, series.alias("series"))
