"""Joins with lookups too large to broadcast shuffle the readings rarely, with few columns, and never sort them."""

import re

import pytest
from pyspark.sql import functions as F

from meterspark.operators import features, readings, weather
from meterspark.operators.packing import pack_readings
from meterspark.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    parse_timestamp,
    configured,
    get_executed_plan,
    collect_sorted_rows,
    table,
    written_plans,
)

START_TIMESTAMP_SQL = "timestamp_ntz '2016-01-01 00:00:00'"


def create_hourly_weather_df(spark, num_hours):
    feature_names = [*features.CALENDAR_FEATURES, *features.WEATHER_FEATURES]
    join_keys = F.lit(3).cast("long").alias("site_id"), F.expr(
        f"{START_TIMESTAMP_SQL} + interval 1 hour * id"
    ).alias("ts")
    return materialize(
        spark.range(num_hours).select(
            *join_keys, *((F.col("id") * 1.0).alias(name) for name in feature_names)
        )
    )


def create_readings_df(spark):
    rows = [
        (1, 0, parse_timestamp("01-01"), 2.0),
        *[(1, 0, parse_timestamp("01-01 03:00"), 8.0)] * 2,
        (2, 0, parse_timestamp("01-01"), 1.0),
    ]
    return materialize(table(spark, "readings", rows))


def count_shuffles(df):
    return len(re.findall("Exchange hashpartitioning", get_executed_plan(df)))


def test_weather_shuffle_join_runs_before_profile_join(spark):
    series_struct = F.struct(
        *(
            F.lit(7.0).alias(name)
            for name in (*features.SERIES_FEATURES, *features.SERIES_ATTRIBUTES)
        )
    )
    profile_columns = {
        "site_id": F.lit(3).cast("long"),
        "airco": F.lit(1),
        "series": F.create_map(F.lit(0), series_struct),
    }
    profiles_df = materialize(
        spark.range(1, 2, numPartitions=1)
        .toDF("building_id")
        .withColumns(profile_columns)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        features_df = features.attach_features(
            create_readings_df(spark),
            profiles_df,
            create_hourly_weather_df(spark, 5000),
        )
        assert re.findall(r"(\w+)Join", get_executed_plan(features_df)) == [
            "BroadcastHash",
            "ShuffledHash",
            "BroadcastHash",
        ]
        assert collect_sorted_rows(features_df, "site_id", "meter_usage", "rh") == [
            (None, None, None),
            (3, 7, 0),
            (3, 7, 3),
            (3, 7, 3),
        ]


def test_outlier_bounds_join_does_not_sort_readings(spark):
    bounds_df = spark.sql(
        "SELECT 1L building_id, 0 meter, 1 month, 1D lower_bound, 5D upper_bound"
    )
    with configured(spark, NO_BROADCAST):
        flagged_df = readings.flag_outliers(
            create_readings_df(spark), materialize(bounds_df)
        )
        assert "Sort" not in get_executed_plan(flagged_df)
        assert collect_sorted_rows(flagged_df, "side") == [
            (None,),
            (None,),
            ("high",),
            ("high",),
        ]


def test_gap_filling_and_peer_imputation_share_one_shuffle(spark):
    observed_df = materialize(
        table(
            spark,
            "weather_train",
            [{"site_id": 1, "ts": parse_timestamp("01-01"), "wind_speed": 4.0}] * 2,
        )
    )
    gaps_df = materialize(
        table(spark, "weather_train", [{"site_id": 2, "ts": parse_timestamp("01-01")}])
    )
    sites_df = materialize(
        table(spark, "sites", [(site, 0, site, 0, True, 0) for site in (1, 2)])
    )
    imputed_df = weather.impute_rows_and_gaps(observed_df, gaps_df, sites_df)
    assert count_shuffles(imputed_df) == 1
    assert collect_sorted_rows(imputed_df, "site_id", "wind_speed") == [(1, 4), (2, 4)]


def test_daily_profile_uses_one_shuffle(spark):
    buildings_df = materialize(
        table(spark, "buildings", [{"building_id": 1, "site_id": 3}])
    )
    statistics_df = materialize(
        spark.sql(f"SELECT 1L building_id, 0 meter, 2D {features.SERIES_MEAN}")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        daily_df = features.daily_weather_profile(
            create_readings_df(spark),
            buildings_df,
            statistics_df,
            create_hourly_weather_df(spark, 5000),
        )
        assert count_shuffles(daily_df) == 1
        assert collect_sorted_rows(daily_df) == [(3, 0, 1, 3, 3, *[2] * 6)]


@pytest.mark.parametrize("max_series_rows", [20, 1000])
def test_cleaning_packed_readings_matches_unpacked_without_extra_shuffle(
    spark, max_series_rows
):
    values = [None, -40.0, *map(float, range(10, 20)), 12.0, 900.0]
    series_months = [
        (1, 0, "01"),
        (1, 0, "07"),
        (2, 1, "01"),
        (2, 3, "01"),
        (799, 0, "02"),
        (None, 0, "01"),
    ]
    rows = [
        (building, meter, parse_timestamp(f"{month}-{day % 9 + 1:02d}"), value)
        for building, meter, month in series_months
        for day, value in enumerate(values)
    ]
    raw_df = materialize(table(spark, "readings", rows + rows[20:24]))
    buildings_df = materialize(
        table(spark, "buildings", [{"building_id": 1, "site_id": 0}])
    )
    with written_plans() as plans:
        packed_readings = pack_readings(
            raw_df, max_series_rows=max_series_rows, timed=True
        )
    assert not any("ObjectHashAggregate" in plan for plan in plans)
    monthly_stats_df = materialize(
        readings.monthly_median_iqr(
            readings.exclude_periods(packed_readings, buildings_df)
        )
    )
    cleaned_df = readings.clean_readings(
        raw_df, buildings_df, monthly_stats_df, packs=packed_readings
    )
    assert count_shuffles(cleaned_df) == 0
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(
            readings.clean_readings(raw_df, buildings_df, monthly_stats_df)
        )
        != []
    )


def test_clean_weather_scans_input_once_and_imputes_in_one_shuffle(spark):
    wind_observations = [
        (1, "01-01", 4.0),
        (1, "01-01", 4.0),
        (1, "02-01", None),
        (1, "03-01", 6.0),
        (1, "04-01", 9.0),
    ]
    rows = [
        {"site_id": site, "ts": parse_timestamp(day), "wind_speed": wind_speed}
        for site, day, wind_speed in wind_observations
    ]
    observed_df = materialize(table(spark, "weather_train", rows))
    gaps_df = materialize(
        table(
            spark,
            "weather_train",
            [{"site_id": site, "ts": parse_timestamp("01-01")} for site in (2, 3)],
        )
    )
    sites_df = materialize(
        table(spark, "sites", [(site, 0, site, 0, True, 0) for site in (1, 2)])
    )
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        cleaned_df = weather.clean_weather(observed_df, gaps_df, sites_df)
    input_dir = observed_df.inputFiles()[0].split("/")[-3]
    assert [
        plan.count("Exchange hashpartitioning") for plan in plans if input_dir in plan
    ] == [1]
    assert count_shuffles(cleaned_df) == 0
    assert collect_sorted_rows(cleaned_df, "site_id", "wind_speed") == [
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 9),
        (2, 4),
        (3, 6),
    ]


def test_daily_profile_colocates_adjacent_days_and_normalizes_after_shuffle(spark):
    buildings_df = materialize(
        table(spark, "buildings", [{"building_id": 1, "site_id": 3}])
    )
    statistics_df = materialize(
        spark.sql(f"SELECT 1L building_id, 0 meter, 2D {features.SERIES_MEAN}")
    )
    hourly_weather_df = create_hourly_weather_df(spark, 240)
    readings_df = hourly_weather_df.selectExpr(
        "1L building_id", "0 meter", "ts", "double(day(ts)) meter_reading"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        daily_df = features.daily_weather_profile(
            readings_df, buildings_df, statistics_df, hourly_weather_df
        )
        assert (
            "relative_reading"
            not in get_executed_plan(daily_df).partition("Exchange hashpartitioning")[2]
        )
        assert len(set(daily_df.select(F.spark_partition_id()).collect())) == 1
        assert collect_sorted_rows(daily_df, "day_of_year", "relative_reading") == [
            (day, day / 2) for day in range(1, 11)
        ]


def test_weather_gaps_uses_one_shuffle_and_no_sort(spark):
    buildings_df = materialize(
        table(
            spark, "buildings", [{"building_id": 1, "site_id": 3}, {"building_id": 2}]
        )
    )
    weather_rows = [
        {"site_id": site, "ts": parse_timestamp("01-01")} for site in (3, 3, 4, None)
    ]
    gaps_df = weather.weather_gaps(
        create_readings_df(spark),
        buildings_df,
        materialize(table(spark, "weather_train", weather_rows)),
    )
    assert count_shuffles(gaps_df) == 1
    assert "Sort" not in get_executed_plan(gaps_df)
    assert collect_sorted_rows(gaps_df) == [
        (None, parse_timestamp("01-01"), 1),
        (3, parse_timestamp("01-01 03:00"), 2),
    ]
