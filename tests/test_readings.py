"""Test cleaning rules and series profiles against hand-computed results."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from meterspark.operators import profiles
from meterspark.operators.flatlines import flatline_periods
from meterspark.operators.packing import pack_readings
from meterspark.operators.readings import (
    exclude_periods,
    monthly_median_iqr,
    outlier_bounds,
    remove_outliers,
)
from meterspark.rules import CleaningRules, ExcludedPeriod
from tests.support import parse_timestamp, collect_sorted_rows, table


def make_hourly_readings(building_id, meter, values, day="01-01"):
    return [
        (building_id, meter, parse_timestamp(day) + timedelta(hours=hour), value)
        for hour, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def spiky(spark):
    """Return readings that contain outliers, along with their monthly median and IQR."""
    rows = [
        row
        for meter in range(5)
        for row in make_hourly_readings(1, meter, [10.0, 11.0, 12.0, 13.0, 100.0])
    ]
    rows += make_hourly_readings(2, 0, [5.5] * 3) + make_hourly_readings(
        3, 1, [0.0, 0.0, 2.0, 4.0, 10.0]
    )
    readings_df = table(spark, "readings", rows)
    return readings_df, monthly_median_iqr(pack_readings(readings_df))


def count_rows_after_outlier_removal(readings_and_stats, rules):
    return [
        row[2]
        for row in collect_sorted_rows(
            remove_outliers(*readings_and_stats, rules)
            .groupBy("building_id", "meter")
            .count()
        )
    ]


def test_outlier_bounds_are_truncated_toward_zero(spiky):
    assert collect_sorted_rows(outlier_bounds(spiky[1]).drop("month")) == [
        (1, 0, 10, 15),
        (1, 1, 10, 17),
        (1, 2, 10, 18),
        (2, 0, 5, 5),
        (3, 1, -1, 12),
    ]


def test_outlier_removal_exempts_hot_water_and_drops_constant_non_integer_series(spiky):
    assert count_rows_after_outlier_removal(spiky, CleaningRules()) == [
        4,
        4,
        4,
        5,
        5,
        5,
    ]


def test_outlier_rules_are_configurable(spiky):
    assert count_rows_after_outlier_removal(
        spiky, CleaningRules(exempt_meters=(1, 2), truncate_bounds=False)
    ) == [3, 5, 5, 4, 5, 3, 5]
    assert count_rows_after_outlier_removal(
        spiky, CleaningRules(outlier_factors=())
    ) == [5, 5, 5, 5, 5, 3, 5]


def test_outlier_removal_keeps_readings_without_statistics(spark, spiky):
    other_month_df = table(
        spark, "readings", make_hourly_readings(1, 0, [1e9], "02-01")
    )
    assert remove_outliers(other_month_df, spiky[1]).count() == 1


def test_excluded_period_boundaries(spark):
    excluded = [
        (1, 0, "05-31 23:59"),
        (802, 3, "09-30"),
        (1232, 1, "06-01"),
        (1232, 1, "08-31"),
    ]
    retained = [(1, 0, "06-01"), (1, 1, "01-01"), (5, 0, "01-01"), (802, 3, "10-01")]
    retained += [(1232, 1, "05-31"), (1232, 1, "09-01")]
    readings_df = table(
        spark,
        "readings",
        [(*key, parse_timestamp(day), 1.0) for *key, day in excluded + retained],
    )
    buildings_df = table(spark, "buildings", [{"building_id": 1, "site_id": 0}])
    assert collect_sorted_rows(exclude_periods(readings_df, buildings_df)) == [
        (*key, parse_timestamp(day), 1.0) for *key, day in retained
    ]
    assert (
        exclude_periods(
            readings_df, buildings_df, CleaningRules(excluded_periods=())
        ).count()
        == 10
    )
    assert (
        exclude_periods(
            readings_df,
            buildings_df,
            CleaningRules(excluded_periods=(ExcludedPeriod(1, 6),)),
        ).count()
        == 4
    )


def test_series_statistics_monthly_median_iqr_and_meter_usage(spark):
    rows = (
        make_hourly_readings(1, 0, [1.0, 2.0, 4.0, 10.0])
        + make_hourly_readings(2, 0, [1.0, None])
        + make_hourly_readings(3, 0, [None])
    )
    readings_df = table(spark, "readings", rows)
    packed_df = pack_readings(readings_df)
    assert collect_sorted_rows(
        profiles.series_statistics(profiles.series_mean_std(readings_df), packed_df)
    ) == [
        (1, 0, 4, 4.25, pytest.approx(4.031129), 4),
        (2, 0, 1, 1, None, 0),
    ]
    assert collect_sorted_rows(monthly_median_iqr(packed_df)) == [
        (1, 0, 1, 4, 3, 3.75),
        (2, 0, 1, 1, 1, 0),
    ]
    assert collect_sorted_rows(profiles.meter_usage(readings_df)) == [
        (1, 0, 4, 3, 75),
        (2, 0, 2, 0, 0),
        (3, 0, 1, 0, 0),
    ]


def test_airco_flag_requires_summer_electricity_strictly_above_threshold(spark):
    rows = (
        make_hourly_readings(1, 0, [10.0])
        + make_hourly_readings(2, 0, [10.0], "11-01")
        + make_hourly_readings(4, 1, [1.0])
    )
    for building_id, meter, value in [
        (1, 0, 15.0),
        (2, 0, 15.25),
        (3, 0, 99.0),
        (4, 1, 99.0),
    ]:
        rows += make_hourly_readings(building_id, meter, [value], "07-01")
    readings_df = table(spark, "readings", rows)
    flags_df = profiles.airco_flag(
        pack_readings(readings_df), profiles.meter_usage(readings_df)
    )
    assert collect_sorted_rows(flags_df) == [
        (1, 15, 10, 0),
        (2, 15.25, 10, 1),
        (3, 99, None, 0),
        (4, None, None, 0),
    ]


@pytest.mark.parametrize("min_points", [1, 4])
def test_flatline_periods_match_sequential_scan(spark, min_points):
    rng, rows, expected = random.Random(1), [], []
    for building_id, step_days in enumerate([1, 5, 20, 100]):
        values = [
            value
            for _ in range(60)
            for value in [float(rng.randint(0, 1))] * rng.choice([1, 1, 2, 5, 30])
        ]
        points = [
            (parse_timestamp("01-01") + timedelta(days=step_days * i), value)
            for i, value in enumerate(values)
        ]
        rows += [
            (building_id, 0, ts, reading)
            for ts, value in points
            for reading in (value, rng.choice([None, -1.0]))
        ]
        for value, run in groupby(points, key=lambda point: point[1]):
            timestamps = [ts for ts, _ in run]
            if len(timestamps) >= min_points:
                expected.append(
                    (
                        building_id,
                        0,
                        timestamps[0],
                        timestamps[-1],
                        len(timestamps),
                        value,
                    )
                )
    assert (
        collect_sorted_rows(
            flatline_periods(table(spark, "readings", rows), min_points)
        )
        == expected
    )
