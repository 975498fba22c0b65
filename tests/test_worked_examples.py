"""Test reports on small tables against hand-computed results. 4 January 2016 is a Monday."""

import math
from datetime import timedelta

import pytest

from meterspark.queries import reports, weather
from tests.support import parse_timestamp, collect_sorted_rows, get_sample_data_dir

MONDAY = parse_timestamp("01-04")
SATURDAY = parse_timestamp("01-09")


def add_hours(hours, start=MONDAY):
    return start + timedelta(hours=hours)


def make_hourly_readings(building_id, meter, values, start=MONDAY):
    return [
        (building_id, meter, add_hours(hour, start), value)
        for hour, value in enumerate(values)
    ]


def make_temperature_rows(site_id, values):
    return [
        {"site_id": site_id, "ts": add_hours(hour), "air_temperature": value}
        for hour, value in enumerate(values)
    ]


def make_building_row(building_id, site_id=1, **attributes):
    return {"building_id": building_id, "site_id": site_id, **attributes}


def make_site_row(site_id, portfolio_id=0, site_no=0, is_donor=True, hour_offset=0):
    return (site_id, portfolio_id, site_no, 0, is_donor, hour_offset)


def compute_two_point_density(site_id, midpoint):
    """Return the expected Gaussian KDE rows for ``midpoint - 1`` and ``midpoint + 1`` (sample standard deviation sqrt(2))."""
    bandwidth = math.sqrt(2) * 2**-0.2
    grid = [(1 + 2 * bandwidth) * (2 * index / 99 - 1) for index in range(100)]
    kernel_sums = [
        sum(math.exp(-(((x - centre) / bandwidth) ** 2) / 2) for centre in (-1, 1))
        for x in grid
    ]
    return [
        (
            site_id,
            index,
            midpoint + x,
            kernel_sum / (2 * bandwidth * math.sqrt(math.tau)),
            2,
            midpoint - 0.5,
            midpoint,
            midpoint + 0.5,
        )
        for index, (x, kernel_sum) in enumerate(zip(grid, kernel_sums))
    ]


def make_ten_meter_february_readings(site_id, majority_values, single_meter_values):
    building_ids = range(100 * site_id, 100 * site_id + 10)
    february_readings = [
        make_hourly_readings(
            building_id,
            0,
            majority_values if building_id % 10 else single_meter_values,
            parse_timestamp("02-01"),
        )
        for building_id in building_ids
    ]
    return [
        row
        for rows in [
            *(
                make_hourly_readings(building_id, 0, [5.0])
                for building_id in building_ids
            ),
            *february_readings,
        ]
        for row in rows
    ]


INTERMITTENT_READINGS = [5.0, 5.0, 0.0, 0.0, 0.0]


def test_estimated_hour_offsets_match_site_register(spark):
    offsets = collect_sorted_rows(
        reports.estimate_hour_offsets(spark, get_sample_data_dir("sf0.1")),
        "estimated_offset",
        "hour_offset",
    )
    assert len(offsets) >= 15 and all(
        estimated == registered for estimated, registered in offsets
    )
