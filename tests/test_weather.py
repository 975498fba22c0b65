"""Test weather imputation against hand-computed results."""

from datetime import timedelta

import pytest

from meterspark.operators import weather
from meterspark.sources.inputs import default_site_register
from tests.support import parse_timestamp, collect_sorted_rows, table


def create_temperatures_df(spark, rows):
    return table(
        spark,
        "weather_train",
        [dict(zip(["site_id", "ts", "air_temperature"], row)) for row in rows],
    )


def test_non_donor_site_is_imputed_but_excluded_from_peer_values(spark):
    temperature_by_site = {
        0: 99.0,
        1: None,
        3: 10.0,
        6: 20.0,
        7: None,
        8: None,
        500: 1.0,
        501: None,
    }
    temperatures_df = create_temperatures_df(
        spark,
        [
            (site, parse_timestamp("01-01"), value)
            for site, value in temperature_by_site.items()
        ],
    )
    imputed_df = weather.impute_from_peers(
        temperatures_df, default_site_register(spark)
    )
    assert dict(
        collect_sorted_rows(imputed_df, "site_id", "air_temperature")
    ) == temperature_by_site | {7: 15, 8: 15}


def test_weather_gaps_reports_missing_rows_but_not_null_values(spark):
    timestamps = [
        parse_timestamp("01-01"),
        parse_timestamp("01-01 00:30"),
        parse_timestamp("01-01 00:30"),
    ]
    readings_df = table(
        spark,
        "readings",
        [(building_id, 0, ts, None) for building_id in (1, 99) for ts in timestamps],
    )
    buildings_df = table(spark, "buildings", [{"building_id": 1, "site_id": 4}])
    gaps_df = weather.weather_gaps(
        readings_df,
        buildings_df,
        create_temperatures_df(spark, [(4, parse_timestamp("01-01"), None)]),
    )
    assert collect_sorted_rows(gaps_df) == [(4, parse_timestamp("01-01 00:30"), 2)]


@pytest.mark.parametrize(
    "step", [timedelta(hours=1), timedelta(days=4), timedelta(days=400)]
)
def test_forward_and_backward_fill_span_any_gap_but_do_not_cross_sites(spark, step):
    values = [None, None, 2.0, None, None, 5.0, None]
    rows = [
        (1, parse_timestamp("01-01") + index * step, value)
        for index, value in enumerate(values)
    ] + [(2, parse_timestamp("01-02"), None)]

    def get_filled_values(backward):
        return [
            row[2]
            for row in collect_sorted_rows(
                weather.fill_in_time(
                    create_temperatures_df(spark, rows[::-1]), backward=backward
                )
            )
        ]

    assert get_filled_values(backward=True) == [2, 2, 2, 2, 2, 5, 5, None]
    assert get_filled_values(backward=False) == [None, None, 2, 2, 2, 5, 5, None]


def test_imputation_uses_peers_then_temporal_fill_then_median(spark):
    jan_1 = parse_timestamp("01-01")
    jan_2 = parse_timestamp("01-02")
    jan_3 = parse_timestamp("01-03")
    observations = [
        (9, jan_1, 1.0),
        (9, jan_3, None),
        (13, jan_2, 7.0),
        (13, jan_2, 7.0),
        (500, jan_1, None),
    ]
    gaps_df = create_temperatures_df(spark, [(9, jan_2)])
    cleaned_df = weather.clean_weather(
        create_temperatures_df(spark, observations),
        gaps_df,
        default_site_register(spark),
    )
    assert collect_sorted_rows(
        cleaned_df, "site_id", "ts", "air_temperature", "wind_speed", "hour", "work"
    ) == [
        (9, jan_1, 1, None, 22, 1),
        (9, jan_2, 7, None, 22, 0),
        (9, jan_3, 7, None, 22, 0),
        (13, jan_2, 7, None, 22, 0),
        (500, jan_1, 4, None, 0, 1),
    ]
