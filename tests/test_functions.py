"""Test column expressions against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from meterspark.functions import calendar, labels, numbers
from meterspark.functions.humidity import relative_humidity
from meterspark.sources.literals import create_literal_df
from tests.support import parse_timestamp


def evaluate_expression(spark, expression, schema, *rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def test_shifted_hour_wraps_in_both_directions(spark):
    hour = calendar.shifted_hour(F.col("hour"), "offset")
    cases = [(20, 3), (21, 3), (2, -3), (1, -2), (7, None), (23, 2**31 - 1)]
    assert evaluate_expression(spark, hour, "hour int, offset int", *cases) == [
        23,
        0,
        23,
        23,
        7,
        6,
    ]


def test_weekends_are_not_workdays(spark):
    days = [
        parse_timestamp("01-01 23:59"),
        parse_timestamp("01-02"),
        parse_timestamp("01-03 23:59"),
        parse_timestamp("01-04"),
    ]
    assert evaluate_expression(
        spark, calendar.workday_flag("ts"), "ts timestamp_ntz", *days
    ) == [1, 0, 0, 1]


def test_season_code_for_each_month(spark):
    seasons = evaluate_expression(
        spark, calendar.season_code(F.col("month")), "month int", *range(1, 13)
    )
    assert seasons == [-1, -1, -1, 0, 0, 1, 1, 1, 0, 0, -1, -1]


def test_period_key_supports_month_and_day_but_not_week(spark):
    period_keys = F.array(
        calendar.period_key("ts", "month"), calendar.period_key("ts", "day")
    )
    assert evaluate_expression(
        spark, period_keys, "ts timestamp_ntz", parse_timestamp("02-29 23:30")
    ) == [[201602, 20160229]]
    with pytest.raises(ValueError, match="week"):
        calendar.period_key("ts", "week")


def test_humidity_is_uncapped_and_null_where_undefined(spark):
    humidity = relative_humidity(F.col("air"), F.col("dew"))
    cases = [
        (20.0, 10.0),
        (15.0, 15.0),
        (10.0, 12.0),
        (-243.04, 0.0),
        (-243.0, 0.0),
        (0.0, -243.05),
        (None, 1.0),
    ]
    actual = evaluate_expression(spark, humidity, "air double, dew double", *cases)
    assert actual[:3] == pytest.approx([52.541326, 100, 114.196617])
    assert actual[3:] == [None] * 4


def test_truncate_rounds_toward_zero_at_any_magnitude(spark):
    values = [10.8, -1.2, -0.3, 1e300, math.inf, None]
    assert evaluate_expression(
        spark, numbers.truncate(F.col("x")), "x double", *values
    ) == [10, -1, 0, 1e300, math.inf, None]


def test_is_finite_never_returns_null(spark):
    values = [1.0, None, math.nan, -math.inf]
    assert evaluate_expression(
        spark, numbers.is_finite(F.col("x")), "x double", *values
    ) == [True, False, False, False]


def test_from_log_label_clips_negatives_to_zero_and_preserves_nulls(spark):
    actual = evaluate_expression(
        spark, labels.from_log_label("x"), "x double", math.log(100), -0.5, None
    )
    assert actual == [pytest.approx(99), 0, None]


def test_rmsle_skips_rows_without_prediction(spark):
    rows = [(0.0, 0.0), (99.0, 9.0), (9.0, 99.0), (None, 5.0)]
    assert evaluate_expression(
        spark, labels.rmsle("p", "y"), "p double, y double", *rows
    ) == [pytest.approx(1.880053)]
