"""Queries that ingest, profile, clean and correct meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently
from meterspark.operators import flatlines, level_shifts, profiles, readings, resampling
from meterspark.operators.packing import pack_readings
from meterspark.plans.corrections import CorrectedReadings, MonthlyStatistics
from meterspark.plans.ingestion import export_readings, ingest_reading_lines
from meterspark.queries.workspace import (
    get_classified_readings,
    get_cleaned_readings,
    monthly_statistics,
    create_cleaning_stage,
    get_valid_readings,
)
from meterspark.rules import ELECTRICITY
from meterspark.sources.inputs import Inputs
from meterspark.sources.scratch import materialize
from meterspark.sources.store import Store


def ingest_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into a readings table, quarantining malformed lines."""
    return ingest_reading_lines(
        Inputs(spark, data_dir)["reading_lines"], Store.temporary(spark)
    )


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings to CSV with each building's site and primary use, then read them back."""
    inputs = Inputs(spark, data_dir)
    return export_readings(
        inputs["readings"], inputs["buildings"], Store.temporary(spark)
    )


def exclude_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out readings in the excluded periods, which are known to contain bad data."""
    inputs = Inputs(spark, data_dir)
    return readings.exclude_periods(inputs["readings"], inputs["buildings"])


def monthly_median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and interquartile range per series and month, used to derive outlier bounds."""
    inputs = Inputs(spark, data_dir)
    return monthly_statistics(inputs["readings"], inputs["buildings"])


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove monthly outliers from the raw readings without filtering missing values or excluded periods."""
    inputs = Inputs(spark, data_dir)
    return readings.remove_outliers(
        inputs["readings"], monthly_statistics(inputs["readings"], inputs["buildings"])
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings after removing missing values, excluded periods and monthly outliers."""
    return create_cleaning_stage(spark, data_dir).clean_readings()


def raw_vs_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading before and after cleaning, with the reason for any removal."""
    return readings.raw_vs_cleaned(get_classified_readings(Inputs(spark, data_dir)))


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write overall and monthly summary statistics per series, ignoring excluded periods."""
    cleaning_stage = create_cleaning_stage(spark, data_dir)
    return cleaning_stage.together(
        cleaning_stage.series_statistics, cleaning_stage.monthly_median_iqr
    )[0]


def relative_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ratio of each reading to its series mean."""
    inputs = Inputs(spark, data_dir)
    return profiles.with_relative_reading(
        inputs["readings"], profiles.series_mean_std(get_valid_readings(inputs))
    )


def meter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of readings per series in which the meter is active."""
    return profiles.meter_usage(Inputs(spark, data_dir)["readings"])


def seasonal_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median reading per series for summer, winter and the shoulder months."""
    return profiles.seasonal_median(pack_readings(Inputs(spark, data_dir)["readings"]))


def airco_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buildings that use much more electricity in summer than in winter."""
    raw_readings = Inputs(spark, data_dir)["readings"]
    usage = materialize(profiles.meter_usage(raw_readings))
    return profiles.airco_flag(
        pack_readings(raw_readings.filter(raw_readings["meter"] == ELECTRICITY), usage),
        usage,
    )


def flatline_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of 24 or more consecutive points in which a meter reports a constant value."""
    return flatlines.flatline_periods(Inputs(spark, data_dir)["readings"])


def level_shift_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into periods of stable level; the change points suggest retrofits or faults."""
    return level_shifts.level_shift_periods(Inputs(spark, data_dir)["readings"])


def regular_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the cleaned readings to one value per series and hour, interpolating gaps of up to six hours."""
    return resampling.regular_hourly_readings(
        get_cleaned_readings(Inputs(spark, data_dir))
    )


def merge_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings table, merge the corrections into it, and return the result."""
    inputs = Inputs(spark, data_dir)
    readings_table = CorrectedReadings(Store.temporary(spark))
    readings_table.create(inputs["readings"])
    readings_table.merge(inputs["corrections"])
    return readings_table.read()


def refresh_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly statistics, then recompute only the months affected by corrections."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    readings_table = CorrectedReadings(store)
    stats_table = MonthlyStatistics(store, inputs["buildings"])
    run_concurrently(
        spark,
        [
            lambda: readings_table.create(inputs["readings"]),
            lambda: stats_table.create(inputs["readings"]),
        ],
    )
    readings_table.merge(inputs["corrections"])
    stats_table.refresh(readings_table, inputs["corrections"])
    return stats_table.read()
