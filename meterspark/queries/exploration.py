"""Queries that build chart datasets from the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators import charts, distributions
from meterspark.queries.buildings import encode_primary_use
from meterspark.settings import ExplorationSettings
from meterspark.sources.inputs import Inputs


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to the series and date range in the exploration settings."""
    settings = ExplorationSettings()
    readings = Inputs(spark, data_dir)["readings"]
    return charts.series_slice(
        readings, settings.building_id, settings.meter, settings.start, settings.end
    )


def reading_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the readings per meter type."""
    return distributions.reading_box_stats(Inputs(spark, data_dir)["readings"])


def site_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and a kernel density estimate of air temperature per site."""
    return distributions.weather_density(Inputs(spark, data_dir)["weather_train"])


def building_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and a kernel density estimate of non-null construction years per site."""
    return distributions.site_density(
        Inputs(spark, data_dir)["buildings"], "year_built"
    )


def site_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot air temperature to wide format, with one column per site in a portfolio."""
    inputs = Inputs(spark, data_dir)
    return charts.site_pivot(inputs["weather_train"], inputs["sites"])


def hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per site and hour of day, used to check that hour offsets align."""
    inputs = Inputs(spark, data_dir)
    return charts.hourly_temperature(inputs["weather_train"], inputs["sites"])


def monthly_building_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reading per series and month, excluding near-zero readings."""
    inputs = Inputs(spark, data_dir)
    return charts.monthly_building_profile(inputs["readings"], inputs["buildings"])


def first_buildings_per_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly profiles of the first 11 buildings per site and meter type."""
    return charts.first_buildings_per_panel(monthly_building_profile(spark, data_dir))


def primary_use_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buildings per site and primary use, with offsets for a stacked bar chart."""
    return charts.primary_use_by_site(encode_primary_use(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the readings per meter type."""
    return distributions.approx_reading_quantiles(Inputs(spark, data_dir)["readings"])


def approx_site_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median reading per site and meter type, both monthly and overall."""
    inputs = Inputs(spark, data_dir)
    return distributions.approx_site_median(inputs["readings"], inputs["buildings"])


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of meter hours reported per site and month."""
    inputs = Inputs(spark, data_dir)
    return distributions.approx_reporting_coverage(
        inputs["readings"], inputs["buildings"]
    )
