"""Queries that report on data quality and energy use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.models import load_shapes
from meterspark.operators import energy, quality, rule_discovery
from meterspark.operators.profiles import series_mean_std
from meterspark.queries.workspace import (
    get_classified_readings,
    get_cleaned_readings,
    get_cleaned_monthly_totals,
    get_valid_readings,
)
from meterspark.rules import ELECTRICITY
from meterspark.sources.inputs import Inputs


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw input tables."""
    inputs = Inputs(spark, data_dir)
    table_names = ("readings", "buildings", "weather_train", "weather_test", "requests")
    return quality.missing_value_report({name: inputs[name] for name in table_names})


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and foreign key violations in the raw input tables."""
    inputs = Inputs(spark, data_dir)
    table_names = ("readings", "requests", "buildings", "sites", "weather_train")
    return quality.key_integrity_report(*(inputs[name] for name in table_names))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reading count and energy removed by cleaning, per site and removal reason."""
    inputs = Inputs(spark, data_dir)
    return quality.cleaning_loss_report(
        get_classified_readings(inputs), inputs["buildings"]
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that lack a model, building metadata, historical readings or observed weather."""
    inputs = Inputs(spark, data_dir)
    series_stats = series_mean_std(get_valid_readings(inputs))
    return quality.request_coverage(
        inputs["requests"], inputs["buildings"], series_stats, inputs["weather_test"]
    )


def dormant_site_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which most of a site's meters of a given type are inactive."""
    inputs = Inputs(spark, data_dir)
    return rule_discovery.dormant_site_months(inputs["readings"], inputs["buildings"])


def estimate_hour_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's hour offset from its daily temperature cycle and return it with the configured offset."""
    inputs = Inputs(spark, data_dir)
    return rule_discovery.estimate_hour_offsets(
        inputs["weather_train"], inputs["sites"]
    )


def site_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy use from the cleaned readings by site, meter type and month."""
    inputs = Inputs(spark, data_dir)
    return energy.site_monthly_energy(
        get_cleaned_monthly_totals(inputs), inputs["buildings"]
    )


def energy_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 buildings by energy use per square foot for each site and meter type."""
    inputs = Inputs(spark, data_dir)
    return energy.energy_intensity_ranking(
        get_cleaned_monthly_totals(inputs), inputs["buildings"]
    )


def series_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each series to outdoor temperature."""
    inputs = Inputs(spark, data_dir)
    return energy.series_temperature_response(
        inputs["readings"], inputs["buildings"], inputs["weather_train"]
    )


def workday_usage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and workday energy use per primary use and meter type."""
    inputs = Inputs(spark, data_dir)
    return energy.workday_usage_ratio(
        inputs["readings"],
        inputs["buildings"],
        series_mean_std(get_valid_readings(inputs)),
    )


def load_profile_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical daily load profile per primary use, meter type and day type."""
    inputs = Inputs(spark, data_dir)
    series_stats = series_mean_std(get_valid_readings(inputs))
    return energy.load_profile_by_use(
        get_cleaned_readings(inputs), inputs["buildings"], inputs["sites"], series_stats
    )


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buildings into five clusters by their daily electricity load shape."""
    inputs = Inputs(spark, data_dir)
    shapes = load_shapes.compute_load_shapes(
        get_cleaned_readings(inputs, ELECTRICITY), inputs["buildings"], inputs["sites"]
    )
    return load_shapes.cluster_load_shapes(shapes)
