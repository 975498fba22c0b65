"""Queries for weather imputation, imputation quality and site comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators import (
    correlation,
    peer_groups,
    similar_sites,
    weather,
    weather_quality,
)
from meterspark.plans.forecasting import prepare_forecast_weather
from meterspark.queries.workspace import create_cleaning_stage
from meterspark.sources.inputs import Inputs
from meterspark.sources.schemas import FILLED_MEASURES, WEATHER_KEY
from meterspark.sources.store import Store


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (site, timestamp) pairs that have readings but no weather row."""
    return _training_weather_gaps(Inputs(spark, data_dir))


def impute_weather_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather values and missing rows from peer sites."""
    inputs = Inputs(spark, data_dir)
    return weather.impute_rows_and_gaps(
        inputs["weather_train"], _training_weather_gaps(inputs), inputs["sites"]
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing weather values, with no backward fill to avoid leaking future data."""
    return weather.fill_in_time(
        _deduplicated_measures(Inputs(spark, data_dir)), backward=False
    )


def fill_weather_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing weather values within each site."""
    return weather.fill_in_time(_deduplicated_measures(Inputs(spark, data_dir)))


def relative_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative humidity per site and timestamp from observed temperatures only."""
    temperatures = _deduplicated_measures(Inputs(spark, data_dir)).select(
        *WEATHER_KEY, "air_temperature", "dew_temperature"
    )
    return weather.with_humidity(temperatures)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fully imputed weather row per site and timestamp in the reading history."""
    return create_cleaning_stage(spark, data_dir).clean_weather()


def clean_forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fully imputed weather row per site and timestamp in the forecast period."""
    return prepare_forecast_weather(Inputs(spark, data_dir), Store.temporary(spark))


def weather_fill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's cleaned weather values by source: observed or the imputation method used."""
    inputs = Inputs(spark, data_dir)
    return weather_quality.weather_fill_sources(
        inputs["weather_train"], _training_weather_gaps(inputs), inputs["sites"]
    )


def peer_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of peer-site imputation against each site's own observations."""
    inputs = Inputs(spark, data_dir)
    return weather_quality.peer_imputation_error(
        inputs["weather_train"], inputs["sites"]
    )


def site_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise air temperature correlation between sites in each portfolio."""
    inputs = Inputs(spark, data_dir)
    return correlation.site_correlation(inputs["weather_train"], inputs["sites"])


def discover_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites with strongly correlated temperatures, to replace manually defined peer groups."""
    inputs = Inputs(spark, data_dir)
    correlations = correlation.site_correlation(
        inputs["weather_train"], inputs["sites"]
    )
    return peer_groups.discover_peer_groups(inputs["weather_train"], correlations)


def most_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top three matches by temperature correlation, across all portfolios."""
    return similar_sites.most_similar_sites(Inputs(spark, data_dir)["weather_train"])


def _training_weather_gaps(inputs: Inputs) -> DataFrame:
    return weather.weather_gaps(
        inputs["readings"], inputs["buildings"], inputs["weather_train"]
    )


def _deduplicated_measures(inputs: Inputs) -> DataFrame:
    return weather.deduplicate_weather(
        inputs["weather_train"].select(*WEATHER_KEY, *FILLED_MEASURES)
    )
