"""Shared setup helpers and intermediate DataFrames for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently
from meterspark.operators import readings
from meterspark.operators.packing import pack_readings
from meterspark.plans.cleaning import CleaningStage
from meterspark.plans.forecasting import prepare_forecast_weather
from meterspark.plans.training import train
from meterspark.settings import CleaningSettings, TrainingSettings
from meterspark.sources.inputs import Inputs
from meterspark.sources.store import Store


def create_cleaning_stage(spark: SparkSession, data_dir: str) -> CleaningStage:
    """Create a cleaning stage over the raw tables, backed by an empty temporary store."""
    return CleaningStage(Inputs(spark, data_dir), Store.temporary(spark))


def create_cleaned_store(
    spark: SparkSession, data_dir: str, weather_model: bool = True
) -> Store:
    """Run the cleaning stage, optionally training its weather model, and return the temporary store."""
    stage = create_cleaning_stage(spark, data_dir)
    if weather_model:
        stage.everything()
    else:
        stage.tables()
    return stage.store


def create_trained_store(
    inputs: Inputs, settings: TrainingSettings = TrainingSettings()
) -> Store:
    """Create a temporary store with the features, models and forecast weather required for scoring."""
    store = Store.temporary(inputs.spark)

    def clean_and_train() -> None:
        CleaningStage(
            inputs, store, CleaningSettings().feeding(settings.model)
        ).everything()
        train(store, settings)

    run_concurrently(
        inputs.spark, [clean_and_train, lambda: prepare_forecast_weather(inputs, store)]
    )
    return store


def get_valid_readings(inputs: Inputs) -> DataFrame:
    """Return the non-missing readings outside the excluded periods."""
    return readings.filter_valid_readings(inputs["readings"], inputs["buildings"])


def monthly_statistics(raw_readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute the monthly median and interquartile range of raw readings outside the excluded periods."""
    return readings.monthly_median_iqr(
        readings.exclude_periods(pack_readings(raw_readings), buildings)
    )


def get_cleaned_readings(inputs: Inputs, meter: int | None = None) -> DataFrame:
    """Return the cleaned readings, optionally for one meter type, without writing them to a store."""
    raw_readings = inputs["readings"]
    buildings = inputs["buildings"]
    if meter is not None:
        raw_readings = raw_readings.filter(raw_readings["meter"] == meter)
    return readings.clean_readings(
        raw_readings, buildings, monthly_statistics(raw_readings, buildings)
    )


def get_cleaned_monthly_totals(inputs: Inputs) -> DataFrame:
    """Return the count and sum of cleaned readings per series and month."""
    return readings.cleaned_monthly_totals(
        readings.exclude_periods(pack_readings(inputs["readings"]), inputs["buildings"])
    )


def get_classified_readings(inputs: Inputs) -> DataFrame:
    """Return every raw reading, labelled with the reason cleaning keeps or drops it."""
    raw_readings = inputs["readings"]
    buildings = inputs["buildings"]
    return readings.classify_readings(
        raw_readings, buildings, monthly_statistics(raw_readings, buildings)
    )
