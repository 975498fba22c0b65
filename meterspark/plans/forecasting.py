"""The forecast stage, which scores requests with stored models and does no training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.concurrency import run_concurrently
from meterspark.models.baselines import fall_back_on_baseline
from meterspark.models.meter_models import (
    MeterModels,
    model_storage_name,
    with_weather_input,
)
from meterspark.models.weather_model import WeatherModel
from meterspark.operators.features import attach_features
from meterspark.operators.quality import missing_value_report
from meterspark.operators.weather import clean_weather, weather_gaps
from meterspark.plans.reporting import log, publish_report
from meterspark.plans.training import load_profiles
from meterspark.settings import ForecastSettings, TrainingSettings
from meterspark.sources.inputs import Inputs
from meterspark.sources.partitioned import PeriodPartitioning, PartitionedTable
from meterspark.sources.schemas import ALL_MEASURES, CLEAN_WEATHER
from meterspark.sources.scratch import scratch_scope
from meterspark.sources.store import Store

FORECAST_WEATHER_TABLE = "clean_forecast_weather"


@dataclass(frozen=True)
class Forecaster:
    """The stored models and the feature tables they need for scoring."""

    models: MeterModels
    weather_model: WeatherModel
    profiles: DataFrame
    weather: DataFrame

    @classmethod
    def load(
        cls,
        store: Store,
        model_name: str = TrainingSettings.model_name,
        weather_table: str = FORECAST_WEATHER_TABLE,
    ) -> Forecaster:
        """Load the models and tables from ``store``. Raises :class:`MissingInputError` if any is missing."""
        input_columns = store.require(model_storage_name(model_name)).notes[
            "preprocessing"
        ]["inputs"]
        loaders = [
            lambda: MeterModels.load(store, model_name),
            lambda: WeatherModel.load(store),
            lambda: load_profiles(store, input_columns),
            lambda: store.read(weather_table),
        ]
        return cls(*run_concurrently(store.spark, loaders))

    def score(self, requests: DataFrame, dense: bool = False) -> DataFrame:
        """Add the features and a ``prediction`` to every row of a batch or streaming DataFrame.

        Rows need ``building_id``, ``meter`` and ``ts``. Rows that cannot be scored are kept, with
        a null prediction. Set ``dense`` if the requests far outnumber the weather rows. The weather
        model is then evaluated once per site and timestamp, which gives the same predictions.
        """
        hourly_outputs = (
            self.weather_model.hourly_outputs(self.weather) if dense else None
        )
        features = attach_features(
            requests,
            self.profiles,
            self.weather,
            self.models.preprocessing.inputs,
            hourly_outputs,
        )
        return self.models.predict(with_weather_input(features, self.weather_model))


def forecast_weather_table(store: Store) -> PartitionedTable:
    """Return the cleaned forecast weather table, partitioned by month as a request batch needs only a small part."""
    return PartitionedTable(
        store, FORECAST_WEATHER_TABLE, CLEAN_WEATHER, PeriodPartitioning("ts")
    )


def prepare_forecast_weather(inputs: Inputs, store: Store) -> DataFrame:
    """Store fully imputed weather for every site and timestamp that the requests need."""
    raw_weather = inputs["weather_test"]
    missing_report = missing_value_report(
        {"weather_test": raw_weather.select(ALL_MEASURES)}
    )
    gaps, _ = run_concurrently(
        store.spark,
        [
            lambda: store.write(
                "forecast_weather_gaps",
                weather_gaps(inputs["requests"], inputs["buildings"], raw_weather),
            ),
            lambda: publish_report(store, "forecast_weather_missing", missing_report),
        ],
    )
    table = forecast_weather_table(store)
    with scratch_scope(store.spark):
        table.overwrite(
            clean_weather(raw_weather, gaps, inputs["sites"]), in_order=True
        )
    return table.read()


def forecast(
    inputs: Inputs,
    store: Store,
    settings: ForecastSettings = ForecastSettings(),
    model_name: str = TrainingSettings.model_name,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Store a predicted ``meter_reading`` for every request's ``row_id``, as a table and as CSV.

    Unless the baseline fallback is enabled, the table also includes ``extra_columns``, selected from
    the requests or their features.
    """
    store.require(model_storage_name(model_name))
    if settings.clean_weather:
        prepare_forecast_weather(inputs, store)
    with scratch_scope(store.spark):
        scored = Forecaster.load(store, model_name).score(inputs["requests"])
        if settings.fall_back:
            predictions = fall_back_on_baseline(scored, store.read("clean_readings"))
        else:
            predictions = scored.select(
                "row_id", *extra_columns, F.col("prediction").alias("meter_reading")
            )
        return publish_forecast(store, "forecast", predictions)


def publish_forecast(store: Store, name: str, predictions: DataFrame) -> DataFrame:
    """Store predictions as the table ``name`` and the export ``<name>_csv``, and return the table.

    The CSV rows are sorted by ``row_id`` when the files are read in name order.
    """
    stored = store.write(name, predictions)
    folder = store.write_csv(
        f"{name}_csv", stored.select("row_id", "meter_reading").orderBy("row_id")
    )
    log.info("the forecast files are in %s", folder)
    return stored
