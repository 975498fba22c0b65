"""Training and diagnostics stages, which read the tables written by the cleaning stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterspark.concurrency import run_concurrently
from meterspark.models.diagnostics import (
    error_report,
    feature_importances,
    learning_curve,
)
from meterspark.models.meter_models import (
    MeterModels,
    filter_valid_examples,
    with_weather_input,
)
from meterspark.models.split import training_rows, validation_rows, with_subset
from meterspark.models.weather_model import OUTPUT as WEATHER_INPUT
from meterspark.models.weather_model import WeatherModel
from meterspark.operators.features import building_profiles, training_features
from meterspark.plans.reporting import publish_report, summarise_tables
from meterspark.settings import DiagnosticsSettings, TrainingSettings
from meterspark.sources.literals import create_literal_df
from meterspark.sources.schemas import READING_COLUMNS
from meterspark.sources.scratch import scratch_scope
from meterspark.sources.store import Store

SAMPLE_ROWS = 5


@dataclass(frozen=True)
class TrainingResult:
    """Outputs of a training run, reloaded from the store: examples, models and validation errors."""

    examples: DataFrame
    models: MeterModels
    validation: DataFrame


def load_profiles(store: Store, feature_cols: Sequence[str] = ()) -> DataFrame:
    """Build per-building features from the stored tables for models that use ``feature_cols``."""
    table_names = ["clean_buildings", "series_statistics", "meter_usage", "airco_flag"]
    site_medians = store.read("site_median") if "site_median" in feature_cols else None
    return building_profiles(*map(store.read, table_names), site_medians)


def load_features(
    store: Store,
    feature_cols: Sequence[str] = (),
    weather_model: WeatherModel | None = None,
) -> DataFrame:
    """Build the labelled feature table from the store, including any optional features in ``feature_cols``.

    If ``weather_model`` is given, its hourly outputs are joined along with the weather so it can score the rows.
    """
    readings, buildings, weather = map(
        store.read, ["clean_readings", "clean_buildings", "clean_weather"]
    )
    hourly_outputs = weather_model.hourly_outputs(weather) if weather_model else None
    return training_features(
        readings,
        buildings,
        load_profiles(store, feature_cols),
        weather,
        feature_cols,
        hourly_outputs,
    )


def prepare_examples(
    store: Store, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Write the examples table: each row holds a reading, its train/validation ``subset`` and its features."""
    feature_cols = settings.model.inputs
    store.require("clean_readings")
    with scratch_scope(store.spark):
        weather_model = (
            WeatherModel.load(store) if WEATHER_INPUT in feature_cols else None
        )
        examples = filter_valid_examples(
            load_features(store, feature_cols, weather_model)
        )
        if weather_model:
            examples = with_weather_input(examples, weather_model)
        output_cols = dict.fromkeys([*READING_COLUMNS, "subset", *feature_cols])
        examples = with_subset(examples, settings.hold_out).select(*output_cols)
        # Partitioning by meter type sorts all examples, which only pays off for tree models as they make multiple passes.
        partition_cols = [] if settings.model.estimator == "linear" else ["meter"]
        return store.write(
            f"{settings.model_name}_examples", examples, partition_by=partition_cols
        )


def feature_sample(examples: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Return the features of the first few stored examples to illustrate the model's expected input."""
    features_df = examples.select(*feature_cols)
    return create_literal_df(
        features_df.sparkSession, features_df.take(SAMPLE_ROWS), features_df.schema
    )


def train(
    store: Store, settings: TrainingSettings = TrainingSettings()
) -> TrainingResult:
    """Fit and save one model per meter type, and report its error on the validation set.

    The models are reloaded from the store before evaluation, matching how they are used for
    forecasting.
    """
    model_name = settings.model_name
    examples = prepare_examples(store, settings)
    run_concurrently(
        store.spark,
        [
            lambda: MeterModels.fit(training_rows(examples), settings.model).save(
                store, model_name
            ),
            lambda: store.write(
                f"{model_name}_sample", feature_sample(examples, settings.model.inputs)
            ),
        ],
    )
    models = MeterModels.load(store, model_name)
    validation_errors = error_report(models.predict(validation_rows(examples)))
    return TrainingResult(
        examples,
        models,
        publish_report(store, f"{model_name}_validation", validation_errors),
    )


def diagnose(
    store: Store,
    settings: DiagnosticsSettings = DiagnosticsSettings(),
    training_settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Write the enabled diagnostic reports for a completed training run and return a summary of them."""
    model_name = training_settings.model_name
    metric_col_by_report = {}
    if settings.feature_importances:
        importances = feature_importances(
            store.spark, MeterModels.load(store, model_name), WeatherModel.load(store)
        )
        publish_report(store, f"{model_name}_importances", importances)
        metric_col_by_report[f"{model_name}_importances"] = "importance"
    if settings.learning_curve:
        examples = store.read(f"{model_name}_examples")
        curve = learning_curve(
            examples,
            settings.learning_curve_meter,
            training_settings.model,
            training_settings.hold_out.seed,
        )
        publish_report(store, f"{model_name}_learning_curve", curve)
        metric_col_by_report[f"{model_name}_learning_curve"] = "val_rmsle"
    return summarise_tables(store, metric_col_by_report)
