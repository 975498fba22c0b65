"""Out-of-time forecast evaluation: train on the readings before a cutoff and predict the rest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from meterspark.models.baselines import later_readings
from meterspark.models.diagnostics import error_report
from meterspark.models.meter_models import MeterModels
from meterspark.models.split import HoldOut
from meterspark.plans.cleaning import CleaningStage
from meterspark.plans.forecasting import Forecaster
from meterspark.plans.reporting import publish_report
from meterspark.plans.training import prepare_examples
from meterspark.settings import CleaningSettings, TrainingSettings
from meterspark.sources.inputs import Inputs
from meterspark.sources.schemas import READING_COLUMNS
from meterspark.sources.store import Store


def backtest(
    inputs: Inputs,
    store: Store,
    cutoff: str,
    cleaning: CleaningSettings = CleaningSettings(),
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Store and return the non-negative readings from ``cutoff`` on, each with a ``prediction``.

    The error on a random hold-out is optimistic, because the held-out readings leak into the series
    statistics and the weather model. Here every table and model is built from readings before the
    cutoff. They overwrite those in ``store``, so run a backtest against a dedicated store.
    """
    cleaning = replace(
        cleaning.feeding(training.model), history_end=cutoff, reuse_supporting=False
    )
    CleaningStage(inputs, store, cleaning).everything()
    examples = prepare_examples(store, replace(training, hold_out=HoldOut(share=0)))
    MeterModels.fit(examples, training.model).save(store, training.model_name)

    test_readings = later_readings(inputs["readings"], cutoff)
    scored = Forecaster.load(
        store, training.model_name, weather_table="clean_weather"
    ).score(test_readings, dense=True)
    stored = store.write("backtest", scored.select(*READING_COLUMNS, "prediction"))
    publish_report(store, "backtest_errors", error_report(stored))
    return stored
