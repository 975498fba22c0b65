"""Test training, diagnostics and forecasting using one persisted pipeline run on the sample data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from meterspark.models.diagnostics import tune_leaf_size
from meterspark.models.meter_models import DEFAULT_INPUTS, MeterModels
from meterspark.models.weather_model import OUTPUT, WeatherModel, weather_examples
from meterspark.operators.features import SERIES_FEATURES
from meterspark.operators.profiles import SERIES_MEAN
from meterspark.plans.backtest import backtest
from meterspark.plans.cleaning import clean
from meterspark.plans.forecasting import FORECAST_WEATHER_TABLE, forecast
from meterspark.plans.training import diagnose, train
from meterspark.queries import features_sql
from meterspark.settings import ForecastSettings
from meterspark.sources.files import MissingInputError
from meterspark.sources.inputs import Inputs
from meterspark.sources.store import Store
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    compute_rmsle,
    run_sql,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def run(spark, inputs, tmp_path_factory):
    """Return a store populated by the cleaning, training and forecasting stages."""
    store = Store(spark, tmp_path_factory.mktemp("run"))
    clean(inputs, store)
    train(store)
    forecast(inputs, store)
    return store


@pytest.fixture(scope="module")
def scored(run):
    predictions = (
        MeterModels.load(run, "energy").predict(run.read("energy_examples")).toPandas()
    )
    return predictions.assign(
        label=np.log1p(predictions.meter_reading),
        output=np.log1p(predictions.prediction),
    )


def test_weather_model_predicts_leaf_means(run):
    predictions = (
        WeatherModel.load(run)
        .score(weather_examples(run.read("daily_weather_profile")))
        .toPandas()
    )
    np.testing.assert_allclose(
        predictions.groupby(OUTPUT).relative_reading.transform("mean"),
        predictions[OUTPUT],
        atol=1e-9,
    )
    assert (
        (predictions[OUTPUT] - predictions.relative_reading) ** 2
    ).mean() <= predictions.relative_reading.var() / 2


def test_weather_feature_correlates_with_relative_usage(scored):
    rows = scored[scored[SERIES_MEAN] != 0]
    assert (rows.meter_reading / rows[SERIES_MEAN]).rank().corr(
        rows[OUTPUT].rank()
    ) >= 0.2


def test_examples_match_valid_feature_rows(run, inputs):
    examples_df = run.read("energy_examples").drop("subset", OUTPUT)
    assert_same_rows(
        examples_df.toArrow(), run_sql(inputs.folder, features_sql.SELECT_FEATURES)
    )
    sample_df = run.read("energy_sample")
    assert (sample_df.columns, sample_df.count()) == (list(DEFAULT_INPUTS), 5)


def test_meter_model_leaves_predict_mean_of_at_least_100_rows(scored):
    leaf_stats = (
        scored[scored.subset == "train"]
        .groupby(["meter", "output"])
        .label.agg(["size", "mean"])
        .reset_index()
    )
    assert leaf_stats["size"].min() >= 100
    np.testing.assert_allclose(leaf_stats["mean"], leaf_stats.output, atol=1e-9)


def test_validation_rmsle_is_correct_and_well_below_label_stddev(run, scored):
    reported_rmsle = run.read("energy_validation").toPandas().set_index("meter").rmsle
    assert sorted(reported_rmsle.index) == [0, 1, 2, 3]
    for meter, rows in scored[scored.subset == "val"].groupby("meter"):
        assert reported_rmsle[meter] == pytest.approx(compute_rmsle(rows))
        assert reported_rmsle[meter] <= 0.55 * rows.label.std()


def test_diagnostics_report_feature_importances_and_improving_learning_curve(
    run, scored
):
    diagnose(run)
    importances = (
        run.read("energy_importances")
        .toPandas()
        .set_index(["model_name", "feature"])
        .importance
    )
    assert list(importances.groupby("model_name").sum()) == pytest.approx([1] * 5)
    assert len(importances) == 40 and importances.min() >= 0
    assert importances["meter_0"][SERIES_FEATURES].sum() > 0.5

    electricity_rows = scored[scored.meter == 0]
    train_count = (electricity_rows.subset == "train").sum()
    learning_curve = run.read("energy_learning_curve").toPandas().sort_values("step_no")
    assert list(learning_curve.train_size) == list(
        range(1000, train_count, train_count // 10)
    )
    assert set(zip(learning_curve.example_count, learning_curve.train_count)) == {
        (len(electricity_rows), train_count)
    }
    assert learning_curve.val_rmsle.iloc[-1] < min(
        learning_curve.val_rmsle.iloc[0], electricity_rows.label.std() / 2
    )


def test_tuning_marks_lowest_validation_error_as_best(run):
    examples_df = run.read("energy_examples").where(
        "meter = 3 OR (meter = 2 AND subset = 'train')"
    )
    trials = tune_leaf_size(examples_df).toPandas().sort_values("val_rmsle")
    assert sorted(zip(trials.meter, trials.min_leaf_rows)) == [
        (3, 25),
        (3, 100),
        (3, 400),
    ]
    assert list(trials.is_best) == [True, False, False]
    assert (trials.leaf_count <= trials.example_count / trials.min_leaf_rows).all()


def test_forecast_predicts_every_request_unless_feature_or_model_is_missing(
    run, inputs
):
    requests = (
        run_sql(inputs.folder, features_sql.REQUEST_FEATURES)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    predictions = (
        run.read("forecast").toPandas().set_index("row_id").sort_index().meter_reading
    )
    assert predictions.index.equals(requests.index)
    assert predictions.notna().equals(
        requests.notna().all(axis=1) & requests.meter.between(0, 3)
    )

    electricity_mask = predictions.notna() & (requests.meter == 0)
    series_means = requests[SERIES_MEAN][electricity_mask]
    assert np.log1p(predictions[electricity_mask]).corr(np.log1p(series_means)) >= 0.8
    assert 0.6 <= predictions[electricity_mask].sum() / series_means.sum() <= 1.4


def test_forecast_rerun_reuses_weather_and_replaces_sorted_csv_files(run, inputs):
    predictions = (
        forecast(inputs, run, ForecastSettings(clean_weather=False))
        .toPandas()
        .sort_values("row_id")
    )
    assert (
        run.require(FORECAST_WEATHER_TABLE).number,
        run.require("forecast_csv").number,
    ) == (1, 2)
    csv_files = sorted(Path(run.require("forecast_csv").path).glob("*.csv"))
    exported = pd.concat(
        pd.read_csv(file, float_precision="round_trip") for file in csv_files
    )
    pd.testing.assert_frame_equal(
        exported.reset_index(drop=True),
        predictions.reset_index(drop=True),
        check_exact=True,
    )


def test_stages_raise_descriptive_errors_for_missing_inputs(store, inputs):
    with pytest.raises(MissingInputError, match="'clean_readings' is not stored"):
        train(store)
    with pytest.raises(MissingInputError, match="'models/energy' is not stored"):
        forecast(inputs, store)
    with pytest.raises(MissingInputError, match="'weather_model' is not stored"):
        WeatherModel.load(store)


def test_backtest_rmsle_is_well_below_label_stddev(store, inputs):
    electricity_rows = (
        backtest(inputs, store, "2016-10-01").where("meter = 0").dropna().toPandas()
    )
    assert len(electricity_rows) >= 5000
    assert (
        compute_rmsle(electricity_rows)
        <= 0.7 * np.log1p(electricity_rows.meter_reading).std()
    )
