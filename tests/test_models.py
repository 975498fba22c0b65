"""Test that models learn synthetic patterns, match NumPy and round-trip through save and load."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from meterspark.models.boosting import BoostingSettings
from meterspark.models.diagnostics import learning_curve
from meterspark.models.meter_models import (
    MeterModels,
    ModelSettings,
    with_weather_input,
)
from meterspark.models.preprocessing import Preprocessing, Scaler
from meterspark.models.trees import MAX_DEPTH, Tree, TreeSettings
from meterspark.models.weather_model import INPUTS, OUTPUT, WeatherModel
from meterspark.operators.features import TABLE_FEATURES
from meterspark.queries import features
from meterspark.sources.literals import create_literal_df
from meterspark.sources.schemas import READING_KEY
from tests.support import (
    parse_timestamp,
    collect_sorted_rows,
    get_sample_data_dir,
    table,
)

STEP_MODEL_SETTINGS = ModelSettings(inputs=("hour", "work"))
EXAMPLES_SCHEMA = "meter int, hour int, work int, meter_reading double"


def standardise(pdf):
    values = pdf[TABLE_FEATURES].to_numpy(dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def create_daily_weather_df(spark, rows):
    weather_df = create_literal_df(
        spark, rows, "air_temperature double, relative_reading double"
    )
    return weather_df.withColumns(
        {name: F.lit(1) for name in INPUTS if name != "air_temperature"}
    )


def test_split_holds_out_ten_percent_per_meter_and_month(spark):
    split_pdf = features.train_val_split(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    keys_pdf = split_pdf.drop_duplicates([*READING_KEY, "subset"])
    assert not keys_pdf.duplicated(READING_KEY).any()
    for group_key in (keys_pdf.meter * 0, keys_pdf.meter, keys_pdf.ts.dt.month):
        for _, group in keys_pdf.groupby(group_key):
            assert (
                abs((group.subset == "val").sum() - 0.1 * len(group))
                <= 5 * np.sqrt(0.09 * len(group)) + 1
            )


def test_scaling_handles_constant_and_all_null_features(spark, store):
    schema = "varying int, constant double, empty double"
    train_df = create_literal_df(
        spark, [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)], schema
    )
    preprocessing = Preprocessing.fit(train_df, train_df.columns)
    preprocessing.save(store, "scaler")
    scaler = Preprocessing.load(store, "scaler").scaler
    assert scaler == Scaler(
        {"varying": 2, "constant": 0.1, "empty": None},
        dict.fromkeys(preprocessing.inputs, 1),
    )
    scaled_df = scaler.transform(
        create_literal_df(spark, [(None, 0.1, 5.0), (4, 2.1, None)], schema)
    )
    assert collect_sorted_rows(scaled_df) == [(None, 0, None), (2, 2, None)]


def test_zero_variance_yields_no_pca_components_and_trees_predict_mean(spark):
    train_df = create_literal_df(
        spark, [(0, 3, 1, 0.0), (0, 3, 1, 99.0)], EXAMPLES_SCHEMA
    )
    preprocessing = Preprocessing.fit(
        train_df, STEP_MODEL_SETTINGS.inputs, pca_share=0.98
    )
    assert (preprocessing.outputs, preprocessing.projection.explained_share) == (
        [],
        None,
    )
    models = MeterModels.fit(
        train_df, ModelSettings(STEP_MODEL_SETTINGS.inputs, pca=True)
    )
    assert (
        collect_sorted_rows(models.predict(train_df), "prediction")
        == [(pytest.approx(9),)] * 2
    )


def test_weather_model_learns_step_function(spark, store):
    WeatherModel.fit(
        create_daily_weather_df(spark, [(10.0, 0.5), (30.0, 2.0), (30.0, None)])
    ).save(store)
    model = WeatherModel.load(store)
    scored_df = model.score(
        create_daily_weather_df(spark, [(None, None), (0.0, None), (35.0, None)])
    )
    assert collect_sorted_rows(scored_df, "air_temperature", OUTPUT) == [
        (None, None),
        (0, 0.5),
        (35, 2),
    ]
    assert model.importances == dict.fromkeys(INPUTS, 0) | {"air_temperature": 1}


def test_weather_model_without_training_data_has_no_effect(spark, store):
    weather_df = create_daily_weather_df(spark, [(10.0, None)])
    WeatherModel.fit(weather_df).save(store)
    model = WeatherModel.load(store)
    assert collect_sorted_rows(model.score(weather_df), OUTPUT) == [(None,)]
    assert collect_sorted_rows(with_weather_input(weather_df, model), OUTPUT) == [(1,)]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"scale": True},
        {"pca": True},
        {"estimator": "linear", "l2_penalty": 0},
        {"estimator": "boosted_trees", "boosting": BoostingSettings(trees=3)},
    ],
)
def test_reloaded_meter_models_route_rows_by_meter_type(spark, store, options):
    train_rows = [(0, 3, 0, 9.0), (0, 3, 1, 99.0)] * 200 + [
        (1, 3, 1, 4.0),
        (4, 3, 1, 1.0),
    ]
    MeterModels.fit(
        create_literal_df(spark, train_rows, EXAMPLES_SCHEMA),
        ModelSettings(STEP_MODEL_SETTINGS.inputs, **options),
    ).save(store, "step")
    expected = [
        (0, None, 1, None),
        (0, 3, 0, 9),
        (0, 3, 1, 99),
        (1, 3, 1, 4),
        (2, 3, 0, None),
        (4, 3, 1, None),
    ]
    input_df = create_literal_df(
        spark, [row[:3] for row in expected], "meter int, hour int, work int"
    )
    assert collect_sorted_rows(MeterModels.load(store, "step").predict(input_df)) == [
        pytest.approx(row) for row in expected
    ]


def test_tree_skips_split_below_min_leaf_size(spark):
    train_rows = [
        (meter, 3, work, 9.0 + work)
        for meter in (0, 1)
        for work in (0, 1)
        for _ in range(100 - meter * work)
    ]
    trees = MeterModels.fit(
        create_literal_df(spark, train_rows, EXAMPLES_SCHEMA), STEP_MODEL_SETTINGS
    ).regressors
    assert [(tree.leaf_count, tree.importances) for tree in trees.values()] == [
        (2, [0, 1]),
        (1, [0, 0]),
    ]


def test_unbalanced_tree_is_limited_by_leaf_size_not_max_depth(spark):
    steps_df = spark.range(2500).select(F.floor(F.col("id") / 100).alias("step"))
    tree = Tree.fit(steps_df, ["step"], F.pow(3.0, "step"), 2500, TreeSettings())
    assert tree.leaf_count == 25
    assert 16 < tree.depth < MAX_DEPTH


def test_tree_predicts_leaf_mean_when_features_differ_by_machine_epsilon(spark):
    train_df = create_literal_df(
        spark, [(1 + i * 2.0**-52, float(i)) for i in range(8)], "x double, y double"
    )
    scored_df = Tree.fit(
        train_df, ["x"], F.col("y"), 8, TreeSettings(min_leaf_rows=1)
    ).with_output(train_df, ["x"], "output")
    assert all(
        output == pytest.approx(mean)
        for output, mean in scored_df.groupBy("output").avg("y").collect()
    )


def test_tree_is_independent_of_input_partitioning(spark):
    def fit_tree(num_partitions):
        train_df = spark.range(0, 60_000, numPartitions=num_partitions)
        return Tree.fit(
            train_df,
            ["id"],
            F.sqrt("id"),
            60_000,
            TreeSettings(max_depth=3, max_bins=32),
        )

    assert fit_tree(1) == fit_tree(7)


def test_weather_model_handles_high_cardinality_site_ids(spark):
    site_id = F.floor(F.col("id") / 4)
    weather_df = spark.range(1600).select(
        site_id.alias("site_id"),
        (F.pmod(F.xxhash64(site_id), 100) / 50).alias("relative_reading"),
        *(F.lit(1).alias(name) for name in INPUTS[1:]),
    )
    scored_pdf = WeatherModel.fit(weather_df).score(weather_df).toPandas()
    assert (
        (scored_pdf[OUTPUT] - scored_pdf.relative_reading) ** 2
    ).mean() <= scored_pdf.relative_reading.var(ddof=0) / 2


@pytest.mark.parametrize("train_count, sizes", [(1000, []), (1300, [1000, 1130, 1260])])
def test_learning_curve_sizes_start_at_1000(spark, train_count, sizes):
    timestamps = [
        parse_timestamp("01-01") + timedelta(hours=min(i, 700))
        for i in range(train_count)
    ]
    rows = [(1, ts, "train", 0, 3, ts.hour % 2, 9.0 + ts.hour % 2) for ts in timestamps]
    train_df = create_literal_df(
        spark,
        rows,
        f"building_id long, ts timestamp_ntz, subset string, {EXAMPLES_SCHEMA}",
    )
    curve_df = learning_curve(train_df, 0, STEP_MODEL_SETTINGS)
    zero_error = pytest.approx(0, abs=1e-9)
    assert collect_sorted_rows(curve_df) == [
        (i, train_count, train_count, size, zero_error, None)
        for i, size in enumerate(sizes)
    ]
