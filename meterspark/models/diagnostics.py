"""Energy model evaluation: error metrics, feature importances, learning curves and leaf size tuning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterspark.concurrency import run_concurrently
from meterspark.functions.labels import rmsle
from meterspark.models.meter_models import MeterModels, ModelSettings, predict_variants
from meterspark.models.split import TRAIN, VALIDATION, training_rows, validation_rows
from meterspark.models.weather_model import WeatherModel
from meterspark.operators.ordering import with_tier
from meterspark.sources.literals import create_literal_df
from meterspark.sources.schemas import READING_COLUMNS
from meterspark.sources.scratch import materialize, scratch_scope

FIRST_TRAIN_SIZE = 1000
CURVE_STEPS = 10
LEAF_SIZES = (25, 100, 400)


def error_report(scored: DataFrame, keys: Sequence[str] = ("meter",)) -> DataFrame:
    """Return the RMSLE of ``prediction`` and the number of scored and unscored readings per group."""
    return scored.groupBy(*keys).agg(
        F.count("prediction").alias("scored_count"),
        (F.count("*") - F.count("prediction")).alias("unscored_count"),
        rmsle("prediction", "meter_reading").alias("rmsle"),
    )


def feature_importances(
    spark: SparkSession, models: MeterModels, weather: WeatherModel
) -> DataFrame:
    """Return the feature importances of each meter tree and of the weather tree."""
    rows = [("weather", *pair) for pair in weather.importances.items()]
    if models.estimator != "linear":
        for meter, tree in models.regressors.items():
            rows += [
                (f"meter_{meter}", *pair)
                for pair in zip(models.preprocessing.names, tree.importances)
            ]
    return create_literal_df(
        spark, rows, "model_name string, feature string, importance double"
    )


def linear_coefficients(spark: SparkSession, models: MeterModels) -> DataFrame:
    """Return the intercept and the weight of each standardised input for linear meter models."""
    rows = [
        (meter, term, coefficient, model.example_count, model.objective)
        for meter, model in models.regressors.items()
        for term, coefficient in [
            *zip(models.preprocessing.names, model.weights),
            ("intercept", model.intercept),
        ]
    ]
    return create_literal_df(
        spark,
        rows,
        "meter int, term string, coefficient double, example_count long, objective double",
    )


def learning_curve(
    examples: DataFrame,
    meter: int,
    settings: ModelSettings = ModelSettings(),
    seed: int = 0,
) -> DataFrame:
    """Return the training and validation error of one meter's model at increasing training set sizes.

    Each step trains on a prefix of the same random ordering. Sizes start at 1,000 and grow by a tenth
    of the training examples, so there are at most ten steps. The steps are fitted concurrently.
    """
    spark = examples.sparkSession
    examples = examples.filter(F.col("meter") == meter)
    example_count, train_count = examples.agg(
        F.count("*"), F.count_if(F.col("subset") == TRAIN)
    ).first()
    train_sizes = range(
        FIRST_TRAIN_SIZE, train_count, max(1, train_count // CURVE_STEPS)
    )
    # Only exact duplicates share a sort key. They are interchangeable, so any tie-break is reproducible.
    sort_key = F.xxhash64(*READING_COLUMNS, F.lit(seed))
    required_cols = list(
        dict.fromkeys(["meter", "meter_reading", "subset", *settings.inputs])
    )

    def evaluate_step(step_no: int) -> tuple:
        train_df = tiered_df.filter(F.col("_tier") <= step_no).drop("_tier")
        scored = MeterModels.fit(train_df, settings).predict(
            train_df.unionByName(validation_df)
        )
        return (
            step_no,
            example_count,
            train_count,
            train_sizes[step_no],
            *scored.agg(*_rmsle_by_subset()).first(),
        )

    with scratch_scope(spark):
        tiered_df = with_tier(
            training_rows(examples), sort_key, train_sizes, "_tier"
        ).filter(F.col("_tier") < len(train_sizes))
        tiered_df = materialize(
            tiered_df.select(*required_cols, "_tier"), partition_by=["_tier"]
        )
        validation_df = materialize(validation_rows(examples).select(required_cols))
        # Start the longest fits first to avoid stragglers.
        results = run_concurrently(
            spark,
            [
                partial(evaluate_step, step_no)
                for step_no in reversed(range(len(train_sizes)))
            ],
        )
    return create_literal_df(
        spark,
        sorted(results),
        "step_no int, example_count long, train_count long, train_size long, train_rmsle double, val_rmsle double",
    )


def tune_leaf_size(
    examples: DataFrame,
    settings: ModelSettings = ModelSettings(),
    leaf_sizes: Sequence[int] = LEAF_SIZES,
) -> DataFrame:
    """Fit the meter trees with each minimum leaf size and flag the best size per meter type.

    The best size has the lowest validation error, with ties broken in favour of larger leaves.
    Meter types that lack training or validation examples are omitted.
    """
    candidates = MeterModels.fit_each(training_rows(examples), settings, leaf_sizes)
    variants = {
        f"prediction_{index}": models for index, models in enumerate(candidates)
    }
    error_cols = (F.struct(*_rmsle_by_subset(name)) for name in variants)
    errors_by_meter = (
        predict_variants(variants, examples)
        .groupBy("meter")
        .agg(F.count("*"), *error_cols)
    )
    trials = create_literal_df(
        examples.sparkSession,
        [
            (meter, leaf_size, count, models.regressors[meter].leaf_count, *errors)
            for meter, count, *variant_errors in errors_by_meter.collect()
            for leaf_size, models, errors in zip(leaf_sizes, candidates, variant_errors)
            if all(error is not None and not math.isnan(error) for error in errors)
        ],
        "meter int, min_leaf_rows int, example_count long, leaf_count long, train_rmsle double, val_rmsle double",
    )
    rank_window = Window.partitionBy("meter").orderBy(
        "val_rmsle", F.desc("min_leaf_rows")
    )
    return trials.withColumn("is_best", F.row_number().over(rank_window) == 1)


def _rmsle_by_subset(prediction_col: str = "prediction") -> list[Column]:
    return [
        rmsle(
            F.when(F.col("subset") == subset, F.col(prediction_col)), "meter_reading"
        ).alias(f"{subset}_rmsle")
        for subset in (TRAIN, VALIDATION)
    ]
