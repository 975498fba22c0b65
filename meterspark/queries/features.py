"""Queries for feature engineering, train/validation splitting, scaling and dimensionality reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.functions.labels import to_log_label, from_log_label
from meterspark.models.meter_models import filter_valid_examples
from meterspark.models.preprocessing import EXPLAINED_VARIANCE_RATIO, Preprocessing
from meterspark.models.split import with_subset
from meterspark.operators import drift, features, profiles
from meterspark.plans.forecasting import prepare_forecast_weather
from meterspark.plans.training import load_features, load_profiles
from meterspark.queries.workspace import create_cleaned_store, create_cleaning_stage
from meterspark.sources.inputs import Inputs
from meterspark.sources.schemas import READING_COLUMNS, READING_KEY
from meterspark.sources.scratch import materialize


def join_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw readings to building metadata, then to weather by site and timestamp."""
    inputs = Inputs(spark, data_dir)
    return features.join_buildings_and_weather(
        inputs["readings"], inputs["buildings"], inputs["weather_train"]
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop joined readings with any missing value, leaving the rows usable without imputation."""
    return join_context(spark, data_dir).dropna()


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the offset-adjusted hour, month, day of year, day type and season to each request."""
    inputs = Inputs(spark, data_dir)
    return features.with_calendar(
        inputs["requests"], inputs["buildings"], inputs["sites"]
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-negative readings with the log-transformed label and its inverse transform."""
    non_negative_readings = Inputs(spark, data_dir)["readings"].filter(
        F.col("meter_reading") >= 0
    )
    labelled_readings = non_negative_readings.withColumn(
        "label", to_log_label("meter_reading")
    )
    return labelled_readings.withColumn("restored_reading", from_log_label("label"))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature table built from the cleaned readings."""
    store = create_cleaned_store(spark, data_dir, weather_model=False)
    return store.write("training_features", load_features(store))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training examples with the features read directly from tables."""
    examples = filter_valid_examples(
        load_features(create_cleaned_store(spark, data_dir, weather_model=False))
    )
    return examples.select(*READING_COLUMNS, *features.TABLE_FEATURES)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for each forecast request."""
    cleaning_stage = create_cleaning_stage(spark, data_dir)
    inputs = cleaning_stage.inputs
    *history_tables, weather = cleaning_stage.together(
        cleaning_stage.series_statistics,
        cleaning_stage.meter_usage,
        cleaning_stage.airco_flag,
        lambda: prepare_forecast_weather(inputs, cleaning_stage.store),
    )
    building_profiles = features.building_profiles(inputs["buildings"], *history_tables)
    return features.attach_features(
        inputs["requests"], building_profiles, weather
    ).drop("building_id", "ts")


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and the requests, per meter type and feature."""
    cleaning_stage = create_cleaning_stage(spark, data_dir)
    inputs = cleaning_stage.inputs
    store = cleaning_stage.store
    _, weather = cleaning_stage.together(
        cleaning_stage.tables, lambda: prepare_forecast_weather(inputs, store)
    )
    requests = features.attach_features(
        inputs["requests"], load_profiles(store), weather
    )
    return drift.input_drift_report(load_features(store), requests)


def daily_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative energy use and weather by site, meter type and day."""
    return create_cleaning_stage(spark, data_dir).daily_weather_profile()


def site_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median reading per site and meter type."""
    inputs = Inputs(spark, data_dir)
    return profiles.site_median(inputs["readings"], inputs["buildings"])


def site_median_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the median reading for its site and meter type."""
    inputs = Inputs(spark, data_dir)
    medians = profiles.site_median(inputs["readings"], inputs["buildings"])
    requests = features.with_site_median(
        inputs["requests"], inputs["buildings"], medians
    )
    return requests.select("row_id", "site_id", "meter", "site_median")


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the training (90%) or validation (10%) subset."""
    return with_subset(Inputs(spark, data_dir)["readings"])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the training features, then apply it to the forecast requests."""
    cleaning_stage = create_cleaning_stage(spark, data_dir)
    inputs = cleaning_stage.inputs
    store = cleaning_stage.store
    _, weather = cleaning_stage.together(
        cleaning_stage.tables, lambda: prepare_forecast_weather(inputs, store)
    )
    Preprocessing.fit(load_features(store), features.TABLE_FEATURES).save(
        store, "scaler"
    )
    requests = features.attach_features(
        inputs["requests"], load_profiles(store), weather
    )
    return (
        Preprocessing.load(store, "scaler")
        .scaler.transform(requests)
        .select("row_id", *features.TABLE_FEATURES)
    )


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a PCA projection of the training features, and return each row's component scores."""
    store = create_cleaned_store(spark, data_dir, weather_model=False)
    features_df = materialize(
        features.drop_incomplete_rows(load_features(store)).select(
            *READING_KEY, *features.TABLE_FEATURES
        )
    )
    pca = Preprocessing.fit(
        features_df, features.TABLE_FEATURES, pca_share=EXPLAINED_VARIANCE_RATIO
    )
    pca.save(store, "projection")
    return pca.transform(features_df).select(
        *READING_KEY,
        F.array(*pca.outputs).cast("array<double>").alias("components"),
        F.lit(pca.projection.explained_share).cast("double").alias("explained_share"),
    )
