"""Queries that impute and enrich building metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators import buildings
from meterspark.operators.profiles import meter_usage
from meterspark.queries.workspace import create_cleaning_stage
from meterspark.sources.inputs import Inputs
from meterspark.sources.scratch import materialize


def meter_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combination of meter types for each metered building."""
    return buildings.meter_combinations(Inputs(spark, data_dir)["readings"])


def median_year_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median construction year per meter combination."""
    return _combinations_and_years(Inputs(spark, data_dir))[1]


def impute_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing construction years from buildings with the same meter types."""
    inputs = Inputs(spark, data_dir)
    return buildings.impute_year_built(
        inputs["buildings"], *_combinations_and_years(inputs)
    )


def building_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing floor counts with the median and add each building's volume."""
    return buildings.with_volume(
        buildings.impute_floor_count(Inputs(spark, data_dir)["buildings"])
    )


def encode_primary_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each building's primary use."""
    raw_buildings = Inputs(spark, data_dir)["buildings"]
    return buildings.encode_primary_use(
        raw_buildings, materialize(buildings.use_dictionary(raw_buildings))
    )


def clean_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned building metadata and the use code lookup table."""
    return create_cleaning_stage(spark, data_dir).clean_buildings()


def _combinations_and_years(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    usage = materialize(meter_usage(inputs["readings"]))
    combinations = buildings.meter_combinations(usage)
    return combinations, buildings.median_year_by_group(
        usage, combinations, inputs["buildings"]
    )
