"""Building metadata cleaning: impute construction years and floor counts, encode uses and derive volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup
from meterspark.operators.ordering import with_position
from meterspark.operators.quantiles import MEDIAN, column_medians, exact_quantiles
from meterspark.sources.schemas import SERIES_KEY
from meterspark.sources.scratch import materialize

UNKNOWN_USE_CODE = -1

CLEAN_BUILDING_COLUMNS = [
    "building_id",
    "site_id",
    "use_code",
    "square_feet",
    "year_built",
    "floor_count",
    "volume",
]


def meter_combinations(df: DataFrame) -> DataFrame:
    """Label each building with its distinct meter types, e.g. ``group_[0, 1, 3]``.

    ``df`` can be any table with ``building_id`` and ``meter`` columns, such as raw or aggregated readings.
    """
    meters = F.sort_array(F.collect_set("meter"))
    label = F.concat(
        F.lit("group_["), F.array_join(meters.cast("array<string>"), ", "), F.lit("]")
    )
    return (
        df.select(SERIES_KEY)
        .distinct()
        .groupBy("building_id")
        .agg(label.alias("meter_group"), F.size(meters).alias("meter_count"))
    )


def median_year_by_group(
    usage: DataFrame, combinations: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Return the weighted median of the non-null construction years for each meter combination.

    Each building is weighted by its number of reading rows, taken from the meter ``usage`` table.
    """
    weights = usage.groupBy("building_id").agg(F.sum("row_count").alias("row_count"))
    year_counts = materialize(
        buildings.dropna(subset="year_built")
        .join(weights, "building_id")
        .join(combinations, "building_id")
        .groupBy("meter_group", F.col("year_built").alias("value"))
        .agg(F.count("*").alias("buildings"), F.sum("row_count").alias("times"))
    )
    medians = exact_quantiles(year_counts, ["meter_group"], MEDIAN)
    group_sizes = year_counts.groupBy("meter_group").agg(
        F.sum("buildings").alias("building_count")
    )
    return medians.join(group_sizes, "meter_group").select(
        "meter_group",
        F.col("median").alias("year_built"),
        "building_count",
        F.col("value_count").alias("reading_count"),
    )


def impute_year_built(
    buildings: DataFrame, combinations: DataFrame, group_years: DataFrame
) -> DataFrame:
    """Fill missing years with the median year of buildings that have the same meter types."""
    median_years = group_years.select(
        "meter_group", F.col("year_built").alias("_typical_year")
    )
    buildings_with_group = buildings.join(combinations, "building_id", "left")
    return (
        join_lookup(buildings_with_group, median_years, ["meter_group"])
        .withColumn("year_built", F.coalesce("year_built", "_typical_year"))
        .select(buildings.columns)
    )


def impute_floor_count(buildings: DataFrame) -> DataFrame:
    """Fill missing floor counts with the median over all buildings."""
    medians = column_medians(buildings, ["floor_count"])
    return buildings.fillna(medians) if medians else buildings


def with_volume(buildings: DataFrame) -> DataFrame:
    """Add ``volume``, the floor area times the number of floors."""
    return buildings.withColumn("volume", F.col("square_feet") * F.col("floor_count"))


def use_dictionary(buildings: DataFrame) -> DataFrame:
    """Assign each distinct primary use a zero-based code, ordered by its smallest ``building_id``."""
    uses = (
        buildings.dropna(subset="primary_use")
        .groupBy("primary_use")
        .agg(F.min("building_id").alias("first_building"))
    )
    indexed = with_position(uses, ["first_building"], "use_code")
    return indexed.select(F.col("use_code").cast("int"), "primary_use")


def encode_primary_use(buildings: DataFrame, use_codes: DataFrame) -> DataFrame:
    """Add the ``use_code`` of each building. Null or unknown uses are encoded as -1."""
    return join_lookup(buildings, use_codes, ["primary_use"]).select(
        *buildings.columns,
        F.coalesce("use_code", F.lit(UNKNOWN_USE_CODE)).alias("use_code"),
    )


def clean_buildings(
    buildings: DataFrame,
    combinations: DataFrame,
    group_years: DataFrame,
    use_codes: DataFrame,
) -> DataFrame:
    """Impute years and floor counts, encode the primary use and derive the volume. Non-null values are preserved."""
    return (
        buildings.transform(impute_floor_count)
        .transform(with_volume)
        .transform(impute_year_built, combinations, group_years)
        .transform(encode_primary_use, use_codes)
        .select(CLEAN_BUILDING_COLUMNS)
    )
