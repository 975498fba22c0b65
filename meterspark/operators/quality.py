"""Data quality reports covering the raw tables, cleaning losses and scoring coverage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup, materialize_lookup, with_site
from meterspark.operators.readings import REASONS
from meterspark.rules import METER_TYPES
from meterspark.sources.schemas import (
    READING_COLUMNS,
    READING_KEY,
    SERIES_KEY,
    WEATHER_KEY,
)


def missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the null count and null fraction of every column, scanning each table once."""
    reports = []
    for table_name, df in tables.items():
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("missing_count"),
            )
            for name in df.columns
        ]
        reports.append(
            df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
        )
    report = reduce(DataFrame.unionByName, reports)
    return report.withColumn(
        "missing_share", F.try_divide("missing_count", "row_count")
    )


def key_integrity_report(
    readings: DataFrame,
    requests: DataFrame,
    buildings: DataFrame,
    sites: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Count duplicate keys and referential integrity violations that make joins drop or duplicate rows."""
    reading_violations = _reading_violations_per_building(readings)
    request_counts = requests.groupBy("building_id").agg(F.count("*").alias("requests"))
    known_sites = sites.select("site_id", F.lit(True).alias("has_site"))
    known_buildings = join_lookup(
        buildings.select("building_id", "site_id"), known_sites, ["site_id"]
    )
    is_unknown_building = F.col("site_id").isNull()
    building_violations = _count_violations(
        reading_violations.join(known_buildings, "building_id", "full").join(
            request_counts, "building_id", "full"
        ),
        repeated_readings=F.sum("repeats"),
        conflicting_reading_keys=F.sum("conflicts"),
        negative_readings=F.sum("negatives"),
        unknown_meters=F.sum("unknown_meters"),
        readings_without_building=F.sum(F.when(is_unknown_building, F.col("readings"))),
        requests_without_building=F.sum(F.when(is_unknown_building, F.col("requests"))),
        buildings_without_readings=F.count_if(
            ~is_unknown_building & F.col("readings").isNull()
        ),
        buildings_without_site=F.count_if(
            ~is_unknown_building & F.col("has_site").isNull()
        ),
    )
    weather_key_counts = weather.groupBy(WEATHER_KEY).count()
    return building_violations.unionByName(
        _count_violations(
            weather_key_counts, repeated_weather=F.sum(F.col("count") - 1)
        )
    )


def cleaning_loss_report(
    classified_readings: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Report reading counts by cleaning reason, and raw and retained energy, per site and meter type."""

    def sum_or_zero(reading: Column) -> Column:
        return F.coalesce(F.sum(reading), F.lit(0.0))

    reading = F.col("meter_reading")
    reason = F.col("reason")
    return (
        with_site(classified_readings, buildings)
        .groupBy("site_id", "meter")
        .agg(
            F.count("*").alias("raw_count"),
            *(F.count_if(reason == name).alias(f"{name}_count") for name in REASONS),
            sum_or_zero(reading).alias("raw_total"),
            sum_or_zero(F.when(reason == "kept", reading)).alias("kept_total"),
        )
    )


def request_coverage(
    requests: DataFrame, buildings: DataFrame, statistics: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count requests and distinct buildings by meter type and first missing forecast prerequisite."""
    history_counts = materialize_lookup(statistics.select(*SERIES_KEY, "reading_count"))
    weather_keys = (
        weather.select(WEATHER_KEY).distinct().withColumn("has_weather", F.lit(True))
    )
    status = (
        F.when(~F.col("meter").isin(*METER_TYPES), "unknown_meter")
        .when(F.col("site_id").isNull(), "unknown_building")
        .when(F.col("reading_count").isNull(), "no_history")
        .when(F.col("reading_count") == 1, "short_history")
        .when(F.col("has_weather").isNull(), "no_weather_row")
        .otherwise("ready")
    )
    return (
        with_site(requests, buildings)
        .transform(join_lookup, history_counts, SERIES_KEY)
        .transform(join_lookup, weather_keys, WEATHER_KEY)
        .groupBy("meter", status.alias("status"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("building_id").alias("building_count"),
        )
    )


def _reading_violations_per_building(readings: DataFrame) -> DataFrame:
    row_counts = readings.groupBy(READING_COLUMNS).agg(F.count("*").alias("rows"))
    key_stats = row_counts.groupBy(READING_KEY).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("values"),
        F.sum(F.when(F.col("meter_reading") < 0, F.col("rows"))).alias("negatives"),
    )
    return key_stats.groupBy("building_id").agg(
        F.sum("rows").alias("readings"),
        F.sum(F.col("rows") - F.col("values")).alias("repeats"),
        F.count_if(F.col("values") > 1).alias("conflicts"),
        F.sum("negatives").alias("negatives"),
        F.sum(F.when(~F.col("meter").isin(*METER_TYPES), F.col("rows"))).alias(
            "unknown_meters"
        ),
    )


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")
