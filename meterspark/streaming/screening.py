"""Streaming validation of incoming meter readings and late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterspark.operators.lookup import materialize_lookup, with_site
from meterspark.operators.readings import flag_outliers, outlier_bounds
from meterspark.rules import DEFAULT_RULES, METER_TYPES, CleaningRules
from meterspark.settings import StreamSettings
from meterspark.sources.partitioned import PeriodPartitioning, PartitionedTable
from meterspark.sources.schemas import READING_COLUMNS, READINGS
from meterspark.sources.store import Store
from meterspark.streaming.feeds import RunningStream, start_batches

INGESTED_SCHEMA = StructType([*READINGS, StructField("site_id", LongType())])
QUARANTINE_SCHEMA = StructType([*READINGS, StructField("reason", StringType())])


def quarantine_table(
    store: Store, settings: StreamSettings = StreamSettings()
) -> PartitionedTable:
    """Return the table of readings rejected by :func:`ingest_readings`, each with its ``reason``."""
    return PartitionedTable(
        store,
        "quarantined_readings",
        QUARANTINE_SCHEMA,
        PeriodPartitioning("ts", settings.period),
    )


def ingest_readings(
    stream_df: DataFrame,
    buildings_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Deduplicate and store valid readings with their site ID, and quarantine invalid ones.

    A resent row has the same event time as the original, so deduplication only needs to check
    stored rows at that time, however late the duplicate arrives.
    """
    ingested = PartitionedTable(
        store,
        "ingested_readings",
        INGESTED_SCHEMA,
        PeriodPartitioning("ts", settings.period),
    )
    quarantine = quarantine_table(store, settings)
    rejection_reason = (
        F.when(F.col("meter_reading").isNull(), "missing")
        .when(F.col("meter_reading") < 0, "negative")
        .when(~F.col("meter").isin(*METER_TYPES), "unknown_meter")
        .when(F.col("site_id").isNull(), "unknown_building")
    )

    def validate_readings(readings_df: DataFrame) -> DataFrame:
        return with_site(readings_df, buildings_df).withColumn(
            "reason", rejection_reason
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        ingested.append_new(
            batch_df.filter(F.col("reason").isNull()).drop("reason"), READING_COLUMNS
        )
        quarantine.append(batch_df.dropna(subset="reason"), batch_id)

    return start_batches(stream_df, validate_readings, write_batch, ingested, settings)


def outlier_alerts(
    stream_df: DataFrame,
    monthly_stats_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningStream:
    """Store one alert for each correction whose value is outside the bounds derived from ``monthly_stats_df``."""
    bounds = materialize_lookup(outlier_bounds(monthly_stats_df, rules))

    def detect_outliers(corrections_df: DataFrame) -> DataFrame:
        return flag_outliers(
            corrections_df.select("correction_id", *READING_COLUMNS), bounds
        ).dropna(subset="side")

    table = PartitionedTable(
        store,
        "outlier_alerts",
        detect_outliers(stream_df).schema,
        PeriodPartitioning("ts", settings.period),
    )
    return start_batches(
        stream_df,
        detect_outliers,
        lambda alerts_df, _: table.append_new(alerts_df, ["correction_id"]),
        table,
        settings,
    )
