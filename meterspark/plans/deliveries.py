"""Incremental, exactly-once ingestion of CSV meter files from a landing folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterspark.concurrency import run_concurrently
from meterspark.operators.lookup import join_lookup
from meterspark.plans.corrections import CorrectedReadings, MonthlyStatistics
from meterspark.plans.reporting import log
from meterspark.sources.files import MissingInputError, SharedPath
from meterspark.sources.literals import create_literal_df
from meterspark.sources.partitioned import PartitionedTable, SinglePartitioning
from meterspark.sources.reading_lines import OK, SKIPPED, judge_lines
from meterspark.sources.schemas import READING_COLUMNS
from meterspark.sources.scratch import materialize, scratch_scope
from meterspark.sources.store import Store

LEDGER_TABLE = "delivery_ledger"
QUARANTINE_TABLE = "rejected_lines"
CURRENT_LOAD = "current_load"

# A load's file names are embedded in its query plan, so a large backlog is split across several loads.
MAX_FILES_PER_LOAD = 10_000

_LEDGER_SCHEMA = (
    "file_name string, skipped_count long, ok_count long, rejected_count long, first_rejected_line long, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, reading_total double"
)
_QUARANTINE_SCHEMA = (
    "file_name string, line_number long, raw_line string, status string"
)
_SPLIT_KEY = ["file_name", "split_start"]


def load_deliveries(
    folder: str,
    store: Store,
    period: str = "month",
    statistics: MonthlyStatistics | None = None,
) -> DataFrame:
    """Append the files in ``folder`` that are not yet in the ledger to the stored readings, and return the ledger.

    Malformed lines are quarantined in ``rejected_lines`` with their file name, line number and rejection reason.
    The ledger has one row per file, with its line counts, timestamp range and sum of readings. Files are
    identified by name, so they must arrive atomically and never change. ``statistics`` are refreshed where
    the new readings affect them.

    A load records its file list first and writes the ledger last. After an interruption, the same files are
    retried. The appends are idempotent, so tables that already contain the batch skip it.
    """
    spark, folder = store.spark, str(folder)
    if not SharedPath(spark, folder).is_folder():
        raise MissingInputError(f"there is no folder of deliveries at {folder}")
    readings = CorrectedReadings(store, period)
    ledger = PartitionedTable(
        store,
        LEDGER_TABLE,
        StructType.fromDDL(_LEDGER_SCHEMA),
        SinglePartitioning("file_name"),
    )
    quarantine = PartitionedTable(
        store,
        QUARANTINE_TABLE,
        StructType.fromDDL(_QUARANTINE_SCHEMA),
        SinglePartitioning("file_name"),
    )
    raw_lines = spark.read.text(folder, lineSep="\n")

    while files := _pending_files(store, ledger) or _start_load(
        store, ledger, raw_lines
    ):
        batch_id = str(store.require(CURRENT_LOAD).number)
        with scratch_scope(spark):
            lines = _read_and_validate_lines(raw_lines, files)
            valid, rejected = lines.filter(F.col("status") == OK).select(
                READING_COLUMNS
            ), _rejected_lines(lines)
            run_concurrently(
                spark,
                [
                    lambda: readings.append(valid, batch_id),
                    lambda: quarantine.append(rejected, batch_id),
                ],
            )
            if statistics:
                statistics.refresh(readings, valid)
            ledger.append(
                _build_ledger_rows(_file_names_df(store, files), lines, rejected),
                batch_id,
            )
        log.info("loaded %d files from %s", len(files), folder)
    return ledger.read()


def _pending_files(store: Store, ledger: PartitionedTable) -> list[str]:
    current_load = store.current(CURRENT_LOAD)
    return (
        []
        if current_load is None or ledger.has_applied(str(current_load.number))
        else current_load.notes["files"]
    )


def _start_load(
    store: Store, ledger: PartitionedTable, raw_lines: DataFrame
) -> list[str]:
    listed_files = _file_names_df(
        store, [uri.rpartition("/")[2] for uri in raw_lines.inputFiles()]
    )
    files = [
        row.escaped_name
        for row in listed_files.join(ledger.read(), "file_name", "left_anti").take(
            MAX_FILES_PER_LOAD
        )
    ]
    if files:
        store.write_notes(CURRENT_LOAD, files=files)
    return files


def _file_names_df(store: Store, files: list[str]) -> DataFrame:
    """Pair each URI-encoded file name, as Spark reports it, with its decoded form."""
    return create_literal_df(
        store.spark,
        [(name, unquote(name)) for name in files],
        "escaped_name string, file_name string",
    )


def _read_and_validate_lines(raw_lines: DataFrame, files: list[str]) -> DataFrame:
    """Parse and validate every line. Large files are read in splits, and ``place`` is consecutive within a split."""
    escaped_name = F.col("_metadata.file_name")
    lines = raw_lines.filter(escaped_name.isin(files)).select(
        F.url_decode(F.replace(escaped_name, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    return materialize(
        judge_lines(lines).withColumn(
            "raw_line", F.when(_is_rejected(), F.col("raw_line"))
        )
    )


def _is_rejected() -> Column:
    return ~F.col("status").isin(OK, SKIPPED)


def _rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``line_number``, derived from the cumulative line count of the file's splits."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("line_count"), F.max("place").alias("last_place")
    )
    last_line_number = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *_SPLIT_KEY, (last_line_number - F.col("last_place")).alias("shift")
    )
    rejected = join_lookup(lines.filter(_is_rejected()), offsets, _SPLIT_KEY)
    line_number = (F.col("place") + F.col("shift")).alias("line_number")
    return materialize(rejected.select("file_name", line_number, "raw_line", "status"))


def _build_ledger_rows(
    files: DataFrame, lines: DataFrame, rejected: DataFrame
) -> DataFrame:
    totals = lines.groupBy("file_name").agg(
        F.count_if(F.col("status") == SKIPPED).alias("skipped_count"),
        F.count_if(F.col("status") == OK).alias("ok_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("meter_reading").alias("reading_total"),
    )
    rejection_stats = rejected.groupBy("file_name").agg(
        F.count("*").alias("rejected_count"),
        F.min("line_number").alias("first_rejected_line"),
    )
    ledger_rows = files.join(totals, "file_name", "left").join(
        rejection_stats, "file_name", "left"
    )
    return ledger_rows.fillna(0, ["skipped_count", "ok_count", "rejected_count"])
