"""The command line: every command works on a folder of raw tables and a folder of results."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.plans.backtest import backtest
from meterspark.plans.corrections import (
    CORRECTED_READINGS,
    MONTHLY_STATISTICS,
    CorrectedReadings,
    MonthlyStatistics,
    correct,
)
from meterspark.plans.deliveries import load_deliveries
from meterspark.plans.ingestion import ingest_reading_lines
from meterspark.plans.reforecast import reforecast
from meterspark.plans.reporting import log
from meterspark.plans.run import STAGES, open_folders, open_for_stages, run
from meterspark.session import start_session
from meterspark.settings import Settings, SettingsError, load_settings, parse_settings
from meterspark.sources.files import MissingInputError
from meterspark.sources.store import Store
from meterspark.streaming.catalog import STREAMS

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    try:
        settings = _settings(spark, options)
        options.job(spark, settings, options).show(MAX_DISPLAY_ROWS, truncate=False)
    except (MissingInputError, SettingsError) as error:
        print(f"meterspark: {error}", file=sys.stderr)
        return 1
    return 0


def _settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    overrides = {
        name: path
        for name in ("input_folder", "output_folder")
        if (path := getattr(options, name))
    }
    return (
        load_settings(spark, options.settings, **overrides)
        if options.settings
        else parse_settings(overrides)
    )


def _run(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Run the stages that the settings enable, or only the ones named."""
    return run(spark, settings, options.stages)


def _backtest(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Learn from the readings before a cutoff and report the error on those after it."""
    inputs, store = open_for_stages(spark, settings)
    backtest_store = Store(spark, f"{store.root}/backtest")
    backtest(
        inputs, backtest_store, options.cutoff, settings.cleaning, settings.training
    )
    return backtest_store.read("backtest_errors").orderBy("meter")


def _ingest(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Add a folder of CSV files to the stored readings, or parse the input table of delivered lines."""
    inputs, store = open_folders(spark, settings)
    if options.folder is None:
        return (
            ingest_reading_lines(inputs["reading_lines"], store)
            .groupBy("status")
            .count()
        )
    statistics = None
    if store.current(MONTHLY_STATISTICS):
        statistics = MonthlyStatistics(
            store, inputs["buildings"], settings.cleaning.rules
        )
    return load_deliveries(
        options.folder, store, settings.streaming.period, statistics
    ).orderBy(F.desc("last_ts"))


def _correct(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Merge corrections into the stored readings, and refresh their monthly statistics."""
    statistics = correct(
        *open_folders(spark, settings),
        settings.cleaning.rules,
        settings.streaming.period,
    )
    return statistics.groupBy("refreshed").agg(F.count("*").alias("series_months"))


def _reforecast(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Rebuild the stored readings with the delivered lines and corrections, then clean, train and forecast."""
    forecasts = reforecast(*open_folders(spark, settings), settings)
    return forecasts.agg(
        F.count("*").alias("requests"), F.count("meter_reading").alias("answered")
    )


def _stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Keep a stored table current from the files that arrive in an input table."""
    stream = STREAMS[options.name](*open_folders(spark, settings), settings)
    return stream.result().agg(F.count("*").alias("stored_rows"))


def _export(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Write a stored table as CSV files, and show its first rows."""
    _, store = open_folders(spark, settings)
    if options.table == CORRECTED_READINGS:
        df = CorrectedReadings(store, settings.streaming.period).read()
    else:
        df = store.read(options.table)
    log.info("the files are in %s", store.write_csv(f"exports/{options.table}", df))
    return df


COMMANDS = {
    "run": _run,
    "backtest": _backtest,
    "ingest": _ingest,
    "correct": _correct,
    "reforecast": _reforecast,
    "stream": _stream,
    "export": _export,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for name, job in COMMANDS.items():
        command = commands[name] = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--settings", help="a JSON settings file; without one, the defaults apply"
        )
        command.add_argument(
            "--input-folder", help="holds the raw tables; overrides the settings file"
        )
        command.add_argument(
            "--output-folder", help="holds all results; overrides the settings file"
        )
        command.set_defaults(job=job)
    commands["run"].add_argument("--stages", nargs="+", choices=STAGES)
    commands["backtest"].add_argument(
        "cutoff", help="a date or time, such as 2016-10-01"
    )
    commands["ingest"].add_argument(
        "folder", nargs="?", help="holds delivered CSV files; each is loaded once"
    )
    commands["stream"].add_argument("name", choices=STREAMS)
    commands["export"].add_argument("table", help="such as clean_readings")
    return parser
