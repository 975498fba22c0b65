"""Job reporting helpers: log small reports and summarise stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.sources.literals import create_literal_df
from meterspark.sources.store import Store

log = logging.getLogger("meterspark")

MAX_LOGGED_ROWS = 50


def publish_report(store: Store, name: str, report: DataFrame) -> DataFrame:
    """Store the full report, log its first rows, and return the stored table."""
    stored = store.write(name, report)
    for row in stored.take(MAX_LOGGED_ROWS):
        log.info("%s: %s", name, row.asDict())
    return stored


def summarise_tables(store: Store, control_columns: Mapping[str, str]) -> DataFrame:
    """Return each stored table's row count and the sum of its control column, for comparing runs."""
    summaries = [
        store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(F.col(column).cast("double")).alias("control_total"),
        )
        for name, column in control_columns.items()
    ]
    empty_df = create_literal_df(
        store.spark, [], "table_name string, row_count long, control_total double"
    )
    return reduce(DataFrame.unionByName, summaries, empty_df)
