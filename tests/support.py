"""Test helpers for building small tables, locating sample data and comparing results."""

import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from meterspark.sources.files import SharedPath
from meterspark.sources.literals import create_literal_df
from meterspark.sources.schemas import INPUT_SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_sample_data_dir(scale_factor):
    """Return the sample data directory for a scale factor such as ``"sf0.01"``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_timestamp(text):
    """Parse ``"MM-DD"`` or ``"MM-DD HH:MM"`` as a datetime in 2016."""
    return datetime.fromisoformat(f"2016-{text}")


def table(spark, table_name, rows):
    """Create an input table DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return create_literal_df(
        spark, _to_tuples(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_arrow_table(table_name, rows):
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in _to_tuples(table_name, rows)], schema
    )


def write_tables(folder, **tables):
    """Write input tables as Parquet files, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def add_stream_input_file(folder, table_name, rows):
    """Atomically add a Parquet file to a streaming input table."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder, sql, tables=INPUT_SCHEMAS):
    """Run DuckDB SQL over the input tables in a folder, and return an Arrow table."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_name in tables:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables are equal, ignoring row and column order, with a tolerance for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def compute_rmsle(pdf):
    """Return the root mean squared logarithmic error of the predictions in a pandas DataFrame."""
    return np.sqrt(
        ((np.log1p(pdf.prediction) - np.log1p(pdf.meter_reading)) ** 2).mean(
            skipna=False
        )
    )


def get_executed_plan(df):
    """Return the physical plan as text. After the DataFrame has executed, this includes AQE changes."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of each DataFrame written in the context, to a store or to temporary storage."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan_and_init):
        yield plans


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(item_name):
    """Simulate a crash after a stored item's files are written but before they are committed."""
    original_create_text = SharedPath.create_text

    def create_text_or_crash(path, text):
        if f"/{item_name}/" in str(path):
            raise SimulatedCrash(item_name)
        original_create_text(path, text)

    with patch.object(SharedPath, "create_text", create_text_or_crash):
        yield


def _to_tuples(table_name, rows):
    columns = INPUT_SCHEMAS[table_name].names
    return [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]


def _sort_rows(arrow_table):
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])
