"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterspark.sources.files import MissingInputError, SharedPath

# Limit the file size, because a multi-line CSV file is not splittable and is read by a single task.
MAX_ROWS_PER_FILE = 2_000_000

# Tokens other tools write for a missing number. NaN (case-insensitive) is handled by the cast.
_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "None")

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as CSV to a new directory. Empty strings and nulls both become empty fields."""
    empty_to_null = {
        name: F.nullif(name, F.lit("")) for name in string_columns(df.schema)
    }
    (
        df.withColumns(empty_to_null)
        .write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(output_dir)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or a directory of CSV files."""
    if not SharedPath(spark, path).exists():
        raise MissingInputError(f"there are no CSV files at {path}")
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_sep: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by header name, regardless of their order in the files.

    A malformed value fails the job instead of silently becoming null.
    ``line_sep`` is auto-detected if not set. With ``multi_line``, quoted fields may contain line
    breaks, but each file is then read by a single task.
    """
    header = read_csv_header(spark, path)
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise MissingInputError(f"{path} lacks the columns {missing_columns}")
    declared_types = {field.name: field.dataType for field in schema}
    double_columns = [
        name
        for name, data_type in declared_types.items()
        if isinstance(data_type, DoubleType)
    ]
    read_types = (
        dict.fromkeys(header, StringType())
        | declared_types
        | dict.fromkeys(double_columns, StringType())
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        StructType(
            [StructField(name, data_type) for name, data_type in read_types.items()]
        ),
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multi_line,
        lineSep=line_sep,
    )
    return df.withColumns(
        {name: _parse_double(name) for name in double_columns}
    ).select(schema.names)


def _parse_double(column_name: str) -> Column:
    raw_value = F.col(column_name)
    parse_error = F.raise_error(
        F.concat(
            F.lit(f"column '{column_name}' holds text that is no number: "), raw_value
        )
    )
    return F.when(
        ~raw_value.isin(*_NULL_TOKENS),
        F.coalesce(raw_value.try_cast("double"), parse_error),
    )


def string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
