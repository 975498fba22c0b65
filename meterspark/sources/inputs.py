"""The raw input tables, read from Parquet or CSV with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterspark.concurrency import OnceCache, run_concurrently
from meterspark.functions.numbers import nan_to_null
from meterspark.rules import SITE_GROUPS
from meterspark.sources.csv_files import read_csv_header, read_csv
from meterspark.sources.files import MissingInputError, SharedPath
from meterspark.sources.literals import create_literal_df
from meterspark.sources.schemas import INPUT_SCHEMAS, SITES

# Alternative names that source files may use for a declared column.
COLUMN_ALIASES = {"ts": "timestamp"}
# Inputs with free-text columns, whose CSV fields may contain line breaks.
MULTI_LINE_TABLES = ("buildings", "reading_lines")


class Inputs:
    """The input tables in one directory: ``inputs["readings"]`` reads ``readings.parquet`` or ``.csv``.

    NaN is converted to null on read, so downstream code only has to handle one kind of missing value.

    Args:
        folder: Directory containing the tables. Each table is a single file or a directory of files.
        files: File name overrides by table name, such as ``{"readings": "2016.csv"}``.
        default_sites: Use the built-in register of sites 0-15 instead of a ``sites`` table.
        multi_line: Tables whose CSV fields may contain line breaks. Their files are not splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files: Mapping[str, str] | None = None,
        default_sites: bool = False,
        multi_line: Collection[str] = MULTI_LINE_TABLES,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = dict(files or {})
        self._multi_line = multi_line
        self._given = (
            {"sites": (default_site_register(spark), "built in")}
            if default_sites
            else {}
        )
        self._once = OnceCache()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name][0]
        multi_line = name in self._multi_line
        return self._once(
            name,
            lambda: read_table(
                self.spark, self.path(name), INPUT_SCHEMAS[name], multi_line
            ),
        )

    def with_table(self, name: str, df: DataFrame, version: str) -> Inputs:
        """Return a copy with one table overridden by ``df``. ``version`` must change whenever the data does."""
        updated = copy(self)
        updated._given = self._given | {name: (df, version)}
        return updated

    def check(self, names: Iterable[str]) -> None:
        """Fail fast with :class:`MissingInputError` if any of the tables or their columns is missing."""
        run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in names]
        )

    def path(self, name: str) -> str:
        """Return the path of a table. Raises :class:`MissingInputError` if it does not exist."""
        candidates = (
            [self._files[name]]
            if name in self._files
            else [f"{name}.parquet", f"{name}.csv"]
        )
        for file_name in candidates:
            path = f"{self.folder}/{file_name}"
            if SharedPath(self.spark, path).exists():
                return path
        raise MissingInputError(
            f"input '{name}' is absent: no {' or '.join(candidates)} in {self.folder}"
        )

    def fingerprint(self, names: Collection[str]) -> str:
        """Return a digest of the tables' file paths, sizes and modification times, without reading the data."""
        paths = [self.path(name) for name in names if name not in self._given]
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        override_versions = [
            self._given[name][1] for name in names if name in self._given
        ]
        return repr([files_df.agg(F.hex(digest)).first()[0], *override_versions])


def is_csv(path: str) -> bool:
    return path.endswith((".csv", ".csv.gz"))


def read_table(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the declared columns as CSV if the path has a CSV extension, otherwise as Parquet."""
    source_schema = resolve_source_schema(spark, path, schema)
    if is_csv(path):
        df = read_csv(spark, path, source_schema, multi_line=multi_line)
    else:
        df = spark.read.schema(source_schema).parquet(path)
    return conform_to_schema(df.select(source_schema.names), schema)


def resolve_source_schema(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Return the declared schema with the column names used in the source files. Every column is required."""
    source_columns = (
        read_csv_header(spark, path)
        if is_csv(path)
        else spark.read.parquet(path).columns
    )
    return StructType(
        [
            StructField(
                _resolve_source_column(field.name, source_columns, path), field.dataType
            )
            for field in schema
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename source columns to their declared names and replace NaN with null."""
    double_columns = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    return df.toDF(*schema.names).withColumns(
        {name: nan_to_null(F.col(name)) for name in double_columns}
    )


def default_site_register(spark: SparkSession) -> DataFrame:
    """Return sites 0-15 as one portfolio, with their built-in peer groups and hour offsets."""
    rows = [
        (site_id, 0, site_id, group_index, site_id in group.donors, group.hour_offset)
        for group_index, group in enumerate(SITE_GROUPS)
        for site_id in group.donors + group.borrowers
    ]
    return create_literal_df(spark, sorted(rows), SITES)


def _resolve_source_column(name: str, source_columns: list[str], path: str) -> str:
    for candidate in (name, COLUMN_ALIASES.get(name)):
        if candidate in source_columns:
            return candidate
    raise MissingInputError(f"{path} lacks the column '{name}'")
