"""Versioned storage for a run's output: named tables, CSV exports and models, replaced atomically.

Writes never modify existing data. New content goes to the next numbered directory, and a
small JSON manifest written afterwards commits it as the current version::

    <root>/clean_readings/v000001/      an earlier version
    <root>/clean_readings/v000001.json
    <root>/clean_readings/v000002/      the current version
    <root>/clean_readings/v000002.json
    <root>/clean_readings/v000003/      uncommitted output of an interrupted job; never read

A job can therefore stop at any point, and readers see a consistent snapshot while a table is replaced.
Only one job at a time may write to a given name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterspark.sources.csv_files import read_csv, string_columns, write_csv
from meterspark.sources.files import MissingInputError, SharedPath
from meterspark.sources.literals import create_literal_df
from meterspark.sources.scratch import create_scratch_dir

# Hidden metadata columns of a keyed table: the version that wrote the row, and a tombstone flag.
WRITTEN_IN, REMOVED = "_written_in", "_removed"

_VERSION_ENTRY_PATTERN = re.compile(r"v(\d+)(.*)")
_RECORD_SUFFIX = ".json"


@dataclass(frozen=True)
class Version:
    """One version of a stored item: its directory and the metadata (``notes``) describing its content."""

    number: int
    path: str
    notes: dict[str, Any]

    @property
    def record(self) -> str:
        return self.path + _RECORD_SUFFIX

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.notes["schema"])


class Store:
    """Named, versioned items under one root directory, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch space. It is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        with self.publishing(name, schema=df.schema.jsonValue(), **metadata) as version:
            df.write.parquet(version.path, partitionBy=list(partition_by) or None)
        return self._rows(name, version)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of a table or CSV export, using the schema it was written with.

        For a :class:`PartitionedTable`, only the given ``partitions`` are read.
        """
        return self._rows(name, self.require(name), partitions)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export and return the directory containing its files."""
        with self.publishing(
            name, schema=df.schema.jsonValue(), format="csv"
        ) as version:
            write_csv(df, version.path)
        return version.path

    def write_notes(self, name: str, **metadata: Any) -> None:
        """Overwrite a metadata-only item, such as the means of a scaler."""
        with self.publishing(name, **metadata):
            pass

    @contextmanager
    def publishing(self, name: str, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to. It is committed only if the block exits without an error."""
        next_number = 1 + max((number for number, _ in self._entries(name)), default=0)
        version = Version(next_number, self._folder(name, next_number), metadata)
        yield version
        SharedPath(self.spark, version.record).create_text(json.dumps(version.notes))

    def current(self, name: str) -> Version | None:
        """Return the latest committed version of an item, or ``None`` if there is none."""
        committed = [
            number for number, suffix in self._entries(name) if suffix == _RECORD_SUFFIX
        ]
        if not committed:
            return None
        path = self._folder(name, max(committed))
        metadata = json.loads(SharedPath(self.spark, path + _RECORD_SUFFIX).read_text())
        return Version(max(committed), path, metadata)

    def require(self, name: str) -> Version:
        version = self.current(name)
        if version is None:
            raise MissingInputError(
                f"'{name}' is not stored in {self.root}; run the stage that makes it first"
            )
        return version

    def superseded(self, name: str) -> list[str]:
        """List the older directories that an item's current version no longer references, for a retention job."""
        current = self.require(name)
        referenced = {
            number
            for numbers in current.notes.get("pieces", {}).values()
            for number in numbers
        }
        older = {
            number
            for number, suffix in self._entries(name)
            if number < current.number and not suffix
        }
        return [self._folder(name, number) for number in sorted(older - referenced)]

    def piece_path(self, name: str, partition: str, version_number: int) -> str:
        """Return the directory of the files that one version of a :class:`PartitionedTable` added to a partition."""
        return f"{self._folder(name, version_number)}/part={partition}"

    def merged_pieces(
        self,
        name: str,
        pieces: Mapping[str, list[int]],
        changes_df: DataFrame | None = None,
    ) -> DataFrame:
        """Union the given pieces with ``changes_df``. For a keyed table, keep only the latest row per key."""
        version = self.require(name)
        keys = version.notes["keys"]
        schema = (
            version.schema.add(WRITTEN_IN, "integer").add(REMOVED, "boolean")
            if keys
            else version.schema
        )
        paths = [
            self.piece_path(name, partition, number)
            for partition in pieces
            for number in pieces[partition]
        ]
        df = (
            self._parquet(paths, schema)
            if changes_df is None
            else self._parquet(paths, schema).unionByName(changes_df)
        )
        if not keys or (
            changes_df is None and all(len(numbers) <= 1 for numbers in pieces.values())
        ):
            return df
        recency_rank = F.row_number().over(
            Window.partitionBy(keys).orderBy(F.desc(WRITTEN_IN))
        )
        return (
            df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
        )

    def _folder(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/v{version_number:06d}"

    def _entries(self, name: str) -> list[tuple[int, str]]:
        children = SharedPath(self.spark, f"{self.root}/{name}").child_names()
        return [
            (int(match[1]), match[2])
            for match in map(_VERSION_ENTRY_PATTERN.fullmatch, children)
            if match
        ]

    def _rows(
        self, name: str, version: Version, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        if "schema" not in version.notes:
            raise MissingInputError(f"'{name}' in {self.root} is not a table")
        if version.notes.get("format") == "csv":
            return read_csv(
                self.spark,
                version.path,
                version.schema,
                "\n",
                bool(string_columns(version.schema)),
            )
        if (pieces := version.notes.get("pieces")) is None:
            return self._parquet([version.path], version.schema)
        if partitions is not None:
            pieces = {partition: pieces.get(partition, []) for partition in partitions}
        df = self.merged_pieces(name, pieces)
        return (df.filter(~F.col(REMOVED)) if version.notes["keys"] else df).select(
            version.schema.names
        )

    def _parquet(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)
