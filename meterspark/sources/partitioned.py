"""Incrementally updated partitioned tables, for merge and streaming jobs."""

from __future__ import annotations

import operator
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterspark.functions.calendar import period_key, parse_timestamp_ntz
from meterspark.operators.lookup import join_lookup
from meterspark.sources.files import SharedPath
from meterspark.sources.literals import create_literal_df
from meterspark.sources.store import REMOVED, WRITTEN_IN, Store, Version

# Once a partition has this many pieces, its newest ones are compacted.
MAX_PIECES = 16
# Number of recent versions that a running job retains for in-flight readers.
KEPT_VERSIONS = 32


@dataclass(frozen=True)
class PeriodPartitioning:
    """One partition per calendar ``"month"`` or ``"day"`` of a time column."""

    column: str
    period: str = "month"

    def number(self) -> Column:
        return period_key(self.column, self.period)


@dataclass(frozen=True)
class ValuePartitioning:
    """One partition per value of a low-cardinality integer column."""

    column: str

    def number(self) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class SinglePartitioning:
    """A single partition, for tables where any batch updates rows across the whole key range."""

    column: str

    def number(self) -> Column:
        return F.lit(0)


class PartitionedTable:
    """A merge-on-read table in a :class:`Store`, where each commit writes only the changed rows.

    A commit adds one *piece* (a directory of delta files, sorted by the layout's column) to each affected
    partition. The new version's manifest lists all pieces, so the commit is atomic. In a table with ``keys``,
    writes are upserts: the latest row per key is selected at read time, and the keys must determine the
    partition. Small pieces are compacted periodically. A table that has never been written reads as empty.

    The manifest also records the last applied ``batch`` ID, so a restarted job does not apply that batch
    again. A long-running writer garbage-collects its own superseded pieces once they leave the retention
    window. It never deletes data written by an earlier run.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        layout: PeriodPartitioning | ValuePartitioning | SinglePartitioning,
        keys: Sequence[str] = (),
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.layout = layout
        self.keys = list(keys)
        self._recent: deque[Version] = deque(maxlen=KEPT_VERSIONS)
        self._own: list[tuple[Version, set[str]]] = []

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        if not self._pieces():
            return create_literal_df(self.store.spark, [], self.schema)
        return self.store.read(self.name, partitions)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the time range that ``rows`` span in each period. Requires a period-partitioned table."""
        time_col = F.col(self.layout.column)
        time_ranges = (
            rows.groupBy(self.layout.number())
            .agg(F.min(time_col).cast("string"), F.max(time_col).cast("string"))
            .collect()
        )
        range_filters = (
            time_col.between(parse_timestamp_ntz(start), parse_timestamp_ntz(end))
            for _, start, end in time_ranges
        )
        return self.read(str(period) for period, _, _ in time_ranges).filter(
            _any_of(list(range_filters))
        )

    def partitions(self) -> list[str]:
        return list(self._pieces())

    def stored_bytes(self, partition: str) -> int:
        return sum(
            self._piece_bytes(partition, number)
            for number in self._pieces().get(partition, [])
        )

    def require(self) -> None:
        """Raise :class:`MissingInputError` if the table has never been written."""
        self.store.require(self.name)

    def has_applied(self, batch: str | None) -> bool:
        return batch is not None and self._last_batch() == batch

    def overwrite(self, rows: DataFrame, in_order: bool = False) -> None:
        """Overwrite the whole table, without shuffling the rows.

        With ``in_order``, each file is sorted by the layout's column, which enables data skipping on read.
        """
        self._publish(self._stamped(rows), {}, None, regroup=False, in_order=in_order)

    def replace(self, partitions: Sequence[str], rows: DataFrame) -> None:
        """Atomically drop ``partitions`` and add ``rows``."""
        retained_pieces = {
            partition: numbers
            for partition, numbers in self._pieces().items()
            if partition not in partitions
        }
        self._publish(self._stamped(rows), retained_pieces, None)

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Append or upsert ``rows``, unless ``batch`` was already applied. Keys only in ``removed`` are deleted."""
        if self.has_applied(batch):
            return
        changes_df, pieces = self._stamped(rows), self._pieces()
        if removed is not None:
            deleted_df = self._stamped(removed.join(rows, self.keys, "left_anti"))
            changes_df = changes_df.unionByName(
                deleted_df.withColumn(REMOVED, F.lit(True))
            )
        to_compact = {
            partition: self._small_pieces(partition, numbers)
            for partition, numbers in pieces.items()
            if len(numbers) >= MAX_PIECES
        }
        if to_compact:
            changes_df = self.store.merged_pieces(self.name, to_compact, changes_df)
            pieces |= {
                partition: pieces[partition][: -len(numbers)]
                for partition, numbers in to_compact.items()
            }
        self._publish(changes_df, pieces, batch)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently insert one row per key that is not stored yet. Requires a period-partitioned table."""
        # Semi-join on the incoming keys first, so a small batch doesn't shuffle the stored rows.
        existing_df = join_lookup(
            self.read_around(rows), rows.select(*keys), keys, "left_semi"
        )
        self.append(
            rows.dropDuplicates(list(keys)).join(existing_df, list(keys), "left_anti")
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.schema.names)
        version = self.store.current(self.name)
        metadata_columns = {
            WRITTEN_IN: F.lit(version.number + 1 if version else 0),
            REMOVED: F.lit(False),
        }
        return rows.withColumns(metadata_columns) if self.keys else rows

    def _last_batch(self) -> str | None:
        version = self.store.current(self.name)
        return version and version.notes["batch"]

    def _pieces(self) -> dict[str, list[int]]:
        version = self.store.current(self.name)
        if version is None:
            return {}
        if version.notes["layout"] != repr(self.layout):
            raise ValueError(
                f"'{self.name}' is stored {version.notes['layout']}, not {self.layout}"
            )
        return version.notes["pieces"]

    def _piece_bytes(self, partition: str, version_number: int) -> int:
        return SharedPath(
            self.store.spark,
            self.store.piece_path(self.name, partition, version_number),
        ).size()

    def _small_pieces(self, partition: str, version_numbers: list[int]) -> list[int]:
        """Select the newest pieces to compact, skipping leading ones larger than all later pieces combined.

        This keeps write amplification low. At least the last two pieces are always selected.
        """
        sizes = [self._piece_bytes(partition, number) for number in version_numbers]
        start = next(
            (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])), -2
        )
        return version_numbers[start:]

    def _publish(
        self,
        rows: DataFrame,
        pieces: dict[str, list[int]],
        batch: str | None,
        regroup: bool = True,
        in_order: bool = True,
    ) -> None:
        rows = rows.withColumn("part", self.layout.number())
        if regroup:
            rows = rows.hint("rebalance", "part")
        if in_order:
            rows = rows.sortWithinPartitions("part", self.layout.column)
        metadata = {
            "schema": self.schema.jsonValue(),
            "layout": repr(self.layout),
            "keys": self.keys,
        }
        with self.store.publishing(
            self.name, pieces=pieces, batch=batch or self._last_batch(), **metadata
        ) as version:
            rows.write.partitionBy("part").parquet(version.path)
            children = SharedPath(self.store.spark, version.path).child_names()
            written_partitions = {
                child.removeprefix("part=")
                for child in children
                if child.startswith("part=")
            }
            for partition in sorted(written_partitions):
                pieces.setdefault(partition, []).append(version.number)
        self._own.append((version, written_partitions))
        self._recent.append(version)
        self._remove_own_replaced_pieces()

    def _remove_own_replaced_pieces(self) -> None:
        oldest_retained = self._recent[0]
        expired = [
            (version, partitions)
            for version, partitions in self._own
            if version.number < oldest_retained.number
        ]
        for version, partitions in expired:
            for partition in sorted(partitions):
                if version.number not in oldest_retained.notes["pieces"].get(
                    partition, []
                ):
                    SharedPath(
                        self.store.spark, f"{version.path}/part={partition}"
                    ).remove()
                    partitions.remove(partition)
            if not partitions:
                SharedPath(self.store.spark, version.record).remove()
                SharedPath(self.store.spark, version.path).remove()
                self._own.remove((version, partitions))


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, so the expression stays shallow with many daily partitions."""
    if len(conditions) <= 2:
        return reduce(operator.or_, conditions, F.lit(False))
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
