"""Scratch tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterspark.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that all executors can access. It is deleted when the application exits."""
    scratch_dir = f"{_shared_root(spark).rstrip('/')}/meterspark-{uuid.uuid4().hex}"
    SharedPath(spark, scratch_dir).create_temporary_folder()
    return scratch_dir


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This permanently truncates the lineage and gives the optimizer accurate size statistics. The table is
    deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application exits.
    """
    scope = _current_scope.get()
    return _materialize(
        df,
        scope.new_path() if scope else f"{create_scratch_dir(df.sparkSession)}/rows",
        partition_by,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything :func:`materialize` wrote in the block. Results must be stored elsewhere."""
    with ScratchScope(spark) as scope:
        token = _current_scope.set(scope)
        try:
            yield
        finally:
            _current_scope.reset(token)


class ScratchScope:
    """Context manager that holds the intermediate tables of one step and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = SharedPath(spark, create_scratch_dir(spark))

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result must not be read after this scope exits."""
        return _materialize(df, self.new_path())


def _materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
