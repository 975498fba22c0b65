"""Apply NumPy functions to a text column in batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.kernels.ragged import slice_by_size

# A batch's working arrays are about 30 times its size, and should roughly fit in the CPU cache.
BLOCK_BYTES = 2**19
# Added to each row's text size, so that batches of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str = "text",
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Return a column computed by applying ``func`` to batches of texts in an Arrow UDF.

    ``func`` receives the texts as a list of UTF-8 byte strings and ``extra_cols`` as Arrow arrays, and
    returns one value per row. Texts are never split: one larger than ``block_bytes`` gets its own batch.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, block_bytes
            ):
                yield func(
                    texts[row_slice].to_pylist(),
                    *(column[row_slice] for column in columns),
                )

    return F.arrow_udf(apply, result_type)(text_bytes(text), *extra_cols)


class CachedBroadcast:
    """A broadcast value that is deserialized once per worker process and reused, with its caches, across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
