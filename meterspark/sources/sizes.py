"""Size checks that decide whether a DataFrame can be broadcast or hashed in executor memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The broadcast threshold is meant for compressed files. Allow this multiple of it in memory.
_MEMORY_FACTOR = 8
# Files this many times smaller than the threshold fit at any compression ratio, so the row count is skipped.
_SAFE_BROADCAST_FACTOR = 8
_BYTES_PER_FIELD = 8
# Maximum compressed bytes a task can load into a hash table. They may expand up to about 30x in memory.
_MAX_HASH_PARTITION_BYTES = 2**23


def is_estimated_small(df: DataFrame) -> bool:
    """Whether Spark's estimate, from the sizes of files, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` passes :func:`is_estimated_small`, confirmed by a row count when near the threshold.

    Keys such as site and timestamp compress to two bytes per row, so a small file can hold millions of rows.
    """
    estimate = _estimated_bytes(df)
    threshold = _broadcast_threshold(df)
    if estimate > threshold or estimate * _SAFE_BROADCAST_FACTOR <= threshold:
        return estimate <= threshold
    return (
        df.count() * (len(df.columns) + 1) * _BYTES_PER_FIELD
        <= _MEMORY_FACTOR * threshold
    )


def partitions_fit_in_memory(df: DataFrame) -> bool:
    """Return whether one shuffle partition of ``df`` fits in a task's memory, assuming no key skew."""
    num_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    return _estimated_bytes(df) <= num_partitions * _MAX_HASH_PARTITION_BYTES


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
