"""Deterministic, hash-based train/validation split of meter readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.sources.schemas import READING_KEY

TRAIN, VALIDATION = "train", "val"

_HASH_BUCKETS = 2**32


@dataclass(frozen=True)
class HoldOut:
    """The fraction of readings to hold out for validation (``share``) and the sampling ``seed``."""

    share: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < 1:
            raise ValueError(
                f"the held-out share must be at least 0 and below 1, not {self.share}"
            )


def with_subset(readings: DataFrame, hold_out: HoldOut = HoldOut()) -> DataFrame:
    """Add a ``subset`` column that assigns each row to 'train' or 'val'.

    Rows are assigned by a hash of the seed, building, meter and timestamp. Duplicate readings therefore
    land in the same subset, and the assignment is independent of other rows, partitioning and task retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(hold_out.seed), *READING_KEY), _HASH_BUCKETS)
    return readings.withColumn(
        "subset",
        F.when(bucket < hold_out.share * _HASH_BUCKETS, VALIDATION).otherwise(TRAIN),
    )


def training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("subset") == TRAIN)


def validation_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("subset") == VALIDATION)
