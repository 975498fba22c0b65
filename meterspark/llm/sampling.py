"""Deterministic, size-bounded sampling for training models and building lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.workers import text_bytes
from meterspark.sources.literals import create_literal_df
from meterspark.sources.scratch import ScratchScope

MAX_STRATA = 1000

# Rows are first downsampled by hash to slightly above the limit, and the exact limit is applied afterwards.
_OVERSAMPLING_FACTOR = 1.25
# Maximum fraction of the byte budget, per sample or per stratum, that a single text may use.
_MAX_TEXT_SHARE = 0.25


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on a sample's row count and total text size in bytes."""

    rows: int
    text_bytes: int


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout set excluded from training. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows from a narrow table by row hash."""
    row_hash = F.xxhash64(*df.columns)
    return (
        df.where(
            _hash_to_fraction(row_hash) * df.count() <= _OVERSAMPLING_FACTOR * max_rows
        )
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sample_texts(
    df: DataFrame,
    size: SampleSize,
    label_col: str | None = None,
    balanced: bool = False,
) -> pd.DataFrame:
    """Collect a sample of distinct, untruncated texts with columns ``text`` (UTF-8 bytes) and ``label``.

    Rows are selected and ordered by hash, so the sample is independent of ids and partitioning, and
    duplicates count once. If ``balanced``, the ``size`` budget is split equally across labels.
    """
    hashed_df = df.select(
        text_bytes().alias("text"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
    ).withColumns(
        {
            "draw": F.xxhash64("text", "label"),
            "stratum": F.xxhash64("label" if balanced else F.lit(0)),
        }
    )
    stratum_counts = hashed_df.groupBy("stratum").count().take(MAX_STRATA + 1)
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"'{label_col}' has more than {MAX_STRATA} different values")
    num_strata = max(len(stratum_counts), 1)
    stratum_budget = SampleSize(
        max(size.rows // num_strata, 1), size.text_bytes // num_strata
    )

    spark = df.sparkSession
    count_map = F.create_map(
        *(F.lit(value) for pair in stratum_counts for value in pair)
    )
    is_sampled = (
        _hash_to_fraction(F.col("draw"))
        * count_map.cast("map<long, long>")[F.col("stratum")]
        <= _OVERSAMPLING_FACTOR * stratum_budget.rows
    )
    downsampled_df = hashed_df.where(
        is_sampled
        & (F.octet_length("text") <= _MAX_TEXT_SHARE * stratum_budget.text_bytes)
    )
    with ScratchScope(spark) as scratch:
        candidates_df = scratch.materialize(downsampled_df.distinct())
        sizes_df = candidates_df.select(
            "draw", "stratum", F.octet_length("text").cast("long").alias("size")
        )
        selected_df = create_literal_df(
            spark,
            _select_hashes_within_budget(
                sizes_df.toArrow().to_pandas(), stratum_budget
            ),
            "draw long",
        )
        sample = candidates_df.join(F.broadcast(selected_df), "draw").toArrow()
    return sample.to_pandas().sort_values("draw", ignore_index=True)[["text", "label"]]


def _select_hashes_within_budget(
    sizes: pd.DataFrame, stratum_budget: SampleSize
) -> list[tuple[int]]:
    sizes = sizes.sort_values("draw")
    strata = sizes.groupby("stratum")["size"]
    within_budget = (strata.cumcount() < stratum_budget.rows) & (
        strata.cumsum() <= stratum_budget.text_bytes
    )
    return [(row_hash,) for row_hash in sizes["draw"][within_budget]]


def _hash_to_fraction(row_hash: Column) -> Column:
    return row_hash / 2.0**64 + 0.5
