"""Nested samples are exact prefixes of one global ordering, computed by sorting only a small fraction of the rows."""

from pyspark.sql import functions as F

from meterspark.operators import ordering
from tests.support import collect_sorted_rows


def test_tier_boundaries_are_exact_with_duplicate_sort_keys(spark, monkeypatch):
    sorted_row_counts = []
    original_with_position = ordering.with_position

    def spy_with_position(df, *args):
        sorted_row_counts.append(df.count())
        return original_with_position(df, *args)

    monkeypatch.setattr(ordering, "with_position", spy_with_position)
    input_df = spark.range(21_000).select(F.xxhash64(F.col("id") % 7000).alias("draw"))
    sample_sizes = [1, 2, 3, 1000, 20_999]
    actual = collect_sorted_rows(
        ordering.with_tier(input_df, F.col("draw"), sample_sizes, "tier")
    )
    assert [tier for _, tier in actual] == [
        sum(position >= size for size in sample_sizes) for position in range(21_000)
    ]
    assert sum(sorted_row_counts) < 210
