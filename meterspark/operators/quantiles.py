"""Exact quantiles for groups of any size.

Quantile p of n sorted values is the value at zero-based position ``p * (n - 1)``, using linear
interpolation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup
from meterspark.operators.ordering import with_exclusive_cumsum
from meterspark.sources.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of values per group that a task holds in memory.
MAX_GROUP_VALUES = 200_000
# Histogram bucket width on a log scale. Fewer than 12,000 buckets cover the full range of doubles.
_BUCKET_WIDTH = 0.125


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Materialize the frequency (``times``) of each non-null ``value`` of ``column`` per group.

    Measurements often repeat, so for large groups the result is much smaller than the input.
    """
    non_null = df.dropna(subset=column).select(
        *keys, F.col(column).cast("double").alias("value")
    )
    return materialize(
        non_null.groupBy(*keys, "value").agg(F.count("*").alias("times"))
    )


def counts_around_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return :func:`value_counts` that preserve the exact median but stay small at high cardinality.

    The first pass builds a histogram per group. The second counts individual values only in the buckets that
    contain the median. Every other bucket is collapsed to its minimum value.
    """
    value = F.col("value")
    non_null = df.dropna(subset=column).select(
        *keys, F.col(column).cast("double").alias("value")
    )
    bucket = F.signum(value) * F.rint(F.log1p(F.abs(value)) / _BUCKET_WIDTH)
    histogram = non_null.groupBy(*keys, bucket.alias("_band")).agg(
        F.count("*").alias("times"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    window = Window.partitionBy(*keys)
    cumulative = F.sum("times").over(window.orderBy("_band"))
    total = F.sum("times").over(window)
    histogram = materialize(
        histogram.withColumn(
            "_central", total.between(2 * (cumulative - F.col("times")), 2 * cumulative)
        )
    )
    # Use a null-safe join, since a regular equi-join would drop groups with a null key.
    key_aliases = {f"_key_{index}": F.col(key) for index, key in enumerate(keys)}
    median_ranges = histogram.filter("_central").groupBy(
        *(key.alias(name) for name, key in key_aliases.items())
    )
    median_ranges = materialize(
        median_ranges.agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    key_conditions = [key.eqNullSafe(F.col(name)) for name, key in key_aliases.items()]
    median_candidates = non_null.join(
        median_ranges,
        [*key_conditions, value.between(F.col("_low"), F.col("_high"))],
        "left_semi",
    )
    collapsed_counts = histogram.filter(~F.col("_central")).select(
        *keys, F.col("_low").alias("value"), "times"
    )
    return value_counts(median_candidates, keys, "value").unionByName(collapsed_counts)


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Return the keys, ``value_count`` and quantiles of each group in a :func:`value_counts` table.

    Groups of up to ``max_group_values`` rows are sorted within a single task. Larger groups use a
    distributed sort, and only the values at the quantile positions are aggregated.
    """
    keys = list(keys)
    large_groups = (
        counts.groupBy(keys)
        .agg(F.count("*").alias("_rows"), F.sum("times").alias("value_count"))
        .filter(F.col("_rows") > max_group_values)
        .drop("_rows")
    )
    if large_groups.isEmpty():
        return _local_quantiles(counts, keys, quantiles)
    large_groups = materialize(large_groups)
    small_group_quantiles = _local_quantiles(
        join_lookup(counts, large_groups, keys, "left_anti"), keys, quantiles
    )
    return small_group_quantiles.unionByName(
        _distributed_quantiles(
            join_lookup(counts, large_groups, keys, "inner"), keys, quantiles
        )
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each of ``columns`` in a single scan, omitting all-null columns."""
    counts = value_counts(
        df.unpivot([], list(columns), "name", "value"), ["name"], "value"
    )
    return {
        row["name"]: row["median"]
        for row in exact_quantiles(counts, ["name"], MEDIAN).collect()
    }


def interpolate_quantiles(
    quantiles: Mapping[str, float], value_at: Callable[[Column], Column]
) -> list[Column]:
    """Build quantile columns for ``value_count`` sorted values, using ``value_at`` to look up an integer position."""
    columns = []
    for name, probability in quantiles.items():
        position = (F.col("value_count") - 1) * float(probability)
        lower_index = F.floor(position)
        upper_index = F.ceil(position)
        low = value_at(lower_index)
        high = value_at(upper_index)
        interpolated = (upper_index - position) * low + (position - lower_index) * high
        columns.append(F.when(low == high, low).otherwise(interpolated).alias(name))
    return columns


def _local_quantiles(
    counts: DataFrame, keys: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = F.percentile("value", list(quantiles.values()), F.col("times"))
    columns = [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
    return counts.groupBy(keys).agg(F.sum("times").alias("value_count"), *columns)


def _distributed_quantiles(
    counts: DataFrame, keys: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    merged_counts = counts.groupBy(*keys, "value_count", "value").agg(
        F.sum("times").alias("times")
    )
    ranked = with_exclusive_cumsum(
        merged_counts, keys, ["value"], F.col("times"), "first_place"
    )
    columns = interpolate_quantiles(
        quantiles,
        lambda position: F.max(
            F.when(F.col("first_place") <= position, F.col("value"))
        ),
    )
    return ranked.groupBy(*keys, "value_count").agg(*columns)
