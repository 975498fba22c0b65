"""Feature drift detection between training data and forecast requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.operators.features import TABLE_FEATURES, WEATHER_FEATURES
from meterspark.operators.lookup import join_lookup
from meterspark.operators.ordering import with_exclusive_cumsum
from meterspark.rules import METER_TYPES
from meterspark.sources.scratch import materialize

# Compare values to this many decimal places, since floating-point sums differ in their last digits.
DECIMALS = 6

_GROUP_KEYS = ["meter", "feature_no"]


def input_drift_report(
    training: DataFrame,
    requests: DataFrame,
    features: Sequence[str] = (*TABLE_FEATURES, *WEATHER_FEATURES),
) -> DataFrame:
    """Measure the drift between training and request values for each meter type and feature.

    ``outside_count`` is the number of request values outside the training range, where a tree cannot
    extrapolate. ``distance`` is the exact Kolmogorov-Smirnov statistic: 0 for identical distributions, 1 for
    disjoint ones. Both are null if either side has no values. Values are pre-aggregated into counts before
    the shuffle, and the sort is distributed.
    """
    counts = _value_counts(training, requests, features)
    value = F.col("value")
    train_freq = F.col("learned")
    request_freq = F.col("asked")

    def count_non_null(freq: Column) -> Column:
        return F.sum(F.when(value.isNotNull(), freq).otherwise(0))

    totals = materialize(
        counts.groupBy(_GROUP_KEYS).agg(
            count_non_null(train_freq).alias("train_count"),
            count_non_null(request_freq).alias("request_count"),
            (F.min(F.when(train_freq > 0, value)) - 10.0**-DECIMALS).alias("lowest"),
            (F.max(F.when(train_freq > 0, value)) + 10.0**-DECIMALS).alias("highest"),
        )
    )
    comparable = totals.filter(
        (F.col("train_count") > 0) & (F.col("request_count") > 0)
    )
    cdf_steps = (
        join_lookup(counts.dropna(subset="value"), comparable, _GROUP_KEYS, "inner")
        .groupBy(*_GROUP_KEYS, F.round(value, DECIMALS).alias("rounded"))
        .agg(
            F.sum(
                train_freq / F.col("train_count")
                - request_freq / F.col("request_count")
            ).alias("step"),
            F.sum(
                F.when(value.between(F.col("lowest"), F.col("highest")), 0).otherwise(
                    request_freq
                )
            ).alias("outside"),
        )
    )
    drift = (
        with_exclusive_cumsum(
            cdf_steps, _GROUP_KEYS, ["rounded"], F.col("step"), "lead"
        )
        .groupBy(_GROUP_KEYS)
        .agg(
            F.sum("outside").alias("outside_count"),
            F.least(F.max(F.abs("lead")), F.lit(1.0)).alias("distance"),
        )
    )
    feature = F.get(F.lit(list(features)), "feature_no").alias("feature")
    return totals.join(drift, _GROUP_KEYS, "left").select(
        "meter", feature, "train_count", "request_count", "outside_count", "distance"
    )


def _value_counts(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each feature ``value``, including null, in the training data (``learned``) and requests (``asked``)."""
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("feature_no", "value")
    unpivoted_dfs = [
        df.filter(F.col("meter").isin(*METER_TYPES)).select(
            "meter", F.lit(is_request).alias("is_request"), values
        )
        for df, is_request in ((training, False), (requests, True))
    ]
    counts = F.count_if(~F.col("is_request")).alias("learned"), F.count_if(
        "is_request"
    ).alias("asked")
    return materialize(
        DataFrame.union(*unpivoted_dfs).groupBy(*_GROUP_KEYS, "value").agg(*counts)
    )
