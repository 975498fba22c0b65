"""Test that operators stay correct and keep tasks small when data is skewed toward one hot key."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterspark.operators import profiles
from meterspark.operators.lookup import join_lookup, materialize_lookup
from meterspark.operators.ordering import (
    top_n_per_group,
    with_position,
    with_exclusive_cumsum,
)
from meterspark.operators.quantiles import exact_quantiles, value_counts
from meterspark.sources.literals import create_literal_df
from meterspark.sources.sizes import can_broadcast, is_estimated_small
from tests.support import (
    NO_BROADCAST,
    configured,
    get_executed_plan,
    collect_sorted_rows,
)

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.mark.parametrize("max_group_values", [0, 10, 10_000])
def test_quantiles_match_numpy_for_any_sort_strategy(spark, max_group_values):
    rng = np.random.default_rng(0)
    groups = [
        [4.0],
        [1.0, 2.0, 4.0, 10.0],
        [0.0, -0.0] * 20,
        rng.normal(size=2001),
        rng.integers(0, 30, 3000) / 4,
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ] + [(0, None), (9, None)]
    quantiles = {"lowest": 0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "highest": 1}
    with configured(spark, NO_COALESCE):
        counts_df = value_counts(
            create_literal_df(spark, rows, "key int, x double"), ["key"], "x"
        )
        actual = collect_sorted_rows(
            exact_quantiles(counts_df, ["key"], quantiles, max_group_values)
        )
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in enumerate(groups)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_positions_and_cumulative_sums_continue_across_range_partitions(spark):
    numbers_df = spark.range(1000).select(
        (999 - F.col("id")).alias("n"), (F.col("id") < 900).alias("hot")
    )
    with configured(spark, NO_COALESCE):
        assert collect_sorted_rows(
            with_position(numbers_df, ["n"], "place"), "n", "place"
        ) == [(n, n) for n in range(1000)]
        totals = collect_sorted_rows(
            with_exclusive_cumsum(numbers_df, ["hot"], ["n"], F.col("n"), "total"),
            "n",
            "total",
        )
    assert totals == [(n, sum(range(0 if n < 100 else 100, n))) for n in range(1000)]


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_key = (
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 100).cast("int")
    )
    facts_df = spark.range(0, 200_000, numPartitions=8).select(
        skewed_key.alias("key"), "id"
    )
    lookup_df = (
        spark.range(200)
        .groupBy((F.col("id") % 100).alias("key"))
        .agg(F.count("*").alias("factor"))
    )
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        totals_df = (
            join_lookup(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("id") * F.col("factor")))
        )
        assert sum(row[1] for row in totals_df.collect()) == 2 * sum(range(200_000))
        assert "skew=true" in get_executed_plan(totals_df)
        assert "Broadcast" not in get_executed_plan(totals_df)


def test_materialized_lookup_is_broadcast_based_on_actual_size(spark):
    filtered_df = spark.range(5_000_000).filter("id < 3")
    assert not can_broadcast(filtered_df)
    assert can_broadcast(materialize_lookup(filtered_df))


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        lookup_df = materialize_lookup(
            spark.range(0, 1_000_000, numPartitions=1).select(
                F.floor(F.col("id") / 1000).alias("id")
            )
        )
        assert is_estimated_small(lookup_df)
        assert "Broadcast" not in get_executed_plan(
            join_lookup(spark.range(10**6), lookup_df, ["id"])
        )


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_n_df = top_n_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2, "rank"
    )
    assert collect_sorted_rows(top_n_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_n_df)
