"""Fitted trees match a brute-force search, whether node splitting is distributed or local to a task."""

import pickle
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterspark.models.tree_splits import (
    ROOT_NODE,
    SPLITS_SCHEMA,
    SplitSearch,
    candidate_thresholds,
)
from meterspark.models.trees import Tree, TreeSettings, broadcast_routers
from meterspark.sources.literals import create_literal_df
from tests.support import get_executed_plan, written_plans

FEATURE_COLUMNS = ["a", "b", "c"]


def generate_random_examples(num_rows):
    """Generate integer features with many ties and duplicates, and both positive and negative labels."""
    rng = np.random.default_rng(num_rows)
    features = rng.integers(0, [3, 12, 200], (num_rows, 3))
    return features, features @ [400, -70, 3] + rng.integers(-300, 300, num_rows)


def create_examples_df(spark, features, labels):
    rows = [
        (index, *row)
        for index, row in enumerate(np.column_stack([features, labels]).tolist())
    ]
    return create_literal_df(
        spark, rows, "number int, a int, b long, c double, label double"
    )


def compute_brute_force_predictions(features, labels, min_leaf_rows, remaining_depth):
    """Return each example's leaf mean, evaluating every split of every feature in exact arithmetic."""

    def score_split(*masks):
        return sum(
            Fraction(int(labels[mask].sum()) ** 2, int(mask.sum())) for mask in masks
        )

    candidate_splits = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if remaining_depth
        and min_leaf_rows <= left.sum() <= len(labels) - min_leaf_rows
    ]
    best_split = max(
        valid_splits, key=lambda left: score_split(left, ~left), default=None
    )
    predictions = np.full(len(labels), labels.mean())
    if best_split is not None and score_split(best_split, ~best_split) > score_split(
        best_split | ~best_split
    ):
        for mask in (best_split, ~best_split):
            predictions[mask] = compute_brute_force_predictions(
                features[mask], labels[mask], min_leaf_rows, remaining_depth - 1
            )
    return predictions


@pytest.mark.parametrize("min_leaf_rows, max_depth", [(1, 62), (7, 62), (3, 2), (1, 0)])
def test_tree_matches_brute_force_search(spark, min_leaf_rows, max_depth):
    features, labels = generate_random_examples(400)
    examples_df = create_examples_df(spark, features, labels)
    settings = TreeSettings(min_leaf_rows, max_depth, branch_points=150)
    tree = Tree.fit(examples_df, FEATURE_COLUMNS, F.col("label"), len(labels), settings)
    predictions = (
        tree.with_output(examples_df, FEATURE_COLUMNS, "output")
        .toArrow()
        .sort_by("number")["output"]
    )
    np.testing.assert_allclose(
        predictions,
        compute_brute_force_predictions(features, labels, min_leaf_rows, max_depth),
        atol=1e-9,
    )


def test_distributed_and_task_local_splitting_produce_same_tree(spark, tmp_path):
    examples_df = create_examples_df(spark, *generate_random_examples(2000))
    label = F.sin("label") + F.col("label") / 100
    distributed_tree, task_local_tree = (
        Tree.fit(
            examples_df,
            FEATURE_COLUMNS,
            label,
            2000,
            TreeSettings(5, max_depth=4, max_bins=16, branch_points=branch_points),
        )
        for branch_points in (1, 2000)
    )
    task_local_tree.save(spark, str(tmp_path))
    assert distributed_tree.leaf_count == 16
    assert distributed_tree == task_local_tree == Tree.load(spark, str(tmp_path))


def test_pure_nodes_are_not_split(spark):
    df = spark.range(3000).withColumn("x", F.floor(F.sqrt("id")))
    label = F.when(F.col("x") < 50, 0.1).otherwise(0.7)
    tree = Tree.fit(df, ["x"], label, 3000, TreeSettings(1, branch_points=20))
    assert (tree.splits["threshold"].to_pylist(), tree.importances) == ([49.5], [1])


def test_extreme_labels_do_not_reduce_precision_of_other_predictions(spark):
    label = (
        F.when(F.col("id") == 77, 1e17)
        .when(F.col("id") == 150, -1e25)
        .otherwise(F.sin("id"))
    )
    df = spark.range(200).withColumn("label", label)
    tree = Tree.fit(df, ["id"], F.col("label"), 200, TreeSettings(1, branch_points=100))
    predictions = tree.with_output(df, ["id"], "output").toArrow()
    np.testing.assert_allclose(
        predictions["output"], predictions["label"], rtol=1e-12, atol=1e-12
    )


def test_fit_rejects_oversized_tree_and_suggests_min_leaf_rows(spark):
    with pytest.raises(ValueError, match="min_leaf_rows to 4"):
        Tree.fit(
            spark.range(100),
            ["id"],
            F.col("id"),
            100,
            TreeSettings(min_leaf_rows=1, max_leaves=30),
        )


def test_thresholds_are_midpoints_forming_equal_frequency_bins():
    assert candidate_thresholds(np.array([4.0, 1.0, 1.0, 2.0]), 3).tolist() == [1.5, 3]
    assert candidate_thresholds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert candidate_thresholds(np.array([0.0, 1, 2, *[3] * 97]), 2).tolist() == [2.5]
    assert candidate_thresholds(np.ones(5), 2).tolist() == []


def test_task_preaggregates_points_in_blocks_and_emits_one_row_per_bin():
    num_points = 400_000
    search = SplitSearch([np.arange(9) + 0.5], scale=20, min_leaf_rows=1, max_depth=3)
    points = pa.record_batch(
        {
            "x": np.arange(num_points) % 10,
            "weight": np.full(num_points, 2),
            "total": np.ones(num_points),
        }
    )
    blocks = list(
        search.blocks(
            points[start : start + 10_000] for start in range(0, num_points, 10_000)
        )
    )
    histograms = pa.Table.from_batches(
        search.partial_histograms(
            SPLITS_SCHEMA.empty_table(), np.array([ROOT_NODE]), blocks
        )
    )
    assert sum(map(len, blocks)) < num_points / 100
    assert histograms["weight"].to_pylist() == [num_points // 5] * 10


def test_multi_pass_level_produces_same_splits_as_single_pass(spark, monkeypatch):
    examples_df = create_examples_df(spark, *generate_random_examples(500))
    settings = TreeSettings(5, max_depth=2, branch_points=1)
    single_pass_tree = Tree.fit(
        examples_df, FEATURE_COLUMNS, F.col("label"), 500, settings
    )
    monkeypatch.setattr("meterspark.models.trees.BINS_PER_PASS", 1)
    assert (
        Tree.fit(examples_df, FEATURE_COLUMNS, F.col("label"), 500, settings)
        == single_pass_tree
    )


@pytest.mark.parametrize("different, shuffled", [(1000, False), (10, True)])
def test_fit_shuffles_to_aggregate_examples_only_when_most_are_duplicates(
    spark, different, shuffled
):
    df = spark.range(1000).withColumn("x", F.col("id") % different)
    with written_plans() as plans:
        tree = Tree.fit(
            df, ["x"], F.col("x"), 1000, TreeSettings(1, max_depth=1, max_bins=1000)
        )
    assert any("Exchange" in plan for plan in plans) == shuffled
    assert tree.splits["threshold"].to_pylist() == [different / 2 - 0.5]


def test_unbalanced_tree_is_unchanged_when_passes_skip_inactive_points(spark):
    df, label = spark.range(200), F.pow(1.07, "id")
    with written_plans() as plans:
        distributed_tree = Tree.fit(
            df, ["id"], label, 200, TreeSettings(1, branch_points=20)
        )
    assert len(plans) > 1
    assert distributed_tree == Tree.fit(df, ["id"], label, 200, TreeSettings(1))


@pytest.mark.parametrize(
    "leaf_sizes", [(2, 5, 40), (1, 190, 300)], ids=["tops agree", "tops differ"]
)
def test_fit_each_materializes_points_once_and_matches_brute_force_search(
    spark, leaf_sizes
):
    features, labels = generate_random_examples(400)
    examples_df = create_examples_df(spark, features, labels)
    with written_plans() as plans:
        trees = Tree.fit_each(
            examples_df,
            FEATURE_COLUMNS,
            F.col("label"),
            400,
            TreeSettings(),
            leaf_sizes,
        )
    assert len(plans) == 1
    for leaf_size, tree in zip(leaf_sizes, trees, strict=True):
        predictions = (
            tree.with_output(examples_df, FEATURE_COLUMNS, "output")
            .toArrow()
            .sort_by("number")["output"]
        )
        np.testing.assert_allclose(
            predictions,
            compute_brute_force_predictions(features, labels, leaf_size, 62),
            atol=1e-9,
        )


def test_scoring_passes_features_as_one_array_with_nulls_as_zero(spark):
    tree = Tree.fit(
        spark.range(-2, 3).withColumn("x", F.lit(1)),
        ["x", "id"],
        F.col("id"),
        5,
        TreeSettings(1),
    )
    scored_df = tree.with_output(
        create_literal_df(spark, [(None, 2), (1, None)], "x int, id long"),
        ["x", "id"],
        "output",
    )
    assert re.search(r"output\(true, array\(", get_executed_plan(scored_df))
    assert {row["id"]: row["output"] for row in scored_df.collect()} == {2: 2, None: 0}


def test_large_tree_is_not_copied_to_each_worker(spark):
    num_leaves = 2**18
    nodes = np.arange(1, num_leaves)
    node_widths = num_leaves >> np.log2(nodes).astype(int)
    midpoints = (nodes + 0.5) * node_widths - num_leaves
    splits = {"node": nodes, "input": 0 * nodes, "threshold": midpoints - 0.5}
    tree = Tree(
        pa.table(splits | {"left_mean": midpoints - 1, "right_mean": midpoints}), 0.0, 1
    )
    assert len(pickle.dumps(broadcast_routers([tree]).value)) < 3 * num_leaves
    predictions = tree.with_output(
        spark.range(0, num_leaves, 7), ["id"], "output"
    ).toArrow()
    assert predictions["output"].to_pylist() == predictions["id"].to_pylist()


def test_fit_scans_examples_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(1000, numPartitions=2).mapInArrow(count_rows, "id long")
    tree = Tree.fit(df, ["id"], F.col("id") - 600, 1000, TreeSettings(max_depth=1))
    assert rows_read.value == 3000
    assert (tree.mean, tree.splits["threshold"].to_pylist()) == (-100.5, [499.5])


def test_threshold_sampling_evaluates_common_subexpressions_once(spark, monkeypatch):
    scaled_df = spark.range(100).select(F.sqrt("id").alias("scaled"))
    features_df = scaled_df.select(
        *(
            (F.col("scaled") * factor).alias(name)
            for factor, name in enumerate(FEATURE_COLUMNS, 2)
        )
    )
    plans = []
    original_to_arrow = type(features_df).toArrow
    monkeypatch.setattr(
        type(features_df),
        "toArrow",
        lambda df: plans.append(get_executed_plan(df)) or original_to_arrow(df),
    )
    Tree.fit(features_df, FEATURE_COLUMNS, F.col("a"), 100, TreeSettings(max_depth=0))
    assert [plan.count("SQRT") for plan in plans] == [1]
