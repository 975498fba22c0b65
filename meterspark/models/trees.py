"""Distributed training of squared-error regression trees, following PLANET (Panda et al., 2009).

Examples are binned once and stored in blocks. If most are duplicates, they are aggregated into weighted points.
The root and all other large nodes are split using histograms aggregated by Spark, one pass per level. A single
shuffle then groups the points of each small node, and its entire subtree is grown within one task.
Both strategies find identical splits. Only large nodes require passes, regardless of the number of leaves.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterspark.models.shared_arrays import opened, shared
from meterspark.models.tree_splits import (
    BLOCKS_SCHEMA,
    HISTOGRAM_KEYS,
    FITTED_SPLITS_SCHEMA,
    HISTOGRAM_SCHEMA,
    NODE_BLOCKS_SCHEMA,
    ROOT_NODE,
    SPLITS_SCHEMA,
    HISTOGRAM_SUM_COLUMNS,
    FIXED_POINT_BITS,
    BLOCKS_WITH_TOTAL_SCHEMA,
    TreeRouter,
    SplitSearch,
    get_child_stats,
    candidate_thresholds,
    child_node_ids,
    lists_to_matrix,
    concat_tree_splits,
)
from meterspark.sources.files import SharedPath
from meterspark.sources.scratch import ScratchScope

# Maximum depth at which node IDs still fit in 64 bits.
MAX_DEPTH = 62
# Approximate number of points sampled, by hash, to compute the candidate thresholds.
THRESHOLD_SAMPLE_SIZE = 2**16
# Maximum number of bins (32 bytes each) that a task aggregates at once. Levels with more take multiple passes.
BINS_PER_PASS = 2**22
# Nodes use distributed splitting until they hold at most this fraction of the points, so every core gets subtrees.
BRANCH_SHARE = 1 / 16
# Nodes with at most this many points don't justify a separate pass.
SMALL_DATASET_POINTS = 2**17

_FLOAT32_MAX = 3.4e38


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters and size limits for tree training.

    Attributes:
        min_leaf_rows: Minimum number of training rows per leaf.
        max_depth: Maximum depth, up to 62. A lower value caps the model size at ``2 ** max_depth`` leaves.
        max_bins: Maximum number of bins into which the candidate thresholds divide a feature.
        seed: Seed for sampling the candidate thresholds.
        branch_points: Maximum number of points in a subtree grown by a single task. Only affects performance.
        max_leaves: Maximum number of leaves. Every executor holds the tree, at 26 bytes per leaf, so a fit
            that could exceed this limit is rejected.
    """

    min_leaf_rows: int = 100
    max_depth: int = MAX_DEPTH
    max_bins: int = 256
    seed: int = 0
    branch_points: int = 2**20
    max_leaves: int = 2**25

    def __post_init__(self) -> None:
        if (
            self.min_leaf_rows < 1
            or self.max_bins < 2
            or not 0 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"a tree needs a row per leaf, two bins, and a depth from 0 to {MAX_DEPTH}"
            )


@dataclass(frozen=True)
class Tree:
    """A fitted regression tree. Each leaf predicts the mean label of its training rows.

    Attributes:
        splits: One row per internal node, sorted by node ID.
        mean: The mean of all labels.
    """

    splits: pa.Table
    mean: float
    input_count: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        input_cols: Sequence[str],
        label: Column,
        row_count: int,
        settings: TreeSettings,
    ) -> Tree:
        """Fit a tree that predicts ``label`` on all ``row_count`` examples. Features and labels must be finite.

        Raises ``ValueError`` before any splitting starts if the tree could exceed ``max_leaves``.
        """
        return cls.fit_each(
            examples, input_cols, label, row_count, settings, [settings.min_leaf_rows]
        )[0]

    @classmethod
    def fit_each(
        cls,
        examples: DataFrame,
        input_cols: Sequence[str],
        label: Column,
        row_count: int,
        settings: TreeSettings,
        leaf_sizes: Sequence[int],
    ) -> list[Tree]:
        """Like :meth:`fit`, with one tree per ``min_leaf_rows`` value. They share the binned data and most passes."""
        settings = replace(settings, min_leaf_rows=min(leaf_sizes))
        with ScratchScope(examples.sparkSession) as scratch:
            dataset = BinnedDataset.of(examples, input_cols, label, settings, scratch)
            if (
                min(
                    dataset.count,
                    row_count // settings.min_leaf_rows,
                    2**settings.max_depth,
                )
                > settings.max_leaves
            ):
                min_rows = row_count // settings.max_leaves + 1
                raise ValueError(
                    f"the tree could exceed max_leaves; raise that, or set min_leaf_rows to {min_rows}"
                )
            searches = [
                replace(dataset.search, min_leaf_rows=size) for size in leaf_sizes
            ]
            tree_splits = _grow_trees(
                dataset.blocks, searches, settings.branch_points, _PartialTree()
            )
            return [
                cls(splits, dataset.label_sum / row_count, len(input_cols))
                for splits in tree_splits
            ]

    def with_output(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        output_col: str,
        mask: Column | bool = True,
    ) -> DataFrame:
        """Add the prediction as ``output_col``. It is not meaningful where a feature is null or ``mask`` isn't true."""
        return df.withColumn(
            output_col,
            predict_sum(self.routers, prepare_tree_inputs(df, input_cols), mask),
        )

    @cached_property
    def routers(self) -> Broadcast:
        """The broadcast tree, cached so that it is reused across streaming micro-batches."""
        return broadcast_routers([self])

    @property
    def leaf_count(self) -> int:
        return len(self.splits) + 1

    @property
    def depth(self) -> int:
        return int(self.splits["node"].to_numpy().max(initial=0)).bit_length()

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the reduction in squared training error; all 0 if the tree has no splits."""
        gains = np.bincount(
            self.splits["input"].to_numpy(),
            self.splits["gain"].to_numpy(),
            self.input_count,
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.splits).write.parquet(f"{path}/splits")
        metadata = {"mean": self.mean, "input_count": self.input_count}
        SharedPath(spark, f"{path}/tree.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tree:
        splits = (
            spark.read.schema(from_arrow_schema(FITTED_SPLITS_SCHEMA))
            .parquet(f"{path}/splits")
            .toArrow()
        )
        return cls(
            splits.sort_by("node"),
            **json.loads(SharedPath(spark, f"{path}/tree.json").read_text()),
        )


@dataclass(frozen=True)
class BinnedDataset:
    """Training data stored as ``count`` points in a scratch table of binned ``blocks``, with its split search."""

    blocks: DataFrame
    search: SplitSearch
    count: int
    label_sum: float

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        input_cols: Sequence[str],
        label: Column,
        settings: TreeSettings,
        scratch: ScratchScope,
    ) -> BinnedDataset:
        names = [f"input_{index}" for index in range(len(input_cols))]
        features = [
            feature.alias(name)
            for name, feature in zip(names, prepare_tree_inputs(examples, input_cols))
        ]
        points = examples.select(
            *features, F.lit(1).alias("weight"), label.cast("double").alias("total")
        )
        stats_exprs = F.count("*"), F.max(F.abs("total"))
        # Spark doesn't generate code for the argument of approx_count_distinct, so compute the hash beforehand.
        hashed = points.select("total", F.xxhash64(*names).alias("hash"))
        count, max_abs_total, distinct_count = hashed.agg(
            *stats_exprs, F.approx_count_distinct("hash")
        ).first()
        with ScratchScope(examples.sparkSession) as unbinned_scratch:
            # Aggregating duplicates costs a shuffle, which pays off if it halves the number of points
            # or might show that the tree stays within max_leaves.
            if (
                2 * distinct_count <= count
                or count // settings.min_leaf_rows > settings.max_leaves
            ):
                sums = (F.sum(name).alias(name) for name in ("weight", "total"))
                points = unbinned_scratch.materialize(points.groupBy(names).agg(*sums))
                count, max_abs_total = points.agg(*stats_exprs).first()
                distinct_count = count
            thresholds = _compute_thresholds(
                points.select(names), min(distinct_count, count), settings
            )
            scale = math.frexp(max_abs_total)[1] + count.bit_length()
            search = SplitSearch(
                thresholds, scale, settings.min_leaf_rows, settings.max_depth
            )
            packed = points.select(F.array(*points.columns).alias("point"))
            blocks = scratch.materialize(
                packed.mapInArrow(
                    search.totalled_blocks, from_arrow_schema(BLOCKS_WITH_TOTAL_SCHEMA)
                )
            )
            label_sum = math.ldexp(
                blocks.agg(F.sum("total")).first()[0], scale - FIXED_POINT_BITS
            )
            return cls(blocks.select(BLOCKS_SCHEMA.names), search, count, label_sum)


def broadcast_routers(trees: Sequence[Tree]) -> Broadcast:
    """Broadcast the trees as plain arrays that any worker can read."""
    routers = (TreeRouter.of(tree.splits, "mean", tree.mean) for tree in trees)
    return SparkContext.getOrCreate().broadcast(
        [tuple(map(shared, router)) for router in routers]
    )


def predict_sum(
    routers: Broadcast, features: Sequence[Column], mask: Column | bool
) -> Column:
    """Sum the predictions of the trees from :func:`broadcast_routers`. Rows where ``mask`` isn't true get 0."""
    trees = []

    @F.arrow_udf("double")
    def predict(batch_mask: pa.Array, batch: pa.Array) -> pa.Array:
        predictions = np.zeros(len(batch_mask))
        indices = np.flatnonzero(batch_mask.fill_null(False))
        if len(indices):
            if not trees:
                trees.extend(
                    TreeRouter(*map(opened, arrays)) for arrays in routers.value
                )
            selected = lists_to_matrix(batch).take(indices, axis=0)
            predictions[indices] = sum(
                tree.outputs[tree.leaves(selected)] for tree in trees
            )
        return pa.array(predictions)

    # Spark passes a single array column to a UDF much faster than one column per feature.
    return predict(F.lit(mask), F.array(*features))


def predict_by_key(
    routers: Mapping[int, Broadcast], model_key: Column, features: Sequence[Column]
) -> Column:
    """Like :func:`predict_sum`, using the routers selected by each row's ``model_key``. Unmatched rows get 0."""
    trees_by_key = {}

    @F.arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(batch)
        predictions = np.zeros(len(batch))
        for key, broadcast in routers.items():
            if len(indices := np.flatnonzero(matrix[:, -1] == key)):
                if key not in trees_by_key:
                    trees_by_key[key] = [
                        TreeRouter(*map(opened, arrays)) for arrays in broadcast.value
                    ]
                selected = matrix.take(indices, axis=0)
                predictions[indices] = sum(
                    tree.outputs[tree.leaves(selected)] for tree in trees_by_key[key]
                )
        return pa.array(predictions)

    return predict(
        F.array(*features, F.coalesce(model_key.cast("double"), F.lit(math.nan)))
    )


def predict_over_input_values(
    routers: Broadcast,
    features: Sequence[Column],
    feature_index: int,
    values: Sequence[float],
) -> Column:
    """Return an array of :func:`predict_sum` results, substituting each of ``values`` at ``feature_index``."""
    trees = []

    @F.arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        if not trees:
            trees.extend(TreeRouter(*map(opened, arrays)) for arrays in routers.value)
        matrix = lists_to_matrix(batch).repeat(len(values), axis=0)
        matrix[:, feature_index] = np.tile(values, len(batch))
        predictions = sum(tree.outputs[tree.leaves(matrix)] for tree in trees)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(values), predictions
        )

    return predict(F.array(*features))


def prepare_tree_inputs(df: DataFrame, input_cols: Sequence[str]) -> list[Column]:
    """Return the feature columns with nulls replaced by 0 and doubles rounded to single precision.

    Means of the same values can differ in the last bit depending on summation order, which must not affect splits.
    """
    dtypes = dict(df.dtypes)

    def prepare_column(name: str) -> Column:
        value = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        clipped = F.least(F.greatest(value, F.lit(-_FLOAT32_MAX)), F.lit(_FLOAT32_MAX))
        return (
            clipped.cast("float").cast("double") if dtypes[name] == "double" else value
        )

    return list(map(prepare_column, input_cols))


def _compute_thresholds(
    df: DataFrame, distinct_count: int, settings: TreeSettings
) -> list[np.ndarray]:
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(settings.seed), *df.columns), F.lit(distinct_count)
    )
    # Avoid a filter: Spark would inline every feature expression into it and rescale the columns for each component.
    sampled_rows = F.inline(
        F.when(hash_bucket < THRESHOLD_SAMPLE_SIZE, F.array(F.struct(*df.columns)))
    )
    sample = df.select(sampled_rows).distinct().toArrow()
    return [
        candidate_thresholds(column.to_numpy(), settings.max_bins)
        for column in sample.columns
    ]


class _PartialTree(NamedTuple):
    """The ``splits`` found by the distributed passes so far, and the ``large`` and ``small`` nodes left to split."""

    splits: pa.Table = SPLITS_SCHEMA.empty_table()
    large: np.ndarray = np.array([ROOT_NODE])
    small: np.ndarray = np.empty(0, np.int64)

    @property
    def points(self) -> int:
        return get_child_stats(self.splits[:1], "points").sum()

    @property
    def large_share(self) -> float:
        """The fraction of points that belong to large nodes."""
        sizes = get_child_stats(self.splits, "points")[
            np.isin(child_node_ids(self.splits), self.large)
        ]
        return sizes.sum() / self.points if len(self.splits) else 1.0

    def deepened(self, level_splits: pa.Table, branch_points: int) -> _PartialTree:
        tree = self._replace(splits=pa.concat_tables([self.splits, level_splits]))
        max_points = min(
            branch_points, max(SMALL_DATASET_POINTS, BRANCH_SHARE * tree.points)
        )
        nodes = child_node_ids(level_splits)
        is_large = get_child_stats(level_splits, "points") > max_points
        return tree._replace(
            large=nodes[is_large], small=np.append(self.small, nodes[~is_large])
        )


def grow_tree(blocks: DataFrame, search: SplitSearch, branch_points: int) -> pa.Table:
    """Grow a tree on the binned blocks and return all of its splits, sorted by node ID."""
    return _grow_trees(blocks, [search], branch_points, _PartialTree())[0]


def _grow_trees(
    blocks: DataFrame,
    searches: Sequence[SplitSearch],
    branch_points: int,
    tree: _PartialTree,
) -> list[pa.Table]:
    """Complete ``tree`` once per search. Searches differ in leaf size and share passes until their splits diverge."""
    base_search, active_blocks, active_share = searches[0], blocks, 1.0
    nodes_per_pass = max(1, BINS_PER_PASS // base_search.offsets[-1])
    with ScratchScope(blocks.sparkSession) as scratch:
        while len(tree.large) and tree.large[0] < 2**base_search.max_depth:
            # Filter to the remaining large nodes so that an unbalanced tree doesn't need a full scan per level.
            if (
                3 * tree.large_share < active_share
                and active_share * tree.points > branch_points
            ):
                remaining = active_blocks.mapInArrow(
                    partial(base_search.within, tree.splits, tree.large), blocks.schema
                )
                active_blocks, active_share = (
                    scratch.materialize(remaining),
                    tree.large_share,
                )
            batches = np.split(
                tree.large, range(nodes_per_pass, len(tree.large), nodes_per_pass)
            )
            splits = pa.concat_tables(
                _split_large_nodes(active_blocks, searches, tree.splits, nodes)
                for nodes in batches
            )
            trees = [
                tree.deepened(level.sort_by("node"), branch_points)
                for level in _group_splits_by_tree(splits, len(searches))
            ]
            if any(variant.splits != trees[0].splits for variant in trees[1:]):
                return [
                    _grow_trees(blocks, [search], branch_points, variant)[0]
                    for search, variant in zip(searches, trees)
                ]
            tree = trees[0]
    small_nodes = tree.small[tree.small < 2**base_search.max_depth]
    top_splits = tree.splits.select(FITTED_SPLITS_SCHEMA.names)
    if not len(small_nodes):
        return [top_splits] * len(searches)
    subtrees = _group_splits_by_tree(
        _grow_subtrees(blocks, searches, tree.splits, small_nodes), len(searches)
    )
    return [
        pa.concat_tables([top_splits, subtree_splits]).sort_by("node")
        for subtree_splits in subtrees
    ]


def _group_splits_by_tree(splits: pa.Table, tree_count: int) -> list[pa.Table]:
    tree_ids, splits = splits["tree"].to_numpy(), splits.drop_columns("tree")
    return (
        [splits]
        if tree_count == 1
        else [splits.filter(tree_ids == tree_id) for tree_id in range(tree_count)]
    )


def _split_large_nodes(
    blocks: DataFrame,
    searches: Sequence[SplitSearch],
    top_splits: pa.Table,
    nodes: np.ndarray,
) -> pa.Table:
    """Split ``nodes`` in one pass. Each node's group has one row per feature and bin, regardless of its point count."""
    partials = blocks.mapInArrow(
        partial(searches[0].partial_histograms, top_splits, nodes),
        from_arrow_schema(HISTOGRAM_SCHEMA),
    )
    histograms = (
        partials.repartition("node")
        .groupBy(*HISTOGRAM_KEYS)
        .agg(*(F.sum(name).alias(name) for name in HISTOGRAM_SUM_COLUMNS))
    )

    def find_best_split(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("input", "ascending"), ("bin", "ascending")])
        return concat_tree_splits(
            [search.best_splits(histogram) for search in searches]
        )

    return (
        histograms.groupBy("node")
        .applyInArrow(
            find_best_split, from_arrow_schema(SPLITS_SCHEMA).add("tree", "short")
        )
        .toArrow()
    )


def _grow_subtrees(
    blocks: DataFrame,
    searches: Sequence[SplitSearch],
    top_splits: pa.Table,
    nodes: np.ndarray,
) -> pa.Table:
    """Return the splits of the subtrees rooted at these small nodes. Points in unsplit large nodes aren't shuffled."""

    def grow_subtree(group: pa.Table) -> pa.Table:
        return concat_tree_splits([search.branch(group) for search in searches])

    node_blocks = blocks.mapInArrow(
        partial(searches[0].placed, top_splits, nodes),
        from_arrow_schema(NODE_BLOCKS_SCHEMA),
    )
    return (
        node_blocks.groupBy("node")
        .applyInArrow(
            grow_subtree, from_arrow_schema(FITTED_SPLITS_SCHEMA).add("tree", "short")
        )
        .toArrow()
    )
