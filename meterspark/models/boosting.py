"""Ensembles of shallow, gradient-boosted regression trees, trained on a shared binned dataset."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterspark.models.tree_splits import FITTED_SPLITS_SCHEMA, get_child_stats
from meterspark.models.trees import (
    BinnedDataset,
    Tree,
    TreeSettings,
    grow_tree,
    prepare_tree_inputs,
    broadcast_routers,
    predict_sum,
)
from meterspark.sources.files import SharedPath
from meterspark.sources.scratch import ScratchScope

# Training makes over a hundred cheap passes, so use large partitions to amortize task overhead.
POINTS_PER_TASK = 2**20
# Materialize the residuals at this interval, so that a tree's cost doesn't grow with the number of earlier trees.
TREES_PER_REWRITE = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for an ensemble of ``trees``, each correcting a ``learning_rate`` fraction of the residuals.

    The trees are intentionally shallow: the ensemble's capacity comes from their number. The other
    settings apply to each individual tree.
    """

    min_leaf_rows: int = 100
    max_depth: int = 7
    max_bins: int = 256
    seed: int = 0
    trees: int = 20
    learning_rate: float = 0.5

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 < self.learning_rate <= 2:
            raise ValueError(
                "an ensemble needs a tree, and a learning rate above 0 and at most 2"
            )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted ensemble that predicts the sum of its trees' outputs."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        inputs: Sequence[str],
        label: Column,
        row_count: int,
        settings: BoostingSettings,
    ) -> BoostedTrees:
        """Fit ``label`` on all ``row_count`` examples. Inputs must be finite. The first tree has no shrinkage."""
        tree_settings = TreeSettings(
            settings.min_leaf_rows, settings.max_depth, settings.max_bins, settings.seed
        )
        with ScratchScope(examples.sparkSession) as scratch:
            dataset = BinnedDataset.of(examples, inputs, label, tree_settings, scratch)
            num_partitions = math.ceil(dataset.count / POINTS_PER_TASK)
            blocks, num_subtracted = dataset.blocks.coalesce(num_partitions), 0
            splits = grow_tree(blocks, dataset.search, tree_settings.branch_points)
            trees = [Tree(splits, dataset.label_sum / row_count, len(inputs))]
            while len(trees) < settings.trees and len(splits):
                compute_residuals = partial(
                    dataset.search.residuals,
                    [tree.splits for tree in trees[num_subtracted:]],
                )
                residuals = blocks.mapInArrow(compute_residuals, blocks.schema)
                if len(trees) % TREES_PER_REWRITE == 0:
                    residuals = blocks = scratch.materialize(residuals).coalesce(
                        num_partitions
                    )
                    num_subtracted = len(trees)
                output_bound = row_count * sum(
                    np.abs(get_child_stats(tree.splits, "mean")).max() for tree in trees
                )
                splits = _fit_residual_tree(
                    residuals,
                    dataset.search,
                    output_bound,
                    tree_settings.branch_points,
                    settings.learning_rate,
                )
                trees.append(Tree(splits, 0.0, len(inputs)))
        # Once a tree finds no split, later trees can't find one either, so pad the ensemble with empty trees.
        trees += [Tree(splits, 0.0, len(inputs))] * (settings.trees - len(trees))
        return cls(trees)

    def with_output(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        output_col: str,
        condition: Column | bool = True,
    ) -> DataFrame:
        """Add the prediction as ``output_col``. It is undefined for rows that have a null input or fail ``condition``."""
        return df.withColumn(
            output_col,
            predict_sum(self.routers, prepare_tree_inputs(df, inputs), condition),
        )

    @cached_property
    def routers(self) -> Broadcast:
        return broadcast_routers(self.trees)

    @property
    def leaf_count(self) -> int:
        return sum(tree.leaf_count for tree in self.trees)

    @property
    def importances(self) -> list[float]:
        """Each input's share of the reduction in squared training error; all 0 if there are no splits."""
        return replace(self.trees[0], splits=self._all_splits()).importances

    def save(self, spark: SparkSession, path: str) -> None:
        tree_ids = np.arange(len(self.trees)).repeat(
            [len(tree.splits) for tree in self.trees]
        )
        splits = self._all_splits().append_column("tree", pa.array(tree_ids))
        spark.createDataFrame(splits).write.parquet(f"{path}/splits")
        metadata = [
            {"mean": tree.mean, "input_count": tree.input_count} for tree in self.trees
        ]
        SharedPath(spark, f"{path}/trees.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        metadata = json.loads(SharedPath(spark, f"{path}/trees.json").read_text())
        all_splits = (
            spark.read.schema(
                from_arrow_schema(FITTED_SPLITS_SCHEMA).add("tree", "long")
            )
            .parquet(f"{path}/splits")
            .toArrow()
        )
        splits_by_tree = (
            all_splits.filter(pc.field("tree") == tree_id).drop_columns("tree")
            for tree_id in range(len(metadata))
        )
        return cls(
            [
                Tree(splits.sort_by("node"), **tree_metadata)
                for splits, tree_metadata in zip(splits_by_tree, metadata)
            ]
        )

    def _all_splits(self) -> pa.Table:
        return pa.concat_tables(tree.splits for tree in self.trees).combine_chunks()


def _fit_residual_tree(
    residuals: DataFrame,
    base_search: SplitSearch,
    output_bound: float,
    branch_points: int,
    learning_rate: float,
) -> pa.Table:
    """Fit a tree to the residuals and return its splits, scaled by ``learning_rate``.

    ``output_bound`` is an upper bound on the total absolute difference between the residuals and the labels.
    """
    scale = max(base_search.scale, math.frexp(output_bound)[1]) + 1
    try:
        splits = grow_tree(
            residuals.persist(), replace(base_search, scale=scale), branch_points
        )
    finally:
        residuals.unpersist()
    # Gains are relative to their root's scale, so convert them to the first tree's scale to make them additive.
    factors = {
        "left_mean": learning_rate,
        "right_mean": learning_rate,
        "gain": learning_rate
        * (2 - learning_rate)
        * 4.0 ** (scale - base_search.scale),
    }
    return pa.table(
        [
            pc.multiply(splits[name], factors.get(name, 1))
            for name in FITTED_SPLITS_SCHEMA.names
        ],
        FITTED_SPLITS_SCHEMA,
    )
