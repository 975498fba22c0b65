"""Test that small nodes skip histograms and still get the same splits as the histogram-based search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from meterspark.models import tree_splits
from meterspark.models.tree_splits import (
    ROOT_NODE,
    SPLITS_SCHEMA,
    SplitSearch,
    candidate_thresholds,
)

NUM_ROWS = 300
LABEL_GENERATORS = {
    "both signs": lambda rng: rng.normal(size=NUM_ROWS),
    "ties": lambda rng: rng.integers(0, 2, NUM_ROWS) * 0.1,
    "nearly equal": lambda rng: 1
    + rng.normal(size=NUM_ROWS) * 10.0 ** rng.integers(-13, -6, NUM_ROWS),
    "all magnitudes": lambda rng: 10.0 ** rng.integers(-20, 20, NUM_ROWS),
}


def grow_branch(label_distribution, max_weight=1, min_leaf_rows=1):
    rng = np.random.default_rng(1)
    features = {
        name: rng.integers(0, size, NUM_ROWS) * 1.0
        for name, size in zip("abcd", (1, 3, 12, 5000))
    }
    weights = rng.integers(0, max_weight, NUM_ROWS) + 1
    weighted_labels = weights * LABEL_GENERATORS[label_distribution](rng)
    scale = math.frexp(np.abs(weighted_labels).max())[1] + NUM_ROWS.bit_length()
    search = SplitSearch(
        [candidate_thresholds(values, 256) for values in features.values()],
        scale,
        min_leaf_rows,
        62,
    )
    blocks = search.blocks(
        [pa.record_batch(features | {"weight": weights, "total": weighted_labels})]
    )
    node_batches = search.placed(
        SPLITS_SCHEMA.empty_table(), np.array([ROOT_NODE]), blocks
    )
    return search.branch(pa.Table.from_batches(node_batches)).sort_by("node")


def test_small_branch_skips_histograms(monkeypatch):
    monkeypatch.setattr(
        tree_splits, "_add_points", lambda *_: pytest.fail("a histogram was built")
    )
    assert len(grow_branch("both signs")) == 297


@pytest.mark.parametrize("labels", LABEL_GENERATORS)
@pytest.mark.parametrize(
    "most_weight, min_leaf_rows", [(1, 1), (1, 7), (9, 20), (10**7, 1)]
)
def test_sort_based_splits_match_histogram_splits(
    monkeypatch, labels, most_weight, min_leaf_rows
):
    trees = []
    for sort_threshold in (0, 40, NUM_ROWS):
        monkeypatch.setattr(tree_splits, "_SORTED_POINTS", sort_threshold)
        trees.append(grow_branch(labels, most_weight, min_leaf_rows))
    assert len(trees[0]) > 5
    assert trees[0] == trees[1] == trees[2]
