"""Numerical routines for regression trees: histograms of binned examples, split finding and tree traversal.

Node IDs follow binary heap indexing: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.
Labels are summed in fixed point, so splits don't depend on summation order. Each node has its own ``scale``,
the exponent of a power of two that bounds its sums, so an outlier label only costs precision in nodes containing it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_NODE = 1
FIXED_POINT_BITS = 61

# A point aggregates examples with identical features: ``weight`` is their count and ``total`` is their label sum.
# ``mass`` is an upper bound on the sum of the points' absolute totals.
HISTOGRAM_SUM_COLUMNS = ("points", "weight", "total", "mass")
HISTOGRAM_KEYS = ("node", "scale", "input", "bin")
HISTOGRAM_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*HISTOGRAM_KEYS, *HISTOGRAM_SUM_COLUMNS)]
)
SPLITS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "node",
            "input",
            "left_points",
            "right_points",
            "left_scale",
            "right_scale",
        )
    ]
    + [
        (name, pa.float64())
        for name in ("threshold", "gain", "left_mean", "right_mean")
    ]
)
# The split columns retained in a fitted tree.
FITTED_SPLITS_SCHEMA = pa.schema(
    map(
        SPLITS_SCHEMA.field,
        ("node", "input", "threshold", "gain", "left_mean", "right_mean"),
    )
)
# Each row packs many binned points into a binary block, so a scan costs Spark little more than copying bytes.
BLOCKS_SCHEMA = pa.schema([("points", pa.binary())])
BLOCKS_WITH_TOTAL_SCHEMA = pa.schema([*BLOCKS_SCHEMA, ("total", pa.int64())])
NODE_BLOCKS_SCHEMA = pa.schema(
    [("node", pa.int64()), ("scale", pa.int64()), *BLOCKS_SCHEMA]
)

Batches = Iterator[pa.RecordBatch]

# Spark reads thousands of rows per batch, so limit each block to a few kilobytes.
_BLOCK_BYTES = 2**11
_POINT_BATCH_SIZE = 2**14
# Nodes with at most this many points are presorted by every feature, once for their entire subtree.
_SORTED_POINTS = 2**15
# Means that agree in this many leading bits differ only by rounding error.
_MEAN_BITS = 40
# Upper bound on the rounding error in the square root of a gain, including when the true gain is zero.
_ROUNDING_TOLERANCE = 2.0 ** (FIXED_POINT_BITS - _MEAN_BITS + 3)


class TreeRouter(NamedTuple):
    """Routes rows to the leaves of a tree built from a :data:`SPLITS_SCHEMA` table.

    Slots ``2i`` and ``2i + 1`` are the left and right children of split ``i``.

    Attributes:
        onward: The split index of the node in each slot, or ``~n`` for leaf ``n``. The last slot is the root.
        outputs: The output value of each leaf, such as its mean label.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    onward: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(cls, splits: pa.Table, measure: str, root_value: float) -> TreeRouter:
        """Build a router from ``splits``, which must be sorted by node ID.

        ``measure`` selects the leaf output: ``node``, or a statistic supported by :func:`get_child_stats`.
        """
        parents, inputs, thresholds = _columns_to_numpy(
            splits, "node", "input", "threshold"
        )
        children = child_node_ids(splits)
        next_split = _find_node_indices(parents, np.append(children, ROOT_NODE)).astype(
            np.int32
        )
        is_leaf = next_split < 0
        next_split[is_leaf] = ~np.arange(len(parents) + 1)
        outputs = np.append(
            children if measure == "node" else get_child_stats(splits, measure),
            root_value,
        )
        return cls(inputs.astype(np.int16), thresholds, next_split, outputs[is_leaf])

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the feature matrix."""
        flat_values = values.ravel()
        num_features = values.shape[1]
        row_offsets = np.arange(0, len(flat_values), num_features)
        leaf_idx = np.empty(len(values), np.intp)
        split_idx = np.full(len(values), self.onward[-1], np.intp)
        while len(row_offsets):
            if split_idx.min() < 0:
                finished = np.flatnonzero(split_idx < 0)
                active = np.flatnonzero(split_idx >= 0)
                leaf_idx[row_offsets.take(finished) // num_features] = ~split_idx.take(
                    finished
                )
                row_offsets = row_offsets.take(active)
                split_idx = split_idx.take(active)
            is_right = flat_values.take(
                row_offsets + self.inputs.take(split_idx)
            ) > self.thresholds.take(split_idx)
            split_idx = self.onward.take(split_idx + split_idx + is_right).astype(
                np.intp
            )
        return leaf_idx


def child_node_ids(splits: pa.Table) -> np.ndarray:
    return (2 * splits["node"].to_numpy()[:, None] + (0, 1)).ravel()


def get_child_stats(splits: pa.Table, measure: str) -> np.ndarray:
    """Return the ``points``, ``scale`` or ``mean`` of each child node, in :func:`child_node_ids` order."""
    return columns_to_matrix(
        [splits[f"left_{measure}"], splits[f"right_{measure}"]]
    ).ravel()


def concat_tree_splits(trees: Sequence[pa.Table]) -> pa.Table:
    """Concatenate the splits of several trees, adding a ``tree`` index column."""
    return pa.concat_tables(
        splits.append_column("tree", [np.full(len(splits), i, np.int16)])
        for i, splits in enumerate(trees)
    )


def columns_to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def candidate_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values.

    With more than ``max_bins`` distinct values, keep only the boundaries of ``max_bins`` equal-frequency bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
    )
    return np.unique(midpoints.take(quantile_idx, mode="clip"))


class _TreeLevel(NamedTuple):
    """A set of nodes at the same depth, with their scales and point counts.

    Attributes:
        inputs: The features that may still separate the points of a node.
        order: For each of these features, the point indices grouped by node and sorted by bin within each node.
        bins: The bin indices of the points, aligned with ``order``.
    """

    nodes: np.ndarray
    scales: np.ndarray
    sizes: np.ndarray
    inputs: np.ndarray
    order: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, node: int, scale: int) -> _TreeLevel:
        bins = np.ascontiguousarray(points["bins"].T)
        order = np.argsort(bins, kind="stable")
        sorted_bins = np.sort(bins, kind="stable")
        return cls(
            *np.array([[node], [scale], [len(points)]]),
            np.arange(len(bins)),
            order,
            sorted_bins,
        )

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def sums(self, point_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(point_values.take(self.order[0]), self.starts)

    def below(
        self,
        node_idx: np.ndarray,
        cuts: np.ndarray,
        mask: np.ndarray,
        fixed_totals: np.ndarray,
    ) -> _TreeLevel:
        """Split the nodes at ``node_idx`` and return the next level, keeping the children selected by ``mask``.

        ``cuts`` holds the flat index into ``order`` of each left child's last point.
        """
        left_sizes = cuts % self.order.shape[1] + 1 - self.starts[node_idx]
        starts = (cuts + 1 - left_sizes, cuts + 1)
        sizes = np.stack([left_sizes, self.sizes[node_idx] - left_sizes])
        sides = np.zeros(len(fixed_totals), np.int8)
        for side, start, size, side_mask in zip((1, 2), starts, sizes, mask):
            sides[
                self.order.take(_concat_ranges(start[side_mask], size[side_mask]))
            ] = side
        sides = sides.take(self.order)
        keep_idx = np.hstack(
            [np.flatnonzero(sides == side).reshape(len(sides), -1) for side in (1, 2)]
        )
        nodes = 2 * self.nodes[node_idx] + [[0], [1]]
        exponents = np.tile(self.scales[node_idx] - FIXED_POINT_BITS, (2, 1))
        order = self.order.take(keep_idx)
        bins = self.bins.take(keep_idx)
        next_level = _TreeLevel(
            nodes[mask], exponents[mask], sizes[mask], self.inputs, order, bins
        )
        masses = next_level.sizes + np.add.reduceat(
            np.abs(fixed_totals.take(order[0])), next_level.starts
        )
        return next_level._replace(scales=next_level.scales + np.frexp(masses)[1])


@dataclass(frozen=True)
class SplitSearch:
    """Finds the splits that minimise squared error, using only binned feature values.

    Attributes:
        thresholds: The candidate thresholds of each feature, in ascending order.
        scale: The fixed-point scale of the root node.
    """

    thresholds: Sequence[np.ndarray]
    scale: int
    min_leaf_rows: int
    max_depth: int

    @cached_property
    def offsets(self) -> np.ndarray:
        """The offset of each feature's first bin in a node's histogram, followed by the total bin count."""
        return np.cumsum([0, *(len(bin_edges) + 1 for bin_edges in self.thresholds)])

    def blocks(self, batches: Batches) -> Batches:
        """Bin rows of features, ``weight`` and ``total``, and pack them into :data:`BLOCKS_SCHEMA` batches."""
        for batch in batches:
            points = np.empty(len(batch), self._point)
            for feature, bin_edges in enumerate(self.thresholds):
                points["bins"][:, feature] = np.searchsorted(
                    bin_edges, batch.column(feature).to_numpy()
                )
            points["weight"], points["total"] = _columns_to_numpy(
                batch, "weight", "total"
            )
            yield _to_block_batch(points)

    def blocks_of_lists(self, batches: Batches) -> Batches:
        """Like :meth:`blocks`, but for rows that store the same values in a single list column."""
        names = [*map(str, range(len(self.thresholds))), "weight", "total"]
        matrices = (lists_to_matrix(batch.column(0)) for batch in batches if len(batch))
        return self.blocks(
            pa.record_batch(list(matrix.T.copy()), names) for matrix in matrices
        )

    def totalled_blocks(self, batches: Batches) -> Batches:
        """Like :meth:`blocks_of_lists`, but add each block's label ``total`` in fixed point at the root's scale."""
        for blocks in self.blocks_of_lists(batches):
            points = self._points(blocks)
            totals = np.add.reduceat(
                _to_fixed_point(points["total"], np.array([self.scale])),
                _block_starts(points),
            )
            yield pa.record_batch([blocks["points"], totals], BLOCKS_WITH_TOTAL_SCHEMA)

    def residuals(self, trees: Sequence[pa.Table], batches: Batches) -> Batches:
        """Yield blocks with the predictions of ``trees`` (:data:`FITTED_SPLITS_SCHEMA`) subtracted from the labels."""
        routers = [TreeRouter.of(self._by_bins(splits), "mean", 0) for splits in trees]
        for points in map(self._points, batches):
            for chunk in _chunk_points(points):
                bins = np.ascontiguousarray(chunk["bins"])
                chunk["total"] -= chunk["weight"] * sum(
                    router.outputs[router.leaves(bins)] for router in routers
                )
                yield _to_block_batch(chunk)

    def placed(
        self, splits: pa.Table, target_nodes: np.ndarray, batches: Batches
    ) -> Batches:
        """Group the points that ``splits`` route to ``target_nodes`` by node, as :data:`NODE_BLOCKS_SCHEMA` batches."""
        router, scales = self._router_to(splits, target_nodes)
        for points in map(self._points, batches):
            node_idx = np.concatenate(
                [
                    router.outputs[router.leaves(chunk["bins"])]
                    for chunk in _chunk_points(points)
                ]
            )
            order = np.argsort(node_idx)[np.count_nonzero(node_idx < 0) :]
            starts, _ = _find_runs(node_idx[order])
            unique_idx = node_idx[order[starts]]
            yield pa.record_batch(
                [
                    target_nodes[unique_idx],
                    scales[unique_idx],
                    _to_binary_array(points.take(order), starts),
                ],
                NODE_BLOCKS_SCHEMA,
            )

    def within(
        self, splits: pa.Table, target_nodes: np.ndarray, batches: Batches
    ) -> Batches:
        """Filter :data:`BLOCKS_SCHEMA` batches to the points that ``splits`` route to ``target_nodes``."""
        router, _ = self._router_to(splits, target_nodes)
        for points in map(self._points, batches):
            for chunk in _chunk_points(points):
                yield _to_block_batch(
                    chunk.compress(router.outputs[router.leaves(chunk["bins"])] >= 0)
                )

    def partial_histograms(
        self, splits: pa.Table, target_nodes: np.ndarray, batches: Batches
    ) -> Batches:
        """Aggregate blocks into partial histograms for ``target_nodes``, with at most one row per bin."""
        router, scales = self._router_to(splits, target_nodes)
        sums = np.zeros(
            (len(HISTOGRAM_SUM_COLUMNS), len(target_nodes) * self.offsets[-1]), np.int64
        )
        for points in map(self._points, batches):
            for chunk in _chunk_points(points):
                node_idx = router.outputs[router.leaves(chunk["bins"])]
                keep_idx = np.flatnonzero(node_idx >= 0)
                chunk = chunk.take(keep_idx)
                node_idx = node_idx.take(keep_idx)
                _add_points(sums, self._cells(chunk, node_idx), chunk, scales[node_idx])
        for nonempty_cells in _chunk_points(np.flatnonzero(sums[0])):
            yield from self._as_histograms(
                target_nodes, scales, nonempty_cells, sums[:, nonempty_cells]
            ).to_batches()

    def best_splits(self, histograms: pa.Table) -> pa.Table:
        """Return the best split of each splittable node, breaking ties by first feature, then lowest threshold."""
        nodes, scales, inputs, bins = _columns_to_numpy(histograms, *HISTOGRAM_KEYS)
        run_starts, run_ids = _find_runs(nodes, inputs)
        starts = run_starts[run_ids]
        ends = np.append(run_starts[1:], len(nodes))[run_ids]
        # Prefix sums may overflow and wrap around, but their differences remain exact.
        prefix_sums = {
            name: np.append(0, histograms[name].to_numpy().cumsum())
            for name in HISTOGRAM_SUM_COLUMNS
        }

        def child_sums(name: str, cuts: np.ndarray) -> np.ndarray:
            return np.diff(
                prefix_sums[name][np.stack([starts[cuts], cuts + 1, ends[cuts]])],
                axis=0,
            )

        cuts = np.flatnonzero(
            child_sums("weight", np.arange(len(nodes))).min(axis=0)
            >= self.min_leaf_rows
        )
        best, gains = _find_best_splits(
            nodes[cuts], child_sums("weight", cuts), child_sums("total", cuts)
        )

        cuts = cuts[best]
        thresholds = self._between(inputs[cuts], bins[cuts], bins[cuts + 1])
        gains = np.ldexp(gains, 2 * (scales[cuts] - self.scale))
        exponents = scales[cuts] - FIXED_POINT_BITS
        child_stats = [
            *child_sums("points", cuts),
            *(exponents + np.frexp(child_sums("mass", cuts))[1]),
        ]
        means = np.ldexp(
            child_sums("total", cuts) / child_sums("weight", cuts), exponents
        )
        return pa.table(
            [nodes[cuts], inputs[cuts], *child_stats, thresholds, gains, *means],
            SPLITS_SCHEMA.names,
        )

    def branch(self, blocks: pa.Table) -> pa.Table:
        """Grow the subtree rooted at the ``node`` of these :data:`NODE_BLOCKS_SCHEMA` blocks and return its splits.

        Large nodes are split using histograms. Small nodes are presorted, as their histograms would be sparse.
        """
        points = np.concatenate([self._points(batch) for batch in blocks.to_batches()])
        stack = [(points, blocks["node"][0].as_py(), blocks["scale"][0].as_py())]
        results = [FITTED_SPLITS_SCHEMA.empty_table()]
        while stack:
            points, node, scale = stack.pop()
            if len(points) <= _SORTED_POINTS:
                if levels := list(self._sorted_splits(points, node, scale)):
                    results.append(
                        pa.table(
                            [np.concatenate(column) for column in zip(*levels)],
                            FITTED_SPLITS_SCHEMA,
                        )
                    )
            elif node < 2 ** self.max_depth and len(
                split := self.best_splits(self._histogram(points, node, scale))
            ):
                results.append(split.select(FITTED_SPLITS_SCHEMA.names))
                (feature,), (last_bin,) = _columns_to_numpy(
                    self._by_bins(split), "input", "threshold"
                )
                is_right = points["bins"][:, feature] > last_bin
                stack += zip(
                    map(points.compress, (~is_right, is_right)),
                    child_node_ids(split),
                    get_child_stats(split, "scale"),
                )
        return pa.concat_tables(results).combine_chunks()

    def _sorted_splits(
        self, points: np.ndarray, node: int, scale: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the :data:`FITTED_SPLITS_SCHEMA` columns for each level of the subtree rooted at ``node``.

        One prefix sum per feature approximates the gain of every cut point. Exact gains are computed only
        for candidates that could be the best in their node.
        """
        weights = points["weight"].copy()
        totals = points["total"].copy()
        fixed_totals, centred_totals = np.empty((2, len(points)), np.int64)
        level = _TreeLevel.of(points, node, scale)
        is_weighted = weights.max() > 1
        while len(level.nodes) and level.nodes[0] < 2**self.max_depth:
            starts = level.starts
            sizes = level.sizes
            point_idx = level.order[0]
            is_cut = np.empty(level.bins.shape, bool)
            np.not_equal(level.bins[:, :-1], level.bins[:, 1:], out=is_cut[:, :-1])
            is_cut[:, starts + sizes - 1] = False
            if not (has_cut := is_cut.any(axis=1)).any():
                return
            if not has_cut.all():
                level = level._replace(
                    inputs=level.inputs[has_cut],
                    order=level.order[has_cut],
                    bins=level.bins[has_cut],
                )
                is_cut = is_cut[has_cut]

            fixed_totals[point_idx] = _to_fixed_point(
                totals.take(point_idx), level.scales.repeat(sizes)
            )
            node_weights = level.sums(weights)
            node_totals = level.sums(fixed_totals)
            node_means, remainders = np.divmod(node_totals, node_weights)
            centred_totals[point_idx] = fixed_totals.take(point_idx) - weights.take(
                point_idx
            ) * node_means.repeat(sizes)
            # The prefix sum returns to 0 at the end of each node, apart from the accumulated ``remainders``.
            prefix_sums = centred_totals.take(level.order).cumsum(axis=1)
            left_weights = weights.take(
                level.order if is_weighted else point_idx
            ).cumsum(axis=-1)
            left_weights -= (node_weights.cumsum() - node_weights).repeat(sizes)
            right_weights = node_weights.repeat(sizes) - left_weights
            is_cut &= np.minimum(left_weights, right_weights) >= self.min_leaf_rows
            sqrt_gains = prefix_sums * np.sqrt(
                1 / left_weights + 1 / np.maximum(right_weights, 1)
            )
            np.multiply(np.abs(sqrt_gains, out=sqrt_gains), is_cut, out=sqrt_gains)
            lower_bounds = (
                np.maximum.reduceat(sqrt_gains.max(axis=0), starts)
                - _ROUNDING_TOLERANCE
                - 8 * node_weights.sum()
            )
            cuts = np.flatnonzero((sqrt_gains >= lower_bounds.repeat(sizes)) & is_cut)

            cuts = cuts[
                np.argsort(
                    np.searchsorted(starts, cuts % len(point_idx), "right"),
                    kind="stable",
                )
            ]
            node_idx = np.searchsorted(starts, cuts % len(point_idx), "right") - 1
            left_weights = left_weights.take(cuts % left_weights.size)
            left_totals = (
                prefix_sums.take(cuts)
                - (remainders.cumsum() - remainders)[node_idx]
                + left_weights * node_means[node_idx]
            )
            child_weights = np.stack(
                [left_weights, node_weights[node_idx] - left_weights]
            )
            child_totals = np.stack([left_totals, node_totals[node_idx] - left_totals])
            best, gains = _find_best_splits(node_idx, child_weights, child_totals)
            cuts = cuts[best]
            node_idx = node_idx[best]
            child_weights = child_weights[:, best]

            inputs = level.inputs[cuts // len(point_idx)]
            scales = level.scales[node_idx]
            thresholds = self._between(
                inputs, level.bins.take(cuts), level.bins.take(cuts + 1)
            )
            means = np.ldexp(
                child_totals[:, best] / child_weights, scales - FIXED_POINT_BITS
            )
            yield [
                level.nodes[node_idx],
                inputs,
                thresholds,
                np.ldexp(gains, 2 * (scales - self.scale)),
                *means,
            ]
            level = level.below(
                node_idx, cuts, child_weights >= 2 * self.min_leaf_rows, fixed_totals
            )

    def _between(
        self,
        inputs: np.ndarray,
        last_left_bins: np.ndarray,
        first_right_bins: np.ndarray,
    ) -> np.ndarray:
        """Return the threshold between each pair of bins, choosing the middle one if empty bins separate them."""
        middle_bins = (last_left_bins.astype(np.int64) + first_right_bins - 1) // 2
        return self._all_thresholds[self.offsets[inputs] - inputs + middle_bins]

    @cached_property
    def _all_thresholds(self) -> np.ndarray:
        return np.concatenate(self.thresholds)

    @cached_property
    def _point(self) -> np.dtype:
        bin_type = np.min_scalar_type(max(map(len, self.thresholds)))
        return np.dtype(
            [
                ("weight", "<i8"),
                ("total", "<f8"),
                ("bins", bin_type, (len(self.thresholds),)),
            ]
        )

    def _points(self, blocks: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(
            bytearray().join(blocks["points"].to_pylist()), self._point
        )

    def _by_bins(self, splits: pa.Table) -> pa.Table:
        """Adapt ``splits`` to binned features by replacing each ``threshold`` with the left child's last bin."""
        inputs, thresholds = _columns_to_numpy(splits, "input", "threshold")
        last_bins = np.zeros(len(splits), self._point["bins"].base)
        for feature, bin_edges in enumerate(self.thresholds):
            last_bins[inputs == feature] = np.searchsorted(
                bin_edges, thresholds[inputs == feature]
            )
        return splits.drop_columns("threshold").append_column(
            "threshold", pa.array(last_bins)
        )

    def _router_to(
        self, splits: pa.Table, target_nodes: np.ndarray
    ) -> tuple[TreeRouter, np.ndarray]:
        """Return a router that maps each point to its index in ``target_nodes`` (or -1), and those nodes' scales.

        ``target_nodes`` must be sorted and must be leaves of the tree defined by ``splits``.
        """
        router = TreeRouter.of(self._by_bins(splits), "node", ROOT_NODE)
        scales = np.empty_like(target_nodes)
        node_idx = _find_node_indices(target_nodes, router.outputs)
        scales[node_idx[node_idx >= 0]] = TreeRouter.of(
            splits, "scale", self.scale
        ).outputs[node_idx >= 0]
        return router._replace(outputs=node_idx), scales

    def _cells(self, points: np.ndarray, node_idx: np.ndarray) -> np.ndarray:
        """Return the flat histogram cell index, across all nodes, for each feature and point."""
        cells = node_idx * self.offsets[-1] + self.offsets[:-1, None]
        for feature_cells, bins in zip(cells, points["bins"].T):
            feature_cells += bins
        return cells

    def _histogram(self, points: np.ndarray, node: int, scale: int) -> pa.Table:
        """Compute the :data:`HISTOGRAM_SUM_COLUMNS` for a node's non-empty bins, ordered by feature and bin."""
        sums = np.zeros((len(HISTOGRAM_SUM_COLUMNS), self.offsets[-1]), np.int64)
        scales = np.array([scale])
        for chunk in _chunk_points(points):
            _add_points(
                sums, self._cells(chunk, np.zeros(len(chunk), np.intp)), chunk, scales
            )
        nonempty_cells = np.flatnonzero(sums[0])
        return self._as_histograms(
            np.array([node]), scales, nonempty_cells, sums.take(nonempty_cells, axis=1)
        )

    def _as_histograms(
        self, nodes: np.ndarray, scales: np.ndarray, cells: np.ndarray, sums: np.ndarray
    ) -> pa.Table:
        node_idx, local_cells = np.divmod(cells, self.offsets[-1])
        inputs = np.arange(len(self.thresholds)).repeat(np.diff(self.offsets))[
            local_cells
        ]
        counts, extra_weight, total, extra_mass = sums
        sums = counts, counts + extra_weight, total, counts + total + extra_mass
        return pa.table(
            [
                nodes[node_idx],
                scales[node_idx],
                inputs,
                local_cells - self.offsets[inputs],
                *sums,
            ],
            HISTOGRAM_SCHEMA.names,
        )


def _find_best_splits(
    nodes: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and gain of each node's highest-gain cut point, taking the first on ties.

    ``weights`` and ``totals`` each have two rows, for the left and right child.
    """
    left_means, right_means = totals // weights
    gains = (left_means - right_means).astype(float) ** 2 * (
        weights.prod(axis=0, dtype=float) / weights.sum(axis=0)
    )
    cuts = np.flatnonzero(
        np.abs(left_means - right_means) > 2 + (np.abs(left_means) >> _MEAN_BITS)
    )
    gains = gains[cuts]
    run_starts, run_ids = _find_runs(nodes[cuts])
    best = np.flatnonzero(gains == np.maximum.reduceat(gains, run_starts)[run_ids])
    best = best[_find_runs(run_ids[best])[0]]
    return cuts[best], gains[best]


def _to_fixed_point(totals: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return np.rint(
        np.ldexp(totals, (FIXED_POINT_BITS - scales).astype(np.int32))
    ).astype(np.int64)


def _add_points(
    sums: np.ndarray, cells: np.ndarray, points: np.ndarray, scales: np.ndarray
) -> None:
    """Accumulate each point into the :data:`HISTOGRAM_SUM_COLUMNS` of its cells (one per feature), in place.

    For weight and mass, only the part that can't be derived from the point count and total is accumulated.
    That part is zero for a point with weight 1 and a positive label.
    """
    fixed_totals = _to_fixed_point(points["total"], scales)
    weighted_idx = np.flatnonzero(points["weight"] > 1)
    negative_idx = np.flatnonzero(fixed_totals < 0)
    updates = [
        (cells, np.ones_like(fixed_totals)),
        (
            cells.take(weighted_idx, axis=1),
            points["weight"][weighted_idx].astype(np.int64) - 1,
        ),
        (cells, fixed_totals),
        (cells.take(negative_idx, axis=1), -2 * fixed_totals[negative_idx]),
    ]
    for acc, (cells_by_feature, increments) in zip(sums, updates):
        for feature_cells in cells_by_feature:
            np.add.at(acc, feature_cells, increments)


def _to_block_batch(points: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_binary_array(points, _block_starts(points))], BLOCKS_SCHEMA
    )


def _block_starts(points: np.ndarray) -> np.ndarray:
    return np.arange(0, len(points), max(1, _BLOCK_BYTES // points.itemsize))


def _to_binary_array(points: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialise points to an Arrow binary array, beginning a new element at each index in ``starts``."""
    offsets = (np.append(starts, len(points)) * points.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(points.tobytes())],
    )


def _chunk_points(points: np.ndarray) -> list[np.ndarray]:
    """Split points into views small enough for their intermediate arrays to fit in the CPU cache."""
    return np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _find_node_indices(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node in the sorted ``parents`` array, or -1 if it is absent."""
    indices = np.searchsorted(parents, nodes)
    return np.where(np.append(parents, 0)[indices] == nodes, indices, -1)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of consecutive equal rows, and the run ID of each row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start), is_start.cumsum() - 1
