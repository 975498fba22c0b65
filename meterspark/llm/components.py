"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import ScratchScope

EDGE_SCHEMA = "a long, b long"

_EDGE_BATCH_SIZE = 2**19


def connected_components(edges: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a ``root``, the representative node of its component.

    Uses randomized contraction: each iteration draws a new node ordering and maps every node to the minimum
    of itself and its neighbours, so even long chains shrink by a constant factor. Each task first contracts
    the edges within its own partition. Skew from high-degree nodes is handled by partial aggregation and by
    lookup joins that Spark can split.
    """
    rng, root_mappings = random.Random(0), []
    while True:
        order = rng.getrandbits(63)
        edges = scratch.materialize(
            edges.distinct().mapInArrow(
                partial(_contract_partition_edges, order), EDGE_SCHEMA
            )
        )
        if root_mappings and edges.isEmpty():
            return reduce(_compose_root_mappings, reversed(root_mappings))
        adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
        min_rank = F.min(
            F.least(
                F.col("node").bitwiseXOR(order), F.col("neighbour").bitwiseXOR(order)
            )
        )
        roots = scratch.materialize(
            adjacency.groupBy("node").agg(min_rank.bitwiseXOR(order).alias("root"))
        )
        root_mappings.append(roots)
        for endpoint in ("a", "b"):
            edges = (
                join_lookup(edges, roots.toDF(endpoint, "root"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        edges = edges.filter(F.col("a") != F.col("b"))


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's smallest."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _contract_partition_edges(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        a, b = compute_star_edges(
            edges["a"].to_numpy() ^ order, edges["b"].to_numpy() ^ order
        )
        yield pa.record_batch({"a": a ^ order, "b": b ^ order})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _EDGE_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = join_lookup(earlier, later.toDF("root", "later_root"), ["root"])
    return joined.select("node", F.coalesce("later_root", "root").alias("root"))
