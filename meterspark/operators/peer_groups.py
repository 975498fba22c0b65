"""Cluster sites into peer groups based on their weather correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import materialize


def discover_peer_groups(
    weather: DataFrame, correlations: DataFrame, threshold: float = 0.95
) -> DataFrame:
    """Group sites that are connected, directly or transitively, by correlations of at least ``threshold``.

    Returns one row per site in ``weather``. ``group_id`` is the smallest site id in its group, and
    ``link_count`` is its degree (number of direct edges).
    """
    correlated_pairs = correlations.filter(F.col("correlation") >= threshold)
    edges = materialize(
        correlated_pairs.select(
            F.col("site_b").alias("node"), F.col("site_a").alias("parent")
        )
    )
    degrees = (
        _symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("link_count"))
    )
    site_groups = materialize(
        weather.select(F.col("site_id").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("site_id"),
            F.coalesce("parent", "node").alias("group_id"),
            F.coalesce("link_count", F.lit(0)).alias("link_count"),
        )
    )
    group_sizes = site_groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(site_groups, group_sizes, ["group_id"]).select(
        "site_id", "group_id", "group_size", "link_count"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Point each edge at the smallest node in its component. Edges must be distinct, with ``node > parent``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which converges in few iterations even for long chains.
    """
    while not _is_star_forest(edges):
        neighbours = _with_min_neighbour(_symmetrize_edges(edges))
        large_star = neighbours.filter(F.col("parent") > F.col("node")).select(
            "parent", "smallest"
        )
        smaller_neighbours = _with_min_neighbour(
            large_star.toDF("node", "parent").distinct()
        )
        edges = materialize(
            smaller_neighbours.select(F.explode(F.array("node", "parent")), "smallest")
            .toDF("node", "parent")
            .filter(F.col("node") != F.col("parent"))
            .distinct()
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").union(edges.select("parent", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("parent"), "node").alias("smallest")
    )
    return join_lookup(edges, min_neighbours, ["node"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    has_parent = F.bool_or(F.col("parent") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
