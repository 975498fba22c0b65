"""Approximate nearest-neighbour search for each site's most correlated sites, avoiding an all-pairs comparison.

The search runs in passes, doubling the group size each time.

1. Within each block of days, the sites with data are sorted by a newly seeded locality-sensitive hash (LSH),
   so sites with similar weather tend to be adjacent. The sorted sites are split into groups of the current size.
2. Each active site's correlations with the sites in its groups are estimated, using only those blocks.
3. Exact correlations are then computed for its top new candidates, over all shared timestamps.

The search converges once a pass improves almost no neighbours despite the larger groups. A site with too few
neighbours stays active until it has been compared with every site that shares a block with it.
"""

from __future__ import annotations

import itertools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.correlation import (
    PANEL_SITES,
    TILE,
    correlate_tiles,
    site_blocks,
)
from meterspark.operators.lookup import join_lookup
from meterspark.operators.ordering import top_n_per_group, with_exclusive_cumsum
from meterspark.operators.weather import observations
from meterspark.sources.literals import create_literal_df
from meterspark.sources.scratch import materialize

# Pickle this module's functions by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEIGHBOUR_SCHEMA = "site_id long, similarity_rank int, other_site_id long, shared_count long, correlation double"
_PAIR_KEY = ["site_id", "other_site_id"]


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Parameters of the nearest-neighbour search.

    Attributes:
        partners: The number of neighbours to return per site.
        min_shared: The minimum number of timestamps at which both sites must have a value.
        tolerance: A neighbour counts as improved if the correlation at its rank rises by more than this.
        settled_share: The search converges after a pass that improves at most this fraction of the neighbours.
        shortlist: The number of candidates per site whose exact correlation is computed in each pass.
        panel_sites: The group size of the first pass, and the number of sites on each side of a task's tile.
    """

    partners: int = 3
    min_shared: int = 100
    tolerance: float = 0.02
    settled_share: float = 0.02
    shortlist: int = 8
    panel_sites: int = PANEL_SITES // 2


def most_similar_sites(
    weather: DataFrame,
    measure: str = "air_temperature",
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Return each site's most correlated sites by ``measure``, ranked from 1."""
    blocks = materialize(
        site_blocks(observations(weather, measure).withColumnRenamed(measure, "value"))
    )
    sites = active_sites = materialize(_eligible_sites(blocks, search))
    anomalies = materialize(
        _anomalies(join_lookup(blocks, sites, ["site_id"], "left_semi"))
    )
    max_sites_per_block = (
        anomalies.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    )

    neighbours = create_literal_df(weather.sparkSession, [], _NEIGHBOUR_SCHEMA)
    for pass_index in itertools.count():
        tiles = _build_tiles(
            _assign_panels(anomalies, search.panel_sites, seed=pass_index),
            active_sites,
            group_panels=2**pass_index,
        )
        estimates = _rank_top_k(
            _filter_candidates(correlate_tiles(blocks, tiles), search),
            max(search.shortlist, search.partners),
        )
        verified = _filter_candidates(
            _correlate_pairs(
                blocks, estimates.join(neighbours, _PAIR_KEY, "left_anti")
            ),
            search,
        )
        previous = neighbours
        neighbours = materialize(
            _rank_top_k(
                verified.unionByName(neighbours.drop("similarity_rank")),
                search.partners,
            )
        )
        if search.panel_sites * 2**pass_index >= max_sites_per_block:
            return neighbours
        if (
            _improved_fraction(previous, neighbours, search.tolerance)
            <= search.settled_share
        ):
            completed_sites = neighbours.filter(
                F.col("similarity_rank") == search.partners
            )
            active_sites = materialize(
                sites.join(completed_sites, "site_id", "left_anti")
            )
            if active_sites.isEmpty():
                return neighbours


def _eligible_sites(blocks: DataFrame, search: NeighbourSearchConfig) -> DataFrame:
    """Return the sites with at least ``min_shared`` observations and a non-constant series."""
    is_eligible = (F.count("*") >= search.min_shared) & (
        F.min("value") < F.max("value")
    )
    values = blocks.select("site_id", F.inline("observed"))
    return (
        values.groupBy("site_id")
        .agg(is_eligible.alias("usable"))
        .filter("usable")
        .drop("usable")
    )


def _anomalies(blocks: DataFrame) -> DataFrame:
    """Subtract the mean across sites at each timestamp, as shared seasonality would otherwise dominate."""
    values = blocks.select("site_id", F.inline("observed"))
    mean_by_ts = values.groupBy("ts").agg(F.avg("value").alias("usual"))
    return site_blocks(
        join_lookup(values, mean_by_ts, ["ts"]).withColumn(
            "value", F.col("value") - F.col("usual")
        )
    )


def _assign_panels(blocks: DataFrame, panel_sites: int, seed: int) -> DataFrame:
    """Assign each site a ``panel`` within each ``block``, in :func:`_lsh_signatures` order."""
    ts_hashes = F.transform("observed.ts", lambda ts: F.xxhash64(ts, F.lit(seed)))
    signature = F.arrow_udf(_lsh_signatures, "long")("observed.value", ts_hashes)
    signatures = materialize(
        blocks.select("site_id", "block", signature.alias("signature"))
    )
    ranked = with_exclusive_cumsum(
        signatures, ["block"], ["signature", "site_id"], F.lit(1), "place"
    )
    return ranked.select(
        "site_id", "block", F.floor(F.col("place") / panel_sites).alias("panel")
    )


def _lsh_signatures(values: pa.Array, ts_hashes: pa.Array) -> pa.Array:
    """Compute a cross-polytope LSH signature per series: its top 8 of 128 random directions, packed into one integer.

    Directions are ranked by the series' projection onto them. The bits of its timestamp hashes define
    64 of the directions, and their negations are the other 64.
    """
    projections = np.zeros((len(values), 64))
    for i, (series, series_hashes) in enumerate(
        zip(values.to_numpy(False), ts_hashes.to_numpy(False))
    ):
        projections[i] = (series - series.mean()) @ np.unpackbits(
            series_hashes.view(np.uint8)
        ).reshape(-1, 64)
    top_directions = np.argsort(np.hstack([-projections, projections]), axis=1)[:, :8]
    return pa.array(top_directions @ 128 ** np.arange(7, -1, -1))


def _build_tiles(
    panels: DataFrame, active_sites: DataFrame, group_panels: int
) -> DataFrame:
    """Build the tile members that pair each panel's active sites with every panel in the same group."""
    first_panel = F.floor(F.col("panel") / group_panels) * group_panels
    left = panels.join(active_sites, "site_id", "left_semi").select(
        "site_id",
        "block",
        F.col("panel").alias("left_panel"),
        F.explode(F.sequence(first_panel, first_panel + group_panels - 1)).alias(
            "right_panel"
        ),
    )
    tile_keys = left.drop("site_id").distinct()
    right = panels.withColumnRenamed("panel", "right_panel").join(
        tile_keys, ["block", "right_panel"]
    )
    return materialize(_to_tile_members(left, right).withColumn("tile_group", F.lit(0)))


def _correlate_pairs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute exact correlations for ``pairs``, using one tile per site that holds it and its few candidates."""
    tiled = materialize(pairs.select(_PAIR_KEY)).withColumns(
        dict.fromkeys(TILE, F.col("site_id"))
    )
    left = tiled.select("site_id", *TILE).distinct()
    return correlate_tiles(
        blocks,
        _to_tile_members(
            left, tiled.select(F.col("other_site_id").alias("site_id"), *TILE)
        ),
    )


def _to_tile_members(left: DataFrame, right: DataFrame) -> DataFrame:
    members = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    return members.withColumn("is_right", ~F.col("is_left"))


def _filter_candidates(
    correlations: DataFrame, search: NeighbourSearchConfig
) -> DataFrame:
    valid_pairs = correlations.filter(
        (F.col("shared_count") >= search.min_shared) & F.col("correlation").isNotNull()
    )
    return valid_pairs.withColumnsRenamed(
        {"site_a": "site_id", "site_b": "other_site_id"}
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(
        candidates,
        ["site_id"],
        [F.desc("correlation"), "other_site_id"],
        k,
        "similarity_rank",
    )
    return top_k.select(
        "site_id", "similarity_rank", "other_site_id", "shared_count", "correlation"
    )


def _improved_fraction(
    previous: DataFrame, current: DataFrame, tolerance: float
) -> float:
    """Return the fraction of ranks that are new or improved by more than ``tolerance``, or 1 if ``current`` is empty."""
    join_keys = ["site_id", "similarity_rank"]
    compared = current.join(
        previous.select(*join_keys, F.col("correlation").alias("earlier")),
        join_keys,
        "left",
    )
    is_improved = F.coalesce(
        F.col("correlation") > F.col("earlier") + tolerance, F.lit(True)
    )
    return compared.agg(F.coalesce(F.avg(is_improved.cast("int")), F.lit(1.0))).first()[
        0
    ]
