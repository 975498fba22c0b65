"""Joins between a large, skewed fact table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.sources.scratch import materialize
from meterspark.sources.sizes import (
    can_broadcast,
    partitions_fit_in_memory,
    is_estimated_small,
)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed on the join keys, to ``lookup``.

    A lookup within the session's broadcast threshold, in both bytes and rows, is broadcast to avoid a shuffle.

    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    AQE won't split a join that shares its partitioning with an adjacent join or aggregation on the same
    keys, so a synthetic join key is added to make the partitioning distinct.

    Set ``stored`` if the lookup is read from files with one row per key, so that its size is known. If its
    partitions are small enough, a shuffle hash join is used to avoid sorting and spilling the facts.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    # Without a hint, Spark would rely on file sizes and broadcast a lookup that only appears small.
    if is_estimated_small(lookup) or (stored and partitions_fit_in_memory(lookup)):
        lookup = lookup.hint("shuffle_hash")
    # This key is false for nearly all rows, so it compresses well and adds almost no shuffle data.
    synthetic_key = F.hash(F.col(keys[0]).try_cast(facts.schema[keys[0]].dataType)) == 0
    keyed_facts, keyed_lookup = (
        df.withColumn("_route", synthetic_key) for df in (facts, lookup)
    )
    return keyed_facts.join(keyed_lookup, [*keys, "_route"], how).drop("_route")


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup whose size Spark overestimates, as happens after filters and joins.

    Its actual size then determines whether it is broadcast, which can avoid shuffling the fact table.
    """
    return lookup if is_estimated_small(lookup) else materialize(lookup)


def with_site(facts: DataFrame, buildings: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``site_id`` of each row's building. ``how="inner"`` drops rows with unknown buildings."""
    return join_lookup(
        facts, buildings.select("building_id", "site_id"), ["building_id"], how
    )
