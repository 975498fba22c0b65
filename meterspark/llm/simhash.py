"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed under several bit masks, built so that any set of up to ``max_distance`` bits is
masked out by at least one of them. Two fingerprints within that Hamming distance are therefore guaranteed
to share a bucket. Oversized buckets are split by applying the same construction to their masked-out bits,
which bounds bucket size without dropping candidates. Fingerprints are deduplicated before the search, and
each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from meterspark.llm.corpus import (
    drop_null_ids,
    deduplicate_by_id,
    step,
    select_unique_id_texts,
    exclude_documents,
)
from meterspark.llm.kernels.hashing import xxh64
from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
    unnest,
)
from meterspark.llm.kernels.words import Words, normalize_whitespace
from meterspark.llm.workers import map_text_batches
from meterspark.operators.lookup import join_lookup
from meterspark.sources.literals import create_literal_df
from meterspark.sources.scratch import ScratchScope, materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_BUCKET_KEYS = ["mask", "visible"]
_MEMBER_BATCH_SIZE = 2**15
# Summing values masked to the lowest bit of each byte counts eight bit positions at once (SWAR).
# Each byte-wide counter can take up to 255 values without overflowing.
_LOWEST_BITS = np.uint64(0x0101010101010101)
_MAX_BYTE_COUNT = 255


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, or all words if there are fewer, ASCII-lowercased and
    joined by single spaces. Duplicate shingles count once per occurrence. A text with no words has
    fingerprint 0.
    """
    return map_text_batches(partial(_compute_fingerprints, shingle_words), "long", text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the document's connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Rows are deduplicated by
    id, keeping the greatest text. Rows with a null id are never matched and have a null ``component_id``.
    Empty input produces an empty result.

    Args:
        max_distance: Maximum Hamming distance. The search uses ``2 ** (max_distance + 1) - 1`` masks.
        max_bucket_size: Buckets with more fingerprints are split. Affects performance only, not results.
    """
    if shingle_words < 1 or max_distance < 0 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "shingles need a word, and buckets need room for 2 ** max_distance fingerprints"
        )
    fingerprint = simhash(shingle_words=shingle_words).alias("fingerprint")
    with step(documents.sparkSession) as scratch:
        hashed_df = materialize(
            select_unique_id_texts(documents).select("doc_id", fingerprint)
        )
        nodes_df = scratch.materialize(
            drop_null_ids(hashed_df)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"))
        )
        buckets_df = _build_candidate_buckets(
            nodes_df.select("fingerprint"), max_distance, max_bucket_size, scratch
        )
        roots_df = connected_components(
            buckets_df.mapInArrow(
                partial(_find_near_duplicate_edges, max_distance), EDGE_SCHEMA
            ),
            scratch,
        )
        components_df = materialize(
            _assign_component_ids(
                nodes_df, roots_df.toDF("fingerprint", "root"), scratch
            )
        )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    return join_lookup(hashed_df, components_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` group.

    Rows with a null id are also kept. Retained rows are unchanged.
    """
    documents = deduplicate_by_id(documents)
    groups_df = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents,
        materialize(
            groups_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
        ),
    )


def covering_masks(mask: int, max_distance: int) -> list[int]:
    """Return supersets of ``mask`` such that any ``max_distance`` of its unset bits stay unset in at least one.

    Each unset bit and each new mask is assigned a non-zero vector of dimension ``max_distance + 1`` over
    GF(2). A new mask sets the bits whose vector has an odd dot product with its own. ``max_distance``
    vectors cannot span that space, so some mask is orthogonal to all of them. Masks are signed 64-bit
    integers.
    """
    # Put the unit vectors first, so every mask gains a bit as long as more than ``max_distance`` bits are unset.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bits = [1 << position for position in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    unset_bits = [
        (bit, vectors[index % len(vectors)])
        for index, bit in enumerate(bit for bit in bits if not mask & bit)
    ]
    return sorted(
        {
            mask
            | sum(
                bit
                for bit, vector in unset_bits
                if (vector & mask_vector).bit_count() % 2
            )
            for mask_vector in vectors
        }
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    words = Words.split([normalize_whitespace(text.lower()) for text in texts])
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = xxh64(
        words.data,
        words.starts[shingle_starts],
        words.ends[shingle_starts + np.repeat(shingle_lengths - 1, shingle_counts)],
        SHINGLE_SEED,
    )
    is_set = 2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _count_set_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set within each consecutive group of hashes."""
    offsets = counts_to_offsets(group_sizes)
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), _MAX_BYTE_COUNT))
    sums = np.zeros((len(boundaries), FINGERPRINT_BITS), np.int64)
    for bit in range(8):
        sums[1:, bit::8] = (
            np.add.reduceat(hashes >> bit & _LOWEST_BITS, boundaries[:-1])
            .view(np.uint8)
            .reshape(-1, 8)
        )
    return np.diff(sums.cumsum(axis=0)[np.searchsorted(boundaries, offsets)], axis=0)


def _build_candidate_buckets(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    scratch: ScratchScope,
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket_size`` ``members``, such that every near-duplicate pair shares one."""
    masked_df = fingerprints_df.withColumn(
        "mask", F.explode(F.lit(covering_masks(0, max_distance)))
    )
    final_entry_dfs = []
    while True:
        entries_df = masked_df.select(
            F.col("mask").cast("long"),
            "fingerprint",
            F.expr("fingerprint & mask AS visible"),
        )
        oversized_df = scratch.materialize(
            entries_df.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        final_entry_dfs.append(
            join_lookup(entries_df, oversized_df, _BUCKET_KEYS, "left_anti")
        )
        parent_masks = [
            row.mask for row in oversized_df.select("mask").distinct().collect()
        ]
        if not parent_masks:
            break
        mask_pairs = [
            (parent, mask)
            for parent in parent_masks
            for mask in covering_masks(parent, max_distance)
        ]
        child_masks_df = create_literal_df(
            fingerprints_df.sparkSession, mask_pairs, "parent long, mask long"
        )
        to_split_df = join_lookup(
            entries_df, oversized_df, _BUCKET_KEYS, "left_semi"
        ).withColumnRenamed("mask", "parent")
        masked_df = scratch.materialize(
            to_split_df.join(F.broadcast(child_masks_df), "parent")
            .select("mask", "fingerprint")
            .distinct()
        )
    buckets = reduce(DataFrame.unionByName, final_entry_dfs).groupBy(_BUCKET_KEYS)
    return (
        buckets.agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _find_near_duplicate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
        ):
            bucket_ids, members = unnest(batch["members"][chunk])
            bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
            rows = np.arange(len(members))
            offset = 0
            matched_pairs = []
            while len(rows):
                offset += 1
                rows = rows[rows + offset < bucket_ends[rows]]
                pairs = np.stack([members[rows], members[rows + offset]])
                matched_pairs.append(
                    pairs[
                        :,
                        np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                        <= max_distance,
                    ]
                )
            yield pa.record_batch(
                list(compute_star_edges(*np.concatenate(matched_pairs, axis=1))),
                ["a", "b"],
            )


def _assign_component_ids(
    nodes_df: DataFrame, roots_df: DataFrame, scratch: ScratchScope
) -> DataFrame:
    """Map each ``fingerprint`` to the smallest document id in its connected component."""
    root = F.coalesce("root", "fingerprint")
    with_root_df = scratch.materialize(
        join_lookup(nodes_df, roots_df, ["fingerprint"]).withColumn("root", root)
    )
    min_ids_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(with_root_df, min_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
