"""Exact substring deduplication across documents, using seed-and-extend matching.

1. **Seed.** Winnowing selects an anchor for every window of words. Each occurrence of an anchor is joined
   to the anchor's first occurrence in the corpus, so a passage shared by a million documents produces a
   million seeds rather than a quadratic number of pairs.
2. **Extend.** The words around both sides of a seed are fetched in fixed-size tiles and compared in both
   directions. A match that is at least one window long is a duplicate.
3. **Reseed.** A window that differs from the first occurrence of its anchor can only match another such
   window. These few windows are joined again with their full text as the key, which makes the search exact.
4. **Remove.** The matches in each document are merged into maximal spans and removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.corpus import (
    drop_null_ids,
    find_duplicate_occurrences,
    step,
    select_unique_id_texts,
)
from meterspark.llm.kernels.ragged import (
    to_list_array,
    merge_spans,
    to_struct_array,
    unnest,
)
from meterspark.llm.kernels.winnowing import Winnowing
from meterspark.llm.kernels.words import Words, normalize_whitespace
from meterspark.llm.workers import map_text_batches
from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import ScratchScope, materialize

TILE_WORDS = 64

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    keep_layout: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` and the deduplicated ``text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a run of
    ``min_words`` consecutive words that also occurs in an input document with a smaller ``doc_id``.
    ``repeats`` holds zero-based, half-open ``(start, end)`` word ranges.

    Null texts become empty strings. Rows with the same id are deduplicated, keeping the maximum text.
    Rows with a null id are returned in full and are never matched against. Empty input gives an empty result.

    Args:
        anchor_words: Affects performance only. Shorter anchors are fewer, but produce more chance matches.
        keep_layout: Preserve the whitespace between the remaining words. Otherwise join them with single spaces.
    """
    spark = documents.sparkSession
    texts = select_unique_id_texts(documents)
    winnowing = Winnowing(min_words, anchor_words)
    with step(spark) as scratch:
        with step(spark) as seed_scratch:
            seeds = scratch.materialize(
                _find_seeds(drop_null_ids(texts), winnowing, seed_scratch)
            )
        tiles = scratch.materialize(_build_tiles(texts, seeds, winnowing))
        extended = scratch.materialize(_extend_seeds(seeds, tiles, winnowing))
        matches = extended.select("doc_id", F.inline("matches")).union(
            _rematch_unmatched_windows(extended, min_words, scratch)
        )
        matches_by_doc = materialize(
            matches.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "end")).alias("matches")
            )
        )

    result_type = f"n_words long, n_removed long, repeats {_SPANS_TYPE}, text binary"
    deduplicated = map_text_batches(
        partial(_remove_matched_spans, keep_layout), result_type, "text", "matches"
    )
    result = (
        join_lookup(texts, matches_by_doc, ["doc_id"])
        .select("doc_id", deduplicated.alias("cut"))
        .select("doc_id", "cut.*")
    )
    return result.withColumn("text", F.col("text").cast("string"))


def _find_seeds(
    texts: DataFrame, winnowing: Winnowing, scratch: ScratchScope
) -> DataFrame:
    """Return the ``seeds`` that link each tile to an earlier tile, grouped by tile pair."""
    anchors = map_text_batches(
        partial(_select_anchors, winnowing), "array<struct<position: int, key: long>>"
    )
    occurrences = scratch.materialize(texts.select("doc_id", F.inline(anchors)))
    seeds = find_duplicate_occurrences(occurrences, scratch, shared_only=True)
    return seeds.groupBy(
        "doc_id",
        _tile_index("position").alias("tile"),
        "first_id",
        _tile_index("first_position").alias("first_tile"),
    ).agg(F.collect_list(F.struct("position", "first_position")).alias("seeds"))


def _tile_index(position_col: str) -> Column:
    return F.floor(F.col(position_col) / TILE_WORDS)


def _select_anchors(winnowing: Winnowing, texts: list[bytes]) -> pa.Array:
    words = Words.split(texts)
    positions, keys = winnowing.fingerprints(
        words.hashes(), words.window_starts(winnowing.window)
    )
    row_indices = words.owners()[positions]
    anchors = to_struct_array(
        position=(positions - words.offsets[row_indices]).astype(np.int32),
        key=keys.view(np.int64),
    )
    return to_list_array(anchors, row_indices, len(texts))


def _build_tiles(texts: DataFrame, seeds: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each tile referenced by a seed, once per side. ``is_first`` marks the first-occurrence side.

    ``words`` holds the tile's text plus a margin, and ``base`` is the position of its first word.
    """
    required_tiles = seeds.select("doc_id", "tile", F.lit(0).alias("is_first"))
    required_tiles = required_tiles.union(
        seeds.select("first_id", "first_tile", F.lit(1))
    )
    tiles_by_doc = required_tiles.groupBy("doc_id").agg(
        F.collect_set(F.struct("tile", "is_first")).alias("tiles")
    )
    result_type = "array<struct<is_first: int, tile: long, base: long, words: binary>>"
    tiles = map_text_batches(
        partial(_extract_tile_excerpts, winnowing), result_type, "text", "tiles"
    )
    return texts.join(tiles_by_doc, "doc_id").select("doc_id", F.inline(tiles))


def _extract_tile_excerpts(
    winnowing: Winnowing, texts: list[bytes], required_tiles: pa.Array
) -> pa.Array:
    words = Words.split([normalize_whitespace(text) for text in texts])
    row_indices, tiles, is_first = unnest(required_tiles)
    bases = np.maximum(tiles * TILE_WORDS - winnowing.reach, 0)
    ends = np.minimum(
        (tiles + 1) * TILE_WORDS - 1 + winnowing.window, words.counts[row_indices]
    )
    excerpts = _extract_passages(
        words, words.offsets[row_indices] + bases, words.offsets[row_indices] + ends
    )
    return to_list_array(
        to_struct_array(is_first=is_first, tile=tiles, base=bases, words=excerpts),
        row_indices,
        len(texts),
    )


def _extract_passages(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.array([words.data[start:end] for start, end in spans], pa.binary())


def _extend_seeds(
    seeds: DataFrame, tiles: DataFrame, winnowing: Winnowing
) -> DataFrame:
    """Extend the seeds of each tile pair and return the resulting ``matches`` and ``unmatched`` windows.

    Matches within a single document are not duplicates, but their unmatched windows may still match a later document.
    """
    later_tiles, first_tiles = (
        tiles.filter(F.col("is_first") == side).drop("is_first") for side in (0, 1)
    )
    first_tiles = first_tiles.toDF(
        "first_id", "first_tile", "first_base", "first_words"
    )
    pairs = join_lookup(seeds, later_tiles, ["doc_id", "tile"], "inner")
    pairs = join_lookup(pairs, first_tiles, ["first_id", "first_tile"], "inner")
    result_type = (
        f"matches {_SPANS_TYPE}, unmatched array<struct<position: int, key: binary>>"
    )
    extended = map_text_batches(
        partial(_extend_seed_batch, winnowing),
        result_type,
        "words",
        "base",
        "first_words",
        "first_base",
        "seeds",
    )
    matches = F.when(F.col("first_id") < F.col("doc_id"), F.col("grown.matches")).alias(
        "matches"
    )
    return pairs.withColumn("grown", extended).select(
        "doc_id", matches, "grown.unmatched"
    )


def _extend_seed_batch(
    winnowing: Winnowing,
    tiles: list[bytes],
    bases: pa.Array,
    first_tiles: pa.Array,
    first_bases: pa.Array,
    seeds: pa.Array,
) -> pa.Array:
    pair_count, window = len(tiles), winnowing.window
    words = Words.split(tiles + first_tiles.to_pylist())
    # Adding a tile's shift converts a word position in its document to a word index in this batch.
    shifts = words.offsets[:-1] - np.concatenate([bases, first_bases])
    pair_indices, positions, first_positions = unnest(seeds)
    seed_indices = positions + shifts[pair_indices]
    first_indices = first_positions + shifts[pair_indices + pair_count]

    _, codes = words.distinct()
    padded_codes, slots = winnowing.fenced(words, codes, fence=-1)
    before, after = winnowing.extend(
        padded_codes,
        slots[seed_indices],
        np.where(padded_codes < 0, -2, padded_codes),
        slots[first_indices],
    )
    is_match = before + after >= window
    row_indices, starts, ends = merge_spans(
        pair_indices[is_match],
        (positions - before)[is_match],
        (positions + after)[is_match],
    )
    matches = to_list_array(
        to_struct_array(start=starts, end=ends), row_indices, pair_count
    )

    # Range covered by each seed's match. Non-seed words default to the full range, so they yield no unmatched windows.
    covered_from = np.zeros(len(words), np.int64)
    covered_to = np.full(len(words), len(words))
    covered_from[seed_indices], covered_to[seed_indices] = (
        seed_indices - before,
        seed_indices + after,
    )
    starts = words.window_starts(window)
    anchor_indices, _ = winnowing.picks(words.hashes(), starts)
    starts = starts[
        (starts < covered_from[anchor_indices])
        | (starts + window > covered_to[anchor_indices])
    ]
    row_indices = words.owners()[starts]
    keys = _extract_passages(words, starts, starts + window)
    windows = to_struct_array(
        position=(starts - shifts[row_indices]).astype(np.int32), key=keys
    )
    return to_struct_array(
        matches=matches, unmatched=to_list_array(windows, row_indices, pair_count)
    )


def _rematch_unmatched_windows(
    extended: DataFrame, window: int, scratch: ScratchScope
) -> DataFrame:
    """Return the unmatched windows that duplicate an unmatched window of an earlier document."""
    duplicates = find_duplicate_occurrences(
        extended.select("doc_id", F.inline("unmatched")), scratch, shared_only=True
    )
    return duplicates.filter(F.col("first_id") < F.col("doc_id")).select(
        "doc_id", "position", F.col("position") + window
    )


def _remove_matched_spans(
    keep_layout: bool, texts: list[bytes], matches: pa.Array
) -> pa.Array:
    output_texts = (
        texts if keep_layout else [normalize_whitespace(text) for text in texts]
    )
    words = Words.split(output_texts)
    row_indices, starts, ends = merge_spans(*unnest(matches))
    repeats = to_list_array(
        to_struct_array(start=starts, end=ends), row_indices, len(texts)
    )
    offsets = repeats.offsets.to_numpy()
    for row in np.unique(row_indices):
        word_slice = slice(*words.offsets[row : row + 2])
        span_slice = slice(*offsets[row : row + 2])
        output_texts[row] = _remove_word_spans(
            output_texts[row],
            words.starts[word_slice],
            starts[span_slice],
            ends[span_slice],
        )
    removed_counts = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=removed_counts,
        repeats=repeats,
        text=pa.array(output_texts, pa.binary()),
    )


def _remove_word_spans(
    text: bytes, word_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove each word span with its trailing whitespace, and its leading whitespace if it ends the text."""
    indent = len(text) - len(text.lstrip())
    byte_offsets = np.append(word_starts - word_starts[0] + indent, len(text))
    remaining = b"".join(
        text[start:end]
        for start, end in zip(
            [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
        )
    )
    return remaining.rstrip() if ends[-1] == len(word_starts) else remaining
