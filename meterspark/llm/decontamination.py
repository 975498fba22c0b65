"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each sliding window of words.
A document's fingerprints are matched against the benchmark's in a map-side join, and each match is extended
word by word in both directions. Every shared span at least one window long is found, and no text is shuffled.

The benchmark fingerprints are broadcast in shards of bounded size. Most benchmarks fit in one shard; each
additional shard requires another scan of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.kernels.hashing import ngram_hashes
from meterspark.llm.kernels.ragged import (
    to_list_array,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from meterspark.llm.kernels.winnowing import Winnowing
from meterspark.llm.kernels.words import Words
from meterspark.llm.workers import CachedBroadcast, map_text_batches, text_bytes
from meterspark.operators.lookup import join_lookup
from meterspark.sources.scratch import ScratchScope, materialize

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PAIRS_AT_ONCE = 2**19


@dataclass(frozen=True)
class OverlapSearchSettings:
    """Settings for detecting overlap with a benchmark.

    Attributes:
        window_words: Number of consecutive words that must match. A shorter item counts as a single window.
        gram_words: Length of the n-grams used for winnowing. Affects performance only, not results.
        shard_bytes: Bytes of benchmark text per broadcast shard. The index is about three times this size.
    """

    window_words: int = 10
    gram_words: int = 6
    shard_bytes: int = 16 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: OverlapSearchSettings = OverlapSearchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for every row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared by 64-bit hash after lowercasing A-Z. ``hit_words`` contains the zero-based positions
    of the words inside any matching window. ``item_ids`` contains the ids of the matching benchmark items,
    as sorted strings.

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    ``item_ids``, and duplicate item ids are listed once. Documents are evaluated row by row, so null and
    duplicate document ids are preserved. An empty benchmark matches nothing, and an empty ``documents``
    DataFrame returns an empty result.
    """
    overlap, extra_hits = _search_shards(documents, benchmark, search)
    if extra_hits is None:
        return documents.select("doc_id", overlap.alias("overlap")).select(
            "doc_id", "overlap.*"
        )
    with_overlap = documents.select(
        "doc_id", _digest().alias("digest"), overlap.alias("overlap")
    )

    def merge_hits(name: str) -> Column:
        return F.sort_array(
            F.array_union(f"overlap.{name}", F.coalesce(name, F.array()))
        ).alias(name)

    joined = join_lookup(with_overlap, extra_hits, ["digest"])
    return joined.select(
        "doc_id", "overlap.n_words", merge_hits("hit_words"), merge_hits("item_ids")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: OverlapSearchSettings = OverlapSearchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds any overlap, leaving the other rows unchanged."""
    overlap, extra_hits = _search_shards(documents, benchmark, search)
    clean = documents.filter(F.size(overlap["hit_words"]) == 0)
    return (
        clean
        if extra_hits is None
        else clean.join(extra_hits, _digest() == extra_hits["digest"], "left_anti")
    )


def _search_shards(
    documents: DataFrame, benchmark: DataFrame, search: OverlapSearchSettings
) -> tuple[Column, DataFrame | None]:
    """Return the overlap column for the first shard, and the hits from any other shards keyed by text ``digest``."""
    shard_overlaps = _iter_shard_overlaps(benchmark, search)
    first_overlap = next(shard_overlaps)
    with ScratchScope(documents.sparkSession) as scratch:
        hits = [
            scratch.materialize(_find_overlap_hits(documents, overlap))
            for overlap in shard_overlaps
        ]
        if not hits:
            return first_overlap, None
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("hit_words", "item_ids")
        )
        return first_overlap, materialize(
            reduce(DataFrame.union, hits).groupBy("digest").agg(*agg_exprs)
        )


def _find_overlap_hits(documents: DataFrame, overlap: Column) -> DataFrame:
    with_overlap = documents.select("text", overlap.alias("overlap"))
    non_empty_overlap = F.when(F.size("overlap.hit_words") > 0, F.array("overlap"))
    return with_overlap.select(_digest().alias("digest"), F.inline(non_empty_overlap))


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _iter_shard_overlaps(
    benchmark: DataFrame, search: OverlapSearchSettings
) -> Iterator[Column]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / search.shard_bytes)
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        yield _overlap_column(
            CachedBroadcast(benchmark.sparkSession, _ItemIndex(shard_items, search))
        )


def _overlap_column(index_bc: CachedBroadcast) -> Column:
    result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_text_batches(lambda texts: index_bc.get().overlap(texts), result_schema)


def _words(texts: list[bytes]) -> Words:
    return Words.split([text.lower() for text in texts], _SEPARATORS)


class _ItemIndex:
    """Fingerprint index for one shard of benchmark items, with one table per window length."""

    def __init__(self, items: pa.Table, search: OverlapSearchSettings):
        ids = items["item_id"].to_pylist()
        id_to_code = {
            item_id: code for code, item_id in enumerate(sorted(set(ids) - {None}))
        }
        self._ids = pa.array(list(id_to_code), pa.string())
        item_codes = np.array(
            [id_to_code.get(item_id, -1) for item_id in ids], np.int32
        )

        words = _words(items["text"].to_pylist())
        hashes = words.hashes()
        lengths = np.minimum(words.counts, search.window_words)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            winnowing = Winnowing(length, search.gram_words)
            self._tables.append(
                _FingerprintTable(winnowing, words, hashes, starts, item_codes)
            )

    def overlap(self, texts: list[bytes]) -> pa.Array:
        words = _words(texts)
        hashes, row_ids = words.hashes(), words.owners()
        is_hit = np.zeros(len(words), bool)
        packed_pairs = np.empty(0, np.int64)
        for table in self._tables:
            for starts, ends, entries in table.matches(words, hashes):
                is_hit[concat_ranges(starts, ends - starts)] = True
                rows, item_codes = table.items_of(row_ids[starts], entries)
                packed_pairs = np.union1d(
                    packed_pairs, (rows << 32 | item_codes)[item_codes >= 0]
                )
        hits = np.flatnonzero(is_hit)
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                (hits - words.offsets[row_ids[hits]]).astype(np.int32),
                row_ids[hits],
                len(texts),
            ),
            item_ids=to_list_array(
                self._ids.take(packed_pairs & 0xFFFFFFFF),
                packed_pairs >> 32,
                len(texts),
            ),
        )


class _FingerprintTable:
    """Sorted fingerprint table. Items with the same fingerprint and context words (e.g. templates) share an entry."""

    def __init__(
        self,
        winnowing: Winnowing,
        words: Words,
        hashes: np.ndarray,
        starts: np.ndarray,
        item_codes: np.ndarray,
    ):
        positions, fingerprints = winnowing.fingerprints(hashes, starts)
        padded_hashes, padded_positions = winnowing.fenced(words, hashes, fence=0)
        context_starts = padded_positions[positions] - winnowing.reach
        width = winnowing.window + winnowing.reach
        context_hashes = ngram_hashes(padded_hashes, width)[context_starts]
        order = np.lexsort([context_hashes, fingerprints])
        entry_starts = np.flatnonzero(run_start_mask(context_hashes[order]))
        context_starts = context_starts[order[entry_starts]]
        is_used = np.zeros(len(padded_hashes), bool)
        for offset in range(width):
            is_used[context_starts + offset] = True

        self._winnowing = winnowing
        self._values = fingerprints[order[entry_starts]]
        self._words = padded_hashes[is_used]
        self._slots = np.cumsum(is_used)[context_starts] - 1 + winnowing.reach
        self._items = item_codes[words.owners()[positions[order]]]
        self._item_offsets = np.append(entry_starts, len(order))

    def matches(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start, end and table entry of each match that spans a full window, in bounded-size chunks."""
        winnowing = self._winnowing
        positions, fingerprints = winnowing.fingerprints(
            hashes, words.window_starts(winnowing.window)
        )
        first_entries = np.searchsorted(self._values, fingerprints)
        is_indexed = self._values.take(first_entries, mode="clip") == fingerprints
        positions = positions[is_indexed]
        first_entries = first_entries[is_indexed]
        counts = (
            np.searchsorted(self._values, fingerprints[is_indexed], side="right")
            - first_entries
        )
        padded_hashes, padded_positions = winnowing.fenced(words, hashes, fence=1)
        for chunk in slice_by_size(counts, _PAIRS_AT_ONCE):
            hits = np.repeat(positions[chunk], counts[chunk])
            entries = concat_ranges(first_entries[chunk], counts[chunk])
            before, after = winnowing.extend(
                padded_hashes, padded_positions[hits], self._words, self._slots[entries]
            )
            spans_window = before + after >= winnowing.window
            yield (hits - before)[spans_window], (hits + after)[spans_window], entries[
                spans_window
            ]

    def items_of(
        self, rows: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand distinct (row, entry) pairs into (row, item) pairs, one for each item in the entry."""
        rows, entries = np.divmod(np.unique(rows << 32 | entries), 1 << 32)
        starts = self._item_offsets[entries]
        counts = self._item_offsets[entries + 1] - starts
        return np.repeat(rows, counts), self._items[concat_ranges(starts, counts)]
