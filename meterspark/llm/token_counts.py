"""Count tokens per document without materializing the token ids.

A few frequent pre-tokens make up most of a corpus. Their token counts are broadcast as a compact hash
table, which tasks probe one batch at a time. Only the misses are encoded, using the worker process's
cache. Pre-tokens are never shuffled, and the counts are exact regardless of the table's contents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.llm.kernels.hashing import PRIME_1, PRIME_2
from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    slice_by_size,
    to_struct_array,
)
from meterspark.llm.kernels.tokenizer import BpeTokenizer
from meterspark.llm.kernels.words import MAX_PACKED_BYTES, Words
from meterspark.llm.sampling import SampleSize, sample_texts
from meterspark.llm.workers import BLOCK_BYTES, CachedBroadcast, map_text_batches

FREQUENCY_SAMPLE = SampleSize(rows=4_000, text_bytes=8 * 2**20)


def count_tokens(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    table_entries: int = 2**16,
    sample: SampleSize = FREQUENCY_SAMPLE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for every row.

    ``n_tokens`` is the number of ids that :func:`~meterspark.llm.bpe.encode_documents` produces. Both counts
    are 0 for null and empty texts. Null and duplicate ids pass through, and empty input gives an empty result.

    Args:
        table_entries: Maximum number of pre-tokens to broadcast, at about 70 bytes each. Affects performance only.
        sample: Size of the sample used to find frequent pre-tokens. Affects performance only.
    """
    frequent_pre_tokens = _frequent_pre_tokens(
        sample_texts(documents, sample)["text"].tolist(), tokenizer, table_entries
    )
    table = TokenCountTable(
        frequent_pre_tokens, deepcopy(tokenizer).encode_words(frequent_pre_tokens)[1]
    )
    broadcast = CachedBroadcast(documents.sparkSession, (table, tokenizer))
    counts = map_text_batches(
        lambda texts: _count(*broadcast.get(), texts), "n_bytes long, n_tokens long"
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


class TokenCountTable:
    """Open-addressing hash table of token counts for short pre-tokens. Keys are raw bytes, so lookups are exact."""

    def __init__(self, pre_tokens: Sequence[bytes], token_counts: np.ndarray):
        self._bits = max(4 * len(pre_tokens) - 1, 1).bit_length()
        offsets = counts_to_offsets([len(pre_token) for pre_token in pre_tokens])
        low, high = Words(
            b"".join(pre_tokens),
            offsets[:-1],
            offsets[1:],
            np.array([0, len(pre_tokens)]),
        ).packed()
        # Linear probing: in home-slot order, each key takes its home slot or the slot after the previous key.
        home_slots = self._home(low, high)
        ranks = np.arange(len(pre_tokens))
        order = np.argsort(home_slots, kind="stable")
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        size = max(2**self._bits, slots.max(initial=0) + 2)
        self._low, self._high, self._lengths = (
            np.zeros(size, dtype) for dtype in (np.uint64, np.uint64, np.uint8)
        )
        self._low[slots], self._high[slots], self._lengths[slots] = (
            low[order],
            high[order],
            token_counts[order],
        )

    def lookup(self, pre_tokens: Words) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high = pre_tokens.packed()
        token_counts = np.zeros(len(low), np.int64)
        rows = np.arange(len(low))
        slots = self._home(low, high)
        while len(rows):
            stored_counts = self._lengths[slots]
            is_match = (self._low[slots] == low) & (self._high[slots] == high)
            token_counts[rows] = stored_counts * is_match
            collisions = np.flatnonzero((stored_counts > 0) & ~is_match)
            rows = rows[collisions]
            slots = slots[collisions] + 1
            low = low[collisions]
            high = high[collisions]
        return token_counts

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((low + high * PRIME_2) * PRIME_1 >> 64 - self._bits).view(np.int64)


def _frequent_pre_tokens(
    texts: list[bytes], tokenizer: BpeTokenizer, limit: int
) -> list[bytes]:
    counts = Counter()
    for batch_slice in slice_by_size(
        np.array([len(text) for text in texts], np.int64), BLOCK_BYTES
    ):
        pre_tokens = tokenizer.pre_tokenizer.split(texts[batch_slice])
        distinct, inverse = pre_tokens.distinct(
            np.flatnonzero(pre_tokens.ends - pre_tokens.starts <= MAX_PACKED_BYTES)
        )
        counts.update(
            dict(
                zip(
                    distinct.to_numpy(zero_copy_only=False),
                    np.bincount(inverse).tolist(),
                )
            )
        )
    return [pre_token for pre_token, _ in counts.most_common(limit)]


def _count(
    table: TokenCountTable, tokenizer: BpeTokenizer, texts: list[bytes]
) -> pa.Array:
    pre_tokens = tokenizer.pre_tokenizer.split(texts)
    token_counts = table.lookup(pre_tokens)
    misses = np.flatnonzero(token_counts == 0)
    distinct, inverse = pre_tokens.distinct(misses)
    token_counts[misses] = tokenizer.encode_words(
        distinct.to_numpy(zero_copy_only=False).tolist()
    )[1][inverse]
    byte_counts = np.array([len(text) for text in texts], np.int64)
    return to_struct_array(
        n_bytes=byte_counts,
        n_tokens=np.diff(counts_to_offsets(token_counts)[pre_tokens.offsets]),
    )
