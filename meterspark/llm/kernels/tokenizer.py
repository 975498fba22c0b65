"""Vectorized byte-pair encoding (BPE) using the vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterspark.llm.kernels.pretokenizer import PreTokenizer
from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Entry count and key length limits for each worker's pre-token cache, which keep it to about 40 MB.
CACHE_ENTRIES = 2**18
MAX_CACHED_BYTES = 32

_ID_BYTES = 4
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left_ids, right_ids, merged_ids = merges.astype(np.int64).reshape(-1, 3).T
        keys = left_ids << 32 | right_ids
        ranks = np.arange(len(merged_ids))
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged_ids.astype(np.int32)

        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        # Out-of-order merges could create a lower-ranked pair, so one round couldn't merge all occurrences at once.
        if (
            np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) >= ranks
        ).any() or not run_start_mask(self._keys).all():
            raise ValueError(
                "merges must not repeat, and must follow those that make their parts"
            )

        lengths = [1] * len(creation_ranks)
        for left, right, token in zip(
            left_ids.tolist(), right_ids.tolist(), merged_ids.tolist()
        ):
            lengths[token] = max(lengths[token], lengths[left] + lengths[right])
        self._longest_token = max(lengths)

    def apply(
        self, symbols: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to words given as a flat symbol array and per-word symbol counts.

        Each round merges pairs with no lower-ranked pair within the maximum token length, since a more distant
        pair cannot consume their symbols first. This lets a long word merge at many positions in parallel.
        Finished segments are dropped from the working set.
        """
        word_offsets = counts_to_offsets(counts)
        output_ids = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.copy(), np.arange(len(symbols))
        # Rank of the pair starting at each symbol. The last symbol of a word has no pair.
        is_last = np.zeros(len(symbols), bool)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_last[word_offsets[1:] - 1] = True
        changed = positions
        while len(symbols):
            ranks[changed] = _NO_MERGE
            changed = changed[~is_last[changed]]
            ranks[changed] = self._rank_of(symbols[changed], symbols[changed + 1])

            min_ranks = _lowest_nearby(ranks, np.roll(is_last, 1), self._longest_token)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[positions[finished]], is_last[finished - 1] = (
                symbols[finished],
                True,
            )

            pair_starts = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active), ranks
            )
            symbols[pair_starts], is_last[pair_starts], is_active[pair_starts + 1] = (
                self._merged[ranks[pair_starts]],
                is_last[pair_starts + 1],
                False,
            )
            ranks[pair_starts] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            is_last = is_last[active]
            ranks = ranks[active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged - 1])
        token_positions = np.flatnonzero(output_ids >= 0)
        return output_ids[token_positions], np.diff(
            np.searchsorted(token_positions, word_offsets)
        )

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        rows = np.searchsorted(self._keys, keys)
        return np.where(self._keys[rows] == keys, self._ranks[rows], _NO_MERGE)


def _lowest_nearby(ranks: np.ndarray, is_first: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum rank in a window of at least ``radius`` on each side of each symbol, clipped to its word."""
    is_block_start = is_first.copy()
    is_block_start[::radius] = True
    block_starts = np.flatnonzero(is_block_start)
    block_mins = np.minimum.reduceat(ranks, block_starts)
    min_ranks = block_mins.copy()
    inner_blocks = np.flatnonzero(~is_first[block_starts])
    min_ranks[inner_blocks] = np.minimum(
        block_mins[inner_blocks], block_mins[inner_blocks - 1]
    )
    min_ranks[inner_blocks - 1] = np.minimum(
        min_ranks[inner_blocks - 1], block_mins[inner_blocks]
    )
    return np.repeat(min_ranks, np.diff(block_starts, append=len(ranks)))


def _select_non_overlapping_pairs(
    pair_starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Select every other pair in a run of overlapping pairs, such as ``aaaa``, starting with the first.

    A run whose first pair is not in ``pair_starts`` is deferred, because its start position may still change.
    """
    indices = np.arange(len(pair_starts))
    run_starts = np.maximum.accumulate(indices * run_start_mask(pair_starts - indices))
    return pair_starts[
        ((indices - run_starts) & 1 == 0)
        & (ranks[pair_starts[run_starts] - 1] != ranks[pair_starts])
    ]


class BpeTokenizer:
    """Encodes and decodes like the ``tokenizers`` library, without inserting special tokens, truncating or padding."""

    def __init__(self, description: dict):
        model = description["model"]
        decoder = (description["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        self.pre_tokenizer = PreTokenizer(description)
        vocabulary = model["vocab"]
        byte_to_unicode = _build_byte_to_unicode()
        special_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array(
            [vocabulary[character] for character in byte_to_unicode], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[character + suffix] for character in byte_to_unicode], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
                int,
            )
        )
        self._special_ids = {
            content.encode(): np.int32(token_id).tobytes()
            for content, token_id in special_tokens.items()
        }
        self._cache = dict(self._special_ids)

        # Without a decoder, the library joins the raw token strings with spaces.
        unicode_to_byte = {
            character: byte for byte, character in enumerate(byte_to_unicode)
        }
        token_to_bytes = (
            (lambda token: bytes(map(unicode_to_byte.get, token)))
            if decoder
            else str.encode
        )
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._joiner = b"" if decoder else b" "

    @classmethod
    def load(cls, path: str | Path) -> BpeTokenizer:
        """Load a local tokenizer file. Raises ``ValueError`` if its configuration is not supported."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        pre_tokens = self.pre_tokenizer.split(texts)
        distinct_words, inverse_indices = pre_tokens.distinct()
        ids, counts = self.encode_words(
            distinct_words.to_numpy(zero_copy_only=False).tolist()
        )
        starts = counts_to_offsets(counts)[inverse_indices]
        counts = counts[inverse_indices]
        offsets = counts_to_offsets(counts)[pre_tokens.offsets]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids[concat_ranges(starts, counts)]
        )

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the id count per pre-token. Cache misses are encoded in one batch."""
        encoded = list(map(self._cache.get, words))
        cache_misses = [row for row, ids in enumerate(encoded) if ids is None]
        for row, ids in zip(
            cache_misses, self._merge([words[row] for row in cache_misses])
        ):
            encoded[row] = ids
            if len(words[row]) <= MAX_CACHED_BYTES:
                self._cache[words[row]] = ids
        if len(self._cache) > CACHE_ENTRIES:
            self._cache = dict(self._special_ids)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // _ID_BYTES
        return np.frombuffer(b"".join(encoded), np.int32), counts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and a null list yields an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), self._joiner
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _merge(self, words: Sequence[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(words), np.uint8)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._byte_ids[data]
        last_indices = counts_to_offsets(counts)[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        ids, counts = self._merges.apply(symbols, counts)
        packed_ids = ids.tobytes()
        byte_offsets = (counts_to_offsets(counts) * _ID_BYTES).tolist()
        return [
            packed_ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


def _build_byte_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest sequentially from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]
