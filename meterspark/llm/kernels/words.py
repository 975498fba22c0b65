"""Word tokenization for a batch of texts, with words stored as byte offsets into a shared buffer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from meterspark.llm.kernels.hashing import uint64_windows, mix64, xxh64
from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Maximum word size in bytes that can be packed, together with its length, into two uint64 values.
MAX_PACKED_BYTES = 15

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans word indices ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.ends = ends
        self.offsets = offsets
        self.counts = np.diff(offsets)

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Words:
        """Tokenize the texts into maximal runs of non-separator bytes."""
        data = separators[:1].join([b"", *texts, b""])
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, counts_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_parent_indices(self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each word into a ``(low, high)`` pair of uint64 values.

        The pair uniquely identifies a word of up to 15 bytes and never collides with that of a longer word.
        """
        lanes = uint64_windows(self.data)
        lengths = np.minimum(self.ends - self.starts, MAX_PACKED_BYTES + 1)
        low = lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        high = lengths.astype(np.uint64) << 56
        long_indices = np.flatnonzero(lengths > 8)
        high[long_indices] |= (
            lanes[self.starts[long_indices] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[long_indices] - 8, 7)]
        )
        return low, high

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        low, high = self.packed()
        long_indices = np.flatnonzero(self.ends - self.starts > MAX_PACKED_BYTES)
        low[long_indices] = xxh64(
            self.data, self.starts[long_indices], self.ends[long_indices]
        )
        return mix64(low + mix64(high))

    def distinct(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words at ``indices``, which must be in ascending order.

        Return the distinct words and the dictionary index of each selected word.
        """
        boundaries = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def normalize_whitespace(text: bytes) -> bytes:
    """Collapse each run of whitespace to a single space and strip leading and trailing whitespace."""
    text = text.translate(_WHITESPACE_TO_SPACE)
    return b" ".join(text.split()) if b"  " in text else text.strip()
