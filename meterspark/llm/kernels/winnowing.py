"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and extension of fingerprint hits into matches.

For each window of ``window_size`` words, the n-gram of ``ngram_size`` words with the smallest hash is selected.
The selection depends only on the window's words, so two texts that share a window also share its fingerprint.
Adjacent windows usually select the same n-gram, which leaves few fingerprints to store and join.
"""

from __future__ import annotations

import numpy as np

from meterspark.llm.kernels.hashing import ngram_hashes
from meterspark.llm.kernels.ragged import run_start_mask
from meterspark.llm.kernels.words import Words


class Winnowing:
    def __init__(self, window_size: int, ngram_size: int):
        if window_size < 1 or ngram_size < 1:
            raise ValueError("windows and grams need at least one word")
        self.window = window_size
        self.gram = min(ngram_size, window_size)
        # Maximum number of words a window can extend beyond its n-gram on either side.
        self.reach = self.window - self.gram

    def picks(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the n-gram selected for each window. Ties go to the leftmost."""
        ngrams = ngram_hashes(hashes, self.gram)
        offset_mask = np.uint64((1 << self.reach.bit_length()) - 1)
        sort_keys = ngrams & ~offset_mask
        num_windows = max(len(ngrams) - self.reach, 0)
        min_keys = sort_keys[:num_windows].copy()
        for offset in range(1, self.reach + 1):
            np.minimum(
                min_keys,
                sort_keys[offset : offset + num_windows] | offset,
                out=min_keys,
            )
        positions = window_starts + (min_keys[window_starts] & offset_mask).view(
            np.int64
        )
        return positions, ngrams[positions]

    def fingerprints(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the result of :meth:`picks`, deduplicated by position."""
        positions, selected_hashes = self.picks(hashes, window_starts)
        rows = np.flatnonzero(run_start_mask(positions))
        return positions[rows], selected_hashes[rows]

    def fenced(
        self, words: Words, values: np.ndarray, fence: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text's per-word values with the sentinel ``fence``. Return the array and each word's index in it.

        Matches between two arrays padded with different sentinels never cross a text boundary.
        """
        word_indices = np.arange(len(words)) + (words.owners() + 1) * self.reach
        padded = np.full(
            len(words) + (len(words.counts) + 1) * self.reach, fence, values.dtype
        )
        padded[word_indices] = values
        return padded, word_indices

    def extend(
        self,
        left: np.ndarray,
        left_indices: np.ndarray,
        right: np.ndarray,
        right_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For n-gram pairs in two padded arrays, count matching words before each pair and from its start onward.

        The comparison covers every window that contains the n-gram. A pair lies in a shared window
        if and only if the two counts sum to at least ``self.window``.
        """

        def count_matches(offsets: range) -> np.ndarray:
            counts = np.zeros(len(left_indices), np.int64)
            is_matching = np.ones(len(left_indices), bool)
            for offset in offsets:
                is_matching &= (
                    left[left_indices + offset] == right[right_indices + offset]
                )
                counts += is_matching
            return counts

        return count_matches(range(-1, -self.reach - 1, -1)), count_matches(
            range(self.window)
        )
