"""Binary fuse filter (Graf and Lemire, 2022): approximate membership for a static set, at about nine bits per key.

Each key maps to three slots in consecutive table segments, whose bytes are assigned so that they XOR to the
key's 8-bit fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from meterspark.llm.kernels.hashing import mix64

_SLOTS_PER_KEY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_bits: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys. Duplicates are allowed."""
        keys = np.unique(keys)
        # Sizing formulas from the paper for three slots per key.
        num_keys = max(len(keys), 2)
        segment_bits = min(int(math.log(num_keys, 3.33) + 2.25), 18)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        table_size = (
            max(math.ceil(capacity / 2**segment_bits), _SLOTS_PER_KEY) << segment_bits
        )

        for seed in itertools.count():
            slots, fingerprints = _compute_slots_and_fingerprints(
                keys, seed, segment_bits, table_size
            )
            rounds = _peel(slots, table_size)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        table = np.zeros(table_size, np.uint8)
        for peeled, assigned_slots in reversed(rounds):
            table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                table[slots[:, peeled]]
            )
        return cls(seed, segment_bits, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment_bits, len(self.table)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.table, np.uint8)[slots])
            == fingerprints
        )


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_bits: int, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64) + mix64(np.array([seed], np.uint64)))
    first_segments = (hashes >> 32) * (
        (table_size >> segment_bits) - _SLOTS_PER_KEY + 1
    ) >> 32
    steps = np.arange(_SLOTS_PER_KEY, dtype=np.uint64)[:, None]
    slot_offsets = mix64(hashes) >> steps * segment_bits & (1 << segment_bits) - 1
    return (first_segments + steps << segment_bits | slot_offsets).view(
        np.int64
    ), hashes.astype(np.uint8)


def _peel(slots: np.ndarray, table_size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that occupy a singleton slot. Return each round's key indices and those slots."""
    slot_counts = np.zeros(table_size, np.int64)
    index_sums = np.zeros(table_size, np.int64)

    def update_counts(key_indices: np.ndarray, sign: int) -> np.ndarray:
        updated_slots = slots[:, key_indices].ravel()
        np.add.at(slot_counts, updated_slots, sign)
        np.add.at(
            index_sums, updated_slots, sign * np.tile(key_indices, _SLOTS_PER_KEY)
        )
        return updated_slots[slot_counts[updated_slots] == 1]

    rounds = []
    singleton_slots = update_counts(np.arange(slots.shape[1]), 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled, singleton_slots[first_indices]))
        singleton_slots = update_counts(peeled, -1)
    return rounds
