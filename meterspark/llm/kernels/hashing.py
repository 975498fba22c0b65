"""Vectorized hashing of short byte strings and n-grams, avoiding a Python call per item."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 processes inputs of at least this length in stripes; those are delegated to the xxhash library.
_STRIPE_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 33)) * PRIME_2
    values = (values ^ (values >> 29)) * PRIME_3
    return values ^ (values >> 32)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded for offsets up to eight past the end."""
    return np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))


def xxh64(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each ``data[start:end]``."""
    lanes = uint64_windows(data)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + PRIME_5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * PRIME_2, 31) * PRIME_1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * PRIME_1 + PRIME_4
    tail = lanes[starts + (lengths & ~7)]
    rows = np.flatnonzero(lengths & 4 != 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ (tail[rows] & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2
        + PRIME_3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(lengths & 3 > offset)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * PRIME_5, 11)
            * PRIME_1
        )
    hashes = mix64(hashes)

    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in spans),
        np.uint64,
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram of ``ngram_size`` consecutive values, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams *= PRIME_1
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
