"""Check the array kernels against their specifications. These tests do not require Spark."""

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm.kernels.fuse_filter import FuseFilter
from meterspark.llm.kernels.hashing import xxh64
from meterspark.llm.kernels.ragged import merge_spans, slice_by_size
from meterspark.llm.kernels.winnowing import Winnowing
from meterspark.llm.kernels.words import Words, normalize_whitespace

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\n", b"\v", b"a", b"\x00", b"\xc3\xa9", b"seven77", b"x" * 16]
)
TEXTS = st.lists(st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), max_size=6)


def test_xxh64_matches_reference_library_at_every_length():
    data = np.random.default_rng(0).bytes(100)
    spans = [(start, end) for start in range(101) for end in range(start, 101)]
    expected = [xxhash.xxh64_intdigest(data[start:end], 42) for start, end in spans]
    assert xxh64(data, *np.transpose(spans), seed=42).tolist() == expected


@deterministic_settings
@given(TEXTS)
def test_words_are_split_hashed_and_dictionary_encoded_by_bytes(texts):
    words = Words.split(texts)
    expected = [word for text in texts for word in text.split()]
    distinct, indices = words.distinct()
    assert distinct.take(indices).to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(distinct)
        == len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )
    assert [normalize_whitespace(text) for text in texts] == [
        b" ".join(text.split()) for text in texts
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    row_indices, starts, lengths = np.array(spans, int).reshape(-1, 3).T
    merged = list(zip(*merge_spans(row_indices, starts, starts + lengths)))
    covered = {
        (row, start + offset)
        for row, start, length in spans
        for offset in range(length)
    }
    assert [
        (row, position) for row, start, end in merged for position in range(start, end)
    ] == sorted(covered)
    assert not any((row, end) in covered for row, _, end in merged)


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 0, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@pytest.mark.parametrize("window, gram", [(13, 6), (10, 1), (3, 6)])
def test_identical_windows_select_same_ngram_regardless_of_position(window, gram):
    letters = (
        np.random.default_rng(0).choice([b"a", b"b"], 20_000, p=[0.8, 0.2]).tolist()
    )
    words = Words.split([b" ".join(letters)])
    starts = words.window_starts(window)
    positions, fingerprints = Winnowing(window, gram).picks(words.hashes(), starts)
    contents = [tuple(letters[start : start + window]) for start in starts]
    assert len(set(zip(contents, positions - starts, fingerprints))) == len(
        set(contents)
    )
    assert 0 <= (positions - starts).min() and (positions - starts).max() <= max(
        window - gram, 0
    )


def test_winnowing_selects_about_two_ngrams_per_window():
    words = Words.split([" ".join(map(str, range(50_000))).encode()])
    positions, _ = Winnowing(13, 6).fingerprints(
        words.hashes(), words.window_starts(13)
    )
    assert len(positions) / len(words) == pytest.approx(2 / 9, rel=0.05)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 100, 5_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_low_false_positive_rate(count):
    keys = np.arange(count) * 2
    absent_keys = np.arange(200_000) * 2 + 1
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.2
    )
    assert len(fuse_filter.table) <= 1.2 * count + 1000
