"""Ragged arrays: variable-length lists stored as one flat array. An element's parent index identifies its list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans that share a parent index. The result is sorted."""
    base = parent_indices.astype(np.int64) << 32
    start_keys = np.sort(base + starts)
    end_keys = np.sort(base + ends)
    is_gap = np.ones(len(start_keys) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    end_keys = end_keys[is_gap[1:]]
    return (
        start_keys >> 32,
        (start_keys & 0xFFFFFFFF).astype(np.int32),
        (end_keys & 0xFFFFFFFF).astype(np.int32),
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` Arrow lists. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def unnest(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten an Arrow list column into parent indices, followed by the values or one array per struct field."""
    values = column.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return counts_to_parent_indices(column.value_lengths().fill_null(0).to_numpy()), *(
        field.to_numpy() for field in fields
    )
