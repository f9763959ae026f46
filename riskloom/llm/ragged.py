"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of consecutive elements that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_keys``, returning a membership mask and the key index of each match."""
    indices = np.searchsorted(sorted_keys, values)
    is_found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(len(values), bool)
    )
    return is_found, indices[is_found]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, end)`` interval. Intervals may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the bytes of each row in an Arrow binary array without copying them."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of an Arrow string or binary array. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_list_array(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric Arrow list array, which must not contain nulls."""
    return pc.list_flatten(array).to_numpy(), lengths_to_bounds(
        pc.list_value_length(array).to_numpy()
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
