"""Ragged array helpers for use within a task, based on flat values and row offsets (``bounds``).

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's layout for strings and
lists, which allows zero-copy conversion between the two.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row. Empty rows sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``limit``. Oversized rows are yielded alone."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def count_set_bits(masks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count how many of each row's masks have each bit set. Masks are little-endian byte arrays."""
    bin_offsets = bounds_to_row_indices(bounds) * 256
    row_count = len(bounds) - 1
    histograms = (
        np.bincount(bin_offsets + byte_column, minlength=256 * row_count)
        for byte_column in masks.T
    )
    return np.hstack(
        [histogram.reshape(row_count, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, treating nulls as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Count the UTF-8 characters that start before each byte offset, including the end offset."""
    return sizes_to_bounds((data & 0xC0) != 0x80)
