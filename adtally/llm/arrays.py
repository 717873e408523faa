"""NumPy and Arrow helpers for tasks. A *ragged* array is a flat array with ``offsets`` that bound its rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of unsigned 64-bit integers in which every bit affects all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def append_to_buffer(buffer: np.ndarray, used: int, values: np.ndarray) -> np.ndarray:
    """The buffer with ``values`` behind its first ``used`` entries. It is doubled when they do not fit."""
    needed = used + len(values)
    if needed > len(buffer):
        larger = np.zeros(2 * needed, buffer.dtype)
        larger[:used] = buffer[:used]
        buffer = larger
    buffer[used:needed] = values
    return buffer


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to ``limit`` at most. A larger row is a slice of its own."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1,
        )
        yield slice(first, last)
        first = last


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as a ragged array of ``dtype``. A null is an empty row."""
    column = as_contiguous_array(column).cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """A ragged array, or without offsets the rows of a matrix, as a list column."""
    offsets = (
        np.arange(len(values) + 1) * values.shape[1] if offsets is None else offsets
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())
