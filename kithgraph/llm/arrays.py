"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position in its run of rows that are equal in all columns."""
    equals_previous = np.logical_and.reduce(
        [column[1:] == column[:-1] for column in columns]
    )
    repeat_indices = np.flatnonzero(equals_previous) + 1
    positions = np.zeros(len(columns[0]), np.int64)
    positions[repeat_indices] = concat_ranges(
        1, np.diff(run_offsets(repeat_indices - np.arange(len(repeat_indices))))
    )
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_weight`. A heavier element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating nulls as empty."""
    column = _combine_chunks(column)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list to raw bytes, which Spark transfers without per-element processing."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, treating nulls as empty."""
    column = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress lists of closely spaced integers as zigzag-encoded varint deltas."""
    deltas = np.diff(values.astype(np.int64, copy=False), prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[list_starts] = values[list_starts]
    remaining = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    byte_counts = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_counts += remaining >= np.uint64(1 << shift)
    varint_offsets = lengths_to_offsets(byte_counts)
    encoded = np.empty(varint_offsets[-1], np.uint8)
    positions = varint_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = (remaining.astype(np.uint8) & 127) | (
            has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> np.uint64(7)
        positions = positions[pending] + 1
    return to_binary(encoded, varint_offsets[offsets])


def delta_decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `delta_encode` into flat values and offsets."""
    encoded, byte_offsets = from_binary(column, np.uint8)
    varint_offsets = np.r_[0, np.flatnonzero(encoded < 128) + 1]
    first_bytes = encoded[varint_offsets[:-1]]
    zigzag = (first_bytes & 127).astype(np.uint64)
    pending = np.flatnonzero(first_bytes > 127)
    byte_index = 1
    while len(pending):
        next_bytes = encoded[varint_offsets[pending] + byte_index]
        zigzag[pending] |= (next_bytes & 127).astype(np.uint64) << np.uint64(
            7 * byte_index
        )
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    deltas = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
        np.int64
    )
    prefix_sums = lengths_to_offsets(deltas)
    offsets = np.searchsorted(varint_offsets, byte_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
