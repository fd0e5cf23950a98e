"""NumPy helpers for ragged arrays, stored as one flat array of values plus segment offsets.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with SplitMix64. Distinct integers never collide."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = sliding_uint64_view(data)
    hashes = splitmix64(
        chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(hashes, span_indices, splitmix64(tail_chunks ^ splitmix64(offsets)))
    return hashes


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary column."""
    values = to_contiguous_array(column).cast(pa.large_binary())
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into one binary value, so Spark can move it without per-element overhead."""
    item_size = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * item_size, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row offsets. Inverse of ``to_binary_array``."""
    data, offsets = get_bytes_and_offsets(column)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize
