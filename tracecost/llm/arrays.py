"""NumPy helpers for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_UINT32_MAX = np.iinfo(np.uint32).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` into one array."""
    bounds = lengths_to_bounds(lengths)
    indexes = np.repeat(starts - bounds[:-1], lengths)
    indexes += np.arange(bounds[-1])
    return indexes


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of an Arrow string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds. This is the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def pack(values: np.ndarray) -> bytes:
    """Compress mostly small 64-bit integers for shuffling or storage.

    Values are split into byte planes before compression, which takes about half the space of an
    array column. Values that overflow 32 bits are appended at full width.
    """
    values = values.astype(np.int64, copy=False)
    clamped = np.minimum(values.view(np.uint64), _UINT32_MAX).astype("<u4")
    planes = clamped.view(np.uint8).reshape(-1, 4).T
    overflow = values[clamped == _UINT32_MAX].astype("<i8")
    writer = zstandard.ZstdCompressor(level=1).compressobj(
        clamped.nbytes + overflow.nbytes
    )
    parts = [len(values).to_bytes(8, "little")]
    for part in (*planes, overflow):
        parts += [
            writer.compress(part.tobytes()),
            writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, writer.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers that were compressed with `pack`."""
    count = int.from_bytes(packed[:8], "little")
    raw = zstandard.decompress(packed[8:])
    planes = np.frombuffer(raw, np.uint8, 4 * count).reshape(4, count)
    values = np.stack(list(planes), axis=1).view("<u4").ravel().astype(np.int64)
    values[values == _UINT32_MAX] = np.frombuffer(raw[4 * count :], "<i8")
    return values
