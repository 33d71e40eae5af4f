"""NumPy helpers for vectorized operations on variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` over all rows."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    starts = np.flatnonzero(run_starts(*columns)).tolist()
    return map(slice, starts, [*starts[1:], len(columns[0])])


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integer columns, with the first column as the primary sort key.

    Sorting values with the row index packed into their low bits is several times faster than an indirect sort.
    """
    positions = np.arange(len(columns[0]))
    position_bits = len(positions).bit_length()
    digits, free_bits = [], -1
    for column in reversed(columns):
        bits = int(column.max(initial=0)).bit_length()
        if bits > 63 - position_bits:
            return np.lexsort(columns[::-1])
        if bits > free_bits:
            digits.append(np.zeros_like(positions))
            free_bits = 63 - position_bits
        digits[-1] |= column.astype(np.int64, copy=False) << (63 - free_bits)
        free_bits -= bits
    position_mask = (1 << position_bits) - 1
    order = np.sort(digits[0] | positions) & position_mask
    for digit in digits[1:]:
        order = order.take(np.sort(digit.take(order) | positions) & position_mask)
    return order


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Hash rows of integers to non-negative 63-bit integers."""
    state = np.uint64(0)
    for column in columns:
        # The multipliers come from the SplitMix64 finalizer.
        state = (state ^ column.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 29) * np.uint64(0x94D049BB133111EB)
    return ((state ^ state >> 32) >> 1).view(np.int64)


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers into a single binary payload.

    Each byte plane is compressed separately, so small and skewed values compress well. If the first array
    is sorted, it is delta-encoded.
    """
    is_sorted = bool((arrays[0][1:] >= arrays[0][:-1]).all())
    codec = pa.Codec("zstd", 1)
    header = [len(arrays), is_sorted]
    frames = []
    for values in (
        np.diff(arrays[0], prepend=0) if is_sorted else arrays[0],
        *arrays[1:],
    ):
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
        header += [len(values), width]
        frames += [
            codec.compress(value_bytes[:, byte].copy(), asbytes=True)
            for byte in range(width)
        ]
    return b"".join([np.array(header, "<u4").tobytes(), *frames])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decode a payload produced by ``pack`` into arrays of 64-bit integers."""
    n_arrays, is_sorted = np.frombuffer(payload, "<u4", 2).tolist()
    shapes = np.frombuffer(payload, "<u4", 2 * n_arrays, 8).reshape(-1, 2).tolist()
    n_bytes = sum(length * width for length, width in shapes)
    planes = (
        pa.Codec("zstd").decompress(payload[8 + 8 * n_arrays :], n_bytes)
        if n_bytes
        else b""
    )
    arrays, position = [], 0
    for length, width in shapes:
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte in range(width):
            value_bytes[:, byte] = np.frombuffer(planes, np.uint8, length, position)
            position += length
        arrays.append(value_bytes.view("<i8").ravel())
    return [arrays[0].cumsum() if is_sorted else arrays[0], *arrays[1:]]
