"""Ragged arrays and 64-bit hashes. Row ``i`` of a ragged array is ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator; all are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute a rolling hash of each ``hashes[start:end]``, in O(1) per span using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), base))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(base), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[nonempty_rows])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[nonempty_rows] = reduced
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort signed 64-bit hashes and return them with their original indices.

    Sorting values is several times faster than argsort, so the indices are packed into the low
    bits. This leaves a few hashes out of order, which a merge sort corrects in one pass.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    indices = hashes & ~index_mask
    indices |= np.arange(len(hashes))
    indices.sort()
    indices &= index_mask
    hashes = hashes.take(indices)
    order = np.argsort(hashes, kind="stable")
    misplaced = np.flatnonzero(order != np.arange(len(hashes)))
    hashes[misplaced], indices[misplaced] = (
        hashes[order[misplaced]],
        indices[order[misplaced]],
    )
    return hashes, indices


def to_bytes(
    strings: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null strings, each with an optional prefix and suffix."""
    strings = strings.cast(pa.large_binary())
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, strings.type) for part in (before, after, b"")
        )
        strings = pc.binary_join_element_wise(prefix, strings, suffix, separator)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap bytes and offsets as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten(), counts_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )
