"""Vectorized operations on compressed sets of integers below ``BLOCK_SIZE``.

A set is stored as a sorted array of 16-bit members (sparse) if that is smaller than a bitset, and
as a bitset (dense) otherwise (Chambi et al., "Better bitmap performance with Roaring bitmaps",
2016). The encoded length identifies the representation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from coterie.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_bytes,
)

BLOCK_SIZE = 2048
# Both representations use 16-bit words; a dense bitmap has this many.
WORDS_PER_BITMAP = BLOCK_SIZE // 16
WORD_DTYPE = np.dtype("<u2")


def compress(members: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of sorted, distinct ``members`` as a compressed bitmap."""
    sizes = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    word_offsets = counts_to_offsets(np.minimum(sizes, WORDS_PER_BITMAP))
    words = np.zeros(word_offsets[-1], WORD_DTYPE)
    is_sparse = sizes < WORDS_PER_BITMAP
    sparse_mask = is_sparse.take(row_indices)
    words[concat_ranges(word_offsets[:-1][is_sparse], sizes[is_sparse])] = members[
        sparse_mask
    ]
    _set_bits(
        words, word_offsets.take(row_indices[~sparse_mask]), members[~sparse_mask]
    )
    return from_bytes(words.view(np.uint8), word_offsets * WORD_DTYPE.itemsize)


def to_bitsets(bitmaps: pa.Array) -> np.ndarray:
    """Decode each bitmap into a row of 64-bit words for bitwise merging and counting."""
    sparse_rows, members, dense_rows, dense_words = _split_sparse_dense(bitmaps)
    bitsets = np.zeros((len(bitmaps), WORDS_PER_BITMAP), WORD_DTYPE)
    bitsets[dense_rows] = dense_words
    _set_bits(bitsets.ravel(), sparse_rows * WORDS_PER_BITMAP, members)
    return bitsets.view(np.uint64)


def popcounts(bitsets: np.ndarray) -> np.ndarray:
    """Return the cardinality of each bitset produced by :func:`to_bitsets`."""
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)


def to_members(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and value of every member, in no particular order."""
    sparse_rows, sparse_members, dense_rows, dense_words = _split_sparse_dense(bitmaps)
    set_bits = np.flatnonzero(
        np.unpackbits(dense_words.view(np.uint8), bitorder="little")
    )
    rows, dense_members = np.divmod(set_bits, BLOCK_SIZE)
    return np.concatenate([sparse_rows, dense_rows.take(rows)]), np.concatenate(
        [sparse_members, dense_members]
    )


def _split_sparse_dense(bitmaps: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each sparse member's row index and value, and each dense bitmap's index and words."""
    data, offsets = to_bytes(bitmaps)
    words = data.view(WORD_DTYPE)
    offsets = offsets // WORD_DTYPE.itemsize
    is_dense = np.diff(offsets) == WORDS_PER_BITMAP
    row_indices = offsets_to_row_indices(offsets)
    dense_mask = is_dense.take(row_indices)
    members = words[~dense_mask].astype(np.int64)
    return (
        row_indices[~dense_mask],
        members,
        np.flatnonzero(is_dense),
        words[dense_mask].reshape(-1, WORDS_PER_BITMAP),
    )


def _set_bits(words: np.ndarray, word_offsets: np.ndarray, members: np.ndarray) -> None:
    # No bit is set twice, so addition is equivalent to bitwise OR, and it is faster in NumPy.
    np.add.at(
        words, word_offsets + (members >> 4), (1 << (members & 15)).astype(WORD_DTYPE)
    )
