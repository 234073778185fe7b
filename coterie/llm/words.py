"""Vectorized word tokenization. Each word is identified by a 64-bit hash of its bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from coterie.llm.arrays import GOLDEN_RATIO_64, from_bytes, mix64, to_bytes

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables for normalizing text before it is split on spaces.
CASE_SENSITIVE_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION)).lower()

LIMB_BYTES = 8
# Hashing is vectorized over 64-bit limbs; the few words longer than this are hashed individually.
LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The tokenized words of a batch of texts, in input order.

    Attributes:
        data: The original bytes of all texts, with a space before each and padding after the last.
        origins: Start offset of each text in ``data``, followed by a sentinel offset.
        offsets: Boundaries of each text's range of word indices.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        heads: The eight normalized bytes at each word's start, as a little-endian integer.
        hashes: The hash of each normalized word.
    """

    data: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of the selected words.

        ``length`` must be at most seven and must not exceed the length of any selected word.
        """
        return mix64(
            (self.heads.take(indices) << (64 - 8 * length)) | np.uint64(length)
        )

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's start and end offsets within its text, in code points."""
        origins = self.origins.take(np.searchsorted(self.offsets, indices, "right") - 1)
        positions = np.array(
            [origins, self.starts.take(indices), self.ends.take(indices)]
        )
        positions -= np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )
        return positions[1] - positions[0], positions[2] - positions[0]

    def strings(self) -> pa.Array:
        """Return the original bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_bytes(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize non-null texts using one of this module's translation tables."""
    joined, origins = to_bytes(texts, before=b" ")
    data = joined.tobytes() + b" " * LIMB_BYTES
    normalized = data.translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    limbs = np.ndarray(len(data) - LIMB_BYTES + 1, "<u8", normalized, strides=(1,))
    heads, lengths = limbs[starts], ends - starts

    hashes = mix64(
        _keep_first_bytes(heads, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > LIMB_BYTES)
    for offset in range(LIMB_BYTES, LONG_WORD_BYTES, LIMB_BYTES):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + _keep_first_bytes(limbs[starts[pending] + offset], remaining)
        )
        pending = pending[remaining > LIMB_BYTES]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            normalized[starts[index] : ends[index]]
        )

    offsets = np.searchsorted(starts, origins)
    return Words(
        np.frombuffer(data, np.uint8), origins + 1, offsets, starts, ends, heads, hashes
    )


def _keep_first_bytes(limbs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return limbs << (8 * np.maximum(LIMB_BYTES - counts, 0)).view(np.uint64)
