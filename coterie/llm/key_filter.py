"""A Bloom filter for dropping most keys that are absent from a table before a shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

KEYS_PER_BLOCK = 4
BLOCK_BYTES = 8
# Caps the filter at 1 GB. Overfilling it increases false positives but causes no false negatives.
MAX_CELLS = 1 << 27
# A key's low 32 bits select its block; the six bits at each of these shifts select a bit within it.
HASH_SHIFTS = (40, 46, 52, 58)
LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: each key sets one bit per shift in one 64-bit block of ``cells``."""

    cells: np.ndarray
    shifts: tuple[int, ...] = HASH_SHIFTS

    @staticmethod
    def bytes_for(num_keys: int, max_bytes: int) -> int:
        """Return the size in bytes of a filter for ``num_keys`` keys."""
        return BLOCK_BYTES * max(
            min(num_keys // KEYS_PER_BLOCK, max_bytes // BLOCK_BYTES, MAX_CELLS), 1
        )

    @classmethod
    def of(cls, df: DataFrame, num_keys: int, max_bytes: int) -> BloomFilter:
        """Build a filter from the ``key`` column, which holds ``num_keys`` 64-bit hashes."""
        num_blocks = cls.bytes_for(num_keys, max_bytes) // BLOCK_BYTES
        blocks = np.zeros(num_blocks, np.int64)
        if not num_keys:
            return cls(blocks, HASH_SHIFTS[:1])
        # False positives are lowest with half the bits set, so set fewer per key when overfilled.
        shifts = HASH_SHIFTS[: max(round(64 * num_blocks / num_keys * math.log(2)), 1)]
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in shifts
        )
        nonzero_blocks = (
            df.groupBy(
                expr(
                    f"int(shiftright((key & {LOW_32_BITS_MASK}) * {num_blocks}, 32)) AS cell"
                )
            )
            .agg(expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks, shifts)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the table, with no false negatives."""
        masks = np.zeros_like(keys)
        for shift in self.shifts:
            masks |= 1 << (keys >> shift & 63)
        return (
            self.cells.take((keys & LOW_32_BITS_MASK) * len(self.cells) >> 32) & masks
            == masks
        )
