"""A Bloom filter built from native Spark functions, for pruning non-matching rows before a join.

A broadcast hash table needs about 70 bytes per key, while the filter needs 2. It therefore fits the
broadcast limit for much larger key sets, and only the rows that pass it have to be shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from coterie.plans.scratch import save
from coterie.plans.sizing import ROW_OVERHEAD_BYTES, broadcast_limit

# A block is one row of the filter: an array of 64-bit words, plus the array header.
WORDS_PER_BLOCK = 32
BLOCK_BYTES = ROW_OVERHEAD_BYTES + 24 + 8 * WORDS_PER_BLOCK
# Gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
# The low 32 bits of a hash select the block, and the next bits select the word. The six bits at
# each of these offsets select a bit within that word.
HASH_SHIFTS = (40, 46, 52, 58)
WORD_INDEX_SQL = f"int(shiftright(_hash, 32) & {WORDS_PER_BLOCK - 1})"


class BloomFilter:
    """A materialized Bloom filter over ``count`` distinct, possibly composite, ``keys``.

    Its size is capped at the broadcast limit. An undersized filter has more false positives, and
    if not even one block fits, every key passes. It never produces false negatives.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        max_blocks = broadcast_limit(keys.sparkSession) // BLOCK_BYTES
        self.shelf_count = min(
            count // (WORDS_PER_BLOCK * KEYS_PER_WORD) + 1, max_blocks
        )
        self._key_names = keys.columns
        # False positives are rarest with half the bits set, so set fewer per key when undersized.
        bits_per_key = 64 * WORDS_PER_BLOCK * self.shelf_count / max(count, 1)
        shifts = HASH_SHIFTS[: max(round(bits_per_key * math.log(2)), 1)]
        self._bits = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {s}) & 63))" for s in shifts
        )
        self._shelves = (
            save(self._filled(keys), "sieve").rows if self.shelf_count else None
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the row's key is definitely absent.

        ``df`` must contain the key columns with matching types. It is not shuffled.
        """
        if self._shelves is None:
            return df.withColumn(output_col, lit(True))
        return (
            self._addressed(df)
            .join(broadcast(self._shelves), "_shelf", "left")
            .withColumn(
                output_col, expr(f"(~_cells[{WORD_INDEX_SQL}] & ({self._bits})) <=> 0L")
            )
            .drop("_hash", "_shelf", "_cells")
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        block_id = expr(f"(_hash & {2**32 - 1}) % {self.shelf_count}")
        return df.withColumn("_hash", xxhash64(*self._key_names)).withColumn(
            "_shelf", block_id
        )

    def _filled(self, keys: DataFrame) -> DataFrame:
        words_sql = ", ".join(
            f"bit_or(IF(cell = {i}, bits, 0L))" for i in range(WORDS_PER_BLOCK)
        )
        return (
            self._addressed(keys)
            .selectExpr("_shelf", f"{WORD_INDEX_SQL} AS cell", f"{self._bits} AS bits")
            .repartition("_shelf")
            .groupBy("_shelf")
            .agg(expr(f"array({words_sql}) AS _cells"))
        )
