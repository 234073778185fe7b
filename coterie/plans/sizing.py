"""Broadcast and partition sizing based on row counts."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.coterie.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 100_000_000
# Per-row overhead of a broadcast hash table: key, header and slot.
ROW_OVERHEAD_BYTES = 64

MIN_PARTITION_ROWS = 15_000
MAX_PARTITION_ROWS = 1_000_000
# Above this count, shuffle overhead costs more than spilling does.
MAX_PARTITIONS = 100_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(spark: SparkSession, rows: int, value_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and this many rows fit the broadcast limit."""
    return rows * (ROW_OVERHEAD_BYTES + value_bytes) < broadcast_limit(spark)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses the available cores while bounding partition size."""
    partitions_by_cores = min(
        spark.sparkContext.defaultParallelism, rows // MIN_PARTITION_ROWS
    )
    partitions_by_memory = min(math.ceil(rows / MAX_PARTITION_ROWS), MAX_PARTITIONS)
    return max(2, partitions_by_cores, partitions_by_memory)
