"""Streaming jobs that incrementally update the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.changes import (
    as_initial_changes,
    deciding_changes,
    invalid_changes,
    valid_changes,
)
from coterie.operators.graph import merge_parallel_edges
from coterie.sources.batches import BatchTable
from coterie.sources.exports import BAD, GOOD, classify_edge_lines, filter_by_status
from coterie.sources.tables import SCHEMAS
from coterie.streaming.job import StreamJob


class EdgeIngest(StreamJob):
    """Merges a stream of edge export lines into one weighted edge per pair."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.edges = BatchTable(
            spark,
            f"{root}/edges",
            "src bigint, dst bigint, weight double",
            merge_parallel_edges,
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine", "line string")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge valid lines into the edge table and quarantine invalid ones."""
        lines = classify_edge_lines(batch.select("line"))
        self.quarantine.merge_batch(filter_by_status(lines, BAD), batch_id)
        self.edges.merge_batch(filter_by_status(lines, GOOD), batch_id)

    def result(self) -> DataFrame:
        """Return ``src, dst, weight``, with the smaller id as ``src``."""
        return self.edges.read()


class FriendshipUpsert(StreamJob):
    """Upserts a stream of friendship changes into a graph initialized from ``pairs``.

    A deleted pair stays in the stored table as a tombstone, so that an older, late-arriving add
    cannot restore it.
    """

    def __init__(self, pairs: DataFrame, root: str) -> None:
        super().__init__(root)
        spark = pairs.sparkSession
        self.edges = BatchTable(
            spark,
            f"{root}/edges",
            "src bigint, dst bigint, changed_at timestamp_ntz, change_id bigint, is_add boolean",
            deciding_changes,
        )
        self.rejected = BatchTable(
            spark, f"{root}/rejected", SCHEMAS["friendship_changes"]
        )
        self.edges.merge_batch(as_initial_changes(pairs), 0)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert valid changes and write invalid ones to the ``rejected`` table."""
        self.rejected.merge_batch(invalid_changes(batch), batch_id)
        # Offset the batch id because batch 0 of the table holds the initial graph.
        self.edges.merge_batch(valid_changes(batch), batch_id + 1)

    def result(self) -> DataFrame:
        """Return ``src, dst, last_change_id`` for each active pair."""
        active_edges = self.edges.read().filter("is_add")
        return active_edges.selectExpr("src", "dst", "change_id AS last_change_id")
