"""Incremental modularity of a fixed community assignment over an edge stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import filter_valid_edges
from coterie.operators.state import label_endpoints
from coterie.sources.batches import BatchTable, summing
from coterie.streaming.job import StreamJob


class ModularityTracker(StreamJob):
    """Maintains per-community weights and modularity over a stream of edges.

    Modularity only requires two running sums per community, so the edges are not stored.
    ``history`` holds the overall modularity after each batch.
    """

    def __init__(self, membership: DataFrame, root: str) -> None:
        super().__init__(root)
        spark = membership.sparkSession
        self._membership = membership
        self.totals = BatchTable(
            spark,
            f"{root}/totals",
            "community bigint, inner_weight double, community_total double",
            summing(["inner_weight", "community_total"], by=["community"]),
        )
        self.history = BatchTable(
            spark, f"{root}/history", "batch_id bigint, modularity double"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's valid edges to the totals and record the updated modularity."""
        endpoints = label_endpoints(
            filter_valid_edges(batch), self._membership
        ).selectExpr(
            "explode(array(src_community, dst_community)) AS community",
            "IF(src_community = dst_community, weight / 2, 0) AS inner_weight",
            "weight AS community_total",
        )
        self.totals.merge_batch(endpoints, batch_id)
        observed_sql = "2 * sum(inner_weight) / sum(community_total)"
        expected_sql = "sum(pow(community_total, 2)) / pow(sum(community_total), 2)"
        modularity = self.totals.read().selectExpr(
            f"{batch_id}L AS batch_id",
            f"coalesce({observed_sql} - {expected_sql}, 0) AS modularity",
        )
        self.history.merge_batch(modularity, batch_id)

    def result(self) -> DataFrame:
        """Return ``community, inner_weight, community_total, q``; ``q`` sums to the modularity."""
        totals = self.totals.read()
        return totals.withColumn(
            "m", totals.agg(F.sum("community_total")).scalar()
        ).selectExpr(
            *totals.columns, "2 * inner_weight / m - pow(community_total / m, 2) AS q"
        )
