"""Tests for skew handling in modularity gains when a hub has too many edges for one task."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from coterie import neighbor_communities
from coterie.plans import joins, sizing
from tests.support import assert_rows_equal, get_physical_plan


def test_skewed_hub_edges_are_distributed_across_partitions(
    large_scale_spark, monkeypatch
):
    monkeypatch.setattr(joins, "SLICE_ROWS", 50)
    monkeypatch.setattr(sizing, "MAX_PARTITION_ROWS", 500)
    edges = large_scale_spark.range(1, 4001).selectExpr("id DIV 5000", "id", "1D")
    edges = edges.toDF("src", "dst", "weight")
    state = large_scale_spark.range(4001).selectExpr("id", "id % 2", "7D")
    state = state.toDF("id", "community", "community_total")

    joined = joins.lookup_skewed(edges, state.withColumnRenamed("id", "src"), "src")
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000

    community_links = neighbor_communities(edges, state)
    expected = [(leaf, 0, 1.0, 7.0) for leaf in range(1, 4001)]
    assert_rows_equal(
        community_links, [*expected, (0, 0, 2000.0, 7.0), (0, 1, 2000.0, 7.0)]
    )
    assert "_slice#" in get_physical_plan(community_links)
