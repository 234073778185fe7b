"""Tests for graph sharding when shard assignments can only be broadcast as packed arrays."""

from __future__ import annotations

from coterie import Graph
from coterie.operators.shards import balanced_shards
from tests.large_graphs import PAIRS, force_packed_broadcast, assert_links_not_shuffled
from tests.support import assert_rows_equal, create_edges_df, recorded_plans


def test_packed_broadcast_preserves_shard_assignments(spark):
    def compute_shards():
        return balanced_shards(Graph(create_edges_df(spark, PAIRS)), 2).collect()

    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = compute_shards()
    assert_rows_equal(actual, compute_shards())
    assert_links_not_shuffled(plans)
