"""Tests for seeded local community detection when the edges are too large to broadcast."""

from __future__ import annotations

from coterie.operators.seeds import local_communities
from tests.large_graphs import IDS, PAIRS
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_ids_df,
    recorded_plans,
)


def test_walks_join_adjacency_lists_instead_of_individual_edges(
    spark, large_scale_spark
):
    def compute_local_communities(session):
        pairs = create_edges_df(session, PAIRS).drop("weight")
        return local_communities(
            pairs, create_ids_df(session, IDS[:4]), steps=2
        ).collect()

    with recorded_plans(large_scale_spark) as plans:
        actual = compute_local_communities(large_scale_spark)
    assert_rows_equal(actual, compute_local_communities(spark))
    assert actual and not any("_left#" in plan for plan in plans)
