"""Tests for k-core numbers when the estimates can only be broadcast as packed arrays."""

from __future__ import annotations

from coterie.operators.cores import community_core_numbers
from tests.large_graphs import (
    IDS,
    PAIRS,
    force_packed_broadcast,
    assert_links_not_shuffled,
)
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_membership_df,
    recorded_plans,
)


def test_packed_broadcast_preserves_core_numbers(spark):
    def compute_core_numbers():
        path_ids = range(41, 49)
        pairs = create_edges_df(spark, [*PAIRS, *zip(path_ids, path_ids[1:])]).drop(
            "weight"
        )
        membership = create_membership_df(spark, dict.fromkeys([*IDS, *path_ids], 1))
        return community_core_numbers(pairs, membership, shortcut_every=2).collect()

    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = compute_core_numbers()
    assert_rows_equal(actual, compute_core_numbers())
    assert_links_not_shuffled(plans)
