"""Tests for overlapping k-truss communities when edges can only be broadcast as bitmaps."""

from __future__ import annotations

import random
from itertools import combinations

from coterie import neighbor_pairs
from coterie.operators.trusses import overlapping_communities
from tests import brute_force as brute
from tests.large_graphs import force_packed_broadcast
from tests.support import assert_rows_equal, create_edges_df, recorded_plans


def test_support_recounts_filter_triangles_without_shuffle(spark):
    rng = random.Random(3)
    edges = [pair for pair in combinations(range(30), 2) if rng.random() < 0.3]
    edges += combinations(range(25, 37), 2)
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = overlapping_communities(neighbor_pairs(create_edges_df(spark, edges)))
    assert_rows_equal(actual, brute.truss_members(sorted(set(edges)), 3))
    recount_plans = [
        plan for plan in plans if "bit_count" in plan and "_shelf#" in plan
    ]
    assert recount_plans and not any("_route#" in plan for plan in recount_plans)
