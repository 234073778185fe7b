"""Tests for k-hop reach estimates on graphs with too many sketches to broadcast."""

from __future__ import annotations

import pytest

from coterie import neighbor_pairs
from coterie.operators import sketches
from tests import brute_force as brute
from tests.large_graphs import force_packed_broadcast
from tests.support import assert_rows_equal, create_edges_df


def compute_exact_reach(edges, vertices, hops):
    neighbors = brute.neighbor_sets(edges)
    for vertex in vertices:
        neighborhoods = [{vertex}]
        for _ in range(hops):
            neighborhoods.append(
                neighborhoods[-1].union(*(neighbors[v] for v in neighborhoods[-1]))
            )
        yield vertex, *(len(neighborhood) - 1 for neighborhood in neighborhoods[1:])


def test_reach_is_exact_for_small_neighborhoods_at_any_distance_from_hub(spark):
    edges = [(0, leaf) for leaf in range(1, 12)] + [(3, leaf) for leaf in range(30, 38)]
    edges += [(src, src + 1) for src in (*range(10, 20), *range(50, 56))]
    with force_packed_broadcast(spark):
        actual = sketches.hop_reach(
            neighbor_pairs(create_edges_df(spark, edges)), hops=4
        )
    assert_rows_equal(actual, compute_exact_reach(edges, brute.neighbor_sets(edges), 4))


def test_hub_sketch_is_not_replicated_to_neighbors(spark, monkeypatch):
    large_sketch_counts = []
    original_save = sketches.save

    def save_and_count_large_sketches(df, purpose, **metrics):
        saved_table = original_save(df, purpose, **metrics)
        if "ball" in df.columns:
            large_sketch_counts.append(
                saved_table.rows.filter("length(ball) > 500").count()
            )
        return saved_table

    monkeypatch.setattr(sketches, "save", save_and_count_large_sketches)
    edges = [(0, leaf) for leaf in range(1, 3000)] + [
        (src, src + 1) for src in range(1, 3005)
    ]
    with force_packed_broadcast(spark):
        actual = sketches.hop_reach(
            neighbor_pairs(create_edges_df(spark, edges))
        ).collect()
    reach_by_id = {row.id: tuple(row) for row in actual}
    assert len(actual) == len(reach_by_id) == 3006
    for expected in compute_exact_reach(edges, [0, 1, 1500, *range(2997, 3006)], 3):
        assert reach_by_id[expected[0]] == pytest.approx(expected, rel=0.1)
    assert max(large_sketch_counts) < 10
