"""Tests for overlapping k-truss communities with shared vertices and long peeling cascades."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from coterie import neighbor_pairs
from coterie.operators import trusses
from coterie.operators.trusses import overlapping_communities
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_edges_df


def collect_overlapping_communities(spark, edges, min_triangles=3):
    pairs_df = neighbor_pairs(create_edges_df(spark, edges))
    return overlapping_communities(pairs_df, min_triangles=min_triangles).collect()


def test_communities_merge_on_shared_edge_but_not_shared_vertex(spark):
    cliques = [(0, 1, 2, 3, 4), (0, 5, 6, 7, 8), (7, 8, 9, 10, 11), (20, 21, 22, 23)]
    rows = collect_overlapping_communities(
        spark, [pair for ids in cliques for pair in combinations(ids, 2)]
    )
    assert {(*row[:2], row.size) for row in rows} == {(0, 1, 5), (0, 5, 8)}
    assert {row.id for row in rows if row.memberships == 2} == {0}


def test_peeling_removes_entire_triangle_strip(spark):
    strip_edges = [(src, src + offset) for src in range(12) for offset in (1, 4, 5)]
    edges = [*strip_edges, *combinations((0, -1, -2, -3), 2)]
    assert_rows_equal(
        collect_overlapping_communities(spark, edges, 2),
        [(-3, -2, v, 3, 4, 1) for v in range(-3, 1)],
    )


@pytest.mark.parametrize(("min_triangles", "density"), [(1, 0.1), (3, 0.31)])
def test_random_graphs_match_brute_force(spark, min_triangles, density):
    rng = random.Random(min_triangles)
    edges = [pair for pair in combinations(range(50), 2) if rng.random() < density]
    edges += [(99, vertex) for vertex in range(50)]
    expected = brute.truss_members(edges, min_triangles)
    assert expected
    assert_rows_equal(
        collect_overlapping_communities(spark, edges, min_triangles), expected
    )


def test_incremental_peeling_without_recounts_matches_brute_force(
    large_scale_spark, monkeypatch
):
    monkeypatch.setattr(trusses, "RECOUNT_SHARE", 1)
    monkeypatch.setattr(trusses, "SHELF_ROWS", 200)
    rng = random.Random(5)
    edges = [pair for pair in combinations(range(30), 2) if rng.random() < 0.45]
    expected = brute.truss_members(edges, 3)
    assert expected
    assert_rows_equal(
        collect_overlapping_communities(large_scale_spark, edges), expected
    )


def test_peeling_iteration_cost_scales_with_removed_edges(spark, monkeypatch):
    writes = []
    scanned_counts = []
    original_save = trusses.save
    original_at_edges = trusses._at_edges

    def spy_on_save(df, table_name, *partition_by, **metrics):
        table = original_save(df, table_name, *partition_by, **metrics)
        writes.append((table_name, table.metrics.get("count")))
        return table

    def spy_on_at_edges(df, *args):
        scanned_counts.append(df.count())
        return original_at_edges(df, *args)

    monkeypatch.setattr(trusses, "save", spy_on_save)
    monkeypatch.setattr(trusses, "_at_edges", spy_on_at_edges)
    monkeypatch.setattr(trusses, "SHELF_ROWS", 400)
    monkeypatch.setattr(trusses, "MAX_TABLES", 4)
    strip_edges = [(src, src + offset) for src in range(24) for offset in (1, 4, 5)]
    edges = [*strip_edges, *combinations(range(-59, 1), 2)]
    assert_rows_equal(
        collect_overlapping_communities(spark, edges, 2),
        [(-59, -58, v, 59, 60, 1) for v in range(-59, 1)],
    )

    removed_triangle_counts = [
        count for table_name, count in writes if table_name == "broken"
    ]
    assert len(removed_triangle_counts) > 4 and sum(removed_triangle_counts) <= len(
        strip_edges
    )
    assert [table_name for table_name, _ in writes].count("support") == 2
    removed_edge_counts = [
        count for table_name, count in writes if table_name == "fallen"
    ]
    assert max(removed_edge_counts) < len(strip_edges)
    assert all(
        scanned <= 2 * 400 * removed
        for scanned, removed in zip(scanned_counts[::2], removed_edge_counts)
    )
