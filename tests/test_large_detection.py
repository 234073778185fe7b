"""Tests for sorts, shuffles and writes of non-edge data in large-graph community detection."""

from __future__ import annotations

import pytest

from coterie import Graph, Settings, local_moving, louvain
from coterie.operators import hierarchy
from coterie.operators.components import intra_community_components
from coterie.operators.level_graph import LevelGraph
from coterie.operators.moves import Sweeper, move_vertices
from coterie.operators.subcommunities import subcommunities
from coterie.plans.numbering import packed_bytes
from tests import brute_force as brute
from tests.large_graphs import (
    IDS,
    PAIRS,
    force_packed_broadcast,
    assert_links_not_shuffled,
)
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_df,
    create_ids_df,
    create_membership_df,
    get_physical_plan,
    recorded_plans,
)


def assert_totals_avoid_aggregation(plans, expected_count):
    plans_with_totals = [plan for plan in plans if "community_total" in plan]
    assert len(plans_with_totals) == expected_count
    assert not any(
        "Aggregate" in plan or "hashpartitioning" in plan for plan in plans_with_totals
    )


def test_final_labels_resolve_ids_and_totals_without_shuffle(spark):
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        result = local_moving(Graph(create_edges_df(spark, PAIRS)))
    expected = brute.local_moving(brute.adjacency_matrix(PAIRS))
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])
    assert_totals_avoid_aggregation(plans, 1)


def test_singleton_communities_are_initialized_without_join(spark):
    graph = LevelGraph.of(Graph(create_edges_df(spark, PAIRS)))
    with force_packed_broadcast(spark), Sweeper(graph, Settings()) as sweeper:
        labels = sweeper.first_labels()
        assert "Join" not in get_physical_plan(labels)
        assert_rows_equal(
            sweeper.listed(labels).select("id", "community"), zip(IDS, IDS)
        )


def test_first_level_edge_merge_does_not_shuffle_row_counts(spark):
    with recorded_plans(spark) as plans:
        graph = LevelGraph.of(
            Graph(create_edges_df(spark, [(1, 2, 0.5), (2, 1, 2.0), (2, 2, 1.0)]))
        )
    assert_rows_equal(graph.edges, [(1, 2, 2.5)])
    assert_rows_equal(graph.vertices, [(1, 1, 0.0, 2.5), (2, 2, 2.0, 2.5)])
    assert not any("merged_rows" in plan or "partial_count" in plan for plan in plans)


def test_intra_community_components_scans_edges_once(spark, tmp_path):
    path = str(tmp_path / "edges")
    create_df(
        spark, [(1, 2), (2, 3), (3, 4), (4, 5)], "near bigint, far bigint"
    ).write.parquet(path)
    edges = spark.read.parquet(path).toDF("src", "dst")
    with recorded_plans(spark) as plans:
        components = intra_community_components(
            edges, create_membership_df(spark, {1: 7, 2: 7, 3: 8, 4: 7, 5: 7})
        )
    assert_rows_equal(
        components, [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 2), (5, 4, 2)]
    )
    assert sum("near#" in plan for plan in [*plans, get_physical_plan(components)]) == 1


def test_compat_modularity_is_computed_without_joining_edges(spark, monkeypatch):
    graph = Graph(
        create_edges_df(spark, [*PAIRS, (9, 9), (4, 3), (6, 6)]),
        create_ids_df(spark, [5]),
    )
    settings = Settings(compat=True, resolution=1.5, max_sweeps=2, max_levels=1)
    expected = louvain(graph, settings).history().collect()
    monkeypatch.setattr(
        hierarchy, "modularity", lambda *_, **__: pytest.fail("edges were joined")
    )
    with force_packed_broadcast(spark):
        assert_rows_equal(louvain(graph, settings).history(), expected)


def test_initial_labels_are_indexed_with_single_join(spark):
    initial_labels = {vertex: 5 + vertex % 5 for vertex in IDS[2:]}
    graph = LevelGraph.of(
        Graph(create_edges_df(spark, PAIRS)),
        create_membership_df(spark, initial_labels),
    )
    with force_packed_broadcast(spark), Sweeper(graph, Settings()) as sweeper:
        labels = sweeper.first_labels()
        assert get_physical_plan(labels).count("Join") == 1
        actual = sweeper.listed(labels).select("id", "community")
    assert_rows_equal(
        actual, [(vertex, initial_labels.get(vertex, vertex)) for vertex in IDS]
    )


def test_arbitrary_weights_avoid_edge_shuffle_when_labels_fit_broadcast_limit(spark):
    edges = [
        (src, dst, (1 + (src + dst) % 3) * (1 + 2.0**-12))
        for src, dst in [*PAIRS, (9, 9), (4, 3)]
    ]
    with force_packed_broadcast(spark, packed_bytes(len(IDS), 4) + 1), recorded_plans(
        spark
    ) as plans:
        result = local_moving(Graph(create_edges_df(spark, edges)))
    expected = brute.local_moving(brute.adjacency_matrix(edges))
    assert result.moves == tuple(expected.moves)
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])
    assert_links_not_shuffled(plans)


def test_subcommunities_are_labeled_without_computing_totals(spark):
    parents = dict.fromkeys(IDS, 1)
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = subcommunities(
            create_edges_df(spark, PAIRS), create_membership_df(spark, parents)
        )
    labels = brute.local_moving(brute.adjacency_matrix(PAIRS)).labels
    assert_rows_equal(actual, [(vertex, 1, labels[vertex]) for vertex in IDS])
    assert_totals_avoid_aggregation(plans, 0)


def test_per_sweep_output_avoids_label_aggregation_and_shuffle(spark):
    graph = Graph(
        create_edges_df(spark, [*PAIRS, (9, 9), (4, 3)]), create_ids_df(spark, [6])
    )
    initial_labels = create_membership_df(
        spark, {vertex: 5 + vertex % 5 for vertex in IDS[2:]}
    )
    expected = move_vertices(graph, initial_labels).collect()
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = move_vertices(graph, initial_labels)
    assert any(row.changed for row in expected)
    assert_rows_equal(actual, expected)
    assert_totals_avoid_aggregation(plans, 2)
