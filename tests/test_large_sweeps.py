"""Tests for local moving when labels can only be broadcast as packed arrays."""

from __future__ import annotations

import pytest

from coterie import Graph, Settings, local_moving, move_vertices
from coterie.operators.subcommunities import subcommunities
from tests import brute_force as brute
from tests.large_graphs import (
    CLIQUES,
    IDS,
    PAIRS,
    force_packed_broadcast,
    assert_links_not_shuffled,
)
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_ids_df,
    create_membership_df,
    recorded_plans,
)


@pytest.mark.parametrize("unit", [0.5, 0.125, 2.0**30])
def test_packed_local_moving_matches_brute_force(spark, unit):
    edges = [
        (src, dst, unit * (1 + (src + dst) % 3))
        for src, dst in [*PAIRS, (9, 9), (4, 3)]
    ]
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        result = local_moving(
            Graph(create_edges_df(spark, edges), create_ids_df(spark, [5]))
        )
    expected = brute.local_moving(brute.adjacency_matrix(edges, [5]))
    assert result.moves == tuple(expected.moves)
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])
    assert_links_not_shuffled(plans)


@pytest.mark.parametrize("compat", [False, True])
def test_initial_labels_need_not_be_vertex_ids(spark, compat):
    graph = Graph(create_edges_df(spark, [*PAIRS, (9, 9), (4, 3)]))
    initial_labels = create_membership_df(
        spark, {vertex: 5 + vertex % 5 for vertex in IDS[2:]}
    )
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = move_vertices(graph, initial_labels, settings=Settings(compat=compat))
    assert_rows_equal(
        actual,
        move_vertices(
            graph, initial_labels, settings=Settings(compat=compat)
        ).collect(),
    )
    assert_links_not_shuffled(plans)


def test_packed_subcommunities_can_converge_on_different_passes(spark):
    parents = {vertex: vertex if vertex in CLIQUES[2] else 1 for vertex in IDS}
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        actual = subcommunities(
            create_edges_df(spark, PAIRS), create_membership_df(spark, parents)
        )
    labels = brute.local_moving(
        brute.adjacency_matrix(brute.intra_community_edges(PAIRS, parents), IDS)
    ).labels
    assert_rows_equal(
        actual, [(vertex, parents[vertex], labels[vertex]) for vertex in IDS]
    )
    assert_links_not_shuffled(plans)
