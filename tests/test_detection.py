"""Tests for local moving, graph contraction and the multilevel Louvain loop."""

from __future__ import annotations

import random

import pytest

from coterie import (
    Graph,
    Settings,
    attach_attributes,
    attribute_shares,
    best_community,
    build_graph,
    contract_graph,
    flatten_hierarchy,
    init_communities,
    labeled_state,
    local_moving,
    louvain,
    modularity,
    modularity_gain,
    move_vertices,
    neighbor_communities,
    total_weight,
)
from coterie.operators.contraction import community_edges
from coterie.operators.level_graph import LevelGraph
from coterie.operators.moves import MOVE_DIRECTION_FUNCTIONS, Sweeper
from coterie.operators.subcommunities import subcommunities
from tests import brute_force as brute
from tests import sample
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_df,
    create_ids_df,
    simulate_executor_loss,
    create_membership_df,
)

TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def collect_labels(df):
    return dict(df.select("id", "community").collect())


@pytest.mark.parametrize(
    ("edges", "labels", "moves", "score"),
    [
        pytest.param([], {1: 1, 2: 2, 3: 3}, (0,), 0, id="no edges"),
        pytest.param([(1, 2)], {1: 1, 2: 1}, (1, 0), 0, id="one edge"),
        pytest.param(
            TRIANGLES,
            {1: 1, 2: 1, 3: 1, 4: 5, 5: 5, 6: 5},
            (4, 1, 0),
            5 / 14,
            id="triangles",
        ),
        pytest.param(
            [(1, 2), (2, 3), (3, 4), (1, 4)],
            {1: 2, 2: 2, 3: 3, 4: 3},
            (2, 0),
            0,
            id="ties",
        ),
    ],
)
def test_first_level_of_small_graphs(spark, edges, labels, moves, score):
    graph = Graph(create_edges_df(spark, edges), create_ids_df(spark, labels))
    (level,) = louvain(graph, Settings(max_levels=1)).levels
    assert (collect_labels(level.labels), level.moves) == (labels, moves)
    assert level.modularity == pytest.approx(score, abs=1e-12)


def test_first_sweep_only_lowers_labels(spark):
    graph = Graph(create_edges_df(spark, sample.EDGES), create_ids_df(spark, [0]))
    expected = [
        0,
        1,
        2,
        3,
        3,
        2,
        6,
        2,
        8,
        9,
        3,
        11,
        11,
        13,
        12,
        11,
        16,
        17,
        17,
        18,
        20,
        21,
        22,
        22,
    ]
    assert collect_labels(move_vertices(graph, sweeps=1)) == dict(enumerate(expected))


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(3)
    edges, parents, expected = [], {}, []
    for parent in range(300):
        ids = [
            100 * parent - 9000 + offset
            for offset in rng.sample(range(100), rng.randint(1, 14))
        ]
        subgraph_edges = [
            (rng.choice(ids), rng.choice(ids), rng.choice([0.5, 1.0, 1.0, 3.0]))
            for _ in range(rng.randint(0, 30))
        ]
        level = brute.local_moving(brute.adjacency_matrix(subgraph_edges, ids))
        expected += [(vertex, parent, label) for vertex, label in level.labels.items()]
        edges += subgraph_edges
        parents |= dict.fromkeys(ids, parent)
    actual = subcommunities(
        create_edges_df(spark, edges), create_membership_df(spark, parents)
    )
    assert_rows_equal(actual, expected)


def test_local_moving_is_invariant_to_row_order_edge_direction_and_partitioning(spark):
    rng = random.Random(5)
    permuted_edges = [
        tuple(rng.sample(edge, 2))
        for edge in rng.sample(sample.EDGES, len(sample.EDGES))
    ]
    result = local_moving(Graph(create_edges_df(spark, permuted_edges).repartition(5)))
    assert result.moves == (19, 10, 7, 5, 5)
    assert (
        collect_labels(result.labels)
        == brute.local_moving(brute.adjacency_matrix(sample.EDGES)).labels
    )


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_sweeps_survive_executor_loss(request, session):
    spark = request.getfixturevalue(session)
    with Sweeper(
        LevelGraph.of(Graph(create_edges_df(spark, TRIANGLES))), Settings()
    ) as sweeper:
        labels = sweeper.sweep(sweeper.first_labels(), *MOVE_DIRECTION_FUNCTIONS).rows
        simulate_executor_loss(spark)
        labels = sweeper.sweep(labels, *MOVE_DIRECTION_FUNCTIONS).rows
    assert collect_labels(labels) == {1: 1, 2: 1, 3: 1, 4: 5, 5: 5, 6: 5}


@pytest.mark.parametrize(
    ("rows", "compat", "weights", "edges", "normaliser"),
    [
        ([(1, 2), (1, 2), (2, 1)], False, [(1, 0, 3), (2, 0, 3)], [(1, 2, 3)], 6),
        (
            [(1, 2), (1, 2), (2, 1)],
            True,
            [(1, 0, 3), (2, 0, 3)],
            [(1, 2, 2), (2, 1, 1)],
            4,
        ),
        ([(1, 1), (1, 2)], False, [(1, 2, 1), (2, 0, 1)], [(1, 2, 1)], 4),
        ([(1, 1), (1, 2)], True, [(1, 0, 3), (2, 0, 1)], [(1, 1, 1), (1, 2, 1)], 4),
    ],
)
def test_init_handles_duplicate_edges_and_self_loops(
    spark, rows, compat, weights, edges, normaliser
):
    state, merged_edges = init_communities(
        Graph(create_edges_df(spark, rows)), compat=compat
    )
    assert_rows_equal(state.select("id", "self_weight", "degree"), weights)
    assert_rows_equal(merged_edges, edges)
    assert_rows_equal(total_weight(state, merged_edges, compat=compat), [(normaliser,)])


@pytest.mark.parametrize("compat", [False, True])
def test_best_modularity_gains_match_sweep_moves(spark, compat):
    graph = Graph(
        create_edges_df(spark, [*sample.EDGES, (3, 3), (3, 3), (2, 1), (20, 20)])
    )
    state, edges = init_communities(graph, compat=compat)
    normaliser = total_weight(state, edges, compat=compat).first()[0]
    community_links = neighbor_communities(edges, state, compat=compat)
    best_moves = best_community(
        modularity_gain(community_links, state, normaliser, compat=compat)
    )
    moved_vertices = move_vertices(
        graph, sweeps=1, settings=Settings(compat=compat)
    ).filter("changed")
    assert collect_labels(moved_vertices) == dict(
        best_moves.filter("best < id").select("id", "best").collect()
    )


def test_contraction_preserves_total_weight_and_modularity(spark):
    edges = [(*edge, 1 + sum(edge) % 4 / 2) for edge in sample.EDGES] + [(4, 4, 2.5)]
    labels = {vertex: vertex % 5 for vertex in range(24)}
    graph = Graph(create_edges_df(spark, edges))
    state = labeled_state(graph, create_membership_df(spark, labels))
    contracted_metrics = modularity(*contract_graph(state, graph.edges)).first()
    assert contracted_metrics.total_weight == 2 * sum(weight for _, _, weight in edges)
    assert contracted_metrics.modularity == pytest.approx(
        brute.modularity(brute.adjacency_matrix(edges), labels)
    )


def test_build_graph_deduplicates_ids_and_preserves_attributes(spark):
    edges = create_df(spark, [(1, 2), (None, 3)], "src int, dst int")
    rows = [(1, "b"), (1, "a"), (9, None), (None, "c")]
    vertices = create_df(spark, rows, "id int, `home town` string")
    expected = [(1, True, True, "a"), (2, False, True, None), (9, True, False, None)]
    assert_rows_equal(build_graph(edges, vertices).vertices, expected)


def test_flatten_hierarchy_with_target_level_and_missing_level(spark):
    rows = [(0, 1, 2), (0, 2, 2), (0, 3, 3), (1, 2, 5), (1, 3, 3), (3, 5, 5)]
    levels = create_df(spark, rows, "level int, id bigint, community bigint")
    assert_rows_equal(flatten_hierarchy(levels, 1), [(1, 5), (2, 5), (3, 3)])
    assert_rows_equal(flatten_hierarchy(levels), [])


@pytest.mark.parametrize(("left", "right"), [("int", "bigint"), ("bigint", "int")])
def test_int_and_bigint_join_keys_match(spark, left, right):
    labels = {1: 1, 2: 1, 3: 1, 4: 5, 5: 5, 6: 5}
    membership = create_df(spark, labels.items(), f"id {left}, community {left}")
    attributes = create_df(
        spark, [(vertex, "EN") for vertex in labels], f"id {right}, language string"
    )
    shares = attribute_shares(attach_attributes(membership, attributes), "language")
    assert_rows_equal(shares, [(1, "EN", 3, 3, 100), (5, "EN", 3, 3, 100)])
    edges = create_df(
        spark,
        [(*e, 1.0) for e in TRIANGLES],
        f"src {right}, dst {right}, weight double",
    )
    assert_rows_equal(
        community_edges(membership, edges).select("src", "dst", "weight"), [(1, 5, 1.0)]
    )
    levels = create_df(
        spark, [(0, 1, 2), (1, 2, 5)], f"level int, id {left}, community {right}"
    )
    assert_rows_equal(flatten_hierarchy(levels), [(1, 5)])


@pytest.mark.parametrize(
    ("settings", "moves", "ends"),
    [
        (Settings(), [0], True),
        (Settings(), [1], False),
        (Settings(), [9, 7], False),
        (Settings(), [9, 8], True),
        (Settings(min_progress=3), [9, 6], True),
        (Settings(max_stalls=2), [9, 9, 5], False),
        (Settings(max_stalls=2), [9, 9, 5, 6], True),
        (Settings(max_stalls=0), [9], True),
        (Settings(max_sweeps=3), [90, 50], True),
    ],
)
def test_level_stopping_criteria(settings, moves, ends):
    assert settings.ends_level(moves) == ends


def test_run_stopping_criteria():
    assert not Settings().ends_run(level=0, passes=3, modularity=0.502, previous=0.5)
    assert Settings().ends_run(level=0, passes=3, modularity=0.5005, previous=0.5)
    assert Settings().ends_run(level=0, passes=2, modularity=0.9, previous=0.5)
    assert not Settings(min_passes=1).ends_run(
        level=0, passes=2, modularity=0.9, previous=0.5
    )


@pytest.mark.parametrize(
    "bad", [{"resolution": 0}, {"min_gain": -1}, {"max_levels": 0}]
)
def test_invalid_settings_raise_value_error(bad):
    with pytest.raises(ValueError):
        Settings(**bad)
