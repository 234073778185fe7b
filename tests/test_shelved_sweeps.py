"""Tests for community detection on links packed into arrays."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coterie import Graph, Settings, louvain
from coterie.operators import moves
from coterie.operators.level_graph import LevelGraph
from coterie.plans.shelves import sum_by_pair
from tests import brute_force as brute
from tests.large_graphs import PAIRS, force_packed_broadcast, assert_links_not_shuffled
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_ids_df,
    simulate_executor_loss,
    recorded_plans,
    session_settings,
)


def test_packed_sweeps_avoid_shuffle_and_row_aggregation(spark, monkeypatch):
    monkeypatch.setattr(moves, "MIN_SHELVED_LINKS", 1000)
    rng = random.Random(1)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(2500)]
    edges = [
        (ids[i], ids[i - rng.randrange(6)], rng.choice([0.5, 1.0, 300.0]))
        for i in 3 * [*range(len(ids))]
    ]
    edges += [(ids[0], neighbor, 1.0) for neighbor in ids[::2]]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    with session_settings(spark, small_batch_conf), recorded_plans(spark) as plans:
        graph = LevelGraph.of(
            Graph(create_edges_df(spark, edges), create_ids_df(spark, [5]))
        )
        result = moves.run_local_moving(graph, Settings(), fold=True)
    expected = brute.local_moving(brute.adjacency_matrix(edges, [5]))
    assert result.moves == tuple(expected.moves)
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])

    packed, baseline = (
        graph.contract(result.labels, folded=aggregated)
        for aggregated in (result.folded, None)
    )
    assert_rows_equal(packed.edges, baseline.edges.collect())
    assert_rows_equal(packed.vertices, baseline.vertices.collect())
    pass_plans = [plan for plan in plans if "sum(moves" in plan]
    assert len(pass_plans) == len(result.moves)
    assert not any(
        "Aggregate" in plan.partition("InMemoryTableScan")[0] for plan in pass_plans
    )
    assert "hashpartitioning" not in pass_plans[-1]


@pytest.mark.parametrize(("compat", "resolution"), [(False, 2.0), (True, 1.0)])
def test_levels_match_baseline_with_one_sweep_per_query(
    spark, monkeypatch, compat, resolution
):
    monkeypatch.setattr(moves, "LIMITS_PER_QUERY", 0)
    graph = Graph(
        create_edges_df(spark, [*PAIRS, (9, 9), (4, 3)]), create_ids_df(spark, [5])
    )
    settings = Settings(
        compat=compat, resolution=resolution, min_passes=1, max_levels=2
    )
    with force_packed_broadcast(spark), recorded_plans(spark) as plans:
        result = louvain(graph, settings)
    expected = louvain(graph, settings)
    assert len(result.levels) == 2
    assert_rows_equal(result.states(), expected.states().collect())
    assert_rows_equal(result.history(), expected.history().collect())
    assert_links_not_shuffled(plans)


def test_packed_links_recover_from_executor_loss(spark):
    graph = LevelGraph.of(Graph(create_edges_df(spark, PAIRS)))
    with force_packed_broadcast(spark), moves.Sweeper(graph, Settings()) as sweeper:
        labels_df = sweeper.first_labels()
        expected = brute.local_moving(brute.adjacency_matrix(PAIRS))
        for _ in expected.moves:
            simulate_executor_loss(spark)
            sweep_result = sweeper.sweep(labels_df, *moves.MOVE_DIRECTION_FUNCTIONS)
            labels_df = sweep_result.rows
        assert_rows_equal(
            sweeper.final_labels(sweep_result), [row[:3] for row in expected.state()]
        )


@pytest.mark.parametrize("bound", [7, 2**29])
def test_sum_by_pair_handles_small_and_large_key_ranges(bound):
    first_keys = np.tile([bound - 1, 0, bound - 1], 50)
    second_keys = np.tile([3, bound - 1, 3], 50)
    pair_sums = sum_by_pair(first_keys, second_keys, np.full(150, 200, np.uint8), bound)
    assert list(zip(*pair_sums)) == [(0, bound - 1, 10_000), (bound - 1, 3, 20_000)]
