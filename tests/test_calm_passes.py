"""Tests for late local-moving passes on large graphs, which save only label deltas."""

from __future__ import annotations

import random

import pytest

from coterie import Graph, local_moving
from coterie.operators import moves
from tests import brute_force as brute
from tests.large_graphs import PAIRS, force_packed_broadcast
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_ids_df,
    simulate_executor_loss,
)

ISOLATED_VERTEX_IDS = range(1000, 7000)


def generate_ring_edges():
    rng = random.Random(3)
    return [(src, (src + rng.randrange(1, 9)) % 400) for src in 3 * [*range(400)]]


@pytest.fixture
def label_bytes(monkeypatch):
    """Record the packed size in bytes of each saved label table."""
    sizes, original_save = [], moves.save

    def save_and_record_size(df, purpose, **metrics):
        saved_table = original_save(df, purpose, **metrics)
        if purpose == "labels":
            sizes.append(sum(len(row.packed) for row in saved_table.rows.collect()))
        return saved_table

    monkeypatch.setattr(moves, "MIN_SHELVED_LINKS", 0)
    monkeypatch.setattr(moves, "save", save_and_record_size)
    return sizes


def test_oversized_label_deltas_trigger_new_snapshot(spark, monkeypatch, label_bytes):
    monkeypatch.setattr(moves, "CALM_MOVES", 2)
    edges = [(src, dst, 1 + 2.0**-12 * (src % 3)) for src, dst in generate_ring_edges()]
    result = local_moving(Graph(create_edges_df(spark, edges)))
    expected = brute.local_moving(brute.adjacency_matrix(edges))
    assert result.moves == tuple(expected.moves)
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])
    assert label_bytes.count(label_bytes[0]) > 2


def test_label_deltas_saved_per_sweep_survive_executor_loss(spark, monkeypatch):
    original_save = moves.save

    def save_after_executor_loss(*args, **metrics):
        simulate_executor_loss(spark)
        return original_save(*args, **metrics)

    monkeypatch.setattr(moves, "LIMITS_PER_QUERY", 0)
    monkeypatch.setattr(moves, "CALM_MOVES", 2)
    monkeypatch.setattr(moves, "save", save_after_executor_loss)
    with force_packed_broadcast(spark):
        result = local_moving(
            Graph(create_edges_df(spark, PAIRS), create_ids_df(spark, [5]))
        )
    expected = brute.local_moving(brute.adjacency_matrix(PAIRS, [5]))
    assert result.moves == tuple(expected.moves)
    assert_rows_equal(result.labels, [row[:3] for row in expected.state()])
