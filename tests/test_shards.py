"""Tests for balanced sharding: size limits, neighbor counts and neighbor co-location."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from coterie import Graph
from coterie.operators.shards import balanced_shards
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_edges_df, create_ids_df


def assert_valid_sharding(rows, edges, ids, num_shards):
    neighbors = brute.neighbor_sets(edges, ids)
    shard_by_id = {row.id: row.shard for row in rows}
    external_degrees = {
        v: sum(shard_by_id[u] != shard_by_id[v] for u in neighbors[v])
        for v in neighbors
    }
    assert_rows_equal(
        rows,
        [
            (v, shard_by_id[v], len(neighbors[v]), external_degrees[v])
            for v in neighbors
        ],
    )
    sizes = Counter(shard_by_id.values())
    mean_size = len(neighbors) / num_shards
    assert set(sizes) <= set(range(num_shards))
    assert all(
        math.floor(0.97 * mean_size) <= sizes[s] <= math.ceil(1.03 * mean_size)
        for s in range(num_shards)
    )


def test_hub_graph_shards_are_balanced_and_independent_of_plan_and_row_order(
    spark, large_scale_spark
):
    edges = [*((0, leaf) for leaf in range(1, 400)), *combinations(range(390, 420), 2)]
    equivalent_edges = [(b, a) for a, b in reversed(edges)] + edges[:50] + [(7, 7)]
    ids = range(-20, 0)
    rows, large_scale_rows = (
        balanced_shards(
            Graph(create_edges_df(session, input_edges), create_ids_df(session, ids)), 4
        ).collect()
        for session, input_edges in (
            (spark, edges),
            (large_scale_spark, equivalent_edges),
        )
    )
    assert_valid_sharding(rows, edges, ids, 4)
    assert_rows_equal(large_scale_rows, rows)


def test_shard_sized_cliques_are_not_split(spark):
    edges = [
        pair for start in range(3) for pair in combinations(range(start, 24, 3), 2)
    ]
    rows = balanced_shards(Graph(create_edges_df(spark, edges)), 3).collect()
    assert_valid_sharding(rows, edges, (), 3)
    assert not any(row.outer_neighbors for row in rows)


def test_fewer_vertices_than_shards(spark):
    edges = [(1, 2), (2, 3)]
    assert_valid_sharding(
        balanced_shards(Graph(create_edges_df(spark, edges)), 16).collect(),
        edges,
        (),
        16,
    )
