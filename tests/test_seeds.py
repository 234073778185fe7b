"""Tests for the invariants, metrics and quality of seed-based local communities."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from statistics import mean

import pytest

from coterie import local_communities, neighbor_pairs
from coterie.queries.detection import local_communities_around_seeds
from coterie.sources.tables import Tables
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_edges_df,
    create_ids_df,
)


def test_hub_is_excluded_and_hub_seed_forms_singleton(large_scale_spark):
    cliques = [range(start, start + 6) for start in range(0, 600, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(-1, vertex) for vertex in range(600)] + [(700, 701), (702, 702)]
    pairs_df = neighbor_pairs(create_edges_df(large_scale_spark, edges))
    seeds_df = create_ids_df(large_scale_spark, [7, 7, None, -1, 700, 702, 999])
    expected = [(7, vertex, 6, 6 / 36) for vertex in cliques[1]]
    expected += [(-1, -1, 1, 1.0), (700, 700, 2, 0.0), (700, 701, 2, 0.0)]
    assert_rows_equal(
        local_communities(pairs_df, seeds_df, steps=2, tolerance=1 / 500), expected
    )


def test_seed_communities_are_connected_with_low_conductance(spark):
    tables = Tables(spark, get_data_dir("sf0.01"))
    neighbors = brute.neighbor_sets(map(tuple, tables.friend_pairs().collect()))
    rows = local_communities_around_seeds(spark, tables.folder).collect()
    members = defaultdict(set)
    for row in rows:
        members[row.seed].add(row.id)
    assert set(members) == {row.community for row in tables.teams().collect()} & set(
        neighbors
    )

    total_volume = sum(map(len, neighbors.values()))
    metrics = {}
    for seed, community in members.items():
        assert seed in community
        assert (
            len(
                set(
                    brute.components(
                        {v: neighbors[v] & community for v in community}
                    ).values()
                )
            )
            == 1
        )
        volume = sum(len(neighbors[v]) for v in community)
        cut_size = sum(len(neighbors[v] - community) for v in community)
        metrics[seed] = len(community), cut_size / min(volume, total_volume - volume)
    assert_rows_equal(
        rows, [(seed, v, *metrics[seed]) for seed in members for v in members[seed]]
    )
    sizes, conductances = zip(*metrics.values())
    assert max(sizes) <= 200 and mean(conductances) < 0.5
    assert (
        mean(len(neighbors[s] & members[s]) / len(neighbors[s]) for s in members) > 0.65
    )

    sampled_seeds = sorted(members)[::40]
    rerun_df = local_communities(
        tables.friend_pairs().repartition(5), create_ids_df(spark, sampled_seeds)
    )
    assert_rows_equal(rerun_df, [row for row in rows if row.seed in sampled_seeds])


def test_rejects_zero_tolerance(spark):
    with pytest.raises(ValueError, match="tolerance"):
        local_communities(
            create_edges_df(spark, []), create_ids_df(spark, []), tolerance=0
        )
