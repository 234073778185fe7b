"""Tests for iterative operators on worst-case topologies: long chains, hubs and cycles."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

from coterie import Graph, neighbor_pairs
from coterie.operators import components, cores, propagation
from coterie.operators.propagation import propagate_labels
from coterie.operators.structure import clustering_coefficients
from coterie.plans.joins import lookup
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_edges_df, create_membership_df


def test_connected_components_converge_quickly_on_long_chains(spark):
    edges = [
        *pairwise(range(3000)),
        *pairwise(random.Random(0).sample(range(5000, 7000), 2000)),
    ]
    with patch.object(
        components, "_merge_targets", wraps=components._merge_targets
    ) as step_spy:
        rows = components.connected_components(
            Graph(create_edges_df(spark, edges))
        ).collect()
    assert Counter(row[1:] for row in rows) == {(0, 3000): 3000, (5000, 2000): 2000}
    assert step_spy.call_count <= 12


def test_core_numbers_converge_quickly_on_long_chain(spark):
    edges = [*combinations(range(5), 2), *pairwise(range(4, 400)), (4, 20)]
    membership_df = create_membership_df(spark, dict.fromkeys(range(400), 1))
    pairs_df = neighbor_pairs(create_edges_df(spark, edges))
    with patch.object(cores, "_lower", wraps=cores._lower) as step_spy:
        result_df = cores.community_core_numbers(
            pairs_df, membership_df, shortcut_every=2
        )
    expected = brute.core_numbers(brute.neighbor_sets(edges))
    assert_rows_equal(result_df.select("id", "core_number"), expected.items())
    assert step_spy.call_count <= 12


def test_labels_propagate_from_both_ends_of_chain(spark):
    edges = [*pairwise(range(7)), (20, 21)]
    labels_df = create_membership_df(spark, {0: 50, 6: 40, 1: None, 30: None})
    result_df = propagate_labels(
        neighbor_pairs(create_edges_df(spark, edges)), labels_df
    )
    assert_rows_equal(
        result_df, brute.spread(brute.neighbor_sets(edges, [30]), {0: 50, 6: 40})
    )


def test_label_propagation_prunes_links_of_labeled_vertices(spark):
    edges = [*combinations(range(40), 2), *pairwise(range(39, 48))]
    pairs_df = neighbor_pairs(create_edges_df(spark, edges))
    labels_df = create_membership_df(spark, {0: 7})
    link_counts = []

    def spy_on_lookup(links_df, lookup_df, join_key, *args):
        if join_key == "neighbor":
            link_counts.append(links_df.count())
        return lookup(links_df, lookup_df, join_key, *args)

    with patch.object(propagation, "lookup", spy_on_lookup):
        result_df = propagate_labels(pairs_df, labels_df)
    assert_rows_equal(result_df, brute.spread(brute.neighbor_sets(edges), {0: 7}))
    assert link_counts[0] > 1500 and link_counts[1] == 15 and link_counts[-1] <= 3


def test_hub_triangle_count_is_exact(spark):
    rim_size = 50_000
    wheel_edges_df = spark.range(rim_size).selectExpr(
        f"stack(2, -1L, id, id, (id + 1) % {rim_size}) AS (src, dst)"
    )
    membership_df = create_membership_df(spark, dict.fromkeys(range(-1, 10), 1))
    result_df = clustering_coefficients(
        neighbor_pairs(wheel_edges_df), membership_df
    ).filter("id IN (-1, 9)")
    assert_rows_equal(
        result_df,
        [(-1, rim_size, rim_size, 9, 2 / (rim_size - 1)), (9, 3, 2, 1, 2 / 3)],
    )
