"""Tests comparing sketches and samples with exact results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from coterie.operators.compare import partition_agreement
from coterie.operators.profile import sample_members
from coterie.operators.similarity import similar_communities
from coterie.operators.sketches import community_quantiles
from coterie.queries import with_common_views
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir, create_df


@pytest.fixture(scope="module", params=["generated", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_dir("sf0.01")


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_common_views(sql)).fetchall()


def test_large_community_quantiles_are_within_tolerance(spark):
    members = spark.range(500_000, numPartitions=16).selectExpr(
        "1 AS community", "id AS views"
    )
    row = community_quantiles(members, "views", {"p50": 0.5, "p99": 0.99}).first()
    assert (row.p50, row.p99) == pytest.approx((250_000, 495_000), abs=500)


@pytest.mark.parametrize(
    ("threshold", "rare_limit"), [(0.25, 0), (0.25, 12), (0.6, 12)]
)
def test_jaccard_similarity_is_exact_regardless_of_rare_limit(
    spark, threshold, rare_limit
):
    rng = random.Random(4)
    members = {
        n: {int(rng.expovariate(0.1)) for _ in range(rng.randint(1, 16))}
        for n in range(120)
    }
    membership = create_df(
        spark,
        [(n, v) for n, ids in members.items() for v in ids],
        "community long, id long",
    )
    pairs = combinations(members, 2)
    scores = [
        (a, b, len(members[a] & members[b]) / len(members[a] | members[b]))
        for a, b in pairs
    ]
    actual = similar_communities(membership, threshold=threshold, rare_limit=rare_limit)
    assert_rows_equal(actual, [row for row in scores if row[2] >= threshold])


def test_similarity_returns_all_pairs_of_small_communities_sharing_a_hub(spark):
    membership = spark.range(1, 2001).selectExpr(
        "id AS community", "explode(array(id, 0L)) AS member"
    )
    actual = similar_communities(membership.toDF("community", "id"))
    assert_rows_equal(actual.groupBy("similarity").count(), [(1 / 3, 2000 * 1999 // 2)])


def test_samples_are_complete_uniform_and_deterministic(spark):
    membership = spark.range(40_003).selectExpr("id", "id DIV 20 AS community")
    sampled_rows = sample_members(membership).collect()
    assert_rows_equal(sample_members(membership.repartition(3)), sampled_rows)
    expected = [
        (community, draw, 20) for community in range(2000) for draw in range(1, 11)
    ]
    expected += [(2000, draw, 3) for draw in (1, 2, 3)]
    assert_rows_equal(
        [(row.id // 20, row.draw, row.size) for row in sampled_rows], expected
    )
    assert len({row.id for row in sampled_rows}) == len(sampled_rows)
    counts_by_position = Counter(row.id % 20 for row in sampled_rows)
    assert list(counts_by_position.values()) == pytest.approx([1000] * 20, abs=90)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param([(1, 5), (1, 5), (2, 4)], (3, 2, 2, 1.0, 1.0, 1.0), id="renamed"),
        pytest.param(
            [(1, 5), (1, 5), (1, 5)], (3, 1, 1, 1.0, None, None), id="all together"
        ),
        pytest.param(
            [(1, 1), (2, 2), (3, 3)], (3, 3, 3, 1.0, 1.0, None), id="all apart"
        ),
        pytest.param(
            [(1, 1), (1, 2), (None, 3)], (2, 1, 2, 0.5, 0.0, 0.0), id="one community"
        ),
    ],
)
def test_partition_agreement_edge_cases(spark, rows, expected):
    labels = create_df(spark, rows, "community long, old long")
    assert_rows_equal(partition_agreement(labels, "old"), [expected])
