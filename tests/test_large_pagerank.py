"""Tests for iterative algorithms, such as PageRank, on data above the broadcast limit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr
from coterie.plans.adjacency import Adjacency
from coterie.plans.numbering import join_packed
from tests.large_graphs import force_packed_broadcast
from tests.support import assert_rows_equal, recorded_plans


def test_join_packed_matches_inner_join_across_key_gaps_and_blocks(spark):
    keys = spark.range(5000).selectExpr("int(id) AS number")
    values = keys.filter(
        "number < 1024 OR number % 7 = 3 AND number < 3000"
    ).selectExpr("number", "number / 3 AS third", "nullif(number % 2, 0) AS odd")
    assert_rows_equal(
        join_packed(keys, values, "number"), keys.join(values, "number").collect()
    )


@pytest.mark.parametrize(("limit", "saves"), [(0, 4), (1200, 2), (10**6, 0)])
def test_broadcast_limit_caps_iterations_per_query(spark, limit, saves):
    edges = spark.range(12).selectExpr("id", "0L AS neighbor")

    def run_iteration(values):
        grouped_messages = adjacency.gather(values).groupBy(expr("id AS neighbor"))
        return grouped_messages.agg(expr("sum(value) + 1 AS value"))

    with force_packed_broadcast(spark, limit), Adjacency(
        edges, vertex_count=12, link_count=12
    ) as adjacency:
        with recorded_plans(spark) as plans:
            result = adjacency.iterate(
                edges.toDF("neighbor", "value"), [run_iteration] * 5
            )
        assert_rows_equal(result, [(vertex, 5) for vertex in range(12)])
    assert len(plans) == saves
