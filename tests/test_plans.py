"""Tests for the plan utilities that handle data skew and fault recovery at scale."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id
from coterie.plans import scratch, sieve, sizing
from coterie.plans.adjacency import Adjacency
from coterie.plans.joins import join_in_blocks, lookup
from coterie.plans.ordering import top_per_group, with_rank, with_prefix_sums
from coterie.queries import catalog
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    simulate_executor_loss,
    get_physical_plan,
    session_settings,
)

# Lower the AQE partition size and skew thresholds to match the size of the test data.
TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
NUM_LINKS = 360_000


@pytest.fixture
def hub_links(spark):
    """Return skewed links: a third start at vertex 0 and another third end at it."""
    return spark.range(1, NUM_LINKS + 1).selectExpr(
        "IF(id % 3 = 1, 0, id) AS id", "IF(id % 3 = 0, 0, id + 1) AS neighbor"
    )


def two_groupings(received):
    return received.groupBy("id", "label").count().groupBy("id").agg(F.max("count"))


def test_lookup_uses_skew_join_between_aggregations(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS x", "id % 3 * id AS key"
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, TINY_PARTITIONS):
        baseline_df, skew_join_df = (
            joined_df.groupBy("key")
            .agg(F.max("x"), F.max("count"))
            .filter("`max(count)` > 2")
            for joined_df in (df.join(counts_df, "key"), lookup(df, counts_df, "key"))
        )
        assert baseline_df.collect() == skew_join_df.collect()
    assert "skew=true" not in get_physical_plan(baseline_df)
    assert "skew=true" in get_physical_plan(skew_join_df)


def test_block_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(3000).selectExpr("int(id > 0) AS key", "id AS a")
    right_df = spark.range(2000).selectExpr("int(id > 1) AS key", "id AS b")
    joined_df = join_in_blocks(left_df, right_df, "key")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    checksum = ["count(*)", "bit_xor(xxhash64(key, a, b))"]
    assert_rows_equal(
        joined_df.selectExpr(checksum),
        left_df.join(right_df, "key").selectExpr(checksum).collect(),
    )
    assert max(size for _, size in partition_sizes) < 3000 * 2000 / 3


def test_adjacency_splits_hub_across_partitions_above_broadcast_limit(
    spark, hub_links, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_PARTITION_ROWS", NUM_LINKS // 8)
    labels_df = spark.range(NUM_LINKS + 2).selectExpr(
        "id AS neighbor", "id % 2 AS label"
    )
    with session_settings(spark, {sizing.BROADCAST_SETTING: "1000"}):
        adjacency = Adjacency(hub_links, vertex_count=NUM_LINKS, link_count=NUM_LINKS)
    with adjacency:
        partition_sizes = (
            adjacency.links.groupBy(spark_partition_id()).count().collect()
        )
        summary_df = adjacency.summarize(labels_df, two_groupings)
        assert_rows_equal(
            summary_df.groupBy("max(count)").count(),
            [(1, NUM_LINKS * 2 // 3), (NUM_LINKS // 6, 1)],
        )
    assert not adjacency.compact
    assert max(size for _, size in partition_sizes) < NUM_LINKS / 4


# A 9000-byte limit leaves 2.7 bits per key, so the best possible false positive rate is 28%.
@pytest.mark.parametrize(("limit", "passing"), [(10**6, 0.01), (9000, 0.3), (0, 1)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, limit, passing
):
    df = spark.range(200_000).selectExpr(
        "id", "struct(nullif(id, 0) AS a, id % 3 AS b) AS key"
    )
    with session_settings(spark, {sizing.BROADCAST_SETTING: str(limit)}):
        bloom_filter = sieve.BloomFilter(df.filter("id < 20000").select("key"), 20_000)
    marked_df = bloom_filter.mark(df, "passes")
    true_positives, positives = (
        marked_df.filter("passes")
        .selectExpr("count_if(id < 20000)", "count(*)")
        .first()
    )
    assert true_positives == 20_000 and positives - true_positives <= passing * 180_000
    assert bloom_filter.shelf_count * sieve.BLOCK_BYTES <= limit
    assert marked_df.columns == [
        "id",
        "key",
        "passes",
    ] and "hashpartitioning" not in get_physical_plan(marked_df)


def test_empty_bloom_filter_matches_no_rows(spark):
    marked_df = sieve.BloomFilter(spark.range(0), 0).mark(spark.range(3), "passes")
    assert_rows_equal(marked_df, [(0, False), (1, False), (2, False)])


def test_sliced_adjacency_recovers_from_executor_loss_without_source(
    spark, hub_links, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_PARTITION_ROWS", NUM_LINKS // 8)
    labels_df = spark.range(NUM_LINKS + 2).selectExpr(
        "id AS neighbor", "id % 2 AS label"
    )
    source = scratch.save(hub_links, "links")
    with session_settings(spark, {sizing.BROADCAST_SETTING: "1000"}):
        adjacency = Adjacency(source.rows, vertex_count=NUM_LINKS, link_count=NUM_LINKS)
    with adjacency:
        source.discard()
        simulate_executor_loss(spark)
        summary_df = adjacency.summarize(labels_df, two_groupings).filter(
            "`max(count)` > 1"
        )
        assert_rows_equal(summary_df, [(0, NUM_LINKS // 6)])


def test_compact_adjacency_aggregates_without_shuffle(spark, hub_links):
    labels_df = spark.range(NUM_LINKS + 2).selectExpr(
        "id AS neighbor", "id % 2 AS label"
    )
    with Adjacency(
        hub_links, vertex_count=NUM_LINKS, link_count=NUM_LINKS
    ) as adjacency:
        summary_df = adjacency.summarize(labels_df, two_groupings).filter(
            "`max(count)` > 1"
        )
        assert_rows_equal(summary_df, [(0, NUM_LINKS // 6)])
        plan_above_cache = get_physical_plan(summary_df).partition("InMemoryTableScan")[
            0
        ]
    assert (
        "BroadcastHashJoin" in plan_above_cache and "Exchange" not in plan_above_cache
    )


def test_prefix_sums_across_full_key_range(spark):
    rng = random.Random(2)
    keys = sorted(
        {0, 2**21 - 1, 2**21, 2**63 - 1} | {rng.getrandbits(n % 63) for n in range(400)}
    )
    values = [rng.randint(-5, 50) for _ in keys]
    rows = [(group, *row) for group in "ab" for row in zip(keys, values)]
    df = create_df(spark, rows, "name string, key bigint, value bigint")
    expected = zip(rows, 2 * [0, *accumulate(values)][:-1])
    result_df = with_prefix_sums(df, "key", {"value": "below"}, ["name"])
    assert_rows_equal(result_df, [(*row, prefix_sum) for row, prefix_sum in expected])


def test_ranks_group_spanning_multiple_blocks(spark):
    df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 0, id % 7) AS team")
    with session_settings(spark, TINY_PARTITIONS):
        ranked_rows = with_rank(df, ["team"], [desc("id")]).collect()
    team_counts = Counter()
    for row in sorted(ranked_rows, reverse=True):
        team_counts[row.team] += 1
        assert row.rank == team_counts[row.team]
    assert team_counts.total() == 6000


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS team")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(df, "team", ["id"], 3, "place")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            catalog()["weighted_degrees"](spark, get_data_dir("sf0.001"))
        )
    assert "ReadSchema: struct<numeric_id:bigint>" in plan
    assert "GreaterThan(weight,0.0)" in plan


def test_tables_are_saved_under_session_checkpoint_dir(spark):
    table = scratch.save(spark.range(5), "numbers", total="sum(id)")
    assert table.path.startswith(scratch.get_checkpoint_root(spark))
    assert (table.metrics, table.rows.count()) == ({"total": 10}, 5)
    table.discard()
    assert not os.path.exists(table.path.removeprefix("file:"))


def test_discard_does_not_delete_external_paths(spark, tmp_path):
    scratch.SavedTable(spark.range(1), {}, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.get_checkpoint_root(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(session)


def test_short_lived_shuffles_removes_files_and_restores_config(spark):
    def list_shuffle_blocks():
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            name
            for name in block_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    counts_df = spark.range(1000).groupBy(expr("id % 7 AS key")).count()
    initial_blocks = list_shuffle_blocks()
    with scratch.short_lived_shuffles(spark):
        with scratch.short_lived_shuffles(spark):
            scratch.save(counts_df, "counts")
        table = scratch.save(counts_df, "counts", "key")
    deadline = time.monotonic() + 10
    while list_shuffle_blocks() - initial_blocks and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_blocks() - initial_blocks
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
    assert_rows_equal(table.rows.filter("key = 6").select("key", "count"), [(6, 142)])
