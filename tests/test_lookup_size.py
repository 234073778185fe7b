"""Tests for the shuffle size overhead of skew-safe joins."""

from __future__ import annotations

from coterie.plans.joins import lookup


def get_shuffle_bytes(df):
    tracker = df.sparkSession._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    count_df = df.selectExpr("count(*)")
    count_df.collect()
    map_outputs = (
        tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        for shuffle_id in get_shuffle_ids() - existing_ids
    )
    return sum(
        status.getSizeForBlock(0) for statuses in map_outputs for status in statuses
    )


def test_lookup_has_low_shuffle_overhead_compared_to_plain_join(large_scale_spark):
    df = large_scale_spark.range(60_000)
    lookup_df = large_scale_spark.range(0, 60_000, 2)
    assert get_shuffle_bytes(lookup(df, lookup_df, "id")) < 1.4 * get_shuffle_bytes(
        df.join(lookup_df, "id")
    )
