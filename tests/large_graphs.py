"""Helpers for testing large-graph execution plans on a small graph."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import combinations

from pyspark.sql import SparkSession

from coterie.plans.sizing import BROADCAST_SETTING
from tests.support import session_settings

IDS = [-(2**50), -7, 0, 3, 4, 9, 11, 12, 40, 41, 2**40, 2**62]
CLIQUES = [IDS[start::3] for start in range(3)]
PAIRS = [pair for clique in CLIQUES for pair in combinations(clique, 2)] + [
    (-7, 0),
    (3, 4),
]


def force_packed_broadcast(
    spark: SparkSession, threshold: int = 300
) -> AbstractContextManager:
    """Lower the broadcast threshold so the values of ``IDS`` fit as packed arrays but not rows."""
    return session_settings(spark, {BROADCAST_SETTING: str(threshold)})


def assert_links_not_shuffled(plans: list[str]) -> None:
    """Assert that values were broadcast as packed arrays and that no step shuffled the links."""
    assert any("_shelf#" in plan for plan in plans)
    assert not any("slices#" in plan for plan in plans)
