"""Prefix filtering for an exact similarity join between sets in different components.

This handles sets that collide in an LSH bucket without all being similar, for example because they
share boilerplate. With each set's shingles sorted from rarest to most frequent, two similar sets
must share a shingle in their prefixes, early enough that the remaining shingles can still meet the
threshold (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Boilerplate sorts last, so it generates no candidate pairs by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.graph import neighbor_pairs
from coterie.plans.joins import BLOCK_ROWS, lookup
from coterie.plans.scratch import save

# The shared shingle must fall within a shorter prefix in the smaller set than in the larger one.
MAY_BE_SMALLER_SQL = "reach >= size"


def find_cross_component_pairs(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return a superset of the ``src, dst`` pairs with Jaccard similarity >= ``threshold_percent``.

    ``sets`` has columns ``id, component, shingles``. Sets in the same component are never paired,
    so a very large group of near duplicates that is already connected adds no join cost.
    """
    prefixes = _select_prefix_shingles(sets, threshold_percent)
    entries = lookup(
        prefixes, _compute_shingle_stats(prefixes.filter(MAY_BE_SMALLER_SQL)), "shingle"
    )
    # Salt the join key by splitting each shingle's smaller sets into blocks: non-negative for its
    # largest component, negative for the others. Each entry then joins few sets per block, and
    # entries in the largest component skip that component's blocks.
    block_sql = (
        "IF(component = leader, pmod(hash(id), leading), -1 - pmod(hash(id), trailing))"
    )
    probe_blocks_sql = "sequence(-trailing, IF(component = leader, -1, leading - 1))"
    payload_sql = "struct(id, component, size, reach)"
    smaller_sets = entries.filter(MAY_BE_SMALLER_SQL).selectExpr(
        "shingle", f"{block_sql} AS block", f"{payload_sql} AS a"
    )
    larger_sets = entries.filter(
        "reach >= least_size AND size <= most_reach AND (component <> leader OR trailing > 0)"
    ).selectExpr(
        "shingle", f"explode({probe_blocks_sql}) AS block", f"{payload_sql} AS b"
    )
    pairs = smaller_sets.join(larger_sets, ["shingle", "block"]).filter(
        "a.component <> b.component AND a.size <= least(b.size, b.reach) AND b.size <= a.reach"
    )
    return neighbor_pairs(pairs.selectExpr("a.id AS src", "b.id AS dst"))


def _select_prefix_shingles(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``reach`` is the maximum size of the other set for which this is possible.
    """
    entries = sets.selectExpr(
        "id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    max_overlap_sql = (
        "bigint(row_number() OVER (PARTITION BY id ORDER BY count DESC, shingle))"
    )
    max_match_size_sql = f"{max_overlap_sql} * {100 + threshold_percent} div {threshold_percent} - size AS reach"
    prefixes = lookup(entries, shared_shingles, "shingle").selectExpr(
        *entries.columns, max_match_size_sql
    )
    return save(
        prefixes.filter(f"100 * reach >= {threshold_percent} * size"), "prefixes"
    ).rows


def _compute_shingle_stats(smaller_sets: DataFrame) -> DataFrame:
    """Return each shingle's largest component, block counts, and size bounds for matching sets."""
    component_stats = smaller_sets.groupBy("shingle", "component").agg(
        expr("count(*) AS sets"), expr("min(size) AS size"), expr("max(reach) AS reach")
    )
    return component_stats.groupBy("shingle").agg(
        expr("max(struct(sets, component)).component AS leader"),
        expr(f"ceil(max(sets) / {BLOCK_ROWS}) AS leading"),
        expr(f"ceil((sum(sets) - max(sets)) / {BLOCK_ROWS}) AS trailing"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
    )
