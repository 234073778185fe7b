"""Jaccard similarity join over community neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from coterie.functions.numbers import double
from coterie.operators.graph import symmetrize_edges
from coterie.plans.joins import join_in_blocks, lookup, lookup_endpoints
from coterie.plans.ordering import with_rank
from coterie.plans.scratch import save

# Loosens the candidate filters so rounding cannot drop a match; only the final comparison is exact.
EPSILON = 1e-9


def community_neighborhoods(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the distinct ``community, id`` of each community's members and their neighbours."""
    neighbors = lookup(symmetrize_edges(edges), membership, "id").select(
        "community", "neighbor"
    )
    return membership.select("community", "id").union(neighbors).distinct()


def similar_communities(
    sets: DataFrame, *, threshold: float = 0.25, rare_limit: int = 64
) -> DataFrame:
    """Find all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    ``sets`` holds distinct ``community, id``. Returns ``community_a, community_b, similarity``.

    A hub appears in nearly every neighbourhood, so both a self-join on id and MinHash banding are
    quadratic. Instead, overlap is counted directly only for ids that appear in at most
    ``rare_limit`` sets. Frequent ids use prefix filtering: with each set ordered rarest first, an
    id generates a candidate pair only if enough ids remain in both sets to reach the threshold
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Overlap on
    frequent ids is then counted only for the remaining candidates. ``rare_limit`` shifts work
    between the two strategies but does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    frequencies = sets.groupBy("id").agg(expr("count(*) AS frequency"))
    entries = save(lookup(sets, frequencies, "id"), "audiences").rows
    sizes = entries.groupBy("community").agg(
        expr("count(*) AS size"), expr(f"count_if(frequency > {rare_limit}) AS popular")
    )
    frequent = entries.filter(f"frequency > {rare_limit}")
    # Minimum overlap for two sets of these sizes to reach the threshold.
    min_overlap = (
        f"{double(threshold / (1 + threshold) - EPSILON)} * (src_size + dst_size)"
    )

    pairs = _rare_pairs(
        entries.filter(f"frequency BETWEEN 2 AND {rare_limit}")
    ).unionByName(
        _frequent_pairs(lookup(frequent, sizes, "community"), threshold, min_overlap)
    )
    rare_overlap = pairs.groupBy("src", "dst").agg(expr("sum(shared) AS shared"))
    candidates = save(
        lookup_endpoints(
            rare_overlap, sizes.withColumnRenamed("community", "id")
        ).filter(f"shared + least(src_popular, dst_popular) >= {min_overlap}"),
        "candidates",
    ).rows
    return (
        candidates.join(
            _count_frequent_overlap(candidates, frequent), ["src", "dst"], "left"
        )
        .withColumn("shared", expr("shared + coalesce(shared_popular, 0)"))
        .selectExpr(
            "src AS community_a",
            "dst AS community_b",
            "shared / (src_size + dst_size - shared) AS similarity",
        )
        .filter(f"similarity >= {double(threshold)}")
    )


def _rare_pairs(rare: DataFrame) -> DataFrame:
    """Return one ``src, dst, shared = 1`` row for each rare id that two sets have in common."""
    return (
        rare.groupBy("id")
        .agg(expr("collect_list(community) AS holders"))
        .selectExpr("explode(holders) AS src", "holders")
        .selectExpr("src", "explode(holders) AS dst", "1 AS shared")
        .filter("src < dst")
    )


def _frequent_pairs(
    frequent: DataFrame, threshold: float, min_overlap: str
) -> DataFrame:
    """Return ``src, dst, shared = 0`` for sets that could match on frequent ids alone."""
    ranked = with_rank(frequent, ["community"], [desc("frequency"), desc("id")])
    # Ids are ranked by descending frequency, so ``rank`` bounds the overlap starting at this id.
    larger = save(
        ranked.filter(f"rank >= {double(threshold - EPSILON)} * size"), "prefixes"
    ).rows
    smaller = larger.filter(
        f"rank >= {double(2 * threshold / (1 + threshold) - EPSILON)} * size"
    )
    return (
        join_in_blocks(
            smaller.selectExpr(
                "id", "community AS src", "size AS src_size", "rank AS src_rank"
            ),
            larger.selectExpr(
                "id", "community AS dst", "size AS dst_size", "rank AS dst_rank"
            ),
            "id",
        )
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .filter(f"least(src_rank, dst_rank) >= {min_overlap}")
        .selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst", "0 AS shared"
        )
    )


def _count_frequent_overlap(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Count each candidate pair's shared frequent ids, probing from the side that has fewer."""
    oriented_pairs = candidates.selectExpr(
        "src",
        "dst",
        "IF(src_popular <= dst_popular, src, dst) AS fewer",
        "IF(src_popular <= dst_popular, dst, src) AS more",
    )
    probes = lookup(
        oriented_pairs, frequent.selectExpr("community AS fewer", "id"), "fewer"
    )
    matches = lookup(
        probes, frequent.selectExpr("community AS more", "id"), ["more", "id"]
    )
    return matches.groupBy("src", "dst").agg(expr("count(*) AS shared_popular"))
