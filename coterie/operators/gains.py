"""A sweep's candidate communities, modularity gains and best moves as inspectable DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from coterie.functions.gain import scaled_gain_sql
from coterie.operators.graph import symmetrize_edges
from coterie.plans.joins import lookup, lookup_skewed


def neighbor_communities(
    edges: DataFrame, state: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Sum each vertex's edge weight by adjacent community.

    Returns ``id, candidate, link_weight, candidate_total``. Self-loops link a vertex to its own
    community only in ``compat`` mode.
    """
    links = symmetrize_edges(edges if compat else edges.filter("src <> dst"), "weight")
    labels = state.selectExpr(
        "id AS neighbor", "community AS candidate", "community_total"
    )
    return (
        lookup_skewed(links, labels, "neighbor")
        .groupBy("id", "candidate")
        .agg(
            expr("sum(weight) AS link_weight"),
            expr("max(community_total) AS candidate_total"),
        )
    )


def modularity_gain(
    candidates: DataFrame,
    state: DataFrame,
    total_weight: float | Column,
    *,
    resolution: float = 1.0,
    compat: bool = False,
) -> DataFrame:
    """Compute the modularity gain of each candidate from :func:`neighbor_communities`.

    Returns ``id, community, candidate, is_current, gain, score``. ``score`` is the gain before
    division by the total weight; rank by it, because division can round close gains to a tie.
    """
    vertices = state.selectExpr(
        "id", "community", "self_weight", "self_weight + degree AS strength"
    )
    score = scaled_gain_sql("total_weight", resolution=resolution, compat=compat)
    return (
        lookup(candidates, vertices, "id")
        .withColumns(
            {
                "is_current": expr("candidate = community"),
                "total_weight": lit(total_weight),
            }
        )
        .selectExpr(
            "id",
            "community",
            "candidate",
            "is_current",
            f"{score} / total_weight AS gain",
            f"{score} AS score",
        )
    )


def best_community(gains: DataFrame) -> DataFrame:
    """Return ``id, community, best, gain`` for each vertex with a positive gain.

    Ties go to the larger label.
    """
    return (
        gains.filter("score > 0")
        .groupBy("id", "community")
        .agg(F.max(struct("score", "candidate", "gain")).alias("choice"))
        .selectExpr("id", "community", "choice.candidate AS best", "choice.gain")
    )
