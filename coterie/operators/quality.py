"""Quality metrics for any graph labelling, whether detected or externally supplied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from coterie.functions.numbers import double
from coterie.operators.graph import explode_endpoints
from coterie.operators.state import total_weight
from coterie.plans.joins import lookup_endpoints
from coterie.plans.literals import create_literal_table


def vertex_modularity(
    state: DataFrame, edges: DataFrame, *, resolution: float = 1.0, compat: bool = False
) -> DataFrame:
    """Compute each vertex's contribution to modularity: ``id, community, q, clamped_q``.

    ``clamped_q`` is ``max(q, 0)``. Self-loops are counted through the state's self weights.
    Compat mode also counts self-loops in ``edges`` and skips isolated vertices.
    """
    included_edges = edges if compat else edges.filter("src <> dst")
    labelled_edges = lookup_endpoints(included_edges, state.select("id", "community"))
    internal_weights = (
        explode_endpoints(
            labelled_edges, "IF(src_community = dst_community, weight, 0) AS weight"
        )
        .groupBy("id")
        .agg(expr("sum(weight) AS inner_weight"))
    )
    observed_sql = "(coalesce(inner_weight, 0) + self_weight) * m"
    expected_sql = f"{double(resolution)} * (self_weight + degree) * community_total"
    contribution_sql = f"IF(m = 0, 0, ({observed_sql} - {expected_sql}) / m / m)"
    return (
        state.join(internal_weights, "id", "inner" if compat else "left")
        .withColumn("m", total_weight(state, edges, compat=compat).scalar())
        .selectExpr(
            "id",
            "community",
            f"{contribution_sql} AS q",
            f"greatest({contribution_sql}, 0) AS clamped_q",
        )
    )


def modularity(
    state: DataFrame, edges: DataFrame, *, resolution: float = 1.0, compat: bool = False
) -> DataFrame:
    """Return one row: ``communities, total_weight, modularity, clamped_modularity``.

    ``clamped_modularity`` sums only the positive vertex contributions. Compat mode also reports
    this value as ``modularity``, matching the legacy definition.
    """
    community_scores = (
        vertex_modularity(state, edges, resolution=resolution, compat=compat)
        .groupBy("community")
        .agg(expr("sum(q) AS q"), expr("sum(clamped_q) AS clamped_q"))
    )
    return community_scores.selectExpr(
        "count(*) AS communities",
        f"coalesce(sum({'clamped_q' if compat else 'q'}), 0) AS modularity",
        "coalesce(sum(clamped_q), 0) AS clamped_modularity",
    ).select(
        "communities",
        total_weight(state, edges, compat=compat).scalar().alias("total_weight"),
        "modularity",
        "clamped_modularity",
    )


def attribute_modularity(
    edges: DataFrame, vertices: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Score each attribute as a labelling, using edge rows where it is non-null at both endpoints.

    Returns ``attribute, edges, same_share, chance_share, modularity, assortativity``. All
    attributes are scored in a single pass over the edges.
    """
    attr_values = array(*(col(name).cast("string") for name in attributes))
    endpoints = (
        lookup_endpoints(
            edges.select("src", "dst"),
            vertices.select("id", attr_values.alias("texts")),
        )
        .selectExpr(
            "stack(2, src_texts, dst_texts, dst_texts, src_texts) AS (near, far)"
        )
        .selectExpr("posexplode(near) AS (position, value)", "far")
        .filter("value IS NOT NULL AND far[position] IS NOT NULL")
    )
    scores = (
        endpoints.groupBy("position", "value")
        .agg(expr("count(*) AS ends"), expr("count_if(value = far[position]) AS same"))
        .groupBy("position")
        .agg(
            expr("sum(ends) DIV 2 AS edges"),
            expr("sum(same) / sum(ends) AS same_share"),
            expr("sum(pow(ends, 2)) / pow(sum(ends), 2) AS chance_share"),
        )
    )
    attr_names = create_literal_table(
        edges.sparkSession,
        (
            {"position": position, "attribute": name}
            for position, name in enumerate(attributes)
        ),
        "position int, attribute string",
    )
    return attr_names.join(scores, "position", "left").selectExpr(
        "attribute",
        "coalesce(edges, 0) AS edges",
        "same_share",
        "chance_share",
        "same_share - chance_share AS modularity",
        "try_divide(same_share - chance_share, 1 - chance_share) AS assortativity",
    )


def community_quality(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute each community's internal density and conductance.

    Returns ``community, members, inner_pairs, cut_pairs, density, conductance``. A pair with an
    unlabelled endpoint still counts towards the cut.
    """
    endpoints = lookup_endpoints(
        pairs, membership.select("id", "community"), "left"
    ).selectExpr(
        "explode(array(src_community, dst_community)) AS community",
        "coalesce(src_community = dst_community, false) AS is_inner",
    )
    counts = (
        endpoints.unionByName(membership.select("community"), allowMissingColumns=True)
        .filter("community IS NOT NULL")
        .groupBy("community")
        .agg(
            expr("count_if(is_inner IS NULL) AS members"),
            expr("count_if(is_inner) DIV 2 AS inner_pairs"),
            expr("count_if(NOT is_inner) AS cut_pairs"),
            expr("count(is_inner) AS volume"),
        )
    )
    return counts.withColumn(
        "all_ends", pairs.selectExpr("2 * count(*)").scalar()
    ).selectExpr(
        "community",
        "members",
        "inner_pairs",
        "cut_pairs",
        "try_divide(2 * inner_pairs, double(members) * (members - 1)) AS density",
        "try_divide(cut_pairs, least(volume, all_ends - volume)) AS conductance",
    )


def merge_candidates(state: DataFrame, edges: DataFrame) -> DataFrame:
    """For each vertex of a contracted graph, find the merge with the highest modularity gain.

    Returns ``community, partner, link_weight, gain, mutual`` for the communities that have a
    merge with positive gain. Ties go to the larger label.
    """
    candidates = (
        lookup_endpoints(edges, state.selectExpr("id", "self_weight + degree AS total"))
        .withColumn("m", total_weight(state, edges).scalar())
        .selectExpr(
            "stack(2, src, dst, dst, src) AS (community, partner)",
            "weight AS link_weight",
            "weight * m - src_total * dst_total AS score",
            "m",
        )
    )
    best_merges = (
        candidates.filter("score > 0")
        .groupBy("community")
        .agg(F.max(struct("score", "partner", "link_weight", "m")).alias("best"))
        .select("community", "best.*")
    )
    # Each community selects one partner, so each window partition holds at most two rows.
    pair_window = "PARTITION BY least(community, partner), greatest(community, partner)"
    return best_merges.selectExpr(
        "community",
        "partner",
        "link_weight",
        "2 * score / m / m AS gain",
        f"count(*) OVER ({pair_window}) = 2 AS mutual",
    )
