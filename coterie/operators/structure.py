"""Per-vertex structural metrics: community roles and clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.graph import neighbor_counts
from coterie.operators.state import label_endpoints
from coterie.plans.joins import lookup, lookup_endpoints
from coterie.plans.scratch import save


def vertex_roles(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute metrics that identify hubs and brokers, following Guimerà and Amaral (2005).

    Returns ``id, community, neighbors, inner_neighbors, communities_touched, participation,
    inner_z``. A community hub has a high ``inner_z``; a broker has a ``participation`` near 1.
    """
    edge_counts = (
        label_endpoints(pairs, membership)
        .selectExpr(
            "stack(2, src, src_community, dst_community, dst, dst_community, src_community)"
            " AS (id, community, touched)"
        )
        .groupBy("id", "community", "touched")
        .agg(expr("count(*) AS ties"))
    )
    vertex_stats = edge_counts.groupBy("id", "community").agg(
        expr("sum(ties) AS neighbors"),
        expr("sum(IF(touched = community, ties, 0)) AS inner_neighbors"),
        expr("count(*) AS communities_touched"),
        expr("1 - sum(pow(ties, 2)) / pow(sum(ties), 2) AS participation"),
    )
    vertices = save(vertex_stats, "roles").rows
    community_stats = vertices.groupBy("community").agg(
        expr("avg(inner_neighbors) AS mean"),
        expr("stddev_pop(inner_neighbors) AS deviation"),
        expr("min(inner_neighbors) < max(inner_neighbors) AS varies"),
    )
    return lookup(vertices, community_stats, "community").selectExpr(
        *vertices.columns,
        "IF(varies, (inner_neighbors - mean) / deviation, NULL) AS inner_z",
    )


def clustering_coefficients(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute exact triangle counts and local clustering coefficients.

    Returns ``id, neighbors, triangles, inner_triangles, coefficient``.

    Each edge is oriented toward its higher-degree endpoint, so a triangle appears exactly once, as
    a common out-neighbor of an edge's endpoints. With m edges, out-degree is at most sqrt(2m) and
    is near zero for hubs, which keeps the intersected adjacency lists short.
    """
    vertices = neighbor_counts(pairs).join(
        membership.select("id", "community"), "id", "left"
    )
    is_forward = "src_neighbors <= dst_neighbors"
    oriented_adjacency = (
        lookup_endpoints(pairs, vertices)
        .selectExpr(
            f"IF({is_forward}, src, dst) AS low",
            f"IF({is_forward}, dst, src) AS high",
            "src_community = dst_community AS is_inner",
        )
        .groupBy("low")
        .agg(
            expr("collect_list(high) AS above"),
            expr("collect_list(IF(is_inner, high, NULL)) AS inner_above"),
        )
    )
    adjacency = save(oriented_adjacency, "pointers").rows
    common_neighbors = lookup(
        adjacency.selectExpr("*", "explode(above) AS high"),
        adjacency.toDF("high", "above_high", "inner_above_high"),
        "high",
        "left",
    ).selectExpr(
        "low",
        "high",
        "coalesce(array_intersect(above, above_high), array()) AS tips",
        """IF(array_contains(inner_above, high) AND above_high IS NOT NULL,
              array_intersect(inner_above, inner_above_high), array()) AS inner_tips""",
    )
    # Both endpoints are in all of the edge's triangles; each common neighbor (`tips`) is in one.
    # Intra-community neighbors (`inner_tips`) come first, so their position identifies them.
    triangle_vertices = common_neighbors.selectExpr(
        "posexplode(concat(array(low, high), array_union(inner_tips, tips))) AS (corner, id)",
        "size(tips) AS tips",
        "size(inner_tips) AS inner_tips",
    )
    return (
        triangle_vertices.groupBy("id")
        .agg(
            expr("count_if(corner < 2) AS neighbors"),
            expr("sum(IF(corner < 2, tips, 1)) AS triangles"),
            expr(
                "sum(IF(corner < 2, inner_tips, int(corner < 2 + inner_tips))) AS inner_triangles"
            ),
        )
        .selectExpr(
            "*",
            "IF(neighbors = 1, 0, 2 * triangles / neighbors / (neighbors - 1)) AS coefficient",
        )
    )
