"""Validate and summarise the saved levels of a run, which may contain corrupt records.

Throughout this module, ``lines`` has columns ``folder, line`` and ``vertices`` holds the parsed
vertex lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coterie.functions.level_text import EDGE_LINES, VERTEX_LINES, LineFormat
from coterie.operators.hierarchy import list_saved_levels
from coterie.operators.profile import attach_attributes, attribute_counts, with_percent
from coterie.operators.state import relabel
from coterie.plans.joins import lookup_endpoints
from coterie.plans.scratch import save
from coterie.sources.runs import (
    classify_level_lines,
    parse_edge_lines,
    parse_vertex_lines,
)

TOTAL_TOLERANCE = 1e-6


def deduplicate_vertices(vertices: DataFrame) -> DataFrame:
    """Deduplicate vertices by level and id, resolving conflicts with each column's minimum."""
    min_aggs = [
        F.min(name).alias(name) for name in ("community", "self_weight", "degree")
    ]
    return vertices.groupBy("level", "id").agg(*min_aggs)


def level_summary(lines: DataFrame) -> DataFrame:
    """Compute size statistics and exact modularity per level, to help choose a hierarchy level.

    Returns ``level, vertices, edges, communities, singletons, largest, total_weight, modularity``.
    Saved degrees and totals may be stale, so they are recomputed from the edges.
    """
    vertices = save(
        deduplicate_vertices(parse_vertex_lines(lines)).drop("degree"), "vertices"
    ).rows
    endpoints = lookup_endpoints(
        parse_edge_lines(lines),
        vertices.select("level", "id", "community"),
        within=["level"],
    ).selectExpr(
        "level",
        "explode(array(src_community, dst_community)) AS community",
        "false AS is_vertex",
        "weight",
        "src_community = dst_community AS is_inner",
    )
    communities = (
        endpoints.union(
            vertices.selectExpr("level", "community", "true", "self_weight", "true")
        )
        .groupBy("level", "community")
        .agg(
            expr("count_if(is_vertex) AS size"),
            expr("count_if(NOT is_vertex) AS ends"),
            expr("sum(IF(is_inner, weight, 0)) AS inside"),
            expr("sum(weight) AS total"),
        )
    )
    modularity = "sum(inside) / sum(total) - sum(pow(total, 2)) / pow(sum(total), 2)"
    return communities.groupBy("level").agg(
        expr("sum(size) AS vertices"),
        expr("sum(ends) DIV 2 AS edges"),
        expr("count(*) AS communities"),
        expr("count_if(size = 1) AS singletons"),
        expr("max(size) AS largest"),
        expr("sum(total) AS total_weight"),
        expr(f"IF(sum(total) = 0, 0, {modularity}) AS modularity"),
    )


def attribute_rollup(
    vertices: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    """Return ``level, community, <column>, members, size, percent`` for every level.

    Only level 0 is joined to the attribute table. Each higher level aggregates the counts of the
    level below it.
    """
    labels = save(
        deduplicate_vertices(vertices).select("level", "id", "community"), "labels"
    ).rows
    saved_levels = set(list_saved_levels(labels))
    members = attach_attributes(labels.filter("level = 0"), attributes, [column])
    levels = [save(attribute_counts(members, column), "counts").rows]
    while len(levels) in saved_levels:
        relabeled = relabel(levels[-1], labels.filter(f"level = {len(levels)}"))
        levels.append(
            relabeled.groupBy("community", column).agg(expr("sum(members) AS members"))
        )
    numbered = [
        counts.selectExpr(f"{level} AS level", "*")
        for level, counts in enumerate(levels)
    ]
    return with_percent(reduce(DataFrame.unionByName, numbered), ["level", "community"])


def audit_levels(lines: DataFrame) -> DataFrame:
    """Count the data quality violations in each saved level.

    * ``malformed_lines``: lines that do not match their folder's format.
    * ``repeated_lines``: duplicates of a well-formed line.
    * ``conflicting_ids``: ids with more than one distinct vertex line.
    * ``dangling_edges``: edges with an endpoint missing from the level's vertices.
    * ``orphan_communities``: labels with no matching id in the next level; null if that level has
      no vertices.
    * ``wrong_totals``: communities whose saved total differs from the sum over their members.
    """
    vertex_lines = save(_distinct_lines(lines, VERTEX_LINES), "vertices").rows
    vertices = vertex_lines.filter("well_formed")
    versions = vertices.groupBy("level", "id").agg(expr("count(*) AS versions"))
    line_checks = (
        "IF(well_formed, 0, copies) AS malformed",
        "IF(well_formed, copies - 1, 0) AS repeated",
    )
    communities = vertices.groupBy("level", "community").agg(
        expr(
            "greatest(max(community_total) - sum(self_weight + degree),"
            f" sum(self_weight + degree) - min(community_total)) > {TOTAL_TOLERANCE} AS is_wrong"
        )
    )
    parents = versions.selectExpr("level - 1 AS level", "id AS community", "versions")
    check_results = [
        vertex_lines.selectExpr("level", *line_checks),
        lookup_endpoints(
            _distinct_lines(lines, EDGE_LINES), versions, "left", within=["level"]
        ).selectExpr(
            "level",
            *line_checks,
            "well_formed AND src_versions + dst_versions IS NULL AS dangles",
        ),
        versions.selectExpr("level", "versions > 1 AS conflicts"),
        communities.join(parents, ["level", "community"], "full").selectExpr(
            "level", "is_wrong", "versions IS NULL AS is_orphan"
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            check_results,
        )
        .groupBy("level")
        .agg(
            expr("sum(malformed) AS malformed_lines"),
            expr("sum(repeated) AS repeated_lines"),
            expr("count_if(conflicts) AS conflicting_ids"),
            expr("count_if(dangles) AS dangling_edges"),
            expr(
                "IF(any(NOT is_orphan), count_if(is_orphan), NULL) AS orphan_communities"
            ),
            expr("count_if(is_wrong) AS wrong_totals"),
        )
        .filter("malformed_lines IS NOT NULL")
    )


def _distinct_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    line_counts = lines.groupBy("folder", "line").agg(expr("count(*) AS copies"))
    return classify_level_lines(line_counts, line_format).drop("folder", "line")
