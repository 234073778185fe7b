"""Graph construction and statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from coterie.plans.ordering import with_prefix_sums

CANONICAL_ENDPOINTS = ("least(src, dst) AS src", "greatest(src, dst) AS dst")


@dataclass(frozen=True)
class Graph:
    """Valid edges and an optional vertex table, ``listed``, with arbitrary attributes.

    The vertex set is the union of the listed ids and all edge endpoints.
    """

    edges: DataFrame
    listed: DataFrame | None = None

    @property
    def vertices(self) -> DataFrame:
        """One row per vertex: ``id, is_listed, has_edge`` and the attributes.

        Repeated ids are deduplicated deterministically by keeping the smallest row.
        """
        endpoints = (
            explode_endpoints(self.edges)
            .distinct()
            .selectExpr("id", "true AS has_edge")
        )
        if self.listed is None:
            return endpoints.selectExpr("id", "false AS is_listed", "has_edge")
        records = self.listed.groupBy("id").agg(
            F.min(struct(*self.listed.columns)).alias("_row")
        )
        return endpoints.join(records, "id", "full").select(
            "id",
            expr("_row IS NOT NULL AS is_listed"),
            expr("has_edge IS NOT NULL AS has_edge"),
            *(f"_row.`{name}`" for name in self.listed.columns if name != "id"),
        )

    def with_listed_ids(self, df: DataFrame) -> DataFrame:
        """Add a row of nulls per listed id, so that grouping by ``id`` keeps isolated vertices."""
        if self.listed is None:
            return df
        return df.unionByName(self.listed.select("id"), allowMissingColumns=True)


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with non-null endpoints and a finite, positive weight.

    Weights default to 1 if there is no ``weight`` column.
    """
    weight = "double(weight)" if "weight" in edges.columns else "1D"
    return edges.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", f"{weight} AS weight"
    ).filter(
        "src IS NOT NULL AND dst IS NOT NULL AND weight > 0 AND weight < double('inf')"
    )


def build_graph(edges: DataFrame, vertices: DataFrame | None = None) -> Graph:
    """Build a graph from ``src, dst[, weight]`` edges and optional ``id, ...attributes`` rows."""
    if vertices is not None:
        vertices = vertices.withColumn("id", expr("bigint(id)")).filter(
            "id IS NOT NULL"
        )
    return Graph(filter_valid_edges(edges), vertices)


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return two ``id, ...extra_cols`` rows per edge, one for each endpoint."""
    return edges.selectExpr("explode(array(src, dst)) AS id", *extra_cols)


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions: ``id, neighbor, ...extra_cols``."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbor)", *extra_cols
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs of adjacent vertices with ``src < dst``, excluding self-loops."""
    return edges.filter("src <> dst").selectExpr(*CANONICAL_ENDPOINTS).distinct()


def neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Count the neighbors of each vertex in ``pairs``: ``id, neighbors``."""
    return explode_endpoints(pairs).groupBy("id").agg(expr("count(*) AS neighbors"))


def merge_parallel_edges(edges: DataFrame, *, undirected: bool = True) -> DataFrame:
    """Aggregate parallel edges into ``src, dst, weight, forward_weight, merged_rows``.

    If ``undirected``, reversed edges are merged too and ``src`` is the smaller id.
    ``forward_weight`` is the total weight of the input edges in the output edge's direction.
    """
    endpoints, is_forward = (
        (CANONICAL_ENDPOINTS, "src <= dst") if undirected else (("src", "dst"), "true")
    )
    return (
        edges.selectExpr(*endpoints, "weight", f"{is_forward} AS forward")
        .groupBy("src", "dst")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(IF(forward, weight, 0)) AS forward_weight"),
            expr("count(*) AS merged_rows"),
        )
    )


def degrees(graph: Graph) -> DataFrame:
    """Count the edge rows incident to each vertex: ``id, out_degree, in_degree, degree``."""
    endpoints = graph.edges.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)"
    )
    return (
        graph.with_listed_ids(endpoints)
        .groupBy("id")
        .agg(
            expr("count_if(leaves) AS out_degree"),
            expr("count_if(NOT leaves) AS in_degree"),
            expr("count(leaves) AS degree"),
        )
    )


def directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, out_degree, in_degree`` for vertices with at least one edge."""
    return degrees(Graph(edges)).drop("degree")


def weighted_degrees(graph: Graph) -> DataFrame:
    """Sum each vertex's incident edge weights, counting self-loops twice: ``id, degree``."""
    endpoints = graph.with_listed_ids(explode_endpoints(graph.edges, "weight"))
    return endpoints.groupBy("id").agg(expr("coalesce(sum(weight), 0) AS degree"))


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``degree, vertices, at_least, share_at_least`` for each neighbor count."""
    histogram = (
        degrees(Graph(neighbor_pairs(graph.edges), graph.listed))
        .groupBy("degree")
        .agg(expr("count(*) AS vertices"))
    )
    return (
        with_prefix_sums(histogram, "degree", {"vertices": "below"})
        .withColumn("everyone", histogram.agg(F.sum("vertices")).scalar())
        .selectExpr(
            "degree",
            "vertices",
            "everyone - below AS at_least",
            "(everyone - below) / everyone AS share_at_least",
        )
    )


def graph_summary(raw_edges: DataFrame, records: DataFrame) -> DataFrame:
    """Return a one-row summary of raw ``src, dst`` edges and vertex records with an ``id``.

    Reports graph sizes, both modularity normalizers, and data quality issues that a run would
    handle silently: null endpoints, self-loops, duplicate edges, isolated vertices, and vertices
    with missing or duplicate records.
    """
    pairs = (
        raw_edges.filter("src IS NOT NULL AND dst IS NOT NULL")
        .selectExpr(*CANONICAL_ENDPOINTS, "src <= dst AS forward")
        .groupBy("src", "dst")
        .agg(expr("count(*) AS copies"), expr("count_if(forward) AS forward_copies"))
    )
    # Attribute each pair to its first endpoint so one chain of aggregations yields every metric.
    endpoints = pairs.selectExpr(
        "posexplode(array(src, dst)) AS (side, id)", "*"
    ).selectExpr(
        "id",
        "copies",
        "IF(side = 0 AND src = dst, copies, 0) AS loops",
        "IF(side = 0, IF(forward_copies IN (0, copies), 1, 2), NULL) AS directions",
    )
    vertex_stats = (
        endpoints.unionByName(
            records.selectExpr("id", "true AS listed"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            expr("sum(copies) AS degree"),
            expr("sum(loops) AS loops"),
            expr("sum(directions) AS ordered"),
            expr("count(directions) AS unordered"),
            expr("count(listed) AS records"),
        )
    )
    summary = vertex_stats.selectExpr(
        "coalesce(sum(degree) DIV 2, 0) AS edge_rows",
        "coalesce(sum(loops), 0) AS loop_rows",
        "coalesce(sum(ordered), 0) AS ordered_pairs",
        "coalesce(sum(unordered), 0) AS unordered_pairs",
        "count(*) AS vertices",
        "count_if(degree IS NULL) AS isolated_vertices",
        "count_if(records = 0) AS unknown_vertices",
        "count_if(records > 1) AS repeated_accounts",
        "coalesce(max(degree), 0) AS max_degree",
        "double(coalesce(sum(degree), 0)) AS total_weight",
        "double(coalesce(2 * sum(ordered), 0)) AS compat_total_weight",
    )
    incomplete_count = (
        raw_edges.filter("src IS NULL OR dst IS NULL").selectExpr("count(*)").scalar()
    )
    return summary.select(
        "edge_rows", incomplete_count.alias("incomplete_rows"), *summary.columns[1:]
    )
