"""Build and update the per-vertex state of a community-labelled graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from coterie.operators.graph import (
    Graph,
    explode_endpoints,
    merge_parallel_edges,
    weighted_degrees,
)
from coterie.plans.joins import lookup, lookup_endpoints
from coterie.plans.scratch import save

STATE_COLUMNS = ("id", "community", "community_total", "self_weight", "degree")


def vertex_weights(graph: Graph) -> DataFrame:
    """Return ``id, self_weight, degree`` per vertex, summing self-loops into ``self_weight``."""
    endpoints = graph.with_listed_ids(
        explode_endpoints(graph.edges, "weight", "src = dst AS is_loop")
    )
    return endpoints.groupBy("id").agg(
        expr("sum(IF(is_loop, weight, 0)) AS self_weight"),
        expr("sum(IF(NOT is_loop, weight, 0)) AS degree"),
    )


def init_singleton_state(weights: DataFrame) -> DataFrame:
    """Build a state from ``id, self_weight, degree`` with each vertex in its own community."""
    return weights.selectExpr(
        "id",
        "id AS community",
        "self_weight + degree AS community_total",
        "self_weight",
        "degree",
    )


def init_communities(
    graph: Graph, *, compat: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the initial state and merged edges for a run."""
    merged_edges = merge_parallel_edges(graph.edges, undirected=not compat)
    return init_from_merged(Graph(merged_edges, graph.listed), compat=compat)


def init_from_merged(
    graph: Graph, *, compat: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`init_communities`, for a graph whose parallel edges are already merged.

    Legacy ``compat`` mode keeps self-loops as edges and uses row counts, not weights, for degrees.
    """
    edges = graph.edges.select("src", "dst", "weight")
    if not compat:
        return init_singleton_state(vertex_weights(graph)), edges.filter("src <> dst")
    edge_counts = graph.edges.selectExpr("src", "dst", "double(merged_rows) AS weight")
    weights = weighted_degrees(Graph(edge_counts, graph.listed)).selectExpr(
        "*", "0D AS self_weight"
    )
    return init_singleton_state(weights), edges


def apply_labels(vertices: DataFrame, membership: DataFrame) -> DataFrame:
    """Set each vertex's ``community`` from ``membership``, defaulting to the vertex id."""
    return (
        vertices.drop("community", "community_total")
        .join(membership.select("id", "community"), "id", "left")
        .withColumn("community", coalesce("community", "id"))
    )


def relabel(
    df: DataFrame, parent_labels: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Replace each row's ``community`` with its parent, looked up by ``id`` in ``parent_labels``.

    Unmatched rows are dropped, or left unchanged if ``keep_unmatched`` is set.
    """
    parents = parent_labels.selectExpr("id AS community", "community AS _parent")
    joined = lookup(df, parents, "community", "left" if keep_unmatched else "inner")
    parent = coalesce("_parent", "community").alias("community")
    return joined.select(
        *(parent if name == "community" else name for name in df.columns)
    )


def label_endpoints(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Add ``src_community`` and ``dst_community``, defaulting to the endpoint's own id."""
    labelled = lookup_endpoints(edges, membership.select("id", "community"), "left")
    return labelled.withColumns(
        {
            f"{end}_community": coalesce(f"{end}_community", end)
            for end in ("src", "dst")
        }
    )


def intra_community_edges(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Keep edges whose endpoints are in the same community, and add it as ``community``."""
    return (
        lookup_endpoints(edges, membership.select("id", "community"))
        .filter("src_community = dst_community")
        .selectExpr(*edges.columns, "src_community AS community")
    )


def community_totals(state: DataFrame) -> DataFrame:
    """Sum vertex strengths per community, returning ``community, community_total``."""
    return state.groupBy("community").agg(
        expr("sum(self_weight + degree) AS community_total")
    )


def with_community_totals(vertices: DataFrame) -> DataFrame:
    """Add ``community_total`` to ``id, community, self_weight, degree`` to form a full state."""
    totals = community_totals(vertices)
    # Use an outer join so the optimizer can eliminate it when the totals are unused.
    state = lookup(vertices.drop("community_total"), totals, "community", "left")
    return state.select(*STATE_COLUMNS)


def labeled_state(graph: Graph, membership: DataFrame) -> DataFrame:
    """Return the state of ``graph`` under ``membership``, materialized to scan the edges once."""
    vertices = save(apply_labels(vertex_weights(graph), membership), "vertices").rows
    return with_community_totals(vertices)


def total_weight(
    state: DataFrame, edges: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Return one row with ``total_weight``, the normalization factor for modularity.

    This is the sum of all vertex strengths, which graph contraction preserves. Legacy ``compat``
    mode uses twice the merged edge count instead.
    """
    if compat:
        return edges.selectExpr("2D * count(*) AS total_weight")
    return state.selectExpr("coalesce(sum(self_weight + degree), 0) AS total_weight")


def labeled_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return each edge with the community and community total of both endpoints."""
    vertices = state.selectExpr("id", "community", "community_total AS total")
    return lookup_endpoints(edges, vertices).select(
        "src",
        "dst",
        "weight",
        "src_community",
        "dst_community",
        "src_total",
        "dst_total",
    )
