"""Contract each community into a single vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coterie.operators.graph import Graph, merge_parallel_edges, weighted_degrees
from coterie.operators.state import (
    label_endpoints,
    init_singleton_state,
    vertex_weights,
)


def map_edges_to_communities(membership: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each endpoint with its community, without merging parallel edges."""
    labelled = label_endpoints(edges, membership)
    return labelled.selectExpr("src_community AS src", "dst_community AS dst", "weight")


def community_edges(membership: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent communities, with the smaller label as ``src``."""
    inter_community_edges = map_edges_to_communities(membership, edges).filter(
        "src <> dst"
    )
    return merge_parallel_edges(inter_community_edges).select("src", "dst", "weight")


def contract_communities(
    state: DataFrame, edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return the edges of the community graph, with internal weights stored as self-loops.

    Every community gets a self-loop, even at weight 0, so the result includes all vertices of the
    next level. Community assignments come from ``labels`` if given, otherwise from ``state``.
    Self-loops in ``edges`` are counted in addition to the self weights.
    """
    self_loops = state.selectExpr("id AS src", "id AS dst", "self_weight / 2 AS weight")
    all_edges = edges.select("src", "dst", "weight").union(self_loops)
    contracted = map_edges_to_communities(
        state if labels is None else labels, all_edges
    )
    return merge_parallel_edges(contracted).select("src", "dst", "weight")


def community_internal_weights(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``community, self_weight``: member self weights plus twice internal edge weight."""
    self_loops = contract_communities(state, edges.filter("src <> dst")).filter(
        "src = dst"
    )
    return self_loops.selectExpr("src AS community", "2 * weight AS self_weight")


def contract_graph(
    state: DataFrame, edges: DataFrame, *, compat: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the state and edges of the next level, which has one vertex per community.

    Self-loops are counted in the state's self weights; only ``compat`` mode keeps them as edges.
    """
    input_edges = edges if compat else edges.filter("src <> dst")
    return split_contracted_graph(
        contract_communities(state, input_edges), input_edges, compat=compat
    )


def split_contracted_graph(
    contracted: DataFrame, old_edges: DataFrame, *, compat: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`contract_communities` into a state and edges without self-loops.

    In ``compat`` mode, each community takes the degree in ``old_edges`` of the vertex whose id is
    its label, matching the legacy calculation.
    """
    weights = vertex_weights(Graph(contracted))
    if compat:
        old_degrees = weighted_degrees(Graph(old_edges))
        weights = (
            weights.drop("degree").join(old_degrees, "id", "left").fillna(0.0, "degree")
        )
    return init_singleton_state(weights), contracted.filter("src <> dst")
