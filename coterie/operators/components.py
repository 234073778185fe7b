"""Connected components by iterative graph contraction.

Each vertex points to the vertex with the lowest hash among itself and its neighbors. Vertices with
the same target are merged, and the process repeats on the contracted graph. Each iteration shrinks
the graph by a constant factor, so a path of any length takes a logarithmic number of iterations,
and only the first scans all edges. See Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.graph import Graph, symmetrize_edges, neighbor_pairs
from coterie.operators.state import intra_community_edges, relabel
from coterie.plans.joins import lookup, lookup_endpoints
from coterie.plans.scratch import SavedTable, save


def connected_components(graph: Graph) -> DataFrame:
    """Return ``id, component, size``, labelling each component with its smallest vertex id."""
    labels = component_labels(graph)
    components = labels.groupBy("community").agg(
        expr("min(id) AS component"), expr("count(*) AS size")
    )
    return lookup(labels, components, "community").select("id", "component", "size")


def intra_community_components(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the connected components using only intra-community edges."""
    # Materialize the edges: the first iteration reads them twice and would recompute the joins.
    intra_edges = save(
        intra_community_edges(edges, membership).select("src", "dst"), "edges"
    )
    components = connected_components(Graph(intra_edges.rows, membership))
    intra_edges.discard()
    return components


def split_disconnected(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Split communities into connected components: ``id, community, piece, piece_size, pieces``."""
    members = save(
        membership.join(intra_community_components(edges, membership), "id"), "pieces"
    ).rows
    counts = members.groupBy("community").agg(
        expr("count_if(id = component) AS pieces")
    )
    return lookup(members, counts, "community").selectExpr(
        "id", "community", "component AS piece", "size AS piece_size", "pieces"
    )


def component_labels(graph: Graph) -> DataFrame:
    """Return ``id, community`` with one arbitrary member as the label of each component."""
    mappings: list[SavedTable] = []
    remaining: SavedTable | None = None
    while remaining is None or remaining.metrics["edges"]:
        mappings.append(_merge_targets(graph))
        contracted = lookup_endpoints(graph.edges, mappings[-1].rows).selectExpr(
            "src_community AS src", "dst_community AS dst"
        )
        previous = remaining
        remaining = save(neighbor_pairs(contracted), "edges", edges="count(*)")
        if previous:
            previous.discard()
        graph = Graph(remaining.rows)
    if len(mappings) == 1:
        return mappings[0].rows
    composed = reduce(
        lambda coarse, fine: relabel(fine, coarse, keep_unmatched=True),
        (mapping.rows for mapping in reversed(mappings)),
    )
    labels = save(composed, "components").rows
    for mapping in mappings:
        mapping.discard()
    return labels


def _merge_targets(graph: Graph) -> SavedTable:
    """Save ``id, community``, mapping each vertex to its target after three pointer hops."""
    target = "IF(min(xxhash64(neighbor)) < xxhash64(id), min_by(neighbor, xxhash64(neighbor)), id)"
    adjacency = graph.with_listed_ids(symmetrize_edges(graph.edges))
    pointers = save(
        adjacency.selectExpr("id", "coalesce(neighbor, id) AS neighbor")
        .groupBy("id")
        .agg(expr(f"{target} AS community")),
        "pointers",
    )
    targets = save(
        relabel(relabel(pointers.rows, pointers.rows), pointers.rows), "merges"
    )
    pointers.discard()
    return targets
