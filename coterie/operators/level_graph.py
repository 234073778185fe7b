"""A single level's graph, materialized with summary statistics for reuse across iterations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.contraction import contract_communities, split_contracted_graph
from coterie.operators.graph import Graph, merge_parallel_edges
from coterie.operators.state import apply_labels, init_from_merged, init_singleton_state
from coterie.plans.scratch import SavedTable, save


@dataclass(frozen=True)
class LevelGraph:
    """Materialized vertices ``id, community, self_weight, degree``, merged edges and totals."""

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int
    total_weight: float
    self_weight: float
    squared_strength: float

    @classmethod
    def of(
        cls,
        graph: Graph,
        initial_labels: DataFrame | None = None,
        *,
        compat: bool = False,
    ) -> LevelGraph:
        """Materialize ``graph`` with a single scan of its edges.

        Labels come from ``initial_labels`` and default to the vertex ids.
        """
        merged_edges = merge_parallel_edges(graph.edges, undirected=not compat).drop(
            "forward_weight"
        )
        if not compat:
            merged_edges = merged_edges.drop("merged_rows")
        saved_edges = save(
            merged_edges,
            "edges",
            edges="count(*)" if compat else "count_if(src <> dst)",
        )
        state, edges = init_from_merged(
            Graph(saved_edges.rows, graph.listed), compat=compat
        )
        if initial_labels is not None:
            state = apply_labels(state, initial_labels)
        return cls.store(state, edges, saved_edges.metrics["edges"], compat=compat)

    @classmethod
    def store(
        cls,
        state: DataFrame,
        edges: DataFrame,
        edge_count: int,
        *,
        compat: bool = False,
    ) -> LevelGraph:
        """Materialize the vertices and compute their totals. ``edges`` must already be saved."""
        saved_vertices = save(
            state.select("id", "community", "self_weight", "degree"),
            "vertices",
            vertex_count="count(*)",
            total_weight="coalesce(sum(self_weight + degree), 0)",
            self_weight="coalesce(sum(self_weight), 0)",
            squared_strength="coalesce(sum(pow(self_weight + degree, 2)), 0)",
        )
        metrics = saved_vertices.metrics | (
            {"total_weight": 2.0 * edge_count} if compat else {}
        )
        return LevelGraph(saved_vertices.rows, edges, edge_count=edge_count, **metrics)

    def with_edges(self, new_edges: DataFrame, *, compat: bool = False) -> LevelGraph:
        """Materialize this graph with ``new_edges`` appended and labels reset to singletons.

        ``new_edges`` must be valid and contain only new vertex pairs. Existing edges are neither
        read nor copied.
        """
        added_graph = LevelGraph.of(Graph(new_edges), compat=compat)
        weights = (
            self.vertices.union(added_graph.vertices)
            .groupBy("id")
            .agg(expr("sum(self_weight) AS self_weight"), expr("sum(degree) AS degree"))
        )
        edge_count = self.edge_count + added_graph.edge_count
        all_edges = self.edges.union(added_graph.edges)
        return self.store(
            init_singleton_state(weights), all_edges, edge_count, compat=compat
        )

    def state(self, labels: DataFrame) -> DataFrame:
        """Build the vertex state by joining ``id, community, community_total`` to the weights."""
        weights = self.vertices.select("id", "self_weight", "degree")
        return labels.select("id", "community", "community_total").join(weights, "id")

    def contract(
        self,
        labels: DataFrame,
        *,
        compat: bool = False,
        folded: SavedTable | None = None,
    ) -> LevelGraph:
        """Materialize the contracted graph, with one vertex per community of ``labels``.

        Pass the result of :func:`save_contracted_edges` as ``folded`` to reuse precomputed edges.
        """
        folded = folded or save_contracted_edges(
            contract_communities(self.vertices, self.edges, labels)
        )
        vertices, edges = split_contracted_graph(folded.rows, self.edges, compat=compat)
        return self.store(vertices, edges, folded.metrics["edges"], compat=compat)

    def singleton_modularity(self, resolution: float = 1.0) -> float:
        """Return the modularity with each vertex in its own community.

        Contraction preserves modularity, so this also scores the labelling that produced the graph.
        """
        if not self.total_weight:
            return 0.0
        numerator = (
            self.self_weight * self.total_weight - resolution * self.squared_strength
        )
        return numerator / self.total_weight / self.total_weight


def save_contracted_edges(contracted_edges: DataFrame) -> SavedTable:
    """Save the merged community edges, including self-loops, and count the non-loop edges."""
    return save(contracted_edges, "edges", edges="count_if(src <> dst)")
