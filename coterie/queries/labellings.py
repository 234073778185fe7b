"""Community detection steps applied to user-selected teams.

An account without a team is treated as a singleton community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import contraction, gains, moves, quality, state
from coterie.operators.graph import Graph, merge_parallel_edges
from coterie.operators.profile import community_sizes
from coterie.plans.scratch import save
from coterie.queries.inputs import resolve_output
from coterie.sources.tables import Tables


def labeled_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Label each friendship with both endpoints' team and team total to find cross-team edges."""
    tables = Tables(spark, folder)
    edges = tables.friendships()
    labels = state.labeled_state(Graph(edges), tables.teams())
    return state.labeled_edges(merge_parallel_edges(edges, undirected=False), labels)


def community_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the interaction hours of each team's members."""
    tables = Tables(spark, folder)
    weights = state.vertex_weights(Graph(tables.interactions()))
    return state.community_totals(state.apply_labels(weights, tables.teams()))


def neighbor_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each account's interaction hours by the team of the other account."""
    tables = Tables(spark, folder)
    edges = tables.interactions()
    return gains.neighbor_communities(
        edges, state.labeled_state(Graph(edges), tables.teams())
    )


def modularity_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's modularity gain for each of its friends' teams."""
    return _team_gains(Tables(spark, folder)).select(
        "id", "candidate", "is_current", "gain"
    )


def best_community(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best team for each account by modularity gain to find misassigned members."""
    return gains.best_community(_team_gains(Tables(spark, folder)))


def move_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Run one local-move pass on the teams and return the labels after both sweeps."""
    tables = Tables(spark, folder)
    return moves.move_vertices(
        Graph(tables.friendships(), tables.team_labels()), tables.teams()
    )


def vertex_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's contribution to team modularity on the friendship graph."""
    tables = Tables(spark, folder)
    graph = Graph(tables.friendships(), tables.team_labels())
    return quality.vertex_modularity(
        state.labeled_state(graph, tables.teams()), graph.edges
    )


def modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the modularity of the current and former teams on the interaction graph."""
    tables = Tables(spark, folder)
    edges = tables.interactions()
    teams = tables.read("team_members").withColumnRenamed("numeric_id", "id")
    vertices = save(
        state.vertex_weights(Graph(edges)).join(teams, "id", "left"), "vertices"
    ).rows

    def compute_modularity(column: str) -> DataFrame:
        labels = vertices.selectExpr("*", f"coalesce({column}, id) AS community")
        scores = quality.modularity(state.with_community_totals(labels), edges)
        return scores.selectExpr(f"'{column}' AS labelling", "*")

    return compute_modularity("team_id").unionByName(
        compute_modularity("former_team_id")
    )


def community_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the interaction hours between each pair of teams."""
    tables = Tables(spark, folder)
    return contraction.community_edges(tables.teams(), tables.interactions())


def community_internal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return twice the total interaction hours within each team."""
    return contraction.community_internal_weights(
        *_load_interaction_graph(Tables(spark, folder))
    )


def contract_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Contract each team into one vertex and write the cross-team edges to a table."""
    vertices, edges = _load_interaction_graph(Tables(spark, folder))
    contracted = save(contraction.contract_communities(vertices, edges), "edges").rows
    teams, team_edges = contraction.split_contracted_graph(contracted, edges)
    resolve_output(spark, output).write_table("edges", team_edges)
    return teams.join(community_sizes(vertices), "community").selectExpr(
        "id", "community", "size AS members", "self_weight", "degree", "community_total"
    )


def community_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merge candidate with the highest modularity gain for each team."""
    vertices, edges = _load_interaction_graph(Tables(spark, folder))
    contracted = save(contraction.contract_communities(vertices, edges), "edges").rows
    return quality.merge_candidates(
        *contraction.split_contracted_graph(contracted, edges)
    )


def _team_gains(tables: Tables) -> DataFrame:
    edges = tables.friendships()
    labels = state.labeled_state(Graph(edges), tables.teams())
    total_weight = state.total_weight(labels, edges).scalar()
    return gains.modularity_gain(
        gains.neighbor_communities(edges, labels), labels, total_weight
    )


def _load_interaction_graph(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the interaction graph's labelled vertices and its edges, excluding self-loops."""
    edges = tables.interactions()
    weights = state.vertex_weights(Graph(edges, tables.team_labels()))
    vertices = save(state.apply_labels(weights, tables.teams()), "vertices").rows
    return vertices, edges.filter("src <> dst")
