"""Queries that build and validate the friendship and interaction graphs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.jobs.load import save_graph
from coterie.operators import graph, state
from coterie.operators.graph import Graph
from coterie.queries.inputs import resolve_output
from coterie.sources.tables import Tables


def build_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the friendship graph and return its vertices, including isolated and unknown ones."""
    tables = Tables(spark, folder)
    friendship_graph = graph.build_graph(tables.friendship_rows(), tables.accounts())
    vertices, _ = save_graph(friendship_graph, resolve_output(spark, output))
    return vertices.withColumnRenamed("is_listed", "has_account")


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outgoing and incoming friendship rows for each account or edge endpoint."""
    tables = Tables(spark, folder)
    return graph.degrees(Graph(tables.friendships(), tables.account_ids()))


def directed_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outgoing and incoming interactions for each account."""
    return graph.directed_degrees(Tables(spark, folder).interactions())


def weighted_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the interaction hours of each account across both directions."""
    tables = Tables(spark, folder)
    return graph.weighted_degrees(Graph(tables.interactions(), tables.account_ids()))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the friendship graph's degree distribution to identify hubs and skew."""
    tables = Tables(spark, folder)
    return graph.degree_distribution(Graph(tables.friendships(), tables.account_ids()))


def merge_parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate and reversed interactions into one weighted edge per pair."""
    return graph.merge_parallel_edges(Tables(spark, folder).interactions())


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the friendship graph's size, total weight and input data quality metrics."""
    tables = Tables(spark, folder)
    return graph.graph_summary(tables.friendship_rows(), tables.account_ids())


def init_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction graph's initial state, with each vertex in a singleton community."""
    tables = Tables(spark, folder)
    vertices, _ = state.init_communities(
        Graph(tables.interactions(), tables.account_ids())
    )
    return vertices


def total_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction graph's total weight, used to normalise modularity."""
    return state.total_weight(
        *state.init_communities(Graph(Tables(spark, folder).interactions()))
    )
