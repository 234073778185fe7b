"""Queries that write, read, audit and report on a run's text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.functions.level_text import EDGE_LINES, VERTEX_LINES, LineFormat
from coterie.jobs.load import load_level_vertices
from coterie.jobs.report import report_on_run
from coterie.operators import hierarchy, saved_runs
from coterie.operators.graph import Graph, merge_parallel_edges
from coterie.operators.level_graph import LevelGraph
from coterie.operators.state import labeled_state, with_community_totals
from coterie.plans.scratch import save
from coterie.queries.inputs import resolve_output
from coterie.sources.archives import restore_export, restore_run
from coterie.sources.exports import last_values_by_id
from coterie.sources.runs import RunFolder, history_table, parse_vertex_lines
from coterie.sources.tables import Tables


def write_level_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the friendship graph, labelled by team, as level 0 and read the lines back."""
    tables = Tables(spark, folder)
    run = RunFolder(spark, resolve_output(spark, output).root)
    level_graph = LevelGraph.of(
        Graph(tables.friendships(), tables.team_labels()), tables.teams()
    )
    run.write_level_vertices(with_community_totals(level_graph.vertices), 0)
    run.write_level_edges(level_graph.edges, 0)
    return run.read_lines()


def write_level_vertices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the interaction graph's vertices, labelled by team, to Parquet and read them back."""
    tables = Tables(spark, folder)
    run = RunFolder(spark, resolve_output(spark, output).root, "parquet")
    run.write_level_vertices(
        labeled_state(Graph(tables.interactions()), tables.teams()), 0
    )
    return run.read_level_vertices()


def write_level_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the merged, weighted interactions as the text edges of level 0 and read them back."""
    run = RunFolder(spark, resolve_output(spark, output).root)
    run.write_level_edges(merge_parallel_edges(Tables(spark, folder).interactions()), 0)
    return run.read_level_edges()


def write_modularity_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recompute the archived run's stale modularity history, write it and read it back."""
    run = RunFolder(spark, resolve_output(spark, output).root)
    levels = hierarchy_level_summary(spark, folder).select("level", "modularity")
    run.write_modularity_history(dict(levels.collect()))
    return history_table(spark, run.read_modularity_history())


def read_level_vertices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the vertex lines of the archived run into one typed table, partitioned by level."""
    run = _restore_archived_run(spark, folder, VERTEX_LINES)
    return load_level_vertices(run, resolve_output(spark, output))


def read_level_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct, well-formed edges of every level of the archived run."""
    return _restore_archived_run(spark, folder, EDGE_LINES).read_level_edges()


def read_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the community label of every vertex at every level of the archived run."""
    return _restore_archived_run(spark, folder, VERTEX_LINES).read_hierarchy()


def flatten_hierarchy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table mapping the archived run's original vertices to their top-level communities."""
    vertices = parse_vertex_lines(Tables(spark, folder).read("level_lines"))
    labels = save(vertices.select("level", "id", "community"), "hierarchy").rows
    return resolve_output(spark, output).write_table(
        "membership", hierarchy.flatten_hierarchy(labels)
    )


def community_language_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return language shares per archived top-level community, joining accounts by line number."""
    accounts_path = restore_export(
        Tables(spark, folder).read("account_lines"), in_order=True
    )
    run = _restore_archived_run(spark, folder, VERTEX_LINES)
    return report_on_run(run, accounts_path, resolve_output(spark, output)).shares


def hierarchy_language_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived run's language distribution at every level, joining accounts by id."""
    tables = Tables(spark, folder)
    languages = last_values_by_id(tables.read("account_lines"), "language", "line_pos")
    vertices = parse_vertex_lines(tables.read("level_lines"))
    return saved_runs.attribute_rollup(vertices, languages, "language")


def hierarchy_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise community sizes and recomputed modularity for each level of the archived run."""
    return saved_runs.level_summary(Tables(spark, folder).read("level_lines"))


def audit_saved_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues per level of the archived run before reporting or resuming."""
    return saved_runs.audit_levels(Tables(spark, folder).read("level_lines"))


def _restore_archived_run(
    spark: SparkSession, folder: str, only: LineFormat
) -> RunFolder:
    return RunFolder(
        spark, restore_run(Tables(spark, folder).read("level_lines"), only)
    )
