"""Community detection queries, from a single level of local moving to full saved runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coterie.jobs.detect import (
    detect,
    detect_and_profile,
    detect_from_exports,
    resume_detection,
)
from coterie.jobs.draw import export_map
from coterie.operators import hierarchy, moves, significance, trusses, variants
from coterie.operators.cliques import louvain_on_cliques
from coterie.operators.contraction import map_edges_to_communities
from coterie.operators.graph import Graph
from coterie.operators.profile import attach_attributes, attribute_shares, with_sizes
from coterie.operators.seeds import local_communities
from coterie.operators.subcommunities import subcommunities
from coterie.queries.inputs import resolve_output
from coterie.settings import Settings
from coterie.sources.archives import restore_export, restore_run
from coterie.sources.runs import RunFolder
from coterie.sources.tables import Tables


def detect_communities_from_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect communities in the two CSV exports, save each level as text and return all levels."""
    tables = Tables(spark, folder)
    edges_path = restore_export(tables.read("edge_lines"))
    accounts_path = restore_export(tables.read("account_lines"))
    return detect_from_exports(
        edges_path, accounts_path, resolve_output(spark, output)
    ).states()


def detect_communities_compat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect and save friendship communities with the legacy arithmetic, to reproduce old runs."""
    graph = Graph(Tables(spark, folder).friendships())
    run = detect(graph, resolve_output(spark, output), Settings(compat=True))
    return run.states().drop("community_total")


def detect_weighted_communities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each account's final community, weighting edges by interaction hours.

    Each level is saved as a Parquet table.
    """
    graph = Graph(Tables(spark, folder).interactions())
    destination = resolve_output(spark, output)
    run = detect(graph, destination, format="parquet")
    return with_sizes(destination.write_table("membership", run.membership()))


def detect_and_profile_communities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect friendship communities and return their language shares, writing both as tables."""
    tables = Tables(spark, folder)
    accounts = tables.accounts("language")
    destination = resolve_output(spark, output)
    return detect_and_profile(
        tables.friendships(), accounts, "language", destination
    ).shares


def export_community_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Render a map of the friendship communities and export it for graph visualization tools."""
    tables = Tables(spark, folder)
    return export_map(
        tables.friendships(), tables.accounts("language"), resolve_output(spark, output)
    )


def louvain(spark: SparkSession, folder: str) -> DataFrame:
    """Run Louvain on the friendship graph contracted by team, and return every level."""
    tables = Tables(spark, folder)
    team_graph = Graph(map_edges_to_communities(tables.teams(), tables.friendships()))
    return hierarchy.louvain(team_graph).states()


def modularity_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run Louvain on the friendships and return each level's size, passes, moves and modularity."""
    run = RunFolder(spark, resolve_output(spark, output).root)
    return hierarchy.louvain(
        Graph(Tables(spark, folder).friendships()),
        on_level=lambda level: run.write_level_modularity(
            level.modularity, level.number
        ),
    ).history()


def local_moving(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect friendship communities with one level of local moving, recording moves per pass."""
    tables = Tables(spark, folder)
    destination = resolve_output(spark, output)
    level = moves.local_moving(Graph(tables.friendships(), tables.account_ids()))
    destination.write_figures("moves", {"moves_per_pass": level.moves})
    return level.labels.withColumn("passes", lit(len(level.moves)))


def resolution_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compare runs at resolutions 0.5, 1 and 2 to help choose the community granularity."""
    return variants.resolution_scan(
        Graph(Tables(spark, folder).friendships()), (0.5, 1.0, 2.0)
    )


def detect_connected_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect friendship communities that are internally connected."""
    return variants.connected_communities(Graph(Tables(spark, folder).friendships()))


def consensus_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return consensus friendship communities over several runs, with a confidence per account."""
    return variants.consensus_communities(Graph(Tables(spark, folder).friendships()))


def modularity_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the friendship graph's modularity against five degree-preserving random graphs."""
    return significance.modularity_significance(Tables(spark, folder).friendships())


def overlapping_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dense friendship communities and the accounts that belong to more than one."""
    return trusses.overlapping_communities(Tables(spark, folder).friend_pairs())


def local_communities_around_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Detect a small, well-separated friendship community seeded from each team's founder."""
    tables = Tables(spark, folder)
    return local_communities(
        tables.friend_pairs(), tables.teams().selectExpr("community AS id")
    )


def subcommunities_within_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Detect friendship subcommunities within each team."""
    tables = Tables(spark, folder)
    subcommunities_df = subcommunities(tables.friendships(), tables.teams())
    return subcommunities_df.withColumnRenamed("community", "team_id")


def resume_detection_from_saved_level(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the archived, interrupted run from its last saved level and return the new levels."""
    run = RunFolder(
        spark, restore_run(Tables(spark, folder).read("level_lines")), overwrite=True
    )
    saved = run.read_hierarchy()
    return (
        saved
        if saved.isEmpty()
        else resume_detection(run).states().select(*saved.columns)
    )


def copurchase_brand_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of co-purchased parts and return their brand shares."""
    tables = Tables(spark, folder)
    parts = tables.read("part").toDF("id", "brand")
    orders = tables.read("lineitem").toDF("clique", "id")
    run = louvain_on_cliques(orders, parts)
    return attribute_shares(attach_attributes(run.membership(), parts), "brand")
