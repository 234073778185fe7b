"""Detect subcommunities by running local moving within all communities in shared sweeps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.graph import Graph
from coterie.operators.level_graph import LevelGraph
from coterie.operators.moves import MOVE_DIRECTION_FUNCTIONS, Sweeper
from coterie.operators.state import intra_community_edges
from coterie.plans.joins import lookup
from coterie.plans.scratch import SavedTable, read_saved_tables, save
from coterie.settings import DEFAULT_SETTINGS, Settings


def subcommunities(
    edges: DataFrame, membership: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each community into subcommunities, returning ``id, community, subcommunity``.

    Each community is an independent subgraph with its own total weight and stopping criteria. All
    share one set of tables, so a very large community is distributed across the cluster, and
    millions of small ones do not each need a job. A community is excluded from later sweeps once
    it meets its stopping criteria.
    """
    if settings.compat:
        raise ValueError("the legacy arithmetic is only defined for whole graphs")
    graph = LevelGraph.of(Graph(intra_community_edges(edges, membership), membership))
    members = graph.vertices.join(
        membership.selectExpr("id", "community AS parent"), "id"
    )
    weights = members.groupBy("parent").agg(
        expr("sum(self_weight + degree) AS total_weight")
    )
    vertices = save(lookup(members, weights, "parent"), "vertices").rows

    pass_tables: list[SavedTable] = []
    with Sweeper(replace(graph, vertices=vertices), settings) as sweeper:
        labels = sweeper.first_labels()
        parents = sweeper.numbered(vertices.select("id", "parent"), "id")
        progress = parents.selectExpr("*", "bigint(NULL) AS last_moves", "0 AS stalls")
        while not pass_tables or pass_tables[-1].metrics["unsettled"]:
            sweep_result = sweeper.sweep(labels, *MOVE_DIRECTION_FUNCTIONS)
            updated = sweeper.unpacked(sweep_result.rows).join(progress, "id")
            with_status = _apply_stop_rule(updated, len(pass_tables) + 1, settings)
            pass_tables.append(
                save(with_status, "pass", unsettled="count_if(NOT settled)")
            )
            sweep_result.discard()
            active = pass_tables[-1].rows.filter("NOT settled")
            labels, progress = sweeper.packed(active), active.select(*progress.columns)
        final_labels = (
            read_saved_tables(pass_tables)
            .filter("settled")
            .select("id", "parent", "community")
        )
        final_labels = sweeper.named(final_labels)
    return final_labels.selectExpr(
        "id", "parent AS community", "community AS subcommunity"
    )


def _apply_stop_rule(
    members: DataFrame, pass_count: int, settings: Settings
) -> DataFrame:
    """Evaluate the :meth:`Settings.ends_level` criteria for each parent community after a pass."""
    is_stalled = (
        f"coalesce(max(last_moves) - sum(moves) <= {settings.min_progress}, false)"
    )
    parent_stats = members.groupBy("parent").agg(
        expr("sum(moves) AS last_moves"),
        expr(f"max(stalls) + int({is_stalled}) AS stalls"),
    )
    at_sweep_limit = 2 * pass_count >= settings.max_sweeps
    return lookup(
        members.drop("moves", "last_moves", "stalls"), parent_stats, "parent"
    ).selectExpr(
        "*",
        f"last_moves = 0 OR stalls >= {settings.max_stalls} OR {at_sweep_limit} AS settled",
    )
