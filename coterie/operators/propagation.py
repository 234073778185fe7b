"""Label propagation from labelled to unlabelled vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.graph import symmetrize_edges
from coterie.plans.joins import lookup
from coterie.plans.scratch import SavedTable, read_saved_tables, save

# Prune and rewrite the pending links once over this fraction of their target vertices is labelled.
STALE_FRACTION = 0.25


def propagate_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each unlabelled vertex the most common label of its nearest labelled neighbours.

    ``labels`` has ``id, community``, null where unknown. Labels propagate in breadth-first rounds
    and never change once assigned; ties go to the larger label. Returns
    ``id, community, assigned_round`` for all ids in either table, with nulls for unreachable ones.
    """
    seeds = labels.filter("community IS NOT NULL").selectExpr(
        "id", "community", "0 AS assigned_round"
    )
    # Only links into unlabelled vertices matter, and they are usually a small part of the graph.
    initial_links = pending_links = _save_unlabelled_links(
        symmetrize_edges(pairs), seeds
    )
    frontiers: list[SavedTable] = []
    pruned_rounds = 0
    while not frontiers or frontiers[-1].metrics["reached"]:
        unpruned_frontiers = frontiers[pruned_rounds:]
        if (
            sum(frontier.metrics["reached"] for frontier in unpruned_frontiers)
            > STALE_FRACTION * pending_links.metrics["open"]
        ):
            stale_links = pending_links
            pending_links = _save_unlabelled_links(
                pending_links.rows, read_saved_tables(unpruned_frontiers)
            )
            pruned_rounds = len(frontiers)
            if stale_links is not initial_links:
                stale_links.discard()
        messages = (frontiers[-1].rows if frontiers else seeds).selectExpr(
            "id AS neighbor", "community"
        )
        next_frontier = (
            lookup(pending_links.rows, messages, "neighbor")
            .groupBy("id", "community")
            .agg(expr("count(*) AS votes"))
            .groupBy("id")
            .agg(
                expr("max(struct(votes, community)).community AS community"),
                expr(f"{len(frontiers) + 1} AS assigned_round"),
            )
        )
        if frontiers:
            # Already visited neighbours of the current frontier must be in the last two frontiers.
            next_frontier = next_frontier.join(
                read_saved_tables(frontiers[-2:]), "id", "left_anti"
            )
        frontiers.append(save(next_frontier, "wave", reached="count(*)"))
    unlabelled_ids = initial_links.rows.select("id").union(
        labels.filter("community IS NULL").select("id")
    )
    return seeds.unionByName(
        unlabelled_ids.distinct().join(read_saved_tables(frontiers), "id", "left")
    )


def _save_unlabelled_links(links: DataFrame, labelled: DataFrame) -> SavedTable:
    """Save links into vertices not in ``labelled``, with an approximate count of those vertices."""
    pending_links = lookup(links, labelled, "id", "left_anti")
    return save(pending_links, "links", open="approx_count_distinct(id)")
