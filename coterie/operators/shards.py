"""Partition a graph into balanced shards with a small edge cut.

Vertices are sorted by community, coarsest level first, and the ordering is split into equal
ranges (Aydin, Bateni and Mirrokni, "Distributed balanced partitioning via linear embedding", 2016).
Vertices then move to the shard that holds most of their neighbours, subject to the size limits
(Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013).
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from coterie.operators.graph import (
    Graph,
    symmetrize_edges,
    neighbor_pairs,
    filter_valid_edges,
)
from coterie.operators.hierarchy import Hierarchy, louvain
from coterie.plans.adjacency import Adjacency
from coterie.plans.joins import lookup
from coterie.plans.numbering import IdIndex
from coterie.plans.ordering import with_rank
from coterie.plans.scratch import SavedTable, save, temporary_tables

log = logging.getLogger(__name__)

SHARD_BYTES = 4


def balanced_shards(
    graph: Graph, shards: int, *, slack_percent: int = 3, min_gain: float = 0.001
) -> DataFrame:
    """Assign each vertex to one of ``shards`` and return ``id, shard, neighbors, outer_neighbors``.

    Each shard is within ``slack_percent`` of the mean size, with the bounds rounded outward.
    Weights, duplicate edges and self-loops are ignored. Iteration stops once a step reduces the cut
    by at most ``min_gain`` as a fraction of all edges. The result does not depend on row order or
    partitioning.
    """
    if shards < 1 or not 0 <= slack_percent <= 100 or not min_gain >= 0:
        raise ValueError(
            "shards must be positive, slack_percent 0 to 100, min_gain not negative"
        )
    spark = graph.edges.sparkSession
    with temporary_tables(spark) as keep:
        hierarchy = louvain(
            Graph(filter_valid_edges(neighbor_pairs(graph.edges)), graph.listed)
        )
        base_graph = hierarchy.levels[0].graph
        vertex_count = base_graph.vertex_count
        endpoint_count = 2 * base_graph.edge_count
        min_size = (100 - slack_percent) * vertex_count // (100 * shards)
        max_size = -(-(100 + slack_percent) * vertex_count // (100 * shards))
        self_loops = base_graph.vertices.selectExpr("id", "id AS neighbor")
        links = symmetrize_edges(base_graph.edges).unionByName(self_loops)
        id_index = IdIndex(
            base_graph.vertices.select("id"), vertex_count, value_bytes=SHARD_BYTES
        )
        with Adjacency(
            id_index.numbered(
                links.selectExpr("*", "id = neighbor AS to_self"), "neighbor"
            ),
            vertex_count=vertex_count,
            link_count=endpoint_count + vertex_count,
            value_bytes=SHARD_BYTES,
            packed=id_index.packed,
        ) as adjacency:
            best = _evaluate_moves(
                adjacency, id_index, _assign_initial_shards(hierarchy, shards)
            )
            for step in count():
                log.info(
                    "step %d cuts %d of %d edge ends",
                    step,
                    best.metrics["cut"],
                    endpoint_count,
                )
                with temporary_tables(spark) as keep_step:
                    assignments = _move(best.rows, step, min_size, max_size)
                    candidate = keep_step(
                        _evaluate_moves(adjacency, id_index, assignments)
                    )
                gain = best.metrics["cut"] - candidate.metrics["cut"]
                if gain > 0:
                    best.discard()
                    best = candidate
                if gain <= min_gain * endpoint_count:
                    return keep(best).rows.select(
                        "id", "shard", "neighbors", "outer_neighbors"
                    )


def _assign_initial_shards(hierarchy: Hierarchy, shards: int) -> DataFrame:
    """Range-partition the vertices by community path and return ``id, shard``.

    Shard sizes differ by at most one, and each boundary splits at most one community per level.
    """
    *lower_levels, top_level = (
        level.labels.select("id", "community") for level in hierarchy.levels
    )
    paths = top_level.selectExpr("id", "array(community, id) AS path")
    for labels in reversed(lower_levels):
        parent_paths = lookup(labels, paths.toDF("community", "path"), "community")
        paths = parent_paths.selectExpr("id", "array_append(path, id) AS path")
    vertex_count = max(1, hierarchy.levels[0].graph.vertex_count)
    ranked = with_rank(paths, [], [col("path")])
    return ranked.selectExpr(
        "id", f"int((rank - 1) * {shards} DIV {vertex_count}) AS shard"
    )


def _evaluate_moves(
    adjacency: Adjacency, id_index: IdIndex, assignments: DataFrame
) -> SavedTable:
    """Save each vertex's shard, neighbour counts, best ``target`` shard and the move's ``gain``."""

    def summarize(messages: DataFrame) -> DataFrame:
        by_shard = messages.groupBy("id", "shard").agg(
            expr("count_if(NOT to_self) AS ties"), expr("max(to_self) AS is_own")
        )
        internal_degree = "max(IF(is_own, ties, 0))"
        return by_shard.groupBy("id").agg(
            expr("max(IF(is_own, shard, NULL)) AS shard"),
            expr("sum(ties) AS neighbors"),
            expr(f"sum(ties) - {internal_degree} AS outer_neighbors"),
            expr("max_by(shard, struct(ties, is_own, xxhash64(id, shard))) AS target"),
            expr(f"max(ties) - {internal_degree} AS gain"),
        )

    outgoing = id_index.numbered(
        assignments.selectExpr("id AS neighbor", "shard"), "neighbor"
    )
    scored_moves = adjacency.summarize(outgoing, summarize)
    return save(scored_moves, "shards", cut="coalesce(sum(outer_neighbors), 0)")


def _move(vertices: DataFrame, step: int, min_size: int, max_size: int) -> DataFrame:
    """Apply the moves allowed by the quotas, highest gain first, and return ``id, shard``.

    Each step skips a different quarter of the vertices to stop neighbours from oscillating.
    """
    can_move = f"gain > 0 AND pmod(xxhash64(id, {step}), 4) > 0"
    requests = vertices.selectExpr(
        "id", "shard", "gain", f"IF({can_move}, target, shard) AS target"
    )
    move_keys = ["shard", "target"]
    ranked = with_rank(
        requests.filter("target <> shard"), move_keys, [desc("gain"), col("id")]
    )
    accepted = lookup(
        ranked, _compute_move_quotas(requests, min_size, max_size), move_keys
    ).filter("rank <= quota")
    joined = vertices.select("id", "shard").join(
        accepted.select("id", "target"), "id", "left"
    )
    return joined.selectExpr("id", "coalesce(target, shard) AS shard")


def _compute_move_quotas(
    requests: DataFrame, min_size: int, max_size: int
) -> DataFrame:
    """Return ``shard, target, quota``: how many vertices can move within the shard size limits.

    Requests in opposite directions are accepted as swaps, which leave sizes unchanged. The rest get
    a proportional share of the source's excess over ``min_size`` and the target's free capacity.
    Each window partition has at most one row per shard.
    """
    move_counts = requests.groupBy("shard", "target").agg(expr("count(*) AS wanted"))
    sizes = move_counts.groupBy("shard").agg(expr("sum(wanted) AS size"))
    swaps = "least(wanted, coalesce(opposed, 0))"
    prorate = (
        "CAST({} AS decimal(19, 0)) * surplus DIV greatest(1, sum(surplus) OVER (PARTITION BY {}))"
    ).format
    max_out = prorate(f"size - {min_size}", "shard")
    max_in = prorate(f"{max_size} - target_size", "target")
    return (
        move_counts.join(
            move_counts.toDF("target", "shard", "opposed"), ["shard", "target"], "left"
        )
        .join(sizes, "shard")
        .join(sizes.toDF("target", "target_size"), "target")
        .selectExpr("*", f"wanted - {swaps} AS surplus")
        .selectExpr(
            "shard", "target", f"{swaps} + least(surplus, {max_out}, {max_in}) AS quota"
        )
    )
