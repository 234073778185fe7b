"""Detect overlapping k-truss communities, defined as triangle-connected sets of edges.

Edges are clustered rather than vertices, so a vertex belongs to all of its edges' communities. See
Huang, Cheng, Qin, Tian and Yu, "Querying k-truss community in large and dynamic graphs" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from coterie.operators.components import component_labels
from coterie.operators.graph import Graph, explode_endpoints, neighbor_counts
from coterie.plans.joins import lookup, lookup_counted, lookup_endpoints
from coterie.plans.numbering import join_packed, can_broadcast_packed
from coterie.plans.scratch import (
    SavedTable,
    read_saved_tables,
    save,
    short_lived_shuffles,
    temporary_tables,
)
from coterie.plans.sizing import can_broadcast, partitions_for

TRIANGLE_EDGE_COLUMNS = ("base", "low_side", "high_side")
# When more than this fraction of edges is removed at once, a full support recount is cheapest.
RECOUNT_SHARE = 0.05
# Incremental peeling buckets triangles by edge, with about this many triangle-edge rows per bucket.
SHELF_ROWS = 100_000
MAX_BUCKETS = 10_000
# Compact the tables of removed triangles once there are this many.
MAX_TABLES = 16
# Large edge sets are stored as bitsets indexed by edge id, in words of this many bits.
WORD_BITS = 64
WORD = f"edge DIV {WORD_BITS} AS word"
BIT = f"shiftleft(1L, int(edge % {WORD_BITS}))"


def overlapping_communities(pairs: DataFrame, *, min_triangles: int = 3) -> DataFrame:
    """Find the k-truss communities in ``pairs``, which must be distinct and have ``src < dst``.

    The truss is the largest subgraph in which every edge is in at least ``min_triangles``
    triangles. A community is a set of truss edges connected through triangles that share an edge,
    and is identified by its smallest edge.

    Returns ``community_src, community_dst, id, inner_edges, size, memberships``. The last three
    are the member's degree within the community, the community's member count, and the number of
    communities the member belongs to.
    """
    if min_triangles < 1:
        raise ValueError("min_triangles must be at least 1")
    with temporary_tables(pairs.sparkSession) as keep, short_lived_shuffles(
        pairs.sparkSession
    ):
        adjacency = _build_oriented_adjacency(
            save(pairs.select("src", "dst"), "edges", edges="count(*)")
        )
        triangles = save(_enumerate_triangles(adjacency), "triangles")
        truss = _peel_truss(triangles, adjacency.metrics["edges"], min_triangles)
        edge_links = truss.selectExpr(
            "base AS src", "explode(array(low_side, high_side)) AS dst"
        )
        labels = component_labels(Graph(edge_links)).selectExpr(
            "id AS edge", "community"
        )
        edges = adjacency.rows.selectExpr(
            "*", "posexplode(above) AS (place, high)"
        ).selectExpr(
            "least(low, high) AS src",
            "greatest(low, high) AS dst",
            "first + place AS edge",
        )
        endpoints = explode_endpoints(
            edges.join(labels, "edge"), "community", "struct(src, dst) AS pair"
        )
        member_stats = endpoints.groupBy("community", "id").agg(
            expr("count(*) AS inner_edges"), expr("min(pair) AS pair")
        )
        members = keep(save(member_stats, "members")).rows
    communities = members.groupBy("community").agg(
        expr("min(pair) AS name"), expr("count(*) AS size")
    )
    membership_counts = members.groupBy("id").agg(expr("count(*) AS memberships"))
    return lookup(
        lookup(members, communities, "community"), membership_counts, "id"
    ).selectExpr(
        "name.src AS community_src",
        "name.dst AS community_dst",
        "id",
        "inner_edges",
        "size",
        "memberships",
    )


def _build_oriented_adjacency(edges: SavedTable) -> SavedTable:
    """Save adjacency lists as ``low, above, first``: vertex, out-neighbors and first edge id.

    Each edge is oriented toward its higher-degree endpoint. With m edges, out-degree is then at
    most sqrt(2m) and is near zero for hubs. Each list is sorted in the same (degree, id) order,
    and its edges have consecutive ids starting at ``first``.
    """
    sort_keys = ", ".join(
        f"struct({end}_neighbors AS neighbors, {end} AS id)" for end in ("src", "dst")
    )
    adjacency = (
        lookup_endpoints(edges.rows, neighbor_counts(edges.rows))
        .selectExpr(
            f"least({sort_keys}).id AS low", f"inline(array(greatest({sort_keys})))"
        )
        .repartition(
            partitions_for(edges.rows.sparkSession, edges.metrics["edges"]), "low"
        )
        .groupBy("low")
        .agg(expr("sort_array(collect_list(struct(neighbors, id))).id AS above"))
        .selectExpr("*", "explode(sequence(1, size(above))) AS place")
        .selectExpr("low", "IF(place = 1, above, NULL) AS above")
        .withColumn("first", monotonically_increasing_id())
        .filter("above IS NOT NULL")
    )
    return save(adjacency, "pointers", edges="coalesce(sum(size(above)), 0)")


def _enumerate_triangles(adjacency: SavedTable) -> DataFrame:
    """Return one row per triangle, with the ids of its three edges.

    For a base edge ``(low, high)``, the third vertex follows ``high`` in the adjacency list of
    ``low``. Its positions in the two endpoints' lists give the ids of the other two edges.
    """
    base_edges = (
        adjacency.rows.selectExpr("*", "posexplode(above) AS (place, high)")
        .filter("place + 1 < size(above)")
        .selectExpr(
            "high",
            "first + place AS base",
            "slice(above, place + 2, size(above)) AS rest",
        )
    )
    return (
        lookup(base_edges, adjacency.rows.withColumnRenamed("low", "high"), "high")
        .selectExpr("*", "explode(array_intersect(rest, above)) AS tip")
        .selectExpr(
            "base",
            "base + array_position(rest, tip) AS low_side",
            "first + array_position(above, tip) - 1 AS high_side",
        )
    )


def _peel_truss(
    triangle_table: SavedTable, edge_count: int, min_triangles: int
) -> DataFrame:
    """Iteratively remove edges with support below ``min_triangles``; return the triangles left.

    Each recount stores only two bits per edge, and scans filter out triangles that contain a
    removed edge. The triangle table is rewritten only after incremental peeling.
    """
    is_weak = f"support < {min_triangles}"
    triangles = triangle_table.rows
    previous_support = None
    while True:
        bitsets = (
            _explode_triangle_edges(triangles)
            .groupBy("edge")
            .agg(expr("count(*) AS support"))
            .groupBy(expr(WORD))
            .agg(
                expr(f"bit_or(IF({is_weak}, 0, {BIT})) AS strong"),
                expr(f"bit_or(IF({is_weak}, {BIT}, 0)) AS weak"),
                expr("sum(support) AS sides"),
            )
        )
        metrics = {
            "weak": "sum(bit_count(weak))",
            "held": "sum(bit_count(strong | weak))",
        }
        support = save(bitsets, "support", sides="sum(sides)", **metrics)
        if not (weak_count := support.metrics["weak"]):
            return triangles
        if weak_count > RECOUNT_SHARE * support.metrics["held"]:
            triangles = triangle_table.rows
            strong_bitset = support.rows.select("word", "strong")
            for edge_col in TRIANGLE_EDGE_COLUMNS:
                triangles = _filter_by_edge_bitset(
                    triangles, edge_col, strong_bitset, edge_count
                )
        else:
            with temporary_tables(triangles.sparkSession) as keep:
                removed_tables = _propagate_edge_removals(
                    triangles, support, edge_count, min_triangles
                )
                size_hints = {
                    "count": _total_row_count(removed_tables),
                    "value_bytes": 24,
                }
                removed = read_saved_tables(removed_tables)
                remaining = lookup_counted(
                    triangles,
                    removed,
                    [*TRIANGLE_EDGE_COLUMNS],
                    "left_anti",
                    **size_hints,
                )
                remaining_table = keep(
                    save(remaining.select(*TRIANGLE_EDGE_COLUMNS), "triangles")
                )
            triangle_table.discard()
            triangle_table = remaining_table
            triangles = remaining_table.rows
        if previous_support:
            previous_support.discard()
        previous_support = support


def _filter_by_edge_bitset(
    rows: DataFrame, edge_col: str, words: DataFrame, edge_count: int
) -> DataFrame:
    """Keep rows whose ``edge_col`` is set in ``words``, a bitset over ``edge_count`` edges."""
    join_fn = (
        join_packed
        if can_broadcast_packed(words.sparkSession, edge_count // WORD_BITS, 8)
        else lookup
    )
    keyed = rows.selectExpr("*", f"{edge_col} DIV {WORD_BITS} AS word")
    joined = join_fn(keyed, words.toDF("word", "bits"), "word")
    return joined.filter(f"bit_get(bits, int({edge_col} % {WORD_BITS})) = 1").select(
        rows.columns
    )


def _propagate_edge_removals(
    triangles: DataFrame, support: SavedTable, edge_count: int, min_triangles: int
) -> list[SavedTable]:
    """Peel incrementally from a few low-support edges and return tables of removed triangles.

    Every triangle is bucketed under each of its edges, so an edge's row count is also its initial
    support. An iteration reads only the buckets of edges that were just removed or lost a
    triangle, and writes only the newly removed triangles and the next edges to remove. It also
    scans all previously removed triangles. Once those scans have cost as much as rebuilding the
    buckets, this returns early so the caller can continue from the remaining triangles.
    """
    total_support = support.metrics["sides"]

    def build_bucket_sql(edge_col: str) -> str:
        return f"int(pmod(xxhash64({edge_col}), {min(total_support // SHELF_ROWS + 1, MAX_BUCKETS)}))"

    def read_affected_buckets(table: SavedTable) -> DataFrame:
        return buckets.filter(col("shelf").isin(table.metrics["shelves"])).selectExpr(
            *TRIANGLE_EDGE_COLUMNS,
            f"array({', '.join(TRIANGLE_EDGE_COLUMNS)})[side] AS edge",
        )

    frontier_metrics = {
        "count": "count(*)",
        "shelves": f"collect_set({build_bucket_sql('edge')})",
    }
    bucket_sets = ", ".join(
        f"collect_set({build_bucket_sql(edge_col)})"
        for edge_col in TRIANGLE_EDGE_COLUMNS
    )
    removal_metrics = {
        "count": "count(*)",
        "shelves": f"array_distinct(concat({bucket_sets}))",
    }
    bucketed_triangles = triangles.selectExpr(
        "*", f"posexplode(array({', '.join(TRIANGLE_EDGE_COLUMNS)})) AS (side, edge)"
    ).selectExpr(*TRIANGLE_EDGE_COLUMNS, "side", f"{build_bucket_sql('edge')} AS shelf")
    buckets = save(
        bucketed_triangles.hint("rebalance", "shelf"), "shelves", "shelf"
    ).rows

    weak_edges = (
        support.rows.filter("weak <> 0")
        .selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS place")
        .filter("bit_get(weak, place) = 1")
        .selectExpr(f"word * {WORD_BITS} + place AS edge")
    )
    frontier = save(weak_edges, "fallen", **frontier_metrics)
    removed_tables = [save(triangles.limit(0), "broken", count="count(*)")]
    rows_scanned = 0
    while frontier.metrics["count"] and rows_scanned <= total_support:
        prior_removals = _explode_triangle_edges(
            read_saved_tables(removed_tables)
        ).withColumn("is_old", lit(True))
        candidates = read_affected_buckets(frontier)
        matched = _at_edges(
            candidates,
            prior_removals,
            frontier.rows,
            frontier.metrics["count"],
            edge_count,
        )
        deduplicated = matched.groupBy(*TRIANGLE_EDGE_COLUMNS).agg(
            expr("any(is_old) AS is_old")
        )
        removed_tables.append(
            save(
                deduplicated.filter("NOT is_old").drop("is_old"),
                "broken",
                **removal_metrics,
            )
        )

        new_removals = _explode_triangle_edges(removed_tables[-1].rows).withColumn(
            "is_lost", lit(True)
        )
        initial_triangles = read_affected_buckets(removed_tables[-1]).withColumn(
            "is_lost", lit(False)
        )
        affected = _at_edges(
            initial_triangles.unionByName(new_removals),
            prior_removals.withColumn("is_lost", lit(True)),
            new_removals.select("edge"),
            len(TRIANGLE_EDGE_COLUMNS) * _total_row_count(removed_tables[-1:]),
            edge_count,
        )
        support_counts = affected.groupBy("edge").agg(
            expr("count_if(NOT is_lost) AS support"),
            expr("count_if(is_old) AS lost_before"),
            expr("count_if(is_lost) AS lost"),
        )
        is_newly_weak = f"support - lost_before >= {min_triangles} AND support - lost < {min_triangles}"
        frontier.discard()
        frontier = save(
            support_counts.filter(is_newly_weak).select("edge"),
            "fallen",
            **frontier_metrics,
        )
        rows_scanned += _total_row_count(removed_tables)
        if len(removed_tables) == MAX_TABLES:
            removed_tables = [
                save(read_saved_tables(removed_tables), "merged", count="count(*)")
            ]
    return removed_tables


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    return triangles.withColumn("edge", explode(array(*TRIANGLE_EDGE_COLUMNS)))


def _at_edges(
    new: DataFrame, old: DataFrame, edges: DataFrame, count: int, edge_count: int
) -> DataFrame:
    """Union ``new`` and ``old``, flagged by ``is_old``, and semi-join the result to ``edges``.

    ``count`` is an upper bound on the number of rows in ``edges``.
    """
    triangle_edges = new.withColumn("is_old", lit(False)).unionByName(old)
    if can_broadcast(edges.sparkSession, count, 8):
        return triangle_edges.join(broadcast(edges), "edge", "left_semi")
    bitset = edges.groupBy(expr(WORD)).agg(expr(f"bit_or({BIT}) AS bits"))
    return _filter_by_edge_bitset(triangle_edges, "edge", bitset, edge_count)


def _total_row_count(tables: list[SavedTable]) -> int:
    return sum(table.metrics["count"] for table in tables)
