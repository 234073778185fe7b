"""Local moving: each vertex repeatedly picks the adjacent community with the highest gain.

Moves are synchronous, so two neighbours could swap labels indefinitely. Sweeps therefore alternate
between allowing only moves to a smaller label and only moves to a larger one. A vertex whose
best candidate lies in the other direction keeps its current label.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType

from coterie.functions.gain import scaled_gain_sql
from coterie.functions.numbers import double
from coterie.operators.graph import Graph, symmetrize_edges
from coterie.operators.level_graph import LevelGraph, save_contracted_edges
from coterie.operators.shelved_moves import MAX_NUMBERS, BlockedLinks
from coterie.plans.adjacency import LIMITS_PER_QUERY, Adjacency
from coterie.plans.joins import lookup
from coterie.plans.numbering import IdIndex, can_broadcast_packed, packed_bytes
from coterie.plans.scratch import (
    SavedTable,
    save,
    short_lived_shuffles,
    temporary_tables,
)
from coterie.plans.shelves import BlockLayout
from coterie.plans.sizing import broadcast_limit, can_broadcast, partitions_for
from coterie.settings import DEFAULT_SETTINGS, Settings

log = logging.getLogger(__name__)

# For each sweep of a pass, the SQL function that picks the current label or the best candidate.
MOVE_DIRECTION_FUNCTIONS = ("least", "greatest")
# Columns of the message that each vertex sends to its neighbours.
MESSAGE_COLUMNS = ("id AS neighbor", "community", "community_total", "moves")
MESSAGE_BYTES = 24
# Indexed vertices send labels as ints and strengths as ints or doubles, four bytes per broadcast.
INT_BYTES, DOUBLE_BYTES = 4, 8
# Minimum link count at which indexing the vertices pays off even if they can be broadcast as rows.
MIN_SHELVED_LINKS = 1_000_000
# After a pass with fewer moves per vertex than this, packed labels are saved as deltas.
CALM_MOVES = 1 / 8


@dataclass(frozen=True)
class LocalMovingResult:
    """The result of local moving: ``id, community, community_total`` and the move count per pass.

    With ``fold=True``, the :class:`Sweeper` supplies ``folded`` (the contracted edges) and
    ``legacy_score`` where available.
    """

    labels: DataFrame
    moves: tuple[int, ...]
    folded: SavedTable | None = None
    legacy_score: float | None = None


class Sweeper:
    """Context manager that runs local-moving sweeps on one graph.

    It operates on label tables ``id, community, strength, moves, community_total``, where ``moves``
    counts the vertex's moves in a pass. The vertex attributes needed for scoring are denormalized
    onto its links, and a self-link supplies its current label. A sweep therefore takes one join
    and two aggregations.

    If there are many links, or the vertices can be broadcast only as arrays, the vertices are
    indexed and the sweeps run on :class:`BlockedLinks`. Indices preserve id order, so the moves
    are identical. The label tables are then packed; :meth:`packed` and :meth:`unpacked` convert
    from and to rows, and :meth:`numbered` and :meth:`named` convert between ids and indices.

    If the vertices have a ``total_weight`` column, it replaces the graph's total weight in scoring,
    which lets many independent graphs be batched into the same sweeps.
    """

    def __init__(self, graph: LevelGraph, settings: Settings) -> None:
        self._vertices = graph.vertices.selectExpr(
            "*", "self_weight + degree AS strength"
        )
        self._label_partitions = partitions_for(
            graph.edges.sparkSession, graph.vertex_count
        )
        self._carried = ["strength", "self_weight"] if settings.compat else ["strength"]
        self._total_weight = double(graph.total_weight)
        if "total_weight" in graph.vertices.columns:
            self._total_weight = "total_weight"
            self._carried.append(self._total_weight)
        self._settings = settings
        self._graph_weight = graph.total_weight
        self._in_halves = self._start_alone = False
        self._shelved: BlockedLinks | None = None
        self._tables: list[SavedTable] = []
        link_count = 2 * graph.edge_count + graph.vertex_count
        self._numbering = self._number(graph.vertex_count, link_count)
        weighted_edges = graph.edges.withColumn("weight", expr("coalesce(weight, 0)"))
        if self._numbering.packed:
            self._shelved = self._shelve(weighted_edges, link_count)
            return
        vertex_attrs = self._vertices.select("id", *self._carried)
        # Only self-links have a null weight. This stops them from making the current label a
        # candidate, and identifies them without shuffling the sender id.
        self_links = vertex_attrs.selectExpr(
            "*", "id AS neighbor", "double(NULL) AS weight"
        )
        self._adjacency = Adjacency(
            lookup(
                symmetrize_edges(weighted_edges, "weight"), vertex_attrs, "id"
            ).unionByName(self_links),
            vertex_count=graph.vertex_count,
            link_count=link_count,
            value_bytes=MESSAGE_BYTES,
        )

    def __enter__(self) -> Sweeper:
        return self

    def __exit__(self, *exc_info: object) -> None:
        (self._shelved or self._adjacency).close()
        self._numbering.close()
        for table in self._tables:
            table.discard()

    def at_resolution(self, resolution: float) -> Sweeper:
        """Return a shallow copy that uses ``resolution`` and shares this sweeper's links."""
        clone = copy.copy(self)
        clone._settings = replace(self._settings, resolution=resolution)
        return clone

    def first_labels(self) -> DataFrame:
        """Return the label table for the graph's initial communities."""
        if not self._shelved:
            labels = self._vertices.selectExpr(
                "id", "community", "strength", "0 AS moves"
            )
            return self._for_sweep(labels)
        if self._start_alone:
            return self.packed(
                self._numbered_vertices.selectExpr("id", "id AS community")
            )
        return self.packed(self.numbered(self._numbered_vertices, "community"))

    def packed(self, rows: DataFrame) -> DataFrame:
        """Convert per-vertex rows to a label table. This is the inverse of :meth:`unpacked`."""
        return self._shelved.pack(rows) if self._shelved else rows

    def unpacked(self, labels: DataFrame) -> DataFrame:
        """Convert a label table to one row per vertex."""
        return self._shelved.unpack(labels) if self._shelved else labels

    def numbered(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Encode the ids in ``columns`` to match the label tables."""
        return self._numbering.numbered(rows, *columns)

    def named(self, labels: DataFrame) -> DataFrame:
        """Decode unpacked labels back to the original vertex ids."""
        return self._numbering.named(labels, "community", "id")

    def listed(self, labels: DataFrame, *extra_columns: str) -> DataFrame:
        """Return a label table as ``id, community, community_total``, optionally with ``moves``.

        The result uses the original vertex ids and remains valid after the sweeper is closed.
        """
        columns = ["id", "community", "community_total", *extra_columns]
        if not self._shelved:
            return labels.select(columns)
        return save(self._shelved.listed(labels).select(columns), "named").rows

    def sweep(
        self, labels: DataFrame, *directions: str, base: DataFrame | None = None
    ) -> SavedTable:
        """Run one or both sweeps of a pass and save the result with a ``moves`` metric.

        On a large graph each sweep writes its labels once, and community totals are added on read.
        With a packed ``base``, both ``labels`` and the result are deltas against it, and the
        ``size`` metric is the result's size in bytes.
        """
        metrics = {"moves": "coalesce(sum(moves), 0)"}
        if base is not None:
            metrics["size"] = "coalesce(sum(length(packed)), 0)"
        labels = labels.withColumn("moves", lit(0))
        with temporary_tables(labels.sparkSession) as retain:
            if self._fits_one_query(with_base=base is not None):
                for index, direction in enumerate(directions):
                    labels = self._for_sweep(
                        self._step(labels, direction, base, first=not index)
                    )
                return retain(save(labels, "labels", **metrics))
            for index, direction in enumerate(directions):
                with short_lived_shuffles(labels.sparkSession):
                    updated_labels = self._step(
                        labels, direction, base, first=not index
                    )
                    saved_labels = save(updated_labels, "labels", **metrics)
                labels = self._for_sweep(saved_labels.rows)
            return replace(retain(saved_labels), rows=labels)

    def is_calm(self, moves: int) -> bool:
        """Return whether a pass made few enough ``moves`` to switch to :meth:`calm_passes`."""
        return bool(self._shelved) and moves < CALM_MOVES * self._numbering.count

    def calm_passes(
        self, labels: DataFrame, is_last: Callable[[SavedTable], bool]
    ) -> SavedTable:
        """Run passes that save only deltas against packed ``labels``, then save the merged table.

        Larger graphs take more passes, so rewriting every label per pass would scale superlinearly.
        Iteration stops when ``is_last`` returns true, or when the cumulative delta size reaches
        that of a full table, which avoids repeatedly rewriting old moves.
        """
        remaining_bytes = INT_BYTES * self._numbering.count
        deltas = labels.limit(0)
        with temporary_tables(labels.sparkSession) as retain:
            while True:
                sweep_result = self.sweep(
                    deltas, *MOVE_DIRECTION_FUNCTIONS, base=labels
                )
                remaining_bytes, deltas = (
                    remaining_bytes - sweep_result.metrics["size"],
                    sweep_result.rows,
                )
                if is_last(sweep_result) or remaining_bytes <= 0:
                    return retain(
                        save(self._shelved.with_changes(labels, deltas), "labels")
                    )

    def fold(self, labels: DataFrame) -> SavedTable | None:
        """Save the contracted edges for ``labels``, or return ``None`` without blocked links."""
        return (
            save_contracted_edges(self._shelved.fold(labels)) if self._shelved else None
        )

    def legacy_score(self, labels: DataFrame) -> float | None:
        """Return the legacy modularity in compat mode with blocked links, otherwise ``None``."""
        if not (self._shelved and self._settings.compat):
            return None
        resolution = self._settings.resolution
        return self._shelved.clamped_modularity(labels, self._graph_weight, resolution)

    def final_labels(self, sweep_result: SavedTable) -> DataFrame:
        """Return the final result of :meth:`sweep` as a table that is cheap to read repeatedly."""
        labels = self.listed(sweep_result.rows)
        if self._is_small:
            return labels
        if not self._numbering.packed:
            labels = save(labels, "labels").rows
        sweep_result.discard()
        return labels

    @property
    def _is_small(self) -> bool:
        return not self._shelved and self._adjacency.compact

    def _fits_one_query(self, *, with_base: bool) -> bool:
        """Return whether the broadcasts for both sweeps of a pass fit in a single query."""
        if not self._shelved:
            return self._is_small
        bytes_per_vertex = (len(MOVE_DIRECTION_FUNCTIONS) + with_base) * INT_BYTES + (
            INT_BYTES if self._in_halves else DOUBLE_BYTES
        )
        max_bytes = LIMITS_PER_QUERY * broadcast_limit(self._vertices.sparkSession)
        return packed_bytes(self._numbering.count, bytes_per_vertex) < max_bytes

    def _number(self, count: int, link_count: int) -> IdIndex:
        spark = self._vertices.sparkSession
        is_small = (
            can_broadcast(spark, count, MESSAGE_BYTES)
            and link_count < MIN_SHELVED_LINKS
        )
        # Initial labels need not be vertex ids, so each vertex may need two indices.
        if (
            is_small
            or 2 * count > MAX_NUMBERS
            or not can_broadcast_packed(spark, count, INT_BYTES)
        ):
            return IdIndex(None)
        if not isinstance(self._vertices.schema["id"].dataType, IntegralType):
            return IdIndex(None)
        # Strengths that are multiples of 0.5 with magnitude below 2**30 encode losslessly as ints.
        self._in_halves, self._start_alone, distinct_count = self._vertices.selectExpr(
            f"every(2 * strength = rint(2 * strength) AND abs(strength) < {2**30})",
            "every(id <=> community)",
            "count(DISTINCT id)",
        ).first()
        if distinct_count < count:
            return IdIndex(None)
        return IdIndex(
            self._vertices.selectExpr("explode(array(id, community))"),
            count,
            value_bytes=INT_BYTES,
            row_bytes=None,
        )

    def _shelve(self, edges: DataFrame, link_count: int) -> BlockedLinks:
        columns = ["id", *sorted({*self._carried, "self_weight"})]
        vertex_attrs = self._vertices.select(
            columns if self._start_alone else [*columns, "community"]
        )
        layout = BlockLayout(self._numbering.count, link_count)
        saved_vertices = save(self.numbered(vertex_attrs, "id"), "vertices")
        self._tables.append(saved_vertices)
        self._numbered_vertices = saved_vertices.rows
        vertices = saved_vertices.rows.select(columns)
        return BlockedLinks(
            vertices, edges, self._numbering.rows, layout, in_halves=self._in_halves
        )

    def _step(
        self, labels: DataFrame, direction: str, base: DataFrame | None, *, first: bool
    ) -> DataFrame:
        if not self._shelved:
            return self._move(labels, direction)
        total_weight = self._graph_weight
        settings = self._settings
        return self._shelved.move(
            labels, direction, total_weight, settings, first=first, base=base
        )

    def _move(self, labels: DataFrame, direction: str) -> DataFrame:
        return self._adjacency.summarize(
            labels.selectExpr(*MESSAGE_COLUMNS),
            lambda messages: self._decide(self._sum_links(messages), direction),
        )

    def _sum_links(self, messages: DataFrame) -> DataFrame:
        self_moves_sql = "max(IF(weight IS NULL, moves, NULL))"
        return messages.groupBy("id", "community").agg(
            expr("sum(weight) AS link_weight"),
            expr("max(community_total) AS candidate_total"),
            expr(f"{self_moves_sql} AS moves"),
            expr(f"{self_moves_sql} IS NOT NULL AS is_current"),
            *(expr(f"max({name}) AS {name}") for name in self._carried),
        )

    def _decide(self, candidates: DataFrame, direction: str) -> DataFrame:
        current_label_sql = "max(IF(is_current, community, NULL))"
        gain_sql = scaled_gain_sql(
            self._total_weight,
            resolution=self._settings.resolution,
            compat=self._settings.compat,
        )
        best_label_sql = (
            f"max(IF({gain_sql} > 0, struct({gain_sql}, community), NULL)).community"
        )
        new_label_sql = f"{direction}({current_label_sql}, {best_label_sql})"
        return candidates.groupBy("id").agg(
            expr(f"{new_label_sql} AS community"),
            expr("max(strength) AS strength"),
            expr(f"max(moves) + int({new_label_sql} <> {current_label_sql}) AS moves"),
        )

    def _for_sweep(self, labels: DataFrame) -> DataFrame:
        if self._is_small:
            # No community exceeds the broadcast limit, so a window is safe. It scans the labels
            # once, which lets both sweeps of a pass run as a single query.
            return labels.repartition(self._label_partitions, "community").selectExpr(
                "*", "sum(strength) OVER (PARTITION BY community) AS community_total"
            )
        return labels if self._numbering.packed else _join_totals(labels)


def _join_totals(labels: DataFrame) -> DataFrame:
    totals = labels.groupBy("community").agg(expr("sum(strength) AS community_total"))
    return lookup(labels, totals, "community")


SweeperFactory = Callable[[LevelGraph, Settings], AbstractContextManager[Sweeper]]


def run_local_moving(
    graph: LevelGraph,
    settings: Settings,
    make_sweeper: SweeperFactory = Sweeper,
    *,
    fold: bool = False,
) -> LocalMovingResult:
    """Run passes on a materialized graph until the stopping criterion in ``settings`` is met."""
    move_counts: list[int] = []

    def record_pass(sweep_result: SavedTable) -> bool:
        """Record a pass's move count and return whether the stopping criterion is met."""
        move_counts.append(sweep_result.metrics["moves"])
        log.info(
            "pass %d moved %d of %d vertices",
            len(move_counts),
            move_counts[-1],
            graph.vertex_count,
        )
        return settings.ends_level(move_counts)

    with make_sweeper(graph, settings) as sweeper:
        labels = sweeper.sweep(sweeper.first_labels(), *MOVE_DIRECTION_FUNCTIONS)
        record_pass(labels)
        while not settings.ends_level(move_counts):
            previous_labels = labels
            if sweeper.is_calm(move_counts[-1]):
                labels = sweeper.calm_passes(previous_labels.rows, record_pass)
            else:
                labels = sweeper.sweep(previous_labels.rows, *MOVE_DIRECTION_FUNCTIONS)
                record_pass(labels)
            previous_labels.discard()
        contracted_edges = sweeper.fold(labels.rows) if fold else None
        score = sweeper.legacy_score(labels.rows) if fold else None
        return LocalMovingResult(
            sweeper.final_labels(labels), tuple(move_counts), contracted_edges, score
        )


def local_moving(
    graph: Graph,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    start: DataFrame | None = None,
) -> LocalMovingResult:
    """Detect one level of communities, starting from singletons or the ``start`` membership."""
    return run_local_moving(
        LevelGraph.of(graph, start, compat=settings.compat), settings
    )


def move_vertices(
    graph: Graph,
    start: DataFrame | None = None,
    *,
    sweeps: int = 2,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a fixed number of sweeps and return a snapshot of the labels after each.

    Returns ``sweep, id, community, community_total, changed``. Odd sweeps only decrease labels and
    even sweeps only increase them.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    snapshots = []
    with Sweeper(
        LevelGraph.of(graph, start, compat=settings.compat), settings
    ) as sweeper:
        labels = sweeper.first_labels()
        for index in range(sweeps):
            labels = sweeper.sweep(labels, MOVE_DIRECTION_FUNCTIONS[index % 2]).rows
            snapshots.append(
                sweeper.listed(labels, "moves").withColumn("sweep", lit(index + 1))
            )
    return reduce(DataFrame.unionByName, snapshots).selectExpr(
        "sweep", "id", "community", "community_total", "moves > 0 AS changed"
    )
