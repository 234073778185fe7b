"""Multi-level community detection and label resolution across levels.

Implements the method of Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities
in large networks" (2008), with synchronous moves.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from coterie.operators.graph import Graph
from coterie.operators.level_graph import LevelGraph
from coterie.operators.moves import Sweeper, SweeperFactory, run_local_moving
from coterie.operators.quality import modularity
from coterie.operators.state import relabel
from coterie.plans.literals import create_literal_table
from coterie.plans.scratch import SavedTable
from coterie.settings import DEFAULT_SETTINGS, Settings

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "level int, vertices bigint, communities bigint, passes int, moves bigint, modularity double"
# Sentinel below any valid modularity, so the first level always counts as an improvement.
NO_MODULARITY = -1.0


@dataclass(frozen=True)
class Level:
    """The graph, labels and metrics of a completed level."""

    number: int
    graph: LevelGraph
    labels: DataFrame
    moves: tuple[int, ...]
    communities: int
    modularity: float
    is_last: bool

    @property
    def state(self) -> DataFrame:
        """The vertex state after the level's last pass."""
        return self.graph.state(self.labels)

    @property
    def edges(self) -> DataFrame:
        """The level's edges, before contraction."""
        return self.graph.edges

    def figures(self) -> dict[str, int | float]:
        """Return the level's metrics as a row of the history table."""
        return {
            "level": self.number,
            "vertices": self.graph.vertex_count,
            "communities": self.communities,
            "passes": len(self.moves),
            "moves": sum(self.moves),
            "modularity": self.modularity,
        }


@dataclass(frozen=True)
class Hierarchy:
    """The levels of a run, finest first. A label at one level is a vertex id at the next."""

    levels: tuple[Level, ...]

    def states(self) -> DataFrame:
        """Return the union of all levels' vertex states, with a ``level`` column."""
        state_dfs = [
            level.state.selectExpr(f"{level.number} AS level", "*")
            for level in self.levels
        ]
        return reduce(DataFrame.unionByName, state_dfs)

    def history(self) -> DataFrame:
        """Return ``level, vertices, communities, passes, moves, modularity``."""
        spark = self.levels[0].labels.sparkSession
        return create_literal_table(
            spark, (level.figures() for level in self.levels), HISTORY_SCHEMA
        )

    def membership(self) -> DataFrame:
        """Map each first-level vertex to its community at the last level."""
        return compose_labels([level.labels for level in self.levels])


def louvain(
    graph: Graph | LevelGraph,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    on_level: Callable[[Level], None] | None = None,
) -> Hierarchy:
    """Detect communities by alternating local moving and contraction.

    ``on_level`` is called with each level before the next one starts. The result does not depend
    on row order, edge direction or partitioning, as long as sums of the weights are exact.
    """
    if not isinstance(graph, LevelGraph):
        graph = LevelGraph.of(graph, compat=settings.compat)
    return build_hierarchy(graph, settings, on_level=on_level)


def build_hierarchy(
    graph: LevelGraph,
    settings: Settings,
    *,
    first_level: int = 0,
    modularity_before: float = NO_MODULARITY,
    on_level: Callable[[Level], None] | None = None,
    make_sweeper: SweeperFactory = Sweeper,
) -> Hierarchy:
    """Build successively coarser levels from ``graph``, numbered from ``first_level``."""
    levels: list[Level] = []
    while not (levels and levels[-1].is_last):
        level_number = first_level + len(levels)
        result = run_local_moving(graph, settings, make_sweeper, fold=True)
        contracted_graph, score = contract_and_score(
            graph, result.labels, settings, result.folded, result.legacy_score
        )
        level = Level(
            number=level_number,
            graph=graph,
            labels=result.labels,
            moves=result.moves,
            communities=contracted_graph.vertex_count,
            modularity=score,
            is_last=settings.ends_run(
                level_number, len(result.moves), score, modularity_before
            ),
        )
        log.info("finished %s", level.figures())
        if on_level:
            on_level(level)
        levels.append(level)
        graph, modularity_before = contracted_graph, score
    return Hierarchy(tuple(levels))


def contract_and_score(
    graph: LevelGraph,
    labels: DataFrame,
    settings: Settings,
    folded: SavedTable | None = None,
    legacy_score: float | None = None,
) -> tuple[LevelGraph, float]:
    """Return the next level's graph and the modularity of ``labels``.

    ``folded`` (the contracted edges) and ``legacy_score`` are reused if local moving has already
    computed them.
    """
    contracted_graph = graph.contract(labels, compat=settings.compat, folded=folded)
    if not settings.compat:
        return contracted_graph, contracted_graph.singleton_modularity(
            settings.resolution
        )
    if legacy_score is not None:
        return contracted_graph, legacy_score
    state = graph.state(labels)
    scores = modularity(state, graph.edges, resolution=settings.resolution, compat=True)
    return contracted_graph, scores.select("modularity").first()[0]


def compose_labels(level_labels: Sequence[DataFrame]) -> DataFrame:
    """Join a chain of ``id, community`` tables to map the first table's ids to their final labels.

    The tables shrink quickly, so joining from the top level down joins the largest only once.
    """
    mappings = [labels.select("id", "community") for labels in level_labels]
    return reduce(lambda acc, mapping: relabel(mapping, acc), reversed(mappings))


def list_saved_levels(rows: DataFrame) -> list[int]:
    """Return the sorted distinct level numbers in ``rows``.

    Collecting them is safe: each level shrinks the graph, so there are only a few.
    """
    return sorted(row.level for row in rows.select("level").distinct().collect())


def flatten_hierarchy(rows: DataFrame, level: int | None = None) -> DataFrame:
    """Map level-0 ids to their community at ``level``, which defaults to the top level.

    ``rows`` has ``level, id, community``. Each complete path through the levels yields one
    ``id, community`` row, so an incomplete path yields none and duplicate rows yield several.
    """
    level_numbers = [
        number for number in list_saved_levels(rows) if level is None or number <= level
    ]
    target_level = max(level_numbers, default=0) if level is None else level
    if len(level_numbers) != target_level + 1:
        return rows.select("id", "community").filter("false")
    return compose_labels(
        [rows.filter(f"level = {number}") for number in level_numbers]
    )
