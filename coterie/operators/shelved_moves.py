"""Local moving sweeps over block-partitioned links; see :mod:`coterie.plans.shelves`.

In this module, a label table has columns ``_shelf`` (the block id) and ``packed``. Each slot packs
a vertex's label in the high bits and its move count for the current pass in the low bits, or holds
``ABSENT`` if the vertex is excluded. A delta table (``changes``) has the same columns, but stores
only the slots that differ from a full label table (``base``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coterie.functions.gain import compute_scaled_gains
from coterie.plans.scratch import save
from coterie.plans.shelves import (
    Batches,
    LinkBlock,
    Pairs,
    BlockLayout,
    encode_delta,
    sum_by_pair,
    unpacked,
)
from coterie.settings import Settings

ABSENT = -1
MOVE_BITS = 2
MAX_MOVES = 2**MOVE_BITS - 1
MAX_NUMBERS = 2 ** (31 - MOVE_BITS)
# Number of blocks a task unpacks or aggregates at a time.
BLOCKS_PER_BATCH = 256


class BlockedLinks:
    """The ``edges`` of a level, cached in blocks for sweeps. Call :meth:`close` to free the cache.

    ``numbering`` has columns ``id, number``. ``vertices`` has ``id`` (the vertex number),
    ``strength``, ``self_weight`` and optionally ``total_weight``. ``in_halves`` indicates that
    every strength, when doubled, is exactly representable as a 32-bit integer.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        numbering: DataFrame,
        shelves: BlockLayout,
        *,
        in_halves: bool,
    ) -> None:
        self._shelves = shelves
        self._kind, self._unit = (np.int32, 0.5) if in_halves else (np.float64, 1.0)
        scaled = f"coalesce(strength, 0) / {self._unit}D"
        self._strengths = save(
            shelves.pack(vertices, self._kind, 0, packed=scaled), "strengths"
        )
        self._ids = save(shelves.pack_ids(numbering), "ids")
        self._id_type = numbering.schema["id"].dataType
        self._carried = vertices.drop("id", "strength").columns
        attributes = vertices.select(
            "id", *(col(name).cast("double") for name in self._carried)
        )
        self._links = shelves.cache_links(edges, attributes, self._ids.rows)

    def close(self) -> None:
        """Unpersist the cached links and discard the saved strength and id tables."""
        self._links.unpersist()
        self._strengths.discard()
        self._ids.discard()

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack ``id, community`` rows into a label table with zero move counts."""
        packed_label = f"shiftleft(community, {MOVE_BITS})"
        return self._shelves.pack(df, np.int32, ABSENT, packed=packed_label)

    def unpack(self, labels: DataFrame) -> DataFrame:
        """Unpack a label table into ``id, community, strength, moves`` rows."""
        layout = self._shelves
        dtype = self._kind
        scale = self._unit

        def unpack_batches(batches: Batches) -> Batches:
            for input_batch in batches:
                for start in range(0, len(input_batch), BLOCKS_PER_BATCH):
                    batch = input_batch.slice(start, BLOCKS_PER_BATCH)
                    packed_labels = unpacked(batch["packed"], np.int32)
                    present = packed_labels != ABSENT
                    columns = {
                        "id": layout.numbers_on(batch["_shelf"])[present],
                        "community": packed_labels[present] >> MOVE_BITS,
                        "strength": unpacked(batch["strengths"], dtype)[present]
                        * scale,
                        "moves": packed_labels[present] & MAX_MOVES,
                    }
                    yield pa.RecordBatch.from_pydict(columns)

        strengths = self._strengths.rows.toDF("_shelf", "strengths")
        schema = "id int, community int, strength double, moves int"
        return labels.join(strengths, "_shelf").mapInArrow(unpack_batches, schema)

    def listed(self, labels: DataFrame) -> DataFrame:
        """Return ``id, community, community_total, moves`` with original ids, without a shuffle."""
        layout, scale = self._shelves, self._unit

        def decode_labels(rows: Iterable[tuple], *arrays: np.ndarray) -> Batches:
            vertex_ids, packed_labels, strengths = arrays
            totals = _community_totals(packed_labels, strengths, scale)
            block_ids = pa.array([row[0] for row in rows], pa.int32())
            for start in range(0, len(block_ids), BLOCKS_PER_BATCH):
                batch_block_ids = block_ids.slice(start, BLOCKS_PER_BATCH)
                batch_labels = packed_labels[batch_block_ids.to_numpy()]
                present = batch_labels != ABSENT
                communities = batch_labels[present] >> MOVE_BITS
                columns = {
                    "id": vertex_ids.take(layout.numbers_on(batch_block_ids)[present]),
                    "community": vertex_ids.take(communities),
                    "community_total": totals.take(communities),
                    "moves": batch_labels[present] & MAX_MOVES,
                }
                yield pa.RecordBatch.from_pydict(columns)

        schema = "id bigint, community bigint, community_total double, moves int"
        blocks = self._links.select("_shelf", "inlet")
        df = layout.visit_with_ids(
            blocks, self._ids.rows, schema, decode_labels, self._values(labels)
        )
        return df.withColumns(
            {key: df[key].cast(self._id_type) for key in ("id", "community")}
        )

    def with_changes(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to ``base`` and return the full label table."""

        def serialize(
            rows: Iterable[tuple], _: np.ndarray, updated: np.ndarray
        ) -> Iterator[tuple]:
            return ((block_id, updated[block_id].tobytes()) for (block_id,) in rows)

        blocks = self._links.select("_shelf", "inlet")
        values = [(base, np.int32, ABSENT)]
        return self._shelves.visit(
            blocks, values, "_shelf int, packed binary", serialize, changes
        )

    def move(
        self,
        labels: DataFrame,
        direction: str,
        total_weight: float,
        settings: Settings,
        *,
        first: bool,
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Run one sweep and return the label table with the total ``moves`` per block.

        The ``first`` sweep of a pass resets the move counts. If ``base`` is given, both ``labels``
        and the result are deltas against it.
        """
        attribute_names, scale = self._carried, self._unit
        clamp = {"least": np.minimum, "greatest": np.maximum}[direction]

        def sweep_blocks(
            links: Iterable[tuple],
            base_labels: np.ndarray,
            strengths: np.ndarray,
            updated_labels: np.ndarray | None = None,
        ) -> Iterator[tuple]:
            packed_labels = base_labels if updated_labels is None else updated_labels
            totals = _community_totals(packed_labels, strengths, scale)
            for block in map(LinkBlock.of, links):
                gain_args = {
                    "total_weight": total_weight,
                    "strength": strengths[block.number] * scale,
                }
                gain_args |= dict(zip(attribute_names, block.carried))
                if not settings.compat:
                    del gain_args["self_weight"]
                before = packed_labels[block.number]
                current = before >> MOVE_BITS
                label = clamp(
                    current,
                    _choose_best_labels(
                        block, current, packed_labels, totals, gain_args, settings
                    ),
                )
                moves = (label != current) + (0 if first else before & MAX_MOVES)
                after = np.where(before == ABSENT, ABSENT, label << MOVE_BITS | moves)
                after = after.astype(np.int32)
                move_count = int(moves[before != ABSENT].sum())
                if updated_labels is None:
                    yield block.number, after.tobytes(), move_count
                else:
                    yield block.number, encode_delta(
                        base_labels[block.number], after
                    ), move_count

        schema = "_shelf int, packed binary, moves int"
        if base is None:
            return self._shelves.visit(
                self._links, self._values(labels), schema, sweep_blocks
            )
        return self._shelves.visit(
            self._links, self._values(base), schema, sweep_blocks, labels
        )

    def fold(self, labels: DataFrame) -> DataFrame:
        """Contract the graph as :func:`~coterie.operators.contraction.contract_communities` does."""
        self_weight_idx = self._carried.index("self_weight")

        def get_community_edges(block: LinkBlock, packed_labels: np.ndarray) -> Pairs:
            current = packed_labels[block.number] >> MOVE_BITS
            src = np.concatenate([current.take(block.slots), current])
            dst = np.concatenate(
                [packed_labels.take(block.neighbors) >> MOVE_BITS, current]
            )
            weights = np.concatenate([block.weights, block.carried[self_weight_idx]])
            # Each edge appears once per endpoint. Count inter-community edges at the smaller label,
            # and intra-community edges at half weight per endpoint.
            weights[src == dst] /= 2
            valid_idx = np.flatnonzero((src != ABSENT) & (src <= dst))
            return src.take(valid_idx), dst.take(valid_idx), weights.take(valid_idx)

        values = [(labels, np.int32, ABSENT)]
        edges = self._shelves.sum_pairs(
            self._links, values, self._ids.rows, get_community_edges
        )
        return edges.withColumns(
            {key: col(key).cast(self._id_type) for key in ("src", "dst")}
        )

    def clamped_modularity(
        self, labels: DataFrame, weight: float, resolution: float
    ) -> float:
        """Return the legacy :func:`~coterie.operators.quality.modularity` for total ``weight``."""
        self_weight_idx = self._carried.index("self_weight")
        scale = self._unit

        def score_blocks(
            links: Iterable[tuple], packed_labels: np.ndarray, strengths: np.ndarray
        ) -> Batches:
            totals = _community_totals(packed_labels, strengths, scale)
            sums = []
            for block in map(LinkBlock.of, links):
                slots, weights = block.slots, block.weights
                current = packed_labels[block.number] >> MOVE_BITS
                neighbor_labels = packed_labels.take(block.neighbors) >> MOVE_BITS
                neighbor_counts = np.bincount(
                    slots, neighbor_labels != ABSENT, len(current)
                )
                is_linked = (neighbor_counts > 0) & (current != ABSENT)
                internal_weight = np.bincount(
                    slots,
                    weights * (neighbor_labels == current.take(slots)),
                    len(current),
                )
                observed = (internal_weight + block.carried[self_weight_idx]) * weight
                expected = (
                    resolution
                    * (strengths[block.number] * scale)
                    * totals.take(current)
                )
                sums.append(
                    np.maximum((observed - expected) / weight / weight, 0)[
                        is_linked
                    ].sum()
                )
            yield pa.record_batch({"q": pa.array(sums, pa.float64())})

        if not weight:
            return 0.0
        partials = self._shelves.visit(
            self._links, self._values(labels), "q double", score_blocks
        )
        return partials.selectExpr("coalesce(sum(q), 0)").first()[0]

    def _values(self, labels: DataFrame) -> list[tuple[DataFrame, type, int]]:
        return [(labels, np.int32, ABSENT), (self._strengths.rows, self._kind, 0)]


def _community_totals(
    packed_labels: np.ndarray, strengths: np.ndarray, scale: float
) -> np.ndarray:
    """Return the total strength of each community, indexed by label."""
    # Absent vertices (label -1) accumulate in the extra last entry.
    totals = np.zeros(packed_labels.size + 1)
    for start in range(0, len(packed_labels), BLOCKS_PER_BATCH):
        batch = slice(start, start + BLOCKS_PER_BATCH)
        np.add.at(
            totals,
            packed_labels[batch].ravel() >> MOVE_BITS,
            strengths[batch].ravel() * scale,
        )
    return totals


def _choose_best_labels(
    block: LinkBlock,
    current: np.ndarray,
    packed_labels: np.ndarray,
    totals: np.ndarray,
    gain_args: Mapping[str, np.ndarray | float],
    settings: Settings,
) -> np.ndarray:
    """Return each slot's highest-scoring label, or its ``current`` one if no score is positive."""
    slots, weights = block.slots, block.weights
    neighbor_labels = packed_labels.take(block.neighbors) >> MOVE_BITS
    if neighbor_labels.min(initial=0) == ABSENT:
        present = neighbor_labels != ABSENT
        slots, weights, neighbor_labels = (
            slots[present],
            weights[present],
            neighbor_labels[present],
        )
    slots, candidates, link_weights = sum_by_pair(
        slots, neighbor_labels, weights, packed_labels.size
    )
    scores = compute_scaled_gains(
        link_weights,
        totals.take(candidates),
        candidates == current.take(slots),
        **{
            name: value.take(slots) if np.ndim(value) else value
            for name, value in gain_args.items()
        },
        resolution=settings.resolution,
        compat=settings.compat,
    )
    best_scores = np.zeros(len(current))
    np.maximum.at(best_scores, slots, scores)
    best_idx = np.flatnonzero(scores == best_scores.take(slots))
    best_labels = np.zeros(len(current), np.int64)
    np.maximum.at(best_labels, slots.take(best_idx), candidates.take(best_idx))
    return np.where(best_scores > 0, best_labels, current)
