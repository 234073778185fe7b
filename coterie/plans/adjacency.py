"""A cached adjacency table for iterative joins against changing per-vertex values.

The links are by far the larger side, so they are partitioned once and never reshuffled for a join.
The vertex count determines the layout:

* Compact, if all vertex values fit the broadcast limit. Links are partitioned by the receiving
  vertex and the values are broadcast, so a step needs no shuffle. The limit also bounds skew from
  hubs, since a vertex's degree cannot exceed the vertex count.
* Packed, if the caller has indexed the vertices and their values fit that limit as arrays. This
  is the compact layout with a denser broadcast; see :mod:`coterie.plans.numbering`.
* Salted, otherwise. Links are partitioned by the sending vertex, each hub is salted in proportion
  to its degree, and the values are shuffled to match. Links whose receiver is a hub are cached
  separately, so a step reads each link once. Both caches are populated from one saved table,
  which keeps the joins that produced the links out of each step's plan and out of the
  recomputation of a lost partition.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from coterie.plans.numbering import join_packed, packed_bytes
from coterie.plans.scratch import SavedTable, save, short_lived_shuffles
from coterie.plans.sizing import (
    ROW_OVERHEAD_BYTES,
    broadcast_limit,
    can_broadcast,
    partitions_for,
)

# A query retains all its broadcasts until it ends. Cap their total at this multiple of the limit.
LIMITS_PER_QUERY = 2


class Adjacency:
    """Cached links ``id, neighbor, ...`` along which ``id`` receives the values of ``neighbor``.

    ``links`` should contain each ordered pair once and derive from saved tables, so that a lost
    partition is cheap to recompute. ``value_bytes`` is the size of one vertex's values, and
    ``packed`` indicates that the ids come from an ``IdIndex`` built for that size. Use as a
    context manager to release the cache.
    """

    def __init__(
        self,
        links: DataFrame,
        *,
        vertex_count: int,
        link_count: int,
        value_bytes: int = 24,
        packed: bool = False,
    ) -> None:
        spark = links.sparkSession
        self.packed = packed
        self.compact = packed or can_broadcast(spark, vertex_count, value_bytes)
        broadcast_bytes = vertex_count * (ROW_OVERHEAD_BYTES + value_bytes)
        if packed:
            broadcast_bytes = packed_bytes(vertex_count, value_bytes)
        broadcast_budget = (
            LIMITS_PER_QUERY * broadcast_limit(spark) if self.compact else 0
        )
        self._steps_per_query = max(1, broadcast_budget // max(1, broadcast_bytes))
        self._partitions = partitions_for(spark, link_count)
        self._tables: list[SavedTable] = []
        if packed:
            self._parts = [
                links.repartition(self._partitions, "id").sortWithinPartitions("id")
            ]
        elif self.compact:
            self._parts = [links.repartition(self._partitions, "id")]
        else:
            self._hubs = _find_hubs(links, link_count, self._partitions)
            link_table = save(self._slice(links), "links")
            self._tables = [self._hubs, link_table]
            salted = link_table.rows
            predicates = (
                ["NOT to_hub", "to_hub"] if self._hubs.metrics["hubs"] else ["true"]
            )
            self._parts = [
                salted.filter(predicate)
                .drop("to_hub")
                .repartition(self._partitions, "neighbor", "slice")
                for predicate in predicates
            ]
        self.links = functools.reduce(
            DataFrame.union, [part.persist() for part in self._parts]
        )
        # Materialize the cache now, or every step of the first query would try to populate it.
        self.links.write.format("noop").mode("append").save()

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the cached links and discard the saved tables."""
        for part in self._parts:
            part.unpersist()
        for table in self._tables:
            table.discard()

    def gather(self, values: DataFrame) -> DataFrame:
        """Join each link to ``values``, which has one row per sending ``neighbor``."""
        return functools.reduce(DataFrame.union, self._received(values))

    def summarize(
        self, values: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Gather ``values`` and apply ``agg_fn``, whose groupings must all include ``id``.

        Non-hub vertices need one shuffle regardless of the number of aggregations. Hubs use one
        shuffle per aggregation instead, so that their rows are partially aggregated map-side.
        """
        non_hub_rows, *hub_parts = self._received(values)
        if not self.compact:
            non_hub_rows = non_hub_rows.repartition(self._partitions, "id")
        return functools.reduce(
            DataFrame.unionByName, map(agg_fn, [non_hub_rows, *hub_parts])
        )

    def iterate(
        self, state: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
    ) -> DataFrame:
        """Apply ``steps``, each of which gathers once. Save the result before :meth:`close`.

        The state is checkpointed often enough to keep each query small. The salted layout reads
        it once for hubs and once for other vertices, so an unsaved step would double the plan size.
        """
        checkpoint: SavedTable | None = None
        for step_index, step in enumerate(steps):
            if step_index and step_index % self._steps_per_query == 0:
                with short_lived_shuffles(state.sparkSession):
                    previous, checkpoint = checkpoint, save(state, "values")
                self._tables.append(checkpoint)
                if previous:
                    previous.discard()
                state = checkpoint.rows
            state = step(state)
        return state

    def _received(self, values: DataFrame) -> list[DataFrame]:
        if self.packed:
            return [join_packed(self.links, values, "neighbor")]
        if self.compact:
            return [self.links.join(broadcast(values), "neighbor")]
        replicated = self._with_slice_counts(values, "neighbor").selectExpr(
            *values.columns, "explode(sequence(0, coalesce(slices, 1) - 1)) AS slice"
        )
        replicated = replicated.hint("shuffle_hash")
        return [part.join(replicated, ["neighbor", "slice"]) for part in self._parts]

    def _slice(self, links: DataFrame) -> DataFrame:
        salted = self._with_slice_counts(links, "neighbor").selectExpr(
            *links.columns, "int(pmod(xxhash64(id), coalesce(slices, 1))) AS slice"
        )
        return self._with_slice_counts(salted, "id").selectExpr(
            *salted.columns, "slices IS NOT NULL AS to_hub"
        )

    def _with_slice_counts(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(broadcast(self._hubs.rows.toDF(key, "slices")), key, "left")


def _find_hubs(links: DataFrame, link_count: int, num_partitions: int) -> SavedTable:
    """Find vertices whose link count exceeds half the average partition size.

    Links have two endpoints, so there are at most four hubs per partition: few enough to broadcast.
    """
    rows_per_salt = max(1, math.ceil(link_count / num_partitions / 2))
    hubs = (
        links.selectExpr("explode(array(id, neighbor)) AS id")
        .groupBy("id")
        .count()
        .filter(f"count > {rows_per_salt}")
        .selectExpr("id", f"int(ceil(count / {rows_per_salt})) AS slices")
    )
    return save(hubs, "hubs", hubs="count(*)")
