"""Dense vertex indices that allow values to be broadcast as plain arrays.

The per-row overhead of a broadcast hash table far exceeds the few bytes of its values. Once
vertices are indexed from 0, values need no key: the index determines a block and a slot within it.
The same broadcast limit then covers ten to twenty times as many vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from coterie.plans.joins import lookup_counted
from coterie.plans.ordering import with_rank
from coterie.plans.scratch import SavedTable, save, temporary_tables
from coterie.plans.sizing import ROW_OVERHEAD_BYTES, broadcast_limit, can_broadcast

BLOCK_BITS = 10
BLOCK_SLOTS = 2**BLOCK_BITS


def packed_bytes(count: int, value_bytes: int) -> int:
    """Estimate the size of a packed broadcast with ``count`` entries of ``value_bytes`` each."""
    num_blocks = count // BLOCK_SLOTS + 1
    return count * value_bytes + count // 8 + num_blocks * ROW_OVERHEAD_BYTES


def can_broadcast_packed(spark: SparkSession, count: int, value_bytes: int) -> bool:
    """Return whether ``count`` entries fit the broadcast limit when packed into arrays."""
    return count < 2**31 and packed_bytes(count, value_bytes) < broadcast_limit(spark)


class IdIndex:
    """A dense, order-preserving index of the ``count`` or more values in single-column ``ids``.

    The index is built only if rows of ``row_bytes`` exceed the broadcast limit but arrays of
    ``value_bytes`` per vertex fit. Otherwise ``packed`` is false and ids are used unchanged.
    If ``row_bytes`` is ``None``, the index is built whenever the arrays fit.
    Use as a context manager to discard the index table.
    """

    def __init__(
        self,
        ids: DataFrame | None,
        count: int = 0,
        *,
        value_bytes: int = 8,
        row_bytes: int | None = 24,
    ) -> None:
        self._table: SavedTable | None = None
        if ids is None:
            return
        spark = ids.sparkSession
        can_broadcast_rows = row_bytes is not None and can_broadcast(
            spark, count, row_bytes
        )
        if can_broadcast_rows or not can_broadcast_packed(spark, count, value_bytes):
            return
        with temporary_tables(spark) as keep:
            ranked = with_rank(ids.toDF("id").dropna().distinct(), [], [col("id")])
            table = save(
                ranked.selectExpr("id", "int(rank - 1) AS number"), "ids", n="count(*)"
            )
            if can_broadcast_packed(spark, table.metrics["n"], value_bytes):
                self._table = keep(table)

    def __enter__(self) -> IdIndex:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Discard the index table."""
        if self._table:
            self._table.discard()

    @property
    def packed(self) -> bool:
        """Whether the index was built."""
        return self._table is not None

    @property
    def count(self) -> int:
        """The number of indexed ids."""
        return self._table.metrics["n"] if self._table else 0

    @property
    def rows(self) -> DataFrame:
        """The ``id, number`` mapping table, available only when ``packed`` is true."""
        return self._table.rows

    def numbered(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Encode the ids in ``columns`` as dense indices."""
        return self._replace(rows, columns, "id", "number") if self.packed else rows

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Decode the indices in ``columns`` to ids. The result stays valid after :meth:`close`."""
        if not self.packed:
            return rows
        return save(self._replace(rows, columns, "number", "id"), "named").rows

    def _replace(
        self, rows: DataFrame, columns: tuple[str, ...], from_col: str, to_col: str
    ) -> DataFrame:
        column_order = rows.columns
        for column in columns:
            mapping = self._table.rows.select(from_col, to_col).toDF(column, "_new")
            rows = lookup_counted(
                rows, mapping, column, count=self.count, value_bytes=16
            )
            rows = rows.withColumn(column, col("_new")).select(column_order)
        return rows


def join_packed(rows: DataFrame, values: DataFrame, on: str) -> DataFrame:
    """Join ``rows`` to ``values`` on the index column ``on``, broadcasting the values as arrays.

    ``values`` must have at most one row per index and no nulls in its first non-key column.
    """
    block_sql = f"shiftright({on}, {BLOCK_BITS}) AS _shelf"
    slot_sql = f"int({on} & {BLOCK_SLOTS - 1})"
    dtypes = dict(values.drop(on).dtypes)
    entries_sql = f"sort_array(collect_list(struct({slot_sql} AS _slot, {', '.join(dtypes)}))) AS entries"
    blocks = (
        values.groupBy(expr(block_sql))
        .agg(expr(entries_sql))
        .selectExpr(
            "_shelf",
            *(
                f"{_slot_array_sql(*column)} AS {column[0]}"
                for column in dtypes.items()
            ),
        )
    )
    return (
        rows.selectExpr("*", block_sql)
        .join(broadcast(blocks), "_shelf")
        .selectExpr(
            *rows.columns, *(f"get({name}, {slot_sql}) AS {name}" for name in dtypes)
        )
        .filter(f"{next(iter(dtypes))} IS NOT NULL")
    )


def _slot_array_sql(field: str, dtype: str) -> str:
    """Return SQL for an array of ``field`` from the sorted ``entries``, null-padding any gaps."""
    gap = "entry._slot - coalesce(get(entries, i - 1)._slot, -1) - 1"
    padded = f"array_append(array_repeat(CAST(NULL AS {dtype}), {gap}), entry.{field})"
    is_dense = "element_at(entries, -1)._slot = size(entries) - 1"
    return f"IF({is_dense}, entries.{field}, flatten(transform(entries, (entry, i) -> {padded})))"
