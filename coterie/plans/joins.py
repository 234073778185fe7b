"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from coterie.plans.scratch import save
from coterie.plans.sizing import can_broadcast, partitions_for

# Target number of rows from each side in one block of a many-to-many join.
BLOCK_ROWS = 256
# Keys with more rows than this are salted into groups of about this size.
SLICE_ROWS = 100_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed by a hub or a very large community, to ``table``.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small at runtime, and otherwise
    splits a hot key across tasks. It only splits a join when both sides come directly from a
    shuffle and nothing reuses the partitioning, which excludes the common case of an aggregation
    on the same key just before or after. Adding a hash of the key to the join keys gives the join
    its own shuffles, so the split is always allowed. One bit of the hash is enough; the full hash
    would add eight incompressible bytes to each shuffled row.

    Keys of different types match by value, as in a plain join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_bit = (
        _hash_join_keys(rows.select(*join_keys), table.select(*join_keys))
        .bitwiseAND(1)
        .alias("_route")
    )
    joined = rows.select("*", hash_bit).join(
        table.select("*", hash_bit), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def lookup_counted(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    count: int,
    value_bytes: int,
) -> DataFrame:
    """Like :func:`lookup`, for ``rows`` that are costly to shuffle, such as whole documents.

    AQE only detects a small table once both sides are being shuffled. Here ``table`` is known to
    have ``count`` rows of ``value_bytes`` each. If that fits the broadcast limit, it is broadcast
    up front to avoid shuffling ``rows``.
    """
    if can_broadcast(rows.sparkSession, count, value_bytes):
        return rows.join(broadcast(table), on, how)
    return lookup(rows, table, on, how)


def lookup_skewed(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Like :func:`lookup`, with salting for narrow ``rows``, which are read up to three times.

    AQE splits a hot key based on its compressed size, which can leave millions of narrow rows in
    one task. This detects hot keys by row count and salts them to spread them across tasks.
    """
    hot_key_counts = rows.groupBy(on).count().filter(f"count > {SLICE_ROWS}")
    salt_counts = hot_key_counts.selectExpr(
        on, f"int(ceil(count / {SLICE_ROWS})) AS _slices"
    )
    hot_keys = save(salt_counts, "hubs", keys="count(*)")
    if not hot_keys.metrics["keys"]:
        hot_keys.discard()
        return lookup(rows, table, on)
    num_partitions = partitions_for(rows.sparkSession, rows.count())

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        with_counts = lookup_counted(
            df, hot_keys.rows, on, "left", count=hot_keys.metrics["keys"], value_bytes=8
        )
        with_salt = with_counts.select(*df.columns, expr(salt_sql).alias("_slice"))
        return with_salt.repartition(num_partitions, on, "_slice")

    salted = salt_and_repartition(
        rows, f"int(pmod(xxhash64({', '.join(rows.columns)}), coalesce(_slices, 1)))"
    )
    replicated = salt_and_repartition(
        table, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return salted.join(replicated, [on, "_slice"]).drop("_slice")


def join_in_blocks(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a many-to-many join in which both sides may be skewed on the same key.

    AQE splits by input size, so a small input with a huge output stays in one task. This splits
    each key's rows into blocks on both sides and distributes the block pairs across partitions,
    choosing the partition count from the output size. Both sides are read twice.
    """
    counts = [
        df.groupBy(on).agg(F.count("*").alias(name))
        for df, name in ((left, "_left_rows"), (right, "_right_rows"))
    ]
    pair_count_sql = "coalesce(sum(double(_left_rows) * _right_rows), 0)"
    key_counts = save(counts[0].join(counts[1], on), "sizes", pairs=pair_count_sql)
    num_partitions = partitions_for(left.sparkSession, int(key_counts.metrics["pairs"]))

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        blocks = lookup(df, key_counts.rows, on).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), ceil({side}_rows / {BLOCK_ROWS})) AS {side}",
            f"explode(sequence(0L, ceil({other_side}_rows / {BLOCK_ROWS}) - 1)) AS {other_side}",
        )
        return blocks.repartition(num_partitions, on, "_left", "_right")

    return (
        partition_by_block(left, "_left", "_right")
        .join(partition_by_block(right, "_right", "_left"), [on, "_left", "_right"])
        .drop("_left", "_right")
    )


def lookup_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each column ``c`` of ``vertices`` to the edges, as ``src_c`` and ``dst_c``.

    Endpoints are joined on ``id`` and on the ``within`` columns, which both tables must have.
    """
    for end in ("src", "dst"):
        key_names = {"id": end} | {name: name for name in within}
        renamed = vertices.toDF(
            *(key_names.get(name, f"{end}_{name}") for name in vertices.columns)
        )
        edges = lookup(edges, renamed, [*within, end], how)
    return edges


def _hash_join_keys(left_keys: DataFrame, right_keys: DataFrame) -> Column:
    """Hash join keys as their common type, since equal int and bigint values hash differently."""
    if left_keys.dtypes == right_keys.dtypes:
        return expr(f"xxhash64({', '.join(left_keys.columns)})")
    common_schema = left_keys.union(right_keys).schema
    return xxhash64(*(col(key.name).cast(key.dataType) for key in common_schema))
