"""Running totals and row numbers that avoid sorting a table, or a large group, in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from coterie.plans.joins import lookup
from coterie.plans.literals import create_literal_table
from coterie.plans.scratch import save

# Three tiers of this many bits cover the non-negative 64-bit integers.
TIER_BITS = 21
NUM_TIERS = 3


def with_prefix_sums(
    df: DataFrame, key: str, sum_cols: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add exclusive prefix sums within each group, ordered by ``key``.

    ``sum_cols`` maps each input column to its output column. ``key`` must be a non-negative integer
    that is unique within a group, as in a histogram. Keys are bucketed into ranges, each range is
    summed in its own window partition, and the range totals are summed recursively. No window
    partition has more than ``2 ** TIER_BITS`` rows.
    """
    return _tiered_prefix_sums(df, key, sum_cols, list(group_cols), NUM_TIERS)


def _tiered_prefix_sums(
    df: DataFrame,
    key: str,
    sum_cols: Mapping[str, str],
    group_cols: list[str],
    tiers: int,
) -> DataFrame:
    bucket = f"_span{tiers}"
    bucketed = df.selectExpr("*", f"shiftright({key}, {TIER_BITS}) AS {bucket}")
    offsets = dict.fromkeys(sum_cols, "0")
    if tiers > 1:
        offsets = {c: f"_before_{c}" for c in sum_cols}
        totals = bucketed.groupBy(*group_cols, bucket).agg(
            *(F.sum(c).alias(c) for c in sum_cols)
        )
        offsets_df = _tiered_prefix_sums(
            totals, bucket, offsets, group_cols, tiers - 1
        ).drop(*sum_cols)
        bucketed = bucketed.join(offsets_df, [*group_cols, bucket])
    window = f"PARTITION BY {', '.join([*group_cols, bucket])} ORDER BY {key} ROWS UNBOUNDED PRECEDING"
    sum_exprs = [
        f"{offsets[c]} + sum({c}) OVER ({window}) - {c} AS {output_col}"
        for c, output_col in sum_cols.items()
    ]
    return bucketed.selectExpr(*df.columns, *sum_exprs)


def top_per_group(
    df: DataFrame,
    group_cols: str | list[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies the window group limit both before and after the shuffle, so even a skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. ``order_by`` must not produce ties.

    Range partitioning splits a large group into blocks. Each block is ranked independently and
    offset by the row count of the preceding blocks.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks = save(partitioned, "blocks").rows
    window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        blocks.groupBy(*group_cols, "_block")
        .count()
        .select(
            *group_cols,
            "_block",
            (F.sum("count").over(window) - col("count")).alias("_offset"),
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_block").orderBy(*order_by)
    )
    return blocks.join(offsets, [*group_cols, "_block"]).select(
        *df.columns, (col("_offset") + local_rank).alias("rank")
    )


def number_file_lines(lines: DataFrame) -> DataFrame:
    """Add a 0-based ``line_number`` to a direct scan of text files, ordered by file name.

    Each line is saved with its position in its file split, and only the per-split line counts are
    accumulated, so the lines are never sorted. Materializing them first keeps the numbering
    correct even if a second scan would produce different splits.
    """
    indexed_lines = save(
        lines.selectExpr(
            "*",
            "_metadata.file_name AS _file",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _place",
        ),
        "lines",
    ).rows
    # Safe to collect: one row per file split, a list Spark already holds to schedule the scan.
    splits = (
        indexed_lines.groupBy("_file", "_start")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    offsets, lines_before = [], 0
    for file, start, first_id, count in sorted(
        splits, key=lambda row: (len(row[0]), *row)
    ):
        offsets.append(
            {"_file": file, "_start": start, "_shift": lines_before - first_id}
        )
        lines_before += count
    offsets_df = create_literal_table(
        lines.sparkSession, offsets, "_file string, _start bigint, _shift bigint"
    )
    return lookup(indexed_lines, offsets_df, ["_file", "_start"]).selectExpr(
        "_place + _shift AS line_number", *lines.columns
    )
