"""Helpers for passing full input rows through an operator, regardless of their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

# Size of a two-integer struct in a broadcast table, which stores it as both key and value.
ROW_KEY_BYTES = 64
# Rows with more duplicates than this are split across multiple tasks.
COPIES_PER_TASK = 64


def row_key(*columns: Column | str) -> Column:
    """Return a non-null key that distinguishes rows with the same ID but different text."""
    return struct("doc_id", xxhash64("text", *columns).alias("content"))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside the derived ``columns``."""
    derived = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *derived)


def deduplicate_groups(
    rows: DataFrame, is_grouped: str, group_key: str, agg_expr: str
) -> DataFrame:
    """Unpack all ungrouped rows, plus one row per group as selected by ``agg_expr``.

    The string arguments are SQL expressions. Partial aggregation runs before the shuffle, so even
    a heavily skewed group shuffles only one row per task.
    """
    ungrouped = rows.filter(f"NOT ({is_grouped})").select("row")
    deduplicated = (
        rows.filter(is_grouped)
        .groupBy(expr(group_key))
        .agg(expr(f"{agg_expr} AS chosen"))
    )
    return ungrouped.union(deduplicated.select("chosen")).select("row.*")


def number_copies(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, content, copy, text`` for each row; the first three form a unique key.

    ``content`` is a hash that distinguishes texts with the same ID, and ``copy`` is a zero-based
    index among rows with the same ID and text. Nulls are treated as ordinary values, other columns
    are ignored, and empty input gives empty output. Duplicates are counted before the shuffle.
    """
    copy_counts = docs.groupBy("doc_id", "text").agg(expr("count(*) AS copies"))
    fits_one_task = col("copies") <= COPIES_PER_TASK
    chunk_starts_sql = f"explode(sequence(0L, copies - 1, {COPIES_PER_TASK})) AS first"
    skewed_chunks = (
        copy_counts.filter(~fits_one_task)
        .selectExpr("*", chunk_starts_sql)
        .repartition("doc_id", "first")
    )
    return (
        copy_counts.filter(fits_one_task)
        .selectExpr("*", "0L AS first")
        .union(skewed_chunks)
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS content",
            f"explode(sequence(first, least(first + {COPIES_PER_TASK}, copies) - 1)) AS copy",
            "text",
        )
    )
