"""Readers for the edge and account CSV exports.

The ``classify`` functions accept any batch or streaming DataFrame with a ``line`` column. They
parse each line into typed columns and add a ``status``, so malformed lines can be quarantined
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, startswith, when

from coterie.functions.parsing import split_fields, typed_field
from coterie.plans.ordering import number_file_lines

GOOD, HEADER, BAD = "good", "header", "bad"

# Export schemas, in file column order. A line starting with the first column name is a header.
EDGE_FIELDS = {"numeric_id_1": "bigint", "numeric_id_2": "bigint"}
ACCOUNT_FIELDS = {
    "views": "bigint",
    "mature": "int",
    "life_time": "bigint",
    "created_at": "string",
    "updated_at": "string",
    "numeric_id": "bigint",
    "dead_account": "int",
    "language": "string",
    "affiliate": "int",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``line`` column. Supports LF and CRLF line endings."""
    return as_lines(spark.read.text(path, lineSep="\n"))


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``value`` from an LF-delimited text source as ``line``, stripping a trailing CR."""
    return text_df.selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )


def filter_by_status(classified: DataFrame, status: str) -> DataFrame:
    """Filter classified lines to the given status and drop the ``status`` column."""
    return classified.filter(f"status = '{status}'").drop("status")


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src, dst, weight, status``. A valid line starts with two 64-bit integers."""
    classified = _classify(lines, EDGE_FIELDS, required=list(EDGE_FIELDS))
    return classified.selectExpr(
        *lines.columns,
        "numeric_id_1 AS src",
        "numeric_id_2 AS dst",
        "1D AS weight",
        "status",
    )


def classify_vertex_lines(
    lines: DataFrame,
    fields: Mapping[str, str] = ACCOUNT_FIELDS,
    id_field: str = "numeric_id",
) -> DataFrame:
    """Add ``id``, the other ``fields``, ``complete`` and ``status``.

    A valid line has a parseable id; any other missing or malformed field becomes null. A line is
    ``complete`` if all of its fields are non-null.
    """
    attribute_columns = [f"`{name}`" for name in fields if name != id_field]
    is_complete = " AND ".join(f"`{name}` IS NOT NULL" for name in fields)
    return _classify(lines, fields, required=[id_field]).selectExpr(
        *lines.columns,
        f"`{id_field}` AS id",
        *attribute_columns,
        f"{is_complete} AS complete",
        "status",
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Return the valid lines of an edge export as ``src, dst, weight``."""
    return filter_by_status(classify_edge_lines(read_lines(spark, path)), GOOD).drop(
        "line"
    )


def read_vertices(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str] = ACCOUNT_FIELDS,
    id_field: str = "numeric_id",
) -> DataFrame:
    """Return the valid lines of a vertex export as ``id``, the other fields and ``complete``."""
    classified = classify_vertex_lines(read_lines(spark, path), fields, id_field)
    return filter_by_status(classified, GOOD).drop("line")


def read_attributes_by_position(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] = ("language",),
    fields: Mapping[str, str] = ACCOUNT_FIELDS,
) -> DataFrame:
    """Return ``id`` and ``columns``, where ``id`` is the 0-based line index after the first line.

    ``path`` is a single file or a folder of consecutive part files. Lines with too few fields for
    ``columns`` are dropped but still count towards the numbering.
    """
    positions = {name: list(fields).index(name) for name in columns}
    min_fields = max(positions.values()) + 1
    field_exprs = [
        f"{typed_field('_fields', position, fields[name])} AS `{name}`"
        for name, position in positions.items()
    ]
    parsed = (
        read_lines(spark, path)
        .selectExpr(f"{split_fields('line', min_fields)} AS _fields")
        .selectExpr(f"size(_fields) >= {min_fields} AS _fits", *field_exprs)
    )
    numbered = number_file_lines(parsed).filter("line_number > 0 AND _fits")
    return numbered.select(expr("line_number - 1 AS id"), *columns)


def last_values_by_id(lines: DataFrame, column: str, order_column: str) -> DataFrame:
    """Return ``id, <column>`` with each account's last non-null value by ``order_column``."""
    valid_rows = filter_by_status(classify_vertex_lines(lines), GOOD).dropna(
        subset=column
    )
    return valid_rows.groupBy("id").agg(max_by(column, order_column).alias(column))


def _classify(
    lines: DataFrame, fields: Mapping[str, str], required: list[str]
) -> DataFrame:
    # Explode a single-element array so downstream filters don't re-evaluate the split per field.
    split = lines.selectExpr(
        "*", f"explode(array({split_fields('line', len(fields))})) AS _fields"
    )
    field_exprs = [
        f"{typed_field('_fields', position, sql_type)} AS `{name}`"
        for position, (name, sql_type) in enumerate(fields.items())
    ]
    is_valid = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required))
    is_header = startswith("line", lit(next(iter(fields))))
    status = when(is_header, HEADER).when(is_valid, GOOD).otherwise(BAD)
    return split.selectExpr(*lines.columns, *field_exprs).withColumn("status", status)
