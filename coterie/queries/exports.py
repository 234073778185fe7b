"""Queries that restore the archived CSV exports to text files and load them as regular exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.jobs.load import load_accounts, load_edges
from coterie.queries.inputs import resolve_output
from coterie.sources import exports
from coterie.sources.archives import restore_export
from coterie.sources.tables import Tables


def read_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the edge export into a typed table, quarantining malformed lines."""
    path = restore_export(Tables(spark, folder).read("edge_lines"))
    return load_edges(path, resolve_output(spark, output))


def read_vertices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the account export into a typed table, quarantining lines without an id."""
    path = restore_export(Tables(spark, folder).read("account_lines"))
    return load_accounts(path, resolve_output(spark, output)).withColumnRenamed(
        "id", "numeric_id"
    )


def read_attributes_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language from each line of the account export, keyed by line number."""
    path = restore_export(Tables(spark, folder).read("account_lines"), in_order=True)
    return exports.read_attributes_by_position(spark, path)
