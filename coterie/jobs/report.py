"""Community attribute report for a saved run."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from coterie.jobs.output import Output
from coterie.operators.hierarchy import flatten_hierarchy
from coterie.operators.profile import attach_attributes, attribute_shares
from coterie.plans.ordering import number_file_lines
from coterie.plans.scratch import save
from coterie.sources import exports
from coterie.sources.runs import RunFolder


@dataclass(frozen=True)
class Report:
    """The output tables: ``community, id`` and ``community, <column>, members, size, percent``."""

    membership: DataFrame
    shares: DataFrame


def write_report(
    membership: DataFrame, vertices: DataFrame, column: str, output: Output
) -> Report:
    """Write the ``membership`` table and a ``report`` of each community's ``column`` distribution."""
    members = output.write_table("membership", membership.select("community", "id"))
    shares = attribute_shares(attach_attributes(members, vertices, [column]), column)
    return Report(members, output.write_table("report", shares))


def report_on_run(
    run: RunFolder,
    accounts_path: str,
    output: Output,
    *,
    column: str = "language",
    match: Literal["position", "id"] = "position",
    level: int | None = None,
) -> Report:
    """Write the community report for a saved run at ``level`` (default: the top level).

    ``match`` selects the join key in the account export: the line number after the header, or the
    ``numeric_id`` field. For duplicate ids, the last line is used.
    """
    spark = output.spark
    if match == "position":
        accounts = exports.read_attributes_by_position(spark, accounts_path, (column,))
    elif match == "id":
        lines = number_file_lines(exports.read_lines(spark, accounts_path))
        accounts = exports.last_values_by_id(lines, column, "line_number")
    else:
        raise ValueError(f"match must be 'position' or 'id', not {match!r}")
    hierarchy = save(run.read_hierarchy(), "hierarchy").rows
    return write_report(flatten_hierarchy(hierarchy, level), accounts, column, output)
