"""Predefined queries over a folder of social network tables.

Each query takes a SparkSession and the input folder; :mod:`coterie.sources.tables` lists the
tables. Queries that write tables or metrics also take an ``output`` folder, which defaults to a new
folder in the session's checkpoint directory.

Where a query can be expressed in plain SQL, ``sql/<name>.sql`` provides an independent reference
implementation in DuckDB's dialect, which the tests compare the query against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from coterie.queries import (
    detection,
    exports,
    graph,
    labellings,
    profiles,
    saved_runs,
)

SQL_FOLDER = files(__package__) / "sql"
MODULES = (
    exports,
    graph,
    labellings,
    detection,
    saved_runs,
    profiles,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference statement for query ``name``, or None if it has none."""
    sql_file = SQL_FOLDER / f"{name}.sql"
    return (
        with_common_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_common_views(statement: str) -> str:
    """Prepend the shared view definitions to a DuckDB ``statement``."""
    return f"{(SQL_FOLDER / 'common_views.sql').read_text('utf-8')}SELECT * FROM (\n{statement})"
