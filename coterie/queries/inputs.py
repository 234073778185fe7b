"""Input and output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie import files
from coterie.jobs.output import Output
from coterie.operators.profile import attach_attributes
from coterie.plans.scratch import new_shared_path
from coterie.sources.tables import Tables


def resolve_output(spark: SparkSession, folder: str | None) -> Output:
    """Return an ``Output`` for ``folder``, defaulting to a new folder in shared storage."""
    return Output(spark, folder or new_shared_path(spark, "output"))


def resolve_job_root(spark: SparkSession, folder: str | None, job_name: str) -> str:
    """Return a streaming job's root folder, which must be empty or belong to the same job."""
    root = folder or new_shared_path(spark, "output")
    if not files.exists(spark, marker_path := f"{root}/_{job_name}"):
        resolve_output(spark, root)
        files.write_text(spark, marker_path, "")
    return root


def team_accounts(tables: Tables, *columns: str) -> DataFrame:
    """Return the team members that have an account, with the given attributes (default: all)."""
    return attach_attributes(tables.teams(), tables.accounts(*columns))
