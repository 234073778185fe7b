"""Deduplicate account records, keeping the latest record for each account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

ATTRIBUTES = (
    "views",
    "mature",
    "life_time",
    "created_at",
    "updated_at",
    "dead_account",
    "language",
    "affiliate",
)
CATEGORIES = ("language", "mature", "affiliate", "dead_account")


def latest_record_agg(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the struct of ``columns`` from the latest record.

    A null ``updated_at`` sorts as oldest. Ties go to the most recently loaded record.
    """
    return max_by(struct(*columns), struct("updated_at", "record_id"))


def get_latest_accounts(
    records: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return ``id`` and ``columns`` from the latest record for each ``numeric_id``."""
    latest = records.groupBy("numeric_id").agg(
        latest_record_agg(columns).alias("newest")
    )
    return latest.selectExpr("numeric_id AS id", "newest.*")
