"""Streaming upsert of account records into the vertex table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coterie.operators.accounts import ATTRIBUTES, latest_record_agg
from coterie.sources.batches import BatchTable, SeenIds
from coterie.sources.tables import SCHEMAS
from coterie.streaming.job import StreamJob


class AccountUpsert(StreamJob):
    """Maintains the latest record per account, regardless of batching or arrival order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self._seen = SeenIds(spark, f"{root}/seen", "record_id")
        self.accounts = BatchTable(
            spark,
            f"{root}/accounts",
            f"{SCHEMAS['accounts']}, records bigint, min_language string, max_language string",
            _merge_accounts,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch of records, skipping those already merged under any batch id."""
        with self._seen.admit(batch, batch_id) as new_records:
            updates = new_records.selectExpr(
                "*",
                "1L AS records",
                "language AS min_language",
                "language AS max_language",
            )
            self.accounts.merge_batch(updates, batch_id)

    def result(self) -> DataFrame:
        """Return the latest records with a ``records`` count and a ``language_conflict`` flag."""
        return self.accounts.read().selectExpr(
            "numeric_id",
            "record_id",
            *ATTRIBUTES,
            "records",
            "NOT min_language <=> max_language AS language_conflict",
        )


def _merge_accounts(rows: DataFrame) -> DataFrame:
    # Min and max detect language conflicts and, unlike a distinct count, merge across batches.
    return (
        rows.groupBy("numeric_id")
        .agg(
            latest_record_agg(["record_id", *ATTRIBUTES]).alias("newest"),
            expr("sum(records) AS records"),
            expr("min(min_language) AS min_language"),
            expr("max(max_language) AS max_language"),
        )
        .select("*", "newest.*")
    )
