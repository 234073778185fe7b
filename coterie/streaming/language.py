"""A language report updated incrementally from a stream of account records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from coterie.operators.accounts import latest_record_agg
from coterie.operators.profile import with_percent
from coterie.plans.joins import lookup
from coterie.plans.scratch import save
from coterie.sources.batches import BatchTable, summing
from coterie.streaming.job import StreamJob


class LanguageMix(StreamJob):
    """Maintains each community's language report from its members' latest records.

    Each batch writes the complete report rows of the communities whose counts changed,
    superseding their earlier rows. Languages with no remaining members are dropped.
    """

    def __init__(self, membership: DataFrame, root: str) -> None:
        super().__init__(root)
        spark = membership.sparkSession
        self._membership = membership
        self.members = BatchTable(
            spark,
            f"{root}/members",
            "id bigint, community bigint, updated_at date, record_id bigint, language string",
            _latest_per_member,
        )
        self.report = BatchTable(
            spark,
            f"{root}/report",
            "community bigint, language string, members bigint, size bigint, percent bigint, "
            "batch_id bigint",
            _latest_per_community,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the members whose latest record is in this batch and update the report."""
        records = batch.selectExpr(
            "numeric_id AS id", "updated_at", "record_id", "language"
        )
        incoming = _latest_per_member(lookup(records, self._membership, "id"))
        existing = self.members.read_matching(incoming.select("id")).select(
            "id", struct("updated_at", "record_id", "language").alias("old")
        )
        updates = save(
            incoming.join(existing, "id", "left").filter(
                "old IS NULL OR struct(updated_at, record_id, language) > old"
            ),
            "members",
        )
        added = updates.rows.selectExpr("community", "language", "1 AS members")
        removed = updates.rows.filter("old IS NOT NULL").selectExpr(
            "community", "old.language", "-1"
        )
        # Write the report first. Its deltas are computed from the pre-batch member state, which
        # is then still intact if a failure between the two writes forces a replay.
        self._update_report(_nonzero_counts(added.union(removed)), batch_id)
        self.members.merge_batch(updates.rows, batch_id)
        updates.discard()

    def result(self) -> DataFrame:
        """Return ``community, language, members, size, percent``."""
        return self.report.read().drop("batch_id")

    def _update_report(self, deltas: DataFrame, batch_id: int) -> None:
        existing = self.report.read_matching(deltas.select("community"))
        counts = _nonzero_counts(deltas.union(existing.select(*deltas.columns)))
        saved_counts = save(counts, "counts")
        report_rows = with_percent(saved_counts.rows).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        self.report.merge_batch(report_rows, batch_id)
        saved_counts.discard()


def _latest_per_community(rows: DataFrame) -> DataFrame:
    latest_batches = rows.groupBy("community").agg(expr("max(batch_id) AS batch_id"))
    return lookup(rows, latest_batches, ["community", "batch_id"])


def _latest_per_member(records: DataFrame) -> DataFrame:
    latest = latest_record_agg(["updated_at", "record_id", "language"]).alias("newest")
    return (
        records.groupBy("id", "community")
        .agg(latest)
        .select("id", "community", "newest.*")
    )


def _nonzero_counts(counts: DataFrame) -> DataFrame:
    return summing(["members"], by=["community", "language"])(counts).filter(
        "members <> 0"
    )
