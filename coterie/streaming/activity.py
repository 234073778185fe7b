"""Daily counts of each community's added and removed friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coterie.operators.changes import valid_changes
from coterie.operators.state import label_endpoints
from coterie.sources.batches import BatchTable, SeenIds, summing
from coterie.streaming.job import StreamJob

COUNT_CONDITIONS = {
    "inner_adds": "is_inner AND is_add",
    "inner_removes": "is_inner AND NOT is_add",
    "outer_adds": "NOT is_inner AND is_add",
    "outer_removes": "NOT is_inner AND NOT is_add",
}


class CommunityActivity(StreamJob):
    """Counts a stream of friendship changes by event date and community.

    Each change is counted exactly once, even if it arrives late or is duplicated. A cross-community
    change counts for both communities. A vertex missing from ``membership`` is treated as a
    singleton community.
    """

    def __init__(self, membership: DataFrame, root: str) -> None:
        super().__init__(root)
        spark = membership.sparkSession
        self._membership = membership
        self._seen = SeenIds(spark, f"{root}/seen", "change_id")
        self.activity = BatchTable(
            spark,
            f"{root}/activity",
            "day date, community bigint, "
            + ", ".join(f"{name} bigint" for name in COUNT_CONDITIONS),
            summing(COUNT_CONDITIONS, by=["day", "community"]),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch's valid changes and merge them into the daily counts."""
        with self._seen.admit(valid_changes(batch), batch_id) as new_changes:
            counts = (
                label_endpoints(new_changes, self._membership)
                .selectExpr(
                    "to_date(changed_at) AS day",
                    "explode(array_distinct(array(src_community, dst_community))) AS community",
                    "src_community = dst_community AS is_inner",
                    "is_add",
                )
                .selectExpr(
                    "*",
                    *(
                        f"int({cond}) AS {name}"
                        for name, cond in COUNT_CONDITIONS.items()
                    ),
                )
            )
            self.activity.merge_batch(counts, batch_id)

    def result(self) -> DataFrame:
        """Return ``day, community, inner_adds, inner_removes, outer_adds, outer_removes``."""
        return self.activity.read()
