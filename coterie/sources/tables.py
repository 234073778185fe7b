"""The typed tables of a social network, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.accounts import ATTRIBUTES, get_latest_accounts
from coterie.operators.graph import neighbor_pairs, filter_valid_edges

# Explicit schemas avoid a schema inference job per table and fail fast if a column changes.
SCHEMAS = {
    "friendships": "numeric_id_1 bigint, numeric_id_2 bigint",
    "interactions": "src bigint, dst bigint, weight double",
    "accounts": (
        "record_id bigint, numeric_id bigint, views bigint, mature int, life_time bigint,"
        " created_at date, updated_at date, dead_account int, language string, affiliate int"
    ),
    "team_members": "numeric_id bigint, team_id bigint, former_team_id bigint",
    "friendship_changes": (
        "change_id bigint, numeric_id_1 bigint, numeric_id_2 bigint, change_kind string,"
        " changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "edge_lines": "line_pos bigint, line string",
    "account_lines": "line_pos bigint, line string",
    "level_lines": "folder string, shard string, line string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
}


@dataclass(frozen=True)
class Tables:
    """Reads the ``<folder>/<name>.parquet`` tables, raw or in the schemas the operators expect."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def friendship_rows(self) -> DataFrame:
        """Return all friendship rows as ``src, dst``, including those with null endpoints."""
        return self.read("friendships").toDF("src", "dst")

    def friendships(self) -> DataFrame:
        """Return the friendships as edges of weight 1, including duplicates and self-loops."""
        return filter_valid_edges(self.friendship_rows())

    def friend_pairs(self) -> DataFrame:
        """Return the distinct pairs of friends."""
        return neighbor_pairs(self.friendships())

    def interactions(self) -> DataFrame:
        """Return the interactions that are valid weighted edges."""
        return filter_valid_edges(self.read("interactions"))

    def account_ids(self) -> DataFrame:
        """Return the ``id`` of every account record, without deduplicating."""
        return self.read("accounts").selectExpr("numeric_id AS id")

    def accounts(self, *columns: str) -> DataFrame:
        """Return ``id`` and the given attributes (default: all) of each account's latest record."""
        return get_latest_accounts(self.read("accounts"), columns or ATTRIBUTES)

    def team_labels(self, column: str = "team_id") -> DataFrame:
        """Return ``id, community`` per listed account; ``community`` is null if it has no team."""
        return self.read("team_members").selectExpr(
            "numeric_id AS id", f"{column} AS community"
        )

    def teams(self, column: str = "team_id") -> DataFrame:
        """Return ``id, community`` for the accounts that have a team."""
        return self.team_labels(column).filter("community IS NOT NULL")
