"""Queries that profile and compare teams by their members' account attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import compare, profile, quality
from coterie.operators.accounts import CATEGORIES
from coterie.queries.inputs import team_accounts
from coterie.sources.tables import Tables


def attach_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each team member to the attributes of its latest account record."""
    return team_accounts(Tables(spark, folder))


def community_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the teams by size and report the share of members in the largest teams."""
    tables = Tables(spark, folder)
    members = tables.teams().join(tables.account_ids().distinct(), "id")
    return profile.rank_sizes(profile.community_sizes(members))


def attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each team's members by language."""
    return profile.attribute_counts(
        team_accounts(Tables(spark, folder), "language"), "language"
    )


def attribute_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's categorical attribute distributions as counts and integer percentages."""
    return profile.attribute_distribution(
        team_accounts(Tables(spark, folder), *CATEGORIES), CATEGORIES
    )


def community_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise account views, lifetimes and dates for each team."""
    columns = ("views", "life_time", "created_at", "updated_at")
    return profile.account_summary(team_accounts(Tables(spark, folder), *columns))


def community_language_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's dominant language and language purity."""
    return profile.language_purity(team_accounts(Tables(spark, folder), "language"))


def language_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Find the languages that are over- or underrepresented in each team relative to chance."""
    return profile.language_enrichment(team_accounts(Tables(spark, folder), "language"))


def attribute_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the friendship graph's modularity when grouped by each categorical attribute."""
    tables = Tables(spark, folder)
    accounts = tables.accounts(*CATEGORIES)
    return quality.attribute_modularity(tables.friendships(), accounts, CATEGORIES)


def language_mixing_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and within-team friendships for each pair of languages."""
    tables = Tables(spark, folder)
    accounts = tables.accounts("language")
    return profile.language_mixing(tables.friend_pairs(), accounts, tables.teams())


def partition_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the teams agree with the former teams and with language."""
    tables = Tables(spark, folder)
    team_members = tables.read("team_members").withColumnRenamed("team_id", "community")

    def compute_agreement(members: DataFrame, column: str) -> DataFrame:
        metrics = compare.partition_agreement(members, column)
        return metrics.selectExpr(f"'{column}' AS compared_with", "*")

    return compute_agreement(team_members, "former_team_id").unionByName(
        compute_agreement(team_accounts(tables, "language"), "language")
    )


def community_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Match each former team to its successor to identify stable, split and dissolved teams."""
    labels = (
        Tables(spark, folder)
        .read("team_members")
        .toDF("id", "community", "former_community")
    )
    return compare.community_drift(labels)


def community_top_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most connected members of each team, with their views and language."""
    tables = Tables(spark, folder)
    accounts = tables.accounts("views", "language")
    return profile.top_members(tables.friend_pairs(), tables.teams(), accounts)


def sample_community_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of ten members per team for manual review."""
    return profile.sample_members(Tables(spark, folder).teams())
