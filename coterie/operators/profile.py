"""Community profiling based on member attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit, xxhash64

from coterie.operators.graph import neighbor_counts
from coterie.operators.state import intra_community_edges
from coterie.plans.joins import lookup, lookup_endpoints
from coterie.plans.ordering import top_per_group, with_prefix_sums


def attach_attributes(
    membership: DataFrame, vertices: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Inner join members to their attributes on ``id``, dropping ids missing from either side."""
    return lookup(
        membership, vertices.select("id", *columns) if columns else vertices, "id"
    )


def community_sizes(members: DataFrame) -> DataFrame:
    """Count the members of each community, returning ``community, size``."""
    return members.groupBy("community").agg(expr("count(*) AS size"))


def with_sizes(membership: DataFrame) -> DataFrame:
    """Add the ``size`` of each member's community."""
    members_with_size = lookup(membership, community_sizes(membership), "community")
    return members_with_size.select(*membership.columns, "size")


def rank_sizes(sizes: DataFrame) -> DataFrame:
    """Add ``size_rank`` and ``cumulative_share`` to rows of ``community, size``.

    Equal sizes share a rank. ``cumulative_share`` is the fraction of all members that belong to
    communities of this size or larger.
    """
    histogram = sizes.groupBy("size").agg(expr("count(*) AS communities"))
    cumulative_counts = with_prefix_sums(
        histogram.selectExpr(
            "*", "size * communities AS members", f"{2**63 - 1} - size AS place"
        ),
        "place",
        {"communities": "larger", "members": "in_larger"},
    ).withColumn("everyone", histogram.selectExpr("sum(size * communities)").scalar())
    return lookup(sizes, cumulative_counts, "size").selectExpr(
        "community",
        "size",
        "larger + 1 AS size_rank",
        "(in_larger + members) / everyone AS cumulative_share",
    )


def attribute_counts(members: DataFrame, column: str) -> DataFrame:
    """Return ``community, <column>, members``. Null is counted as a separate value."""
    return members.groupBy("community", column).agg(expr("count(*) AS members"))


def with_percent(
    counts: DataFrame, group_columns: Sequence[str] = ("community",)
) -> DataFrame:
    """Add each group's ``size`` and each row's integer ``percent`` of it, rounded down."""
    sizes = counts.groupBy(*group_columns).agg(expr("sum(members) AS size"))
    return lookup(counts, sizes, group_columns).select(
        *counts.columns, "size", expr("members * 100 DIV size AS percent")
    )


def attribute_shares(members: DataFrame, column: str) -> DataFrame:
    """Return ``community, <column>, members, size, percent``."""
    return with_percent(attribute_counts(members, column))


def attribute_distribution(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the value distributions of several attributes in one pass over the members.

    Returns ``community, attribute, value, members, size, percent``, with values cast to strings.
    """
    string_attrs = members.select(
        "community", *(col(name).cast("string") for name in columns)
    )
    counts = (
        string_attrs.unpivot("community", list(columns), "attribute", "value")
        .groupBy("community", "attribute", "value")
        .agg(expr("count(*) AS members"))
    )
    return with_percent(counts, ["community", "attribute"])


def community_medians(members: DataFrame, column: str) -> DataFrame:
    """Return ``community, median``: the exact median of a column of non-negative integers.

    Spark's ``median`` buffers all values of a group in one task. This instead derives the median
    from each community's histogram using bounded windows.
    """
    values = members.select("community", col(column).alias("value")).filter(
        "value >= 0"
    )
    histogram = values.groupBy("community", "value").agg(expr("count(*) AS members"))
    totals = histogram.groupBy("community").agg(expr("sum(members) AS size"))
    cumulative_counts = with_prefix_sums(
        histogram, "value", {"members": "below"}, ["community"]
    )
    return (
        lookup(cumulative_counts, totals, "community")
        .filter("size BETWEEN 2 * below AND 2 * (below + members)")
        .groupBy("community")
        .agg(expr("avg(value) AS median"))
    )


def account_summary(members: DataFrame) -> DataFrame:
    """Aggregate views, lifetimes and dates per community. Negative values are treated as null."""
    cleaned_members = members.withColumns(
        {
            name: expr(f"IF({name} >= 0, {name}, NULL)")
            for name in ("views", "life_time")
        }
    )
    summary = cleaned_members.groupBy("community").agg(
        expr("count(*) AS size"),
        expr("sum(views) AS total_views"),
        expr("max(views) AS max_views"),
        expr("avg(life_time) AS mean_life_time"),
        expr("min(created_at) AS first_created"),
        expr("max(updated_at) AS last_updated"),
    )
    return summary.join(
        community_medians(members, "views"), "community", "left"
    ).selectExpr(
        "community",
        "size",
        "total_views",
        "max_views",
        "median AS median_views",
        "mean_life_time",
        "first_created",
        "last_updated",
    )


def language_purity(members: DataFrame) -> DataFrame:
    """Compute each community's most common language and its language entropy.

    Returns ``community, speakers, languages, top_language, top_share, entropy`` over the members
    with a language. Entropy is in bits; ties go to the first language in code point order.
    """
    entropy_sql = "log2(sum(members)) - sum(members * log2(members)) / sum(members)"
    return (
        attribute_counts(members.filter("language <> ''"), "language")
        .groupBy("community")
        .agg(
            expr("sum(members) AS speakers"),
            expr("count(*) AS languages"),
            expr("min(struct(-members, language)).language AS top_language"),
            expr("max(members) / sum(members) AS top_share"),
            expr(f"IF(count(*) = 1, 0, {entropy_sql}) AS entropy"),
        )
    )


def language_enrichment(members: DataFrame) -> DataFrame:
    """Compare each community's language counts with those expected in a same-size random sample.

    Returns ``community, language, members, expected, lift, z_score``. The z-score is
    hypergeometric, and null where the variance is zero.
    """
    counts = attribute_counts(members.filter("language <> ''"), "language")
    sizes = counts.groupBy("community").agg(expr("double(sum(members)) AS size"))
    language_totals = counts.groupBy("language").agg(
        expr("double(sum(members)) AS speakers")
    )
    variance_sql = (
        "expected * (1 - speakers / everyone) * (everyone - size) / (everyone - 1)"
    )
    return (
        lookup(lookup(counts, sizes, "community"), language_totals, "language")
        .withColumn("everyone", counts.selectExpr("double(sum(members))").scalar())
        .selectExpr("*", "size * speakers / everyone AS expected")
        .selectExpr(
            "community",
            "language",
            "members",
            "expected",
            "members / expected AS lift",
            f"IF(everyone IN (size, speakers), NULL, (members - expected) / sqrt({variance_sql}))"
            " AS z_score",
        )
    )


def language_mixing(
    pairs: DataFrame, accounts: DataFrame, membership: DataFrame
) -> DataFrame:
    """Count pairs by endpoint languages: ``language_a, language_b, pairs, inner_pairs``."""
    account_languages = accounts.select("id", "language").filter("language <> ''")
    return (
        lookup_endpoints(pairs, account_languages.join(membership, "id", "left"))
        .selectExpr(
            "least(src_language, dst_language) AS language_a",
            "greatest(src_language, dst_language) AS language_b",
            "src_community = dst_community AS is_inner",
        )
        .groupBy("language_a", "language_b")
        .agg(expr("count(*) AS pairs"), expr("count_if(is_inner) AS inner_pairs"))
    )


def top_members(
    pairs: DataFrame, membership: DataFrame, accounts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each community's ``top_n`` members by intra-community degree, then by views.

    The columns are ``community, place, id, inner_neighbors`` and the other columns of ``accounts``.
    """
    internal_degrees = neighbor_counts(intra_community_edges(pairs, membership))
    members = (
        membership.join(internal_degrees, "id", "left")
        .join(accounts, "id", "left")
        .withColumn("inner_neighbors", expr("coalesce(neighbors, 0)"))
    )
    sort_keys = [desc("inner_neighbors"), desc_nulls_last("views"), "id"]
    return top_per_group(members, "community", sort_keys, top_n, "place").select(
        "community", "place", "id", "inner_neighbors", *accounts.drop("id").columns
    )


def sample_members(
    membership: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` members per community: ``community, draw, id, size``.

    Members are ordered by a seeded hash, so the sample is uniform and deterministic.
    """
    sort_keys = [xxhash64(lit(seed), "community", "id"), "id"]
    sample = top_per_group(membership, "community", sort_keys, sample_size, "draw")
    sample_with_size = sample.join(community_sizes(membership), "community")
    return sample_with_size.select("community", "draw", "id", "size")
