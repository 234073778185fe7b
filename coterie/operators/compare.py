"""Compare two labellings of the same vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coterie.plans.joins import lookup


def partition_agreement(members: DataFrame, class_col: str) -> DataFrame:
    """Compute agreement metrics between ``community`` and the classes in ``class_col``.

    Returns one row of ``vertices, communities, classes, purity, nmi, adjusted_rand``, ignoring
    rows where either label is null. Metrics are derived from the contingency table without
    materializing vertex pairs. A metric is null if its denominator is zero.
    """
    contingency = (
        members.select("community", col(class_col).alias("class"))
        .dropna()
        .groupBy("community", "class")
        .agg(expr("count(*) AS n"))
    )
    marginals = contingency.groupingSets(
        [["community"], ["class"]], "community", "class"
    ).agg(
        expr("sum(n) AS n"),
        expr("max(n) AS largest"),
        expr("sum(n * ln(n)) AS cell_information"),
        expr(f"sum({_ordered_pair_count_sql('n')}) AS cell_pairs"),
    )
    community_filter = "FILTER (WHERE class IS NULL)"
    class_filter = "FILTER (WHERE community IS NULL)"
    totals = marginals.selectExpr(
        f"sum(n) {community_filter} AS n",
        "count(community) AS communities",
        "count(class) AS classes",
        f"sum(largest) {community_filter} AS in_largest",
        f"sum(cell_information) {community_filter} AS cell_information",
        f"sum(n * ln(n)) {community_filter} AS community_information",
        f"sum(n * ln(n)) {class_filter} AS class_information",
        f"double(sum(cell_pairs) {community_filter}) AS in_both",
        f"double(sum({_ordered_pair_count_sql('n')}) {community_filter}) AS in_community",
        f"double(sum({_ordered_pair_count_sql('n')}) {class_filter}) AS in_class",
    )
    entropy_sum = "(2 * ln(n) - (community_information + class_information) / n)"
    mutual_info = f"({entropy_sum} - ln(n) + cell_information / n)"
    expected_pairs = (
        f"in_community * try_divide(in_class, double({_ordered_pair_count_sql('n')}))"
    )
    return totals.selectExpr(
        "coalesce(n, 0) AS vertices",
        "communities",
        "classes",
        "in_largest / n AS purity",
        f"""CASE WHEN least(communities, classes) > 1 THEN 2 * {mutual_info} / {entropy_sum}
                 WHEN greatest(communities, classes) > 1 THEN 0 END AS nmi""",
        f"""try_divide(in_both - {expected_pairs}, (in_community + in_class) / 2 - {expected_pairs})
            AS adjusted_rand""",
    )


def community_drift(labels: DataFrame) -> DataFrame:
    """Match each former community to the current one with the highest Jaccard similarity.

    ``labels`` has one row per vertex with ``former_community`` and ``community``, either of which
    may be null. Returns ``former_community, former_size, unassigned, successors, successor,
    shared, jaccard``. Ties go to the larger label.
    """
    contingency = labels.groupBy("former_community", "community").agg(
        expr("count(*) AS shared")
    )
    former_sizes = contingency.groupBy("former_community").agg(
        expr("sum(shared) AS former_size")
    )
    current_sizes = contingency.groupBy("community").agg(expr("sum(shared) AS size"))
    overlaps = lookup(
        lookup(contingency, former_sizes, "former_community"),
        current_sizes,
        "community",
        "left",
    )
    match_sql = (
        "struct(shared / (former_size + size - shared) AS jaccard, community, shared)"
    )
    return (
        overlaps.groupBy("former_community", "former_size")
        .agg(
            expr("sum(IF(community IS NULL, shared, 0)) AS unassigned"),
            expr("count(community) AS successors"),
            expr(f"max(IF(community IS NULL, NULL, {match_sql})) AS best"),
        )
        .selectExpr(
            "former_community",
            "former_size",
            "unassigned",
            "successors",
            "best.community AS successor",
            "coalesce(best.shared, 0) AS shared",
            "coalesce(best.jaccard, 0) AS jaccard",
        )
    )


def _ordered_pair_count_sql(count: str) -> str:
    """Return SQL for n(n - 1) as a decimal; bigint overflows at about three billion vertices."""
    return f"CAST({count} AS decimal(16, 0)) * CAST({count} - 1 AS decimal(16, 0))"
