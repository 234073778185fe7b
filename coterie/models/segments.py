"""Cluster communities into segments with k-means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from coterie.functions.numbers import double
from coterie.plans.scratch import save

FLAG_SHARE_COLUMNS = {
    "mature": "mature_share",
    "affiliate": "affiliate_share",
    "dead_account": "dead_share",
}


def flag_shares(
    members: DataFrame, flags: Mapping[str, str] = FLAG_SHARE_COLUMNS
) -> DataFrame:
    """Return ``community`` and the fraction of all its members with each flag set to 1."""
    shares = [
        expr(f"count_if({flag} = 1) / count(*) AS {name}")
        for flag, name in flags.items()
    ]
    return members.groupBy("community").agg(*shares)


def segment_profiles(
    profiles: DataFrame, columns: Sequence[str], *, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``segment``, each row's k-means cluster using ``columns`` as features.

    Segments are numbered from 0 in sorted centroid order.
    """
    saved = save(profiles, "profiles", rows="count(*)")
    if not saved.metrics["rows"]:
        return saved.rows.withColumn("segment", lit(0))
    # Small communities often share a feature vector, so deduplicate and weight by count.
    points = saved.rows.groupBy(*columns).count()
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=1e-3
    ).fit(points.withColumn("features", array_to_vector(array(*columns))))
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {double(value)}, 2)"
            for name, value in zip(columns, centroid)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    )
    nearest = f"array_position(array({distances}), array_min(array({distances})))"
    return saved.rows.selectExpr("*", f"int({nearest} - 1) AS segment")


def describe_segments(segmented: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``size`` and the means of ``columns`` for each segment."""
    means = [avg(name).alias(name) for name in columns]
    return segmented.groupBy("segment").agg(expr("count(*) AS size"), *means)
