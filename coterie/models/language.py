"""Predict an account's language from its neighbors and its community.

The model uses hierarchical Dirichlet smoothing. The global language distribution is the prior for
each community's distribution, which is in turn the prior for the distribution among an account's
neighbors. Each count excludes the account itself, so a single fit yields exact leave-one-out
predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode_outer, expr, lit

from coterie.functions.numbers import double
from coterie.operators.graph import symmetrize_edges, neighbor_counts
from coterie.plans.joins import lookup
from coterie.plans.ordering import top_per_group
from coterie.plans.scratch import save

# Leaving an account out demotes only its own language, so the best is always among the top two.
NUM_CANDIDATES = 2
# A vote has weight 0.5 at 100 neighbors. The decimal type keeps it above 0 for any 64-bit neighbor
# count and makes sums, and therefore ties, exact.
VOTE_WEIGHT = "CAST(1 / (1 + neighbors / 100) AS DECIMAL(25, 24))"


def predict_language(
    accounts: DataFrame,
    pairs: DataFrame,
    membership: DataFrame,
    *,
    community_weight: float = 2.0,
    overall_weight: float = 1.0,
) -> DataFrame:
    """Return ``id, known_language, predicted_language, confidence`` for every account.

    ``community_weight`` is the pseudocount of the community prior, in neighbors, and
    ``overall_weight`` is the pseudocount of the global prior, in members. A hub's language says
    little about its followers, so an account's vote weight decreases with its degree.
    ``confidence`` is the probability the model assigns to the predicted language.
    """
    saved = save(
        accounts.selectExpr("id", "nullif(language, '') AS known_language").join(
            membership, "id", "left"
        ),
        "speakers",
        accounts="greatest(count(*), 1)",
    )
    members = saved.rows
    labelled = members.withColumnRenamed("known_language", "language").dropna(
        subset="language"
    )
    global_counts = labelled.groupBy("language").agg(expr("count(*) AS overall"))
    community_counts = labelled.groupBy("community", "language").agg(
        expr("count(*) AS in_team")
    )
    prior = double(overall_weight / saved.metrics["accounts"])

    rank_order = [expr(f"in_team + {prior} * overall").desc(), desc("language")]
    top_by_community = top_per_group(
        lookup(community_counts, global_counts, "language"),
        "community",
        rank_order,
        NUM_CANDIDATES,
        "place",
    )
    top_global = global_counts.orderBy(desc("overall"), desc("language")).take(
        NUM_CANDIDATES
    )
    global_candidates = array(*(lit(row.language) for row in top_global)).cast(
        "array<string>"
    )
    voters = labelled.join(neighbor_counts(pairs), "id").selectExpr(
        "id AS neighbor", "language", f"{VOTE_WEIGHT} AS votes"
    )
    votes = lookup(symmetrize_edges(pairs), voters, "neighbor")
    candidates = (
        votes.select("id", "language", "votes")
        .union(
            lookup(members, top_by_community, "community").selectExpr(
                "id", "language", "0"
            )
        )
        .union(members.select("id", explode_outer(global_candidates), lit(0)))
        .groupBy("id", "language")
        .agg(expr("double(sum(votes)) AS votes"))
    )

    community_sizes = community_counts.groupBy("community").agg(
        expr("sum(in_team) AS team_size")
    )
    enriched = lookup(
        candidates, lookup(members, community_sizes, "community", "left"), "id"
    )
    enriched = lookup(enriched, community_counts, ["community", "language"], "left")
    enriched = lookup(enriched, global_counts, "language", "left")
    self_count = "int(language <=> known_language)"
    community_share = f"""(coalesce(in_team - {self_count}, 0) + {prior} * coalesce(overall - {self_count}, 0))
        / (coalesce(team_size - int(known_language IS NOT NULL), 0) + {double(overall_weight)})"""
    support = f"votes + {double(community_weight)} * {community_share}"
    return (
        enriched.groupBy("id", "known_language")
        .agg(
            expr(f"max(struct({support} AS support, language)) AS best"),
            expr(f"sum(votes) + {double(community_weight)} AS all_support"),
        )
        .selectExpr(
            "id",
            "known_language",
            "best.language AS predicted_language",
            "best.support / all_support AS confidence",
        )
    )


def accuracy_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of the predictions and of a majority-class baseline."""
    by_language = (
        predictions.dropna(subset="known_language")
        .groupBy("known_language")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(predicted_language = known_language) AS hits"),
        )
    )
    metrics = by_language.selectExpr(
        "coalesce(sum(n), 0) AS labelled",
        "sum(hits) / sum(n) AS accuracy",
        "max(n) / sum(n) AS commonest_language_accuracy",
    )
    return metrics.first().asDict()
