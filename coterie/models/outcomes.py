"""Predict numeric or binary account outcomes from network features.

Accounts are hashed into cross-validation folds. To prevent label leakage, each fold is scored by
a model trained without its labels, which are also excluded from the neighbor and community
features of the training rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coterie.models.linear import Family, LinearModel, fit_linear
from coterie.operators.graph import symmetrize_edges, neighbor_counts
from coterie.plans.concurrency import map_concurrently
from coterie.plans.joins import lookup
from coterie.plans.scratch import save

NUM_FOLDS = 4

LOG_VIEWS = "IF(views >= 0, log1p(views), NULL)"
COMMON_FEATURES = {
    "mature": "IF(mature IN (0, 1), mature, NULL)",
    "affiliate": "IF(affiliate IN (0, 1), affiliate, NULL)",
    "created": "datediff(created_at, DATE '2020-01-01') / 3650",
}


def predict_dead_accounts(
    accounts: DataFrame, pairs: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return ``id, label, score`` with the held-out probability that each account is abandoned.

    ``updated_at`` and ``life_time`` are excluded because they would leak the label.
    """
    label = "IF(dead_account IN (0, 1), dead_account, NULL)"
    base_features = COMMON_FEATURES | {"log_views": LOG_VIEWS}
    scored = cross_val_predict(
        accounts, pairs, membership, label, base_features, "binomial"
    )
    return scored.withColumnRenamed("prediction", "score")


def predict_views(
    accounts: DataFrame, pairs: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return ``id, log_views, predicted_log_views``, with views as ``ln(1 + views)``."""
    base_features = COMMON_FEATURES | {
        "dead": "IF(dead_account IN (0, 1), dead_account, NULL)",
        "log_life_time": "IF(life_time >= 0, log1p(life_time), NULL)",
    }
    scored = cross_val_predict(
        accounts, pairs, membership, LOG_VIEWS, base_features, "gaussian"
    )
    return scored.toDF("id", "log_views", "predicted_log_views")


def cross_val_predict(
    accounts: DataFrame,
    pairs: DataFrame,
    membership: DataFrame,
    label: str,
    base_features: Mapping[str, str],
    family: Family,
) -> DataFrame:
    """Return ``id, label, prediction`` with an out-of-fold prediction for every account.

    ``label`` and the values of ``base_features`` are nullable SQL expressions over ``accounts``.
    The model also uses the account's degree, its neighbors' mean log degree, its community's
    size, and the mean labels of its neighbors and its community.
    """
    account_features = accounts.selectExpr(
        "id",
        f"int(pmod(xxhash64(id), {NUM_FOLDS})) AS fold",
        f"{label} AS label",
        # Quantize so that sums are exact and subtracting a row's own label leaks nothing.
        f"rint(({label}) * 1024D) / 1024 AS evidence",
        *(f"double({sql}) AS {name}" for name, sql in base_features.items()),
    )
    dataset = save(
        _with_network_features(account_features, pairs, membership), "features"
    ).rows

    def fit_fold(fold: int) -> LinearModel:
        training = dataset.filter(f"label IS NOT NULL AND fold <> {fold}")
        return fit_linear(
            training, "label", _feature_exprs(base_features, hidden_fold=fold), family
        )

    models = map_concurrently(accounts.sparkSession, fit_fold, range(NUM_FOLDS))
    features = {
        f"x{index}": sql
        for index, sql in enumerate(_feature_exprs(base_features, hidden_fold=None))
    }
    cases = [
        f"WHEN {fold} THEN {models[fold].predict(list(features))}"
        for fold in range(NUM_FOLDS)
    ]
    return dataset.selectExpr(
        "id", "label", "fold", *(f"{sql} AS {name}" for name, sql in features.items())
    ).selectExpr("id", "label", f"CASE fold {' '.join(cases)} END AS prediction")


def ranking_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute the area under the ROC curve from ``label, score`` rows."""
    labelled = scored.filter("label IS NOT NULL")
    count, positives = labelled.selectExpr("count(*)", "count_if(label = 1)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if 0 < positives < count else None
    return {"labelled": count, "area_under_roc": auc}


def regression_metrics(
    scored: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute the mean squared error, with the label variance as a baseline."""
    metrics = scored.selectExpr(
        f"count({label_col}) AS labelled",
        f"avg(pow({label_col} - {prediction_col}, 2)) AS mean_squared_error",
        f"var_pop({label_col}) AS label_variance",
    )
    return metrics.first().asDict()


def _with_network_features(
    accounts: DataFrame, pairs: DataFrame, membership: DataFrame
) -> DataFrame:
    vertices = save(
        accounts.join(neighbor_counts(pairs), "id", "full").join(
            membership, "id", "left"
        ),
        "vertices",
    ).rows
    neighbor_stats = (
        lookup(
            symmetrize_edges(pairs),
            vertices.selectExpr("id AS neighbor", "fold", "evidence", "neighbors"),
            "neighbor",
        )
        .groupBy("id")
        .agg(
            expr("avg(ln(neighbors)) AS friend_degree"),
            *_evidence_aggs_by_fold("friend"),
        )
    )
    community_stats = vertices.groupBy("community").agg(
        expr("count(*) AS team_size"), *_evidence_aggs_by_fold("team")
    )
    account_features = vertices.filter("fold IS NOT NULL").join(
        neighbor_stats, "id", "left"
    )
    return lookup(account_features, community_stats, "community", "left")


def _evidence_aggs_by_fold(prefix: str) -> list[Column]:
    return [
        expr(
            f"coalesce({agg}(IF(fold = {fold}, evidence, NULL)), 0) AS {prefix}_{agg}{fold}"
        )
        for agg in ("sum", "count")
        for fold in range(NUM_FOLDS)
    ]


def _feature_exprs(
    base_features: Mapping[str, str], hidden_fold: int | None
) -> list[str]:
    """Return SQL for all features, excluding labels in ``hidden_fold`` and each row's own label."""
    features = [
        "log1p(coalesce(neighbors, 0))",
        "neighbors IS NULL",
        "coalesce(friend_degree, 0)",
        "log1p(coalesce(team_size, 0))",
    ]
    for name in base_features:
        features += [f"coalesce({name}, 0)", f"{name} IS NULL"]
    included_folds = [fold for fold in range(NUM_FOLDS) if fold != hidden_fold]
    for prefix in ("friend", "team"):
        total = " + ".join(f"{prefix}_sum{fold}" for fold in included_folds)
        count = " + ".join(f"{prefix}_count{fold}" for fold in included_folds)
        if prefix == "team":
            total = f"{total} - coalesce(evidence, 0)"
            count = f"{count} - int(label IS NOT NULL)"
        # Shrink the mean towards a prior, which is learned as the second feature's coefficient.
        features += [
            f"coalesce(({total}) / (1 + {count}), 0)",
            f"coalesce(1 / (1 + {count}), 1)",
        ]
    return [f"double({feature})" for feature in features]
