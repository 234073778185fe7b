"""Tests for held-out model accuracy and label leakage."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coterie.models import language, outcomes
from coterie.queries import with_common_views
from coterie.sources.tables import Tables
from tests.support import connect_duckdb, get_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_common_views(sql)).fetchall()


def read_held_out_report(output_dir):
    return json.loads((output_dir / "held_out.json").read_text())


@pytest.mark.parametrize(
    ("predict", "column", "altered"),
    [
        (language.predict_language, "language", "IF(language = 'EN', 'DE', 'EN')"),
        (outcomes.predict_dead_accounts, "dead_account", "1 - dead_account"),
        (outcomes.predict_views, "views", "views * 1000 + 1000000"),
    ],
)
def test_account_label_does_not_leak_into_own_prediction(
    spark, predict, column, altered
):
    tables = Tables(spark, get_data_dir("sf0.001"))
    accounts = tables.accounts()
    pairs = tables.friend_pairs()
    teams = tables.teams()
    account_id = accounts.dropna().join(teams, "id").agg(F.max("id")).first()[0]
    perturbed_accounts = accounts.withColumn(
        column, expr(f"IF(id = {account_id}, {altered}, {column})")
    )
    before, after = (
        predict(df, pairs, teams).filter(f"id = {account_id}").first()
        for df in (accounts, perturbed_accounts)
    )
    assert before[1] != after[1]
    assert before[2:] == pytest.approx(after[2:], abs=1e-9)


def test_vote_weight_decreases_with_degree_and_stays_positive(spark):
    degrees = spark.range(19).selectExpr("bigint(pow(10, id)) AS neighbors")
    weights = [
        weight for (weight,) in degrees.selectExpr(language.VOTE_WEIGHT).collect()
    ]
    assert weights == sorted(set(weights), reverse=True) and weights[-1] > 0
