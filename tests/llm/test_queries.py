"""Tests for the built-in corpus queries: output schemas, reference SQL and physical plans."""

from __future__ import annotations

import duckdb
import pytest

from coterie.llm import queries
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_physical_plan,
    recorded_plans,
)

COLUMNS = {
    "token_counts": "n_bytes bigint, n_tokens bigint, over_limit boolean",
    "document_fingerprints": "fingerprint string",
    "likeness_to_next": (
        "next_id bigint, fingerprint string, next_fingerprint string, near_next double"
    ),
    "near_duplicate_groups": "n_shingles bigint, component_id bigint, kept boolean",
    "sampled_segmentations": (
        "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    ),
    "exact_duplicate_groups": "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "repeated_passages": "n_words bigint, n_removed bigint, kept_sha256 string",
    "personal_data_spans": (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
        "spans string"
    ),
    "source_mix": (
        "size bigint, source_size bigint, target double, taken bigint, rate double, copies bigint"
    ),
    "language_model_scores": (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, mean_depth double"
    ),
    "toxicity_scores": (
        "held_out boolean, score double, predicted int, evidence double, n_passages int"
    ),
    "token_alignment": (
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string"
    ),
    "benchmark_contamination": (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    "spelling_variants": "form string, root string, n bigint, n_near bigint, form_n bigint",
}
KEYS = dict.fromkeys(COLUMNS, "doc_id bigint") | {"spelling_variants": "word string"}
QUERIES_WITH_SQL = (
    "near_duplicate_groups",
    "exact_duplicate_groups",
    "repeated_passages",
    "benchmark_contamination",
    "spelling_variants",
)
JVM_ONLY_QUERIES = ("exact_duplicate_groups", "source_mix", "benchmark_contamination")


@pytest.mark.parametrize("name", COLUMNS)
def test_query_schema_plan_and_results(spark, name):
    data_dir = get_data_dir("sf0.01")
    with recorded_plans() as plans:
        result = getattr(queries, name)(spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == f"{KEYS[name]}, {COLUMNS[name]}"

    plan_text = "\n".join([*plans, get_physical_plan(result)])
    forbidden_operators = ["Cartesian", "NestedLoop", "BatchEvalPython"]
    forbidden_operators += ["Python", "Pandas", "Arrow", "ExistingRDD"] * (
        name in JVM_ONLY_QUERIES
    )
    assert not [operator for operator in forbidden_operators if operator in plan_text]

    if name in QUERIES_WITH_SQL:
        connection = duckdb.connect()
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_rows_equal(
            result, connection.sql(queries.get_reference_sql(name)).fetchall()
        )
