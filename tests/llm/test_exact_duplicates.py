"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from coterie.llm import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows_equal, get_physical_plan, recorded_plans


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[row[1] or ""].append(row)
    return groups.values()


def expected_report(rows):
    return [
        (row[0], group[-1][0], len(group), position == len(group))
        for group in group_duplicates(rows)
        for position, row in enumerate(group, 1)
    ]


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_handles_edge_case_rows(request, session):
    docs = edge_case_documents(request.getfixturevalue(session))
    assert_rows_equal(find_exact_duplicates(docs), expected_report(edge_case_rows()))
    deduplicated = assert_passed_through(drop_exact_duplicates(docs), docs)
    assert_rows_equal(
        deduplicated, [group[-1] for group in group_duplicates(edge_case_rows())]
    )


@pytest.mark.parametrize("prefix_chars", [0, 3, 256])
def test_distinguishes_texts_at_each_comparison_stage(spark, prefix_chars):
    prefix = "x" * 1000
    texts = [
        "abcd",
        "abce",
        "abcd",
        "bbcd",
        "ABCD",
        "abcd ",
        "abé",
        prefix + "a",
        prefix + "b",
    ]
    rows = list(enumerate([*texts, prefix + "a"]))
    result = find_exact_duplicates(documents(spark, rows), prefix_chars=prefix_chars)
    assert_rows_equal(result, expected_report(rows))


def test_computes_checksums_once_for_every_row(spark):
    with recorded_plans() as plans:
        result = find_exact_duplicates(edge_case_documents(spark), checksums=True)
    texts = [
        row[1] or "" for group in group_duplicates(edge_case_rows()) for row in group
    ]
    checksums = [sha256(text.encode()).hexdigest() for text in texts]
    assert_rows_equal(
        result,
        [
            (*row, checksum)
            for row, checksum in zip(expected_report(edge_case_rows()), checksums)
        ],
    )
    assert "\n".join([*plans, get_physical_plan(result)]).count("sha2(") == 1


def test_handles_skewed_duplicate_group(large_scale_spark):
    docs = large_scale_spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copied', string(id)) AS text"
    )
    sizes = find_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert_rows_equal(
        sizes, [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)]
    )


def test_handles_empty_table(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, [])), [])
    assert_rows_equal(drop_exact_duplicates(documents(spark, [])), [])
