"""Tests for source mixing: target sizes, sampling rates and copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from coterie.llm import Mix, mix_sources, plan_mix, queries
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
    tokenize,
)
from tests.support import assert_rows_equal, get_data_dir, get_physical_plan


def expected_targets(rows, mix):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = (
        mix.weights
        if isinstance(mix.weights, dict)
        else dict(zip(names, cycle(mix.weights)))
    )
    capped = {name: 0 for name in names if not weights.get(name)}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining = mix.volume * sizes.total() - sum(capped.values())
        targets = {
            name: remaining * weights[name] / sum(weights[n] for n in uncapped)
            for name in uncapped
        }
        caps = {name: mix.max_copies * sizes[name] for name in uncapped}
        over_cap = {name: cap for name, cap in caps.items() if targets[name] > cap}
        if not over_cap:
            return {name: (sizes[name], (targets | capped)[name]) for name in names}
        capped |= over_cap


def assert_balanced(plan, rows, mix):
    expected = [(doc_id, source, len(tokenize(text))) for doc_id, text, source in rows]
    assert_rows_equal([row[:3] for row in plan], expected)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert (
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= mix.max_copies
        )
    for source, (size, target) in expected_targets(rows, mix).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((size, target))
            for r in source_rows
        )
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            target, rel=2e-5
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)
        unclipped = [row for row in source_rows if 1e-100 < row.rate < mix.max_copies]
        multipliers = [
            math.log(row.rate) / row.size**mix.size_tilt for row in unclipped
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(unclipped))


def skewed_rows():
    """Generate rows with a hot source and long-tailed sizes, a third of them the same size."""
    rng = random.Random(9)
    sizes = [7 if n % 3 == 0 else int(rng.lognormvariate(3, 1.3)) for n in range(3000)]
    sources = [
        rng.choice(["hot", "a", "b", "c", None]) if n % 3 else "hot"
        for n in range(3000)
    ]
    return [
        (n, "w " * size, source) for n, (size, source) in enumerate(zip(sizes, sources))
    ]


@pytest.mark.parametrize(
    "mix",
    [
        Mix(
            {"hot": 1, "a": 50, None: 5, "b": 0, "absent": 3}, volume=0.9, max_copies=3
        ),
        Mix([1, 2], size_tilt=0),
    ],
)
def test_skewed_sources(large_scale_spark, mix):
    rows = skewed_rows()
    assert_balanced(
        plan_mix(documents(large_scale_spark, rows), mix).collect(), rows, mix
    )


def test_edge_case_rows_match_plan_regardless_of_partitioning(spark):
    docs = edge_case_documents(spark)
    mix = queries.TRAINING_MIX
    plan = plan_mix(docs, mix).collect()
    assert_balanced(plan, edge_case_rows(), mix)
    mixed = corpora.assert_passed_through(mix_sources(docs.repartition(7), mix), docs)
    copies = [(doc_id, source, len(tokenize(text))) for doc_id, text, source in mixed]
    assert_rows_equal(copies, [row[:3] for row in plan for _ in range(row.copies)])


def test_one_row_repeated_thousands_of_times(spark):
    docs = spark.range(6000).selectExpr(
        "1L AS doc_id", "'two words' AS text", "'a' AS source"
    )
    assert mix_sources(docs, queries.TRAINING_MIX).count() == 9000


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_copies_match_plan_when_cutoff_splits_duplicate_rows(request, session):
    rows = [row for row in skewed_rows()[:400] for _ in range(1 + row[0] % 5)]
    docs = documents(request.getfixturevalue(session), rows)
    mix = Mix([1, 2], size_tilt=0)
    plan = plan_mix(docs, mix).collect()
    assert len({(row.doc_id, row.copies) for row in plan}) > 400
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert_rows_equal(mix_sources(docs, mix).select("doc_id"), expected)


def test_texts_are_mixed_without_a_shuffle(spark):
    docs = queries.read_documents(spark, get_data_dir("sf0.001"))
    plan = get_physical_plan(mix_sources(docs, queries.TRAINING_MIX))
    assert "hashpartitioning" not in plan and plan.count("FileScan") == 2


def test_empty_input(spark):
    assert_rows_equal(plan_mix(documents(spark, []), queries.TRAINING_MIX), [])
    assert_rows_equal(mix_sources(documents(spark, []), queries.TRAINING_MIX), [])


def test_query_meets_source_targets_within_tolerance(spark):
    rows = generated_rows("documents", "doc_id", "text", "source")
    source_by_id = {row[0]: row[2] for row in rows}
    sampled_sizes = Counter()
    targets = expected_targets(rows, queries.TRAINING_MIX)
    for row in queries.source_mix(spark, get_data_dir("sf0.01")).collect():
        source = source_by_id.pop(row.doc_id)
        sampled_sizes[source] += row.taken
        assert (row.source_size, row.target) == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert not source_by_id
    assert sampled_sizes == pytest.approx(
        {name: target for name, (_, target) in targets.items()}, rel=0.03
    )


@pytest.mark.parametrize("bad", [{"weights": []}, {"weights": [-1]}, {"max_copies": 0}])
def test_rejects_invalid_mix_config(bad):
    with pytest.raises(ValueError):
        Mix(**{"weights": [1]} | bad)
