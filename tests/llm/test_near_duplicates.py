"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coterie.llm import Similarity, drop_near_duplicates, find_near_duplicates
from coterie.llm.prefix_filter import find_cross_component_pairs
from coterie.llm.shingles import ShingleSets
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
    tokenize,
)
from tests.support import assert_rows_equal, create_df

SHINGLE_SETS_SCHEMA = "id bigint, component bigint, shingles array<bigint>"


def shingles(text, width=5):
    words = tokenize(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def expected_report(rows, width=5, percent=75):
    sets = [shingles(row[1], width) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            sets[a], sets[b], percent
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, sets, min_ids)
    ]


def make_near_duplicate_corpus():
    """Generate edited copies and shared-passage texts around the threshold, plus an overlap chain."""
    rng = random.Random(5)
    base = random_words(rng, 120)
    passage = random_words(rng, 40)
    chain = random_words(rng, 400)
    texts = []
    for _ in range(150):
        copy = list(rng.choice([base, base, *texts[-3:]]))
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = random_words(rng, 1)[0]
        texts.append(copy)
    texts += [passage + random_words(rng, rng.randint(3, 14)) for _ in range(100)]
    suffixes = [random_words(rng, 30) for _ in range(20)]
    texts += [
        passage + suffix[: rng.randint(8, 30)] for suffix in suffixes for _ in range(2)
    ]
    texts += [chain[start : start + 74] for start in range(0, 320, 10)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_finds_all_near_duplicates_in_oversized_buckets(large_scale_spark):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        find_near_duplicates(documents(large_scale_spark, rows)), expected_report(rows)
    )


def test_threshold_is_inclusive_and_configurable(spark):
    rows = list(
        enumerate(["a b c", "A b c d e", "p q r s", "p q r t u v", "z", "Z", "é", "É"])
    )
    result = find_near_duplicates(
        documents(spark, rows), Similarity(shingle_words=1, percent=60)
    )
    assert_rows_equal(result, expected_report(rows, width=1, percent=60))


def test_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = edge_case_documents(spark)
    assert_rows_equal(find_near_duplicates(docs), expected_report(rows))
    expected = {
        row for row, report_row in zip(rows, expected_report(rows)) if report_row[-1]
    }
    assert_rows_equal(
        corpora.assert_passed_through(drop_near_duplicates(docs), docs), expected
    )


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_prefix_filter_finds_all_similar_cross_component_pairs(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    rows = [
        (doc_id, doc_id % 7, sorted(shingle_set))
        for doc_id, shingle_set in enumerate(sets)
    ]
    candidates = set(
        find_cross_component_pairs(
            create_df(spark, rows, SHINGLE_SETS_SCHEMA), 75
        ).collect()
    )
    cross_pairs = {(a, b) for a, b in combinations(range(150), 2) if a % 7 != b % 7}
    assert (
        {(a, b) for a, b in cross_pairs if meets_jaccard_threshold(sets[a], sets[b])}
        <= candidates
        <= cross_pairs
    )


def test_common_passage_or_same_component_yields_no_candidates(spark):
    unique_shingles = [list(range(100 * i, 100 * i + 5)) for i in range(1, 2001)]
    rows = [(n, n, [*range(20), *unique_shingles[n]]) for n in range(1000)]
    rows += [(n, -1, [*range(30, 90), *unique_shingles[n]]) for n in range(1000, 2000)]
    assert_rows_equal(
        find_cross_component_pairs(create_df(spark, rows, SHINGLE_SETS_SCHEMA), 75), []
    )


def test_paired_minhashes_collide_independently_with_probability_jaccard_squared():
    rng = random.Random(4)
    num_keys = Similarity().halves
    originals = [random_words(rng, 44) for _ in range(3000)]
    texts = [" ".join(words[:length]) for words in originals for length in (44, 34)]
    keys = np.array(
        ShingleSets.of(pa.array(texts), 5).paired_minhashes(2 * num_keys).to_pylist()
    )
    collisions = (keys[0::2] == keys[1::2]).reshape(-1, num_keys).sum(axis=1)
    assert collisions.min() > 0
    assert collisions.mean() == pytest.approx(num_keys * 0.75**2, rel=0.02)
    assert collisions.var() == pytest.approx(
        num_keys * 0.75**2 * (1 - 0.75**2), rel=0.1
    )
