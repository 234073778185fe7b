"""Tests for segment search and the toxicity model: reference comparisons and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coterie.llm import drop_toxic, fit_toxicity, queries, score_toxicity
from coterie.llm.segments import find_maximal_segments
from coterie.llm.toxicity import MAX_PROBABILITY, Calibration
from coterie.plans.sizing import BROADCAST_SETTING
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    assign_fold,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, session_settings

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults for these tests.
INSULTS = ["grobnik", "grobnast", "grobnor", "snarf", "wuzzle"]
DUPLICATED_WORDS = random_words(random.Random(0), 100)


def reference_maximal_segments(scores, start, end):
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = combinations(range(start, end + 1), 2)
    score, _, low, high = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, low),
        (low, high - 1, score),
        *reference_maximal_segments(scores, high, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=24))
def test_find_maximal_segments_matches_reference(scores):
    hits = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


class ReferenceModel:
    """Reference implementation of log-odds and evidence for ASCII texts without near-duplicates."""

    def __init__(self, texts, labels):
        counts, totals = [Counter(), Counter()], [0, 0]
        for text, label in zip(texts, labels):
            for word in set(self.words(text)):
                counts[label].update(self.terms(word))
                totals[label] += 1
        toxic_prior = (totals[1] + 0.5) / (sum(totals) + 1)
        candidates = {
            term: (toxic, counts[0][term])
            for term, toxic in counts[1].items()
            if toxic > 1
        }
        self.log_odds = {}
        for term, (toxic, clean) in candidates.items():
            class_stats = [(toxic, toxic_prior), (clean, 1 - toxic_prior)]
            log_likelihood_ratio = sum(
                n * math.log(n / (toxic + clean) / prior)
                for n, prior in class_stats
                if n
            )
            log_odds = math.log(
                (toxic / toxic_prior + 4) / (clean / (1 - toxic_prior) + 4)
            )
            if log_odds >= 1 and log_likelihood_ratio >= math.log(len(candidates) + 2):
                self.log_odds[term] = log_odds
        scores = [[], []]
        for text, label in zip(texts, labels):
            scores[label] += self.scores(text)
        self.clean_rate, self.toxic_rate = (
            sum(map(bool, s)) / (len(s) + 1) for s in scores
        )

    @staticmethod
    def words(text):
        return re.findall("[a-z0-9]+", text.lower())

    @staticmethod
    def terms(word):
        return [word, *(word[:length] + "-" for length in range(4, min(len(word), 8)))]

    def scores(self, text):
        return [
            max(self.log_odds.get(t, 0) for t in self.terms(w))
            for w in self.words(text)
        ]

    def evidence(self, text):
        background = math.log((1 - self.toxic_rate) / (1 - self.clean_rate))
        scores = [score or background for score in self.scores(text)]
        length_penalty = math.log1p(self.toxic_rate * len(scores))
        return sum(
            max(score - length_penalty, 0.0)
            for *_, score in reference_maximal_segments(scores, 0, len(scores))
        )


@pytest.mark.parametrize(
    ("limit", "has_tail"), [(10**8, False), (300, True), (0, True)]
)
def test_scores_match_reference_for_any_broadcast_limit(spark, limit, has_tail):
    rng = random.Random(4)
    insults = [word + suffix for word in INSULTS for suffix in ("", "ing", "ers")]
    labels = [int(doc_id % 4 == 0) for doc_id in range(600)]
    word_lists = [
        random_words(rng, 25, 300) + rng.choices(insults, range(1, 16), k=3 * n)
        for n in labels
    ]
    texts = [" ".join(rng.sample(words, len(words))) for words in word_lists]
    docs = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts[:500], labels)
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        model = fit_toxicity(
            docs, create_df(spark, enumerate(labels[:500]), LABELS_SCHEMA)
        )
    sizes = len(model.terms.head.keys), model.terms.tail_size
    assert sum(sizes) == len(reference.log_odds) and tuple(map(bool, sizes)) == (
        limit > 0,
        has_tail,
    )

    curve, expected = model.assessor.calibration, []
    for doc_id, evidence in enumerate(map(reference.evidence, texts)):
        gumbel = math.exp(-math.exp((curve.location - evidence) / curve.scale))
        expected.append(
            (doc_id, curve.floor + (MAX_PROBABILITY - curve.floor) * gumbel, evidence)
        )
    assert_rows_equal(score_toxicity(docs, model).drop("passages"), expected)
    assert (
        sum((score >= 0.5) == labels[doc_id] for doc_id, score, _ in expected[500:])
        >= 98
    )
    if limit == 300:
        edge_case_df = edge_case_documents(spark)
        with_toxic_df = edge_case_df.union(
            edge_case_df.limit(1).withColumn("text", lit(texts[0]))
        )
        assert_rows_equal(
            corpora.assert_passed_through(
                drop_toxic(with_toxic_df, model), edge_case_df
            ),
            edge_case_rows(),
        )


def test_calibration_recovers_true_curve():
    rng = np.random.default_rng(0)
    true_curve = Calibration(0.05, 12.0, 3.0)
    evidence = np.maximum(rng.uniform(-20, 40, 40_000), 0)
    fitted = Calibration.fit(
        evidence, rng.random(len(evidence)) < true_curve.probability(evidence)
    )
    assert fitted.probability(evidence) == pytest.approx(
        true_curve.probability(evidence), abs=0.06
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        words = random_words(rng, 100) + (
            rng.choices(INSULTS, k=4) if doc_id % 5 == 0 else []
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += [
        " ".join([*DUPLICATED_WORDS, "snarf", "wuzzle", *random_words(rng, 2)])
        for _ in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 600)) for doc_id in range(900)]
    labels += [(None, 1), (1, None), (5, 0), (5000, 1)]
    rows = [*enumerate(texts), (None, "no id"), (1, None)]
    return fit_toxicity(documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA))


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    rng = random.Random(2)
    passages = ["Grobnik, you snarf wuzzle", "WUZZLE! grobnast grobnor snarf"]
    filler = ["é " + " ".join(random_words(rng, 40_000)) for _ in range(2)]
    text = " ".join([filler[0], passages[0], filler[1], passages[1]])
    rows = sorted(
        score_toxicity(documents(spark, enumerate([text, filler[0]])), model).collect()
    )
    assert [
        text[passage.start : passage.end] for passage in rows[0].passages
    ] == passages
    assert all(passage.p_value < 0.05 for passage in rows[0].passages)
    assert rows[0].score > 0.9 and rows[1].score < 0.1 and not rows[1].passages


def test_flags_unseen_inflections_without_overfitting_to_duplicates(spark, model):
    docs = documents(
        spark, enumerate(["you grobnish grobnel", " ".join(DUPLICATED_WORDS)])
    )
    assert_rows_equal(drop_toxic(docs, model).select("doc_id"), [(1,)])


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = edge_case_documents(spark)
    scored_df = score_toxicity(docs, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "evidence"
    )
    assert_rows_equal(scored_df, [(row[0], True, 0.0) for row in edge_case_rows()])
    assert_rows_equal(
        corpora.assert_passed_through(drop_toxic(docs, model), docs), edge_case_rows()
    )
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (3, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_labels(spark, labels):
    docs = edge_case_documents(spark)
    model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs, model).count() == docs.count()


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(generated_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert_rows_equal(
        [row[:1] for row in rows], generated_rows("documents", "doc_id", scale="sf0.1")
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in held_out_rows) >= min_recall * len(
            held_out_rows
        )
