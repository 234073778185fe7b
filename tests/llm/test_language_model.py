"""Tests for the suffix tree language model against a dict-based reference and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from coterie.llm import fit_language_model, queries, score_texts
from coterie.llm.key_table import KeyTable
from coterie.llm.suffix_tree import DISCOUNT, PRIOR_DRAWS
from coterie.plans.sizing import BROADCAST_SETTING
from tests.llm.corpora import (
    documents,
    assign_fold,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
    random_words,
    tokenize,
)
from tests.support import assert_rows_equal, get_data_dir, session_settings

END_TOKEN = " "


class ReferenceContextTree:
    """Reference model with default settings, where the only count threshold is five occurrences."""

    def __init__(self, texts):
        self.successors = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.successors[history[start:]][token] += 1
        self.counts, self.states = self.successors[()], {}
        self.normaliser = self.counts.total() + len(self.counts) + 1
        for context in sorted(filter(None, self.successors), key=len):
            self.test(context)

    @staticmethod
    def events(text):
        tokens = [END_TOKEN, *tokenize(text, lower=True), END_TOKEN]
        return [
            (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def test(self, context):
        counts = self.successors[context]
        parent_probs = {
            token: self.chance(context[1:], token)
            for token in counts
            if counts[token] >= 5
        }
        probs = {
            token: (counts[token] - DISCOUNT + PRIOR_DRAWS * prior)
            / (counts.total() + PRIOR_DRAWS)
            for token, prior in parent_probs.items()
        }
        backoff = (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))
        ratios = {token: probs[token] / parent_probs[token] for token in probs}
        divergence = sum(
            n * math.log(ratios.get(token, backoff)) for token, n in counts.items()
        )
        if probs and divergence >= 2 * len(probs):
            self.states[context] = probs, backoff

    def chance(self, history, token):
        if not history:
            return (self.counts[token] + 1) / self.normaliser
        probs, backoff = self.states.get(history, ({}, 1))
        return probs.get(token) or backoff * self.chance(history[1:], token)

    def row(self, doc_id, text):
        events = self.events(text)
        depths = [
            [len(h) - i for i in range(len(h)) if h[i:] in self.states]
            for h, _ in events
        ]
        return (
            doc_id,
            len(events),
            sum(token in self.counts for _, token in events),
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(*event)) for event in events),
            sum(max(matched, default=0) for matched in depths) / len(events),
        )


def make_context_dependent_texts(seed, count):
    """Generate texts in which the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "Top of the hill",
        "end of the road",
        "rest of the day",
        "of course",
        "the",
    ]

    def sample_phrase():
        return rng.choice(
            [rng.choice(phrases), *random_words(rng, 1, 6), *random_words(rng, 1, 900)]
        )

    return [
        " ".join(sample_phrase() for _ in range(rng.randint(0, 12)))
        for _ in range(count)
    ]


def test_scores_match_reference(large_scale_spark):
    training = make_context_dependent_texts(1, 400)
    reference = ReferenceContextTree(make_context_dependent_texts(1, 400))
    model = fit_language_model(documents(large_scale_spark, enumerate(training)))
    rows = list(enumerate(training[:50] + make_context_dependent_texts(2, 100)))
    scored_df = score_texts(documents(large_scale_spark, rows), model)
    assert_rows_equal(scored_df, [reference.row(*row) for row in rows])


def test_rare_context_is_not_pruned_in_large_corpus(spark):
    training = ["tick tock " * 500] * 600 + ["seldom seen words here"] * 5
    model = fit_language_model(documents(spark, enumerate(training)))
    expected = ReferenceContextTree(training).row(1, training[-1])
    assert_rows_equal(
        score_texts(documents(spark, [(1, training[-1])]), model), [expected]
    )


@pytest.mark.parametrize(("share", "cells"), [(0.01, 1 << 10), (1.0, 1)])
def test_scores_are_independent_of_broadcast_share_and_filter_size(
    spark, monkeypatch, share, cells
):
    monkeypatch.setattr("coterie.llm.key_filter.MAX_CELLS", cells)
    training = make_context_dependent_texts(1, 400)
    reference = ReferenceContextTree(make_context_dependent_texts(1, 400))
    model = fit_language_model(
        documents(spark, enumerate(training)), broadcast_share=share
    )
    assert not model.tail.filter("depth > 0").isEmpty()
    rows = list(enumerate(training[:50] + make_context_dependent_texts(2, 100)))
    assert_rows_equal(
        score_texts(documents(spark, rows), model),
        [reference.row(*row) for row in rows],
    )


def test_scores_match_reference_with_small_batches_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("coterie.llm.key_table.TAIL_BUCKET_KEYS", 40)
    monkeypatch.setattr("coterie.llm.key_table.ASKED_BUCKET_KEYS", 30)
    training = make_context_dependent_texts(1, 400)
    reference = ReferenceContextTree(make_context_dependent_texts(1, 400))
    with session_settings(spark, {BROADCAST_SETTING: "8000"}):
        model = fit_language_model(documents(spark, enumerate(training)))
    head = model.weights.head
    assert 0 < len(head.keys) < model.weights.tail_size == model.tail.count()
    assert (
        sum(array.nbytes for array in (head.keys, *head.values, head.in_tail.cells))
        <= 8000
    )
    rows = [
        *enumerate(training[:50] + make_context_dependent_texts(2, 100)),
        *(row[:2] for row in edge_case_rows()),
    ]
    docs = documents(spark, rows).repartition(7)
    assert_rows_equal(score_texts(docs, model), [reference.row(*row) for row in rows])
    assert_rows_equal(score_texts(documents(spark, []), model), [])


def test_tail_lookups_are_deduplicated_within_batch(spark, monkeypatch):
    training = ["seldom seen words here"] * 5
    model = fit_language_model(
        documents(spark, enumerate(training)), broadcast_share=1.0
    )
    lookup_counts = []
    original_lookup = KeyTable._answers
    monkeypatch.setattr(
        KeyTable,
        "_answers",
        lambda *args: lookup_counts.append(args[2]) or original_lookup(*args),
    )
    docs = documents(spark, enumerate(training * 400)).coalesce(1)
    assert score_texts(docs, model, keep=[]).distinct().count() == 1
    assert 0 < lookup_counts[0] <= 2 * model.weights.tail_size


def test_reference_tree_is_normalised_and_prunes_uninformative_contexts():
    reference = ReferenceContextTree(make_context_dependent_texts(1, 400))
    for history in [(), *reference.states]:
        probs = [
            reference.chance(history, token) for token in [*reference.counts, "unseen"]
        ]
        assert sum(probs) == pytest.approx(1)
    assert ("top", "of", "the") in reference.states
    assert ("of", "the", "hill") not in reference.states


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    reference = ReferenceContextTree(row[1] for row in edge_case_rows())
    expected = [reference.row(*row[:2]) for row in edge_case_rows()]
    assert_rows_equal(score_texts(docs, fit_language_model(docs)), expected)


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert_rows_equal(score_texts(documents(spark, []), model), [])
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0, 0.0)]
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark):
    tokens = {
        doc_id: [*tokenize(text, lower=True), END_TOKEN]
        for doc_id, text in generated_rows("documents", "doc_id", "text")
    }
    counts = Counter(
        t for doc_id in tokens if assign_fold(doc_id, 7) != 2 for t in tokens[doc_id]
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    rows = queries.language_model_scores(spark, get_data_dir("sf0.01")).collect()
    assert_rows_equal([row[:6] for row in rows], expected)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)
