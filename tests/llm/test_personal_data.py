"""Tests for PII patterns against reference regexes, and for tagger accuracy on held-out data.

All names, addresses, numbers and credentials in this file are fictitious.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from itertools import product
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import find_personal_data, fit_tagger, planted_examples, queries
from coterie.llm.patterns import PATTERN_KINDS, find_pattern_spans
from coterie.llm.personal_data import detect_pii_spans
from coterie.llm.random_field import FieldGraph, RandomField
from coterie.llm.skip_chain import UNSURE
from coterie.llm.surrogates import plant
from tests.llm.corpora import (
    documents,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows_equal, get_data_dir

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-_ (é0",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "1.2",
    "10.0.0.1",
    "4111111111111111",
]
ANNOTATED_EXAMPLES = [
    "Please ask Mrs. [Okonkwo] first, since [Okonkwo] keeps the files.",
    "The patch by [Laura Brandvold] was merged after [Brandvold] had answered the review.",
    "Author: [Tomasz Wielgosz]\nThe draft is not final.",
    'Set token = "[9fk2LqA77zPwm31Xc0de]" and send [9fk2LqA77zPwm31Xc0de] with each call.',
    "My name is [Yevgenia], and my key is under the mat.",
    "Phone: [555-010-7788]. If nobody answers, try [555-010-7788] again at noon.",
    "The old password was reset. Password: [Tr0ub4dor3] works for now.",
    "Dear [Annika], your passport [X40012897] is ready and the account is open.",
    "The talk by Prof. [Hideo Matsuyama] is on Tuesday in Room Four.",
    "Later that day [Thandiwe] called back.",
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in reversed(match) if char in "0123456789"]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + index % 2)) for index, digit in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1 ", "0" * 5000 + "."])
def test_patterns_handle_long_repetitive_input(unit):
    text = unit * (300_000 // len(unit)) + " x@example.com"
    assert ("email", len(text) - 13, len(text), 1.0) in find_pattern_spans(text)


def make_random_crf(edges):
    rng = np.random.default_rng(0)
    graph = FieldGraph(
        rng.integers(6, size=(2, 5)), np.array(edges).T, np.array([0, 2, len(edges)])
    )
    crf = RandomField(
        *(rng.normal(size=s).astype("f") * 0.6 for s in [(3, 6), (2, 3, 3)])
    )
    return graph, crf


def brute_force_probabilities(graph, crf):
    """Return the probability of every labelling."""
    scores = np.zeros([3] * 5)
    for labels in product(range(3), repeat=5):
        pairs = [
            (int(edge >= 2), labels[a], labels[b])
            for edge, (a, b) in enumerate(graph.ends.T)
        ]
        scores[labels] = crf.unary[labels, graph.features].sum(dtype=float)
        scores[labels] += sum(float(crf.binary[pair]) for pair in pairs)
    return np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-5), ([(0, 4)], 0.01)])
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(skips, tolerance):
    graph, crf = make_random_crf([(0, 1), (1, 2), (2, 3), (3, 4), *skips])
    joint = brute_force_probabilities(graph, crf)
    exact = [
        np.moveaxis(joint, variable, 0).reshape(3, -1).sum(axis=1)
        for variable in range(5)
    ]
    assert crf.marginals(graph).T == pytest.approx(np.array(exact), abs=tolerance)


def test_log_likelihood_gradients_match_finite_differences():
    graph, crf = make_random_crf([(0, 1), (1, 2), (1, 3), (3, 4)])
    labels = (0, 2, 1, 1, 0)
    rng = np.random.default_rng(1)
    unary_delta, binary_delta = (
        rng.normal(size=weights.shape) * 1e-4 for weights in (crf.unary, crf.binary)
    )
    perturbed = RandomField(crf.unary + unary_delta, crf.binary + binary_delta)
    log_ratio = np.log(
        brute_force_probabilities(graph, perturbed)[labels]
        / brute_force_probabilities(graph, crf)[labels]
    )
    grads = crf.gradients(graph, np.array(labels))
    assert log_ratio == pytest.approx(
        (grads[0] * unary_delta).sum() + (grads[1] * binary_delta).sum(), rel=0.01
    )


@pytest.fixture(scope="module")
def tagger(spark):
    docs = queries.read_documents(spark, get_data_dir("sf0.01"))
    train_df = docs.filter("doc_id % 5 > 0")
    return fit_tagger(planted_examples(train_df), train_df)


def detect_entities(text, tagger):
    return [
        (s.kind, text[s.start : s.end])
        for s in detect_pii_spans(pa.array([text]), tagger, 0.6)[0]
    ]


def test_detects_repeated_name_far_from_first_mention(tagger):
    without_cue = (
        "some words between " * 3000
        + "and then Quillfeather left for Elsewhere with them"
    )
    with_cue = "we met Dr. Ines Quillfeather and " + without_cue
    names = [("person", "Ines Quillfeather"), ("person", "Quillfeather")]
    assert detect_entities(with_cue, tagger) == names
    assert detect_entities(without_cue, tagger) == []
    assert detect_pii_spans(pa.array([with_cue, without_cue]), tagger, 0.6)[1] == []


@pytest.mark.parametrize(
    ("text", "kind", "values"),
    [
        (
            "we met Dr. Ines Quillfeather and later went to ask quillfeather about it",
            "person",
            ["Ines Quillfeather", "quillfeather"],
        ),
        (
            "the password is swordfish so just type swordfish there",
            "secret",
            ["swordfish"] * 2,
        ),
        (
            "we met Dr. נוצתי and later went to ask נוצתי about it",
            "person",
            ["נוצתי"] * 2,
        ),
    ],
)
def test_detects_uncapitalised_values_and_repeats_only_after_cue(
    tagger, text, kind, values
):
    assert detect_entities(text, tagger) == [(kind, value) for value in values]
    assert detect_entities(f"we went to ask {values[-1]} about it", tagger) == []


def test_detects_synthetic_pii_in_held_out_texts_using_skip_edges(tagger):
    rows = generated_rows("documents", "doc_id", "text")
    texts, injected_spans = zip(
        *(plant(text) for doc_id, text in rows if doc_id % 5 == 0)
    )
    expected = {
        (n, *s[:3])
        for n, spans in enumerate(injected_spans)
        for s in spans
        if s.kind != UNSURE
    }

    def predict_spans(crf):
        predicted = enumerate(
            detect_pii_spans(pa.array(texts), replace(tagger, field=crf), 0.6)
        )
        return {
            (n, *s[:3])
            for n, spans in predicted
            for s in spans
            if s.kind not in PATTERN_KINDS
        }

    crf = tagger.field
    predicted = predict_spans(tagger.field)
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    chain_only = RandomField(crf.unary, crf.binary * (np.arange(5) < 3)[:, None, None])
    assert len(predict_spans(chain_only) & expected) < 0.5 * len(expected)


@pytest.mark.parametrize(
    "text",
    [
        "Her name is not known, and it is not needed.",
        "The key is that nobody knows that.",
        "The token is valid until the account is closed, and the author is unknown.",
        "From*** from*** edstre$$$ with%%% Erin&&& Thedble### with. " * 200,
        "Envertz " * 500,
    ],
    ids=["name", "key", "other cues", "signs", "one word"],
)
def test_ignores_noise_and_ordinary_words_after_cues(tagger, text):
    assert detect_entities(text, tagger) == []


def test_detects_person_from_common_given_name(tagger):
    names = [("person", "Maria Gonzalez"), ("person", "John Smith")]
    assert detect_entities("Maria Gonzalez met John Smith in Boston.", tagger) == names


def test_precision_and_recall_on_out_of_distribution_texts(tagger):
    """Evaluate on hand-written sentences (PII in brackets) inserted into the Python reference."""
    texts, expected = [], set()
    for doc_index, topic in enumerate(sorted(topics.values())):
        text = topic[: len(topic) // 2] + "\n\n"
        for part_index, part in enumerate(
            re.split(r"[][]", ANNOTATED_EXAMPLES[doc_index % len(ANNOTATED_EXAMPLES)])
        ):
            expected |= (
                {(doc_index, len(text), len(text + part))} if part_index % 2 else set()
            )
            text += part
        texts.append(text + "\n\n" + topic[len(topic) // 2 :])
    spans = enumerate(detect_pii_spans(pa.array(texts), tagger, 0.6))
    predicted = {
        (n, s.start, s.end)
        for n, doc_spans in spans
        for s in doc_spans
        if s.kind not in PATTERN_KINDS
    }
    precision, recall = (
        len(predicted & expected) / len(span_set) for span_set in (predicted, expected)
    )
    print(
        f"precision {precision:.3f} of {len(predicted)}, recall {recall:.3f} of {len(expected)}"
    )
    assert precision >= 0.8 and recall >= 0.8


def test_concatenating_texts_preserves_span_count(tagger):
    texts = [text for (text,) in generated_rows("documents", "text")]
    expected_count = sum(map(len, detect_pii_spans(pa.array(texts), tagger, 0.6)))
    assert len(detect_entities("\n\n".join(texts), tagger)) == expected_count


def test_synthetic_examples_preserve_full_text(spark):
    words = [f"w{index}w" for index in range(5000)]
    example = planted_examples(documents(spark, [(1, " ".join(words))])).first()
    assert re.findall(r"(?<!\S)w[0-9]+w(?!\S)", example.text) == words and example.spans


def test_redaction(spark, tagger):
    text = "é ann@example.com or +1 (555) 010-0199, password: hunter2x9 then again hunter2x9 here"
    row = find_personal_data(documents(spark, [(1, text)]), tagger, redact=True).first()
    assert (
        row.redacted
        == "é [EMAIL] or [PHONE], password: [SECRET] then again [SECRET] here"
    )


def test_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    empty_df = documents(spark, [])
    result = find_personal_data(docs, fit_tagger(planted_examples(docs)))
    assert_rows_equal(result, [(row[0], []) for row in edge_case_rows()])
    untrained = fit_tagger(planted_examples(empty_df))
    assert_rows_equal(find_personal_data(empty_df, untrained), [])
    assert detect_entities("Dr. Ines at 10.0.0.1", untrained) == [("ip", "10.0.0.1")]


def test_query_returns_all_matches_without_false_positives(spark):
    texts = dict(generated_rows("documents", "doc_id", "text", scale="sf0.1"))
    rows = queries.personal_data_spans(spark, get_data_dir("sf0.1")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, checksum, spans in rows:
        pattern_spans = reference_spans(texts[doc_id])
        serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        )
        assert counts == [
            sum(span[0] == kind for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert checksum == hashlib.sha256(serialised.encode()).hexdigest()
        secrets = re.finditer('(?i)token = "([0-9a-f]{40})"', texts[doc_id])
        secret_spans = [
            m.span(1)
            for m in secrets
            if not any(m.start() < s < m.end() for _, s, _ in pattern_spans)
        ]
        assert spans == ",".join(
            [serialised, *(f"secret:{s}:{e}" for s, e in secret_spans)]
        ).lstrip(",")
