"""Tests for shared operator behavior: passthrough columns, ordering, duplicates and memory use."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coterie import llm
from coterie.llm.fingerprints import digests_of
from coterie.llm.lattice import PieceModel
from coterie.llm.lexicon import WordFrequencies
from coterie.llm.personal_data import detect_pii_spans
from coterie.llm.recompression import build_run_request
from coterie.llm.segmentations import sample_paths
from coterie.llm.skip_chain import create_uniform_field
from coterie.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    documents,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows_equal, create_df

BLANK_TAGGER = llm.Tagger(
    create_uniform_field(),
    WordFrequencies(np.zeros(0, np.uint64), np.zeros(0, np.uint8)),
)


def toxicity(docs, keep):
    labels = create_df(docs.sparkSession, [], "doc_id bigint, toxic int")
    return llm.score_toxicity(docs, llm.fit_toxicity(docs, labels), keep=keep)


# Operators that support passthrough columns, keyed by one of their output columns.
OPERATORS_WITH_KEEP = {
    "n_tokens": lambda docs, keep: llm.count_tokens(docs, keep=keep),
    "fingerprint": lambda docs, keep: llm.fingerprint_documents(docs, keep=keep),
    "ids": lambda docs, keep: llm.sample_segmentations(docs, samples=1, key=keep),
    "spans": lambda docs, keep: llm.find_personal_data(docs, BLANK_TAGGER, keep=keep),
    "score": toxicity,
}


@pytest.mark.parametrize("result", OPERATORS_WITH_KEEP)
def test_keeps_requested_columns_and_rejects_output_name_collisions(spark, result):
    docs = edge_case_documents(spark)
    keep = ["doc_id", "text", "a.b", "shown"]
    actual_df = OPERATORS_WITH_KEEP[result](docs, keep)
    assert actual_df.columns[:4] == keep
    expected = [(*row[:2], "kept a.b", "kept shown") for row in edge_case_rows()]
    assert_rows_equal([row[:4] for row in actual_df.collect()], expected)
    with pytest.raises(ValueError, match=f"cannot keep {result}"):
        OPERATORS_WITH_KEEP[result](docs, ["doc_id", result])


@pytest.mark.parametrize("count", [0, 1, 700])
def test_with_next_text_pairs_consecutive_documents_and_wraps_around(spark, count):
    rows = [
        (n, f"text {n}")
        for n in sorted(random.Random(0).sample(range(-9999, 9999), count))
    ]
    expected = [(*row, *next_row) for row, next_row in zip(rows, rows[1:] + rows[:1])]
    assert_rows_equal(llm.with_next_text(documents(spark, rows)), expected)


def test_with_next_text_forms_single_cycle_with_edge_cases_and_skewed_id(spark):
    rows = [row[:2] for row in edge_case_rows()] + [
        (None, f"text {n % 300}") for n in range(900)
    ]
    actual = llm.with_next_text(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:2] for row in actual], [(doc_id, text or "") for doc_id, text in rows]
    )
    successors = {row[:2]: row[2:] for row in actual}
    assert len(successors) == len(set(actual))
    cycle = [next(document for document in successors if document[0] == -(2**63))]
    for _ in successors:
        cycle.append(successors[cycle[-1]])
    assert cycle.pop() == cycle[0] and set(cycle) == set(successors)
    assert cycle == sorted(
        cycle, key=lambda document: (document[0] is None, document[0] or 0)
    )


def test_number_copies_handles_large_duplicate_groups(spark):
    rows = (
        [row[:2] for row in edge_case_rows()]
        + [(9, "often")] * 64
        + [(9, "more often")] * 1000
    )
    expected = [
        (doc_id, n, text)
        for (doc_id, text), k in Counter(rows).items()
        for n in range(k)
    ]
    numbered = llm.number_copies(documents(spark, rows)).collect()
    assert_rows_equal([(row.doc_id, row.copy, row.text) for row in numbered], expected)
    assert len({row[:3] for row in numbered}) == len(rows)


def test_peak_memory_stays_within_documented_limits_for_long_text():
    texts = pa.array(
        [" ".join(text for (text,) in generated_rows("documents", "text"))]
    )
    model = PieceModel(Vocabulary.load(), 0.5)
    sample_paths(model, pa.array(["a"]), pa.array([0]), 1)
    steps = {
        5: lambda: digests_of(texts),
        40: lambda: build_run_request(texts, 20),
        60: lambda: detect_pii_spans(texts, BLANK_TAGGER, 0.6),
        70: lambda: sample_paths(model, texts, pa.array([0]), 2),
    }
    for max_memory_ratio, step in steps.items():
        tracemalloc.start()
        step()
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < max_memory_ratio * texts.nbytes
