"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import remove_repeats, repeats
from coterie.llm.naming import IdAssignmentRound
from coterie.llm.recompression import Symbols, num_pairing_rounds, build_run_request
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
    tokenize,
)
from tests.support import assert_rows_equal, get_data_dir, get_physical_plan


def expected_rows(rows, window=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        words, removed = tokenize(text), set()
        for start in range(len(words) - window + 1):
            if tuple(words[start : start + window]) in seen:
                removed.update(range(start, start + window))
            seen.add(tuple(words[start : start + window]))
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(words),
            len(removed),
            list(zip(starts, ends)),
        )
    return [results[row[:2]] for row in rows]


def make_repetitive_corpus(seed, count):
    """Generate texts that mix random words, runs, periodic sequences and copied passages."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice([*texts, words])
            length = rng.randint(1, 45)
            start = rng.randrange(len(source) + 1)
            periodic = (random_words(rng, rng.randint(1, 4), 3) * length)[:length]
            copied = source[start : start + length]
            choices = [
                random_words(rng, length),
                random_words(rng, length, 2),
                periodic,
                copied,
            ]
            words = words + rng.choice(choices)
        texts.append(words)
    return [" ".join(words) for words in texts]


def run_recompression(batches, window):
    """Return the stretches of each batch of texts, assigning all IDs from a single bucket."""
    requests = [build_run_request(pa.array(texts), window) for texts in batches]
    num_rounds = num_pairing_rounds(window) + 1
    for round_index in range(num_rounds):
        strings = pa.concat_arrays([request.strings for request in requests])
        counts = np.concatenate([request.counts for request in requests])
        ends = np.cumsum([len(request.strings) for request in requests])
        symbol_ids = np.split(
            IdAssignmentRound(round_index, num_rounds, 1).names_of(0, strings, counts),
            ends,
        )
        batch_symbols = [
            Symbols.named(request.state, ids, window)
            for request, ids in zip(requests, symbol_ids)
        ]
        requests = [
            symbols.request_pairs(round_index + 1, window) for symbols in batch_symbols
        ]
    return [symbols.stretches(window) for symbols in batch_symbols]


@settings(deadline=None, max_examples=60)
@given(seed=st.integers(), window=st.sampled_from([1, 2, 7, 20, 33]))
def test_duplicate_windows_are_retained_and_share_anchors_across_batches(seed, window):
    texts = make_repetitive_corpus(seed, 12)
    tokenized = [text.split() for text in texts]
    window_counts = Counter(
        tuple(w[n : n + window]) for w in tokenized for n in range(len(w) - window + 1)
    )
    for batches in ([texts], [texts[:5], texts[:4:-1]], [[text] for text in texts]):
        anchor_by_window, words_by_content, remaining = {}, {}, Counter()
        for batch, stretches in zip(batches, run_recompression(batches, window)):
            for anchor, content, text_index, start, count in zip(*stretches):
                words = batch[text_index].split()[start : start + count + window - 1]
                assert words_by_content.setdefault(content.as_py(), words) == words
                for ngram in (
                    tuple(words[offset : offset + window]) for offset in range(count)
                ):
                    remaining[ngram] += 1
                    assert anchor_by_window.setdefault(ngram, anchor) == anchor
        assert remaining <= window_counts
        assert all(
            remaining[ngram] == count
            for ngram, count in window_counts.items()
            if count > 1
        )


def test_anchors_are_sparse_and_unique_text_is_pruned():
    duplicate_text, unique_text = (
        " ".join(random_words(random.Random(seed), 50_000)) for seed in (1, 2)
    )
    first, second, third = run_recompression(
        [[duplicate_text], [duplicate_text], [unique_text]], 20
    )
    assert first.counts.sum() == 50_000 - 19 and first.contents == second.contents
    assert len(first.anchors) < 50_000 / 5
    assert len(np.unique(first.anchors)) > 0.97 * len(first.anchors)
    assert third.counts.sum() < 50


@pytest.mark.parametrize("window", [3, 20])
def test_matches_reference_on_repetitive_corpus(large_scale_spark, window):
    texts = make_repetitive_corpus(11, 400)
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    cleaned_df = remove_repeats(
        documents(large_scale_spark, rows), window=window, keep_spacing=False
    )
    assert_rows_equal(cleaned_df, expected_rows(rows, window))


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_rows_equal(
        remove_repeats(edge_case_documents(spark), keep_spacing=False),
        expected_rows(edge_case_rows()),
    )
    assert_rows_equal(remove_repeats(documents(spark, [])), [])


def test_rejects_non_integer_doc_ids(spark):
    with pytest.raises(TypeError, match="must be an integer"):
        remove_repeats(
            documents(spark, [(1, "a")]).selectExpr("source AS doc_id", "text")
        )


def test_preserves_whitespace_around_removed_passages(spark):
    rows = [
        (1, " a b\tc\n"),
        (2, "x\n\na b  c  y\tz "),
        (3, "é a b c \n"),
        (4, "a b c"),
        (5, ""),
    ]
    cleaned_df = remove_repeats(documents(spark, rows).coalesce(1), window=3).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        cleaned_df, [(1, " a b\tc\n"), (2, "x\n\ny\tz "), (3, "é "), (4, ""), (5, "")]
    )


def test_local_classification_emits_unique_keys_for_skewed_input():
    occurrences = pd.DataFrame(
        {
            "key": 7,
            "content": np.arange(3000) % 2,
            "position": range(3000),
            "variant": 0,
            "span": 1,
        }
    )
    classified = repeats._classify_locally(occurrences)
    assert classified["key"].is_unique
    assert (classified["verdict"] == repeats.REPEATED).sum() == 2998


def test_texts_are_shuffled_once(large_scale_spark):
    docs = large_scale_spark.read.parquet(
        f"{get_data_dir('sf0.001')}/documents.parquet"
    )
    cleaned_df = remove_repeats(docs)
    cleaned_df.collect()
    final_plan = get_physical_plan(cleaned_df).partition("Initial Plan")[0]
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
