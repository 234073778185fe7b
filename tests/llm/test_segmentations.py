"""Tests for segmentation sampling using exhaustive enumeration and round-trip decoding."""

from __future__ import annotations

import base64
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import decode_pieces, queries, sample_segmentations
from coterie.llm.lattice import PieceModel
from coterie.llm.segmentations import decode_ids, sample_paths
from coterie.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    documents,
    generated_rows,
    model_path,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import assert_rows_equal, get_data_dir, create_df

TRIALS = 6000


@pytest.fixture(scope="module")
def model():
    return PieceModel(Vocabulary.load(), sharpness=0.15)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def all_segmentations(model, text):
    """Return the probability of every segmentation of ``text``."""
    pieces = model.vocabulary.pieces

    def segment(suffix):
        prefixes = [
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in pieces
        ]
        paths = [
            (pieces[prefix], *tail)
            for prefix in prefixes
            for tail in segment(suffix[len(prefix) :])
        ]
        return paths if suffix else [()]

    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum()) for ids in segment(" " + text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(model, texts, num_samples, seeds=None):
    seeds = pa.array(seeds or range(len(texts)))
    text_indices, sample_indices, ids, *scores = sample_paths(
        model, pa.array(texts), seeds, num_samples
    )
    return list(zip(text_indices, sample_indices, map(tuple, ids.to_pylist()), *scores))


def test_oversized_sample_returns_each_segmentation_once(model):
    expected = all_segmentations(model, "the cat")
    samples = draw(model, ["the cat"], len(expected) + 5)
    assert sorted(row[2] for row in samples) == sorted(expected)
    for _, _, ids, log_prob, log_inclusion in samples:
        assert (log_prob, log_inclusion) == pytest.approx((math.log(expected[ids]), 0))


def test_samples_are_drawn_without_replacement(model):
    probs = all_segmentations(model, "in it")
    samples = draw(model, ["in it"] * TRIALS, 3)
    first_counts, second_counts = (
        Counter(row[2] for row in samples if row[1] == i) for i in (0, 1)
    )
    estimates = defaultdict(float)
    for _, _, ids, log_prob, log_inclusion in samples:
        estimates[ids] += math.exp(log_prob - log_inclusion) / TRIALS
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != ids
        )
        assert first_counts[ids] / TRIALS == pytest.approx(prob, abs=0.02)
        assert second_counts[ids] / TRIALS == pytest.approx(second_draw_prob, abs=0.02)
        assert estimates[ids] == pytest.approx(prob, abs=0.01)


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text(max_size=40) | st.text(" a▁\n", max_size=40), min_size=1, max_size=4
    )
)
def test_samples_are_distinct_and_decode_to_original_text(model, texts):
    samples = draw(model, texts, 4)
    id_lists = pa.array([row[2] for row in samples], pa.list_(pa.int32()))
    assert decode_ids(model.vocabulary, id_lists) == [texts[row[0]] for row in samples]
    assert len({(row[0], row[2]) for row in samples}) == len(samples)
    assert {row[0] for row in samples} == set(range(len(texts)))


def test_samples_depend_on_seed_but_not_on_batch(model):
    text = "subword regularisation draws many segmentations"
    unbatched = [row[1:] for row in draw(model, [text], 3, [-5])]
    batched = draw(model, ["some other words", text, text], 3, [1, -5, 2])
    assert [row[1:] for row in batched if row[0] == 1] == unbatched
    assert [row[1:] for row in batched if row[0] == 2] != unbatched


def texts_without_whitespace(length):
    rng = random.Random(length)
    return [
        base64.b64encode(rng.randbytes(length * 3 // 4)).decode(),
        "".join(rng.choices("ACGT", k=length)),
        "".join(random_words(rng, length // 4))[:length],
        "x" * length,
    ]


@pytest.mark.parametrize("length", [256, 257, 513, 1500])
def test_block_splitting_preserves_samples_and_probabilities(
    model, monkeypatch, length
):
    texts = [
        *texts_without_whitespace(length),
        "-" * length + " " * length + "ж" * length,
    ]
    texts += [" ".join(texts), texts[1]]
    blockwise_samples = draw(model, texts, 3)
    monkeypatch.setattr("coterie.llm.lattice.BLOCK_BYTES", 20_000)
    monkeypatch.setattr(model, "joins", lambda data: np.ones(len(data) - 1, bool))
    assert_rows_equal(blockwise_samples, draw(model, texts, 3))


def test_slowdown_is_bounded_for_large_text_without_whitespace(model):
    def measure_cpu_seconds(text):
        start = time.process_time()
        _, _, ids, *_ = sample_paths(model, pa.array([text]), pa.array([1]), 2)
        elapsed = time.process_time() - start
        assert ids[0] != ids[1] and decode_ids(model.vocabulary, ids) == [text, text]
        return elapsed

    baseline = measure_cpu_seconds(
        " ".join(random_words(random.Random(0), 150_000, 50_000))
    )
    assert (
        max(map(measure_cpu_seconds, texts_without_whitespace(1_000_000)))
        < 15 * baseline
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    encoded_df = sample_segmentations(edge_case_documents(spark), model_path())
    decoded_df = encoded_df.select(
        "doc_id", "sample", decode_pieces("ids"), "round_trip"
    )
    expected = [
        (doc_id, sample_index, text or "", True)
        for doc_id, text, _ in edge_case_rows()
        for sample_index in range(2 if text else 1)
    ]
    assert_rows_equal(decoded_df, expected)
    assert_rows_equal(sample_segmentations(documents(spark, [])), [])


def test_decodes_null_special_and_invalid_ids(spark, library):
    hello = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello, 2],
        [*hello, 99_999],
        [*hello, None],
        [*hello, 3 + 0xC3],
    ]
    rows = (
        create_df(spark, zip(id_lists), "ids array<int>")
        .select(decode_pieces("ids"))
        .collect()
    )
    assert [text for (text,) in rows] == [
        "",
        "",
        "hello",
        "hello ⁇ ",
        "hello ⁇ ",
        "hello�",
    ]


def test_query_output_round_trips_through_sentencepiece(spark, library):
    texts = dict(generated_rows("documents", "doc_id", "text"))
    rows = (
        queries.sampled_segmentations(spark, get_data_dir("sf0.01"))
        .toArrow()
        .to_pydict()
    )
    assert Counter(rows["doc_id"]) == dict.fromkeys(texts, 2)
    assert library.decode(rows["ids"]) == [texts[doc_id] for doc_id in rows["doc_id"]]
    scores = np.array([rows["log_prob"], rows["log_inclusion"]])
    assert np.isfinite(scores).all() and (scores <= 0).all() and all(rows["round_trip"])
