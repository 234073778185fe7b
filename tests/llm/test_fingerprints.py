"""Tests for fingerprint digests and similarity scores against a reference implementation."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import (
    fingerprint,
    fingerprint_documents,
    fingerprints,
    likeness,
    queries,
)
from coterie.llm.fingerprints import MAX_DISTANCE, compute_digest_distances, digests_of
from tests.llm.corpora import (
    documents,
    generated_rows,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows_equal, get_data_dir, create_df


def plain_digest(text):
    data = bytes(4) + text.encode() + bytes(4)
    counts = [0] * 256
    for start in range(len(data) - 4):
        for (i, j), multiplier in zip(
            fingerprints.WINDOW_INDEX_PAIRS, fingerprints.MULTIPLIERS
        ):
            triplet = bytes([data[start + i], data[start + j], data[start + 4], 1])
            hashed = int.from_bytes(triplet, "little") * int(multiplier) % 2**32
            counts[(hashed ^ hashed >> 15) * int(multiplier) % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    checksum = sum(
        n * int(weight) for n, weight in zip(counts, fingerprints.CHECKSUM_WEIGHTS)
    )
    header = [checksum % 2**64 >> 56, int(math.log(len(text.encode()) + 1, 1.3))]
    header += [16 * quartile // max(quartiles[2], 16) for quartile in quartiles[:2]]
    return f"{bytes(header).hex()}{int(codes, 4):0128x}"


def reference_similarity(left_digest, right_digest):
    left = bytes.fromhex(left_digest)
    right = bytes.fromhex(right_digest)
    distance = int(left[0] != right[0])
    for a, b in zip(left[1:4], right[1:4]):
        distance += abs(a - b) if abs(a - b) <= 1 else 12 * (abs(a - b) - 1)
    for a, b in zip(left[4:], right[4:]):
        diffs = [abs(a // weight % 4 - b // weight % 4) for weight in (1, 4, 16, 64)]
        distance += sum(6 if diff == 3 else diff for diff in diffs)
    return 1 - min(distance, 512) / 512


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text(max_size=200), min_size=1, max_size=4))
def test_digests_match_reference_regardless_of_batching(texts):
    digests = digests_of(pa.array(texts)).to_pylist()
    assert digests == list(map(plain_digest, texts))
    assert digests == [digests_of(pa.array([text]))[0].as_py() for text in texts]


def test_digests_match_reference_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 7)
    texts = ["", "abc", "", "a longer text with é and 😀 in it", "x", "0123456789"]
    assert digests_of(pa.array(texts)).to_pylist() == list(map(plain_digest, texts))


def test_each_document_is_compared_with_the_next(spark):
    ids, texts = zip(
        *sorted(generated_rows("documents", "doc_id", "text", scale="sf0.001"))
    )
    digests = digests_of(pa.array(texts)).to_pylist()
    pairs = zip(ids, ids[1:] + ids[:1], digests, digests[1:] + digests[:1])
    expected = [(*row, reference_similarity(*row[2:])) for row in pairs]
    assert_rows_equal(
        queries.likeness_to_next(spark, get_data_dir("sf0.001")), expected
    )


def test_compare_texts_matches_reference(spark):
    texts = [text[:800] for (text,) in generated_rows("documents", "text")[:20]] + [
        "a",
        "",
    ]
    rows = [(n, t, t[:600] + t[:150], t[: 40 * n] or None) for n, t in enumerate(texts)]
    expected = []
    for doc_id, *versions in rows:
        original, *others = (plain_digest(text or "") for text in versions)
        expected.append(
            (
                doc_id,
                original,
                *others,
                *(reference_similarity(original, other) for other in others),
            )
        )
    versions = create_df(
        spark, rows, "doc_id bigint, text string, edited_text string, cut_text string"
    )
    assert_rows_equal(fingerprints.compare_texts(versions, ["edited", "cut"]), expected)


def test_distance_increases_with_edit_rate():
    rng = random.Random(3)
    texts = [
        text for (text,) in generated_rows("documents", "text") if len(text) > 500
    ][:200]

    def perturb_texts(edit_rate):
        return [
            " ".join(
                word[::-1] if rng.random() < edit_rate else word
                for word in text.split(" ")
            )
            for text in texts
        ]

    versions = [
        perturb_texts(0),
        perturb_texts(0.02),
        perturb_texts(0.2),
        texts[1:] + texts[:1],
    ]
    original = digests_of(pa.array(texts))
    distances = np.array(
        [compute_digest_distances(original, digests_of(pa.array(v))) for v in versions]
    )
    assert not distances[0].any() and distances.max() <= MAX_DISTANCE
    assert (np.diff(distances.mean(axis=1)) > 20).all()
    assert (distances[2] < distances[3]).mean() > 0.97


def test_long_text_is_not_truncated():
    body = " ".join(text for (text,) in generated_rows("documents", "text"))
    first, second = digests_of(pa.array([body + "this end", body + "that end"]))
    assert first != second


def test_similarity_is_symmetric_and_null_for_invalid_digests(spark):
    rows = [
        ("a short text", "a short text"),
        (None, ""),
        ("a short text", "something else " * 50),
    ]
    digests_df = create_df(spark, rows, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    pairs_df = digests_df.union(
        create_df(spark, [(None, "00"), ("zz" * 68, "00" * 68)], "a string, b string")
    )
    scores = pairs_df.select(likeness("a", "b"), likeness("b", "a")).collect()
    assert all(forward == reverse for forward, reverse in scores)
    assert [score for score, _ in scores[:2] + scores[3:]] == [1, 1, None, None]
    assert 0 <= scores[2][0] < 0.2


def test_edge_case_rows_and_empty_input(spark):
    expected = [
        (i, digests_of(pa.array([text or ""]))[0].as_py())
        for i, text, _ in edge_case_rows()
    ]
    assert_rows_equal(fingerprint_documents(edge_case_documents(spark)), expected)
    assert_rows_equal(fingerprint_documents(documents(spark, [])), [])


def test_query_returns_one_unique_digest_per_distinct_text(spark):
    digests = dict(
        queries.document_fingerprints(spark, get_data_dir("sf0.01")).collect()
    )
    pairs = {
        (digests[doc_id], text)
        for doc_id, text in generated_rows("documents", "doc_id", "text")
    }
    assert len(pairs) == len(set(digests.values())) == len({text for _, text in pairs})
