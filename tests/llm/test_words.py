"""Tests for word splitting, word hashing and slicing of task input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import tasks
from coterie.llm.words import LOWERCASE_TABLE, CASE_SENSITIVE_TABLE, split_words
from tests.llm.corpora import tokenize

pieces = st.sampled_from(
    ["a", "A", "É", "é", "\x00", " ", "\n", " ", "abcdefgh", "x" * 60]
)
texts = st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=6)


@settings(deadline=None)
@given(texts, st.booleans())
def test_hashes_match_iff_words_match(batch, lower):
    words = split_words(
        pa.array(["cut off", *batch])[1:],
        LOWERCASE_TABLE if lower else CASE_SENSITIVE_TABLE,
    )
    expected = [tokenize(text, lower=lower) for text in batch]
    all_words = [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(texts)
def test_spans_use_code_point_offsets(batch):
    words = split_words(pa.array(batch), CASE_SENSITIVE_TABLE)
    spans = zip(*words.spans(np.arange(len(words.hashes))))
    for text in batch:
        assert all(text[slice(*next(spans))] == word for word in tokenize(text))


def test_large_partition_is_processed_in_bounded_slices(spark):
    docs = spark.range(0, 900, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 10000) AS text"
    )
    annotated_df = tasks.annotate(
        docs, ["doc_id"], "rows bigint", lambda batch: [[len(batch)] * len(batch)]
    )
    rows = annotated_df.collect()
    assert [row.doc_id for row in rows] == list(range(900))
    assert max(row.rows for row in rows) <= tasks.SLICE_BYTES // 10000 + 1


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        tasks.annotate(docs, [], "text string", lambda batch: [batch]).first().text
        == "a�b"
    )
