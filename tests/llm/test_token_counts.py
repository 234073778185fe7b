"""Tests for transducer token counts against the SentencePiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import count_tokens, queries, transducer
from coterie.llm.merges import MergeRules
from coterie.llm.token_counts import count_in_chunks
from coterie.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    documents,
    generated_rows,
    model_path,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows_equal, get_data_dir, get_physical_plan


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


@pytest.fixture(scope="module")
def machine():
    return transducer.Transducer(MergeRules(Vocabulary.load().ranks))


def assert_counts(machine, library, texts, chunk_bytes):
    counts = count_in_chunks(machine, pa.array(texts), chunk_bytes)
    assert counts.tolist() == [len(ids) for ids in library.encode(texts)]


@settings(deadline=None)
@given(
    texts=st.lists(st.text(max_size=60), min_size=1, max_size=5), size=st.integers(1, 9)
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    machine, library, texts, size
):
    assert_counts(machine, library, texts, size)


def test_counts_randomly_concatenated_pieces(machine, library):
    rng = random.Random(1)
    pieces = list(Vocabulary.load().pieces)
    texts = [
        "".join(rng.choices(pieces[: rng.choice([500, 32000])], k=12))
        for _ in range(600)
    ]
    assert_counts(machine, library, texts, 16)


def test_handles_long_runs_and_special_strings(machine, library):
    units = [
        " ",
        "a",
        "=",
        "-",
        "ab",
        "\n ",
        "▁",
        "é",
        "😀",
        "\U0010ffff",
        "<s>",
        "<0x41>",
        "<unk>",
    ]
    texts = [
        prefix + unit * n
        for unit in units
        for prefix in ("", "x")
        for n in (1, 15, 17, 3001)
    ]
    assert_counts(machine, library, texts, 32)


@settings(deadline=None, max_examples=200)
@given(
    ranks=st.dictionaries(
        st.text("ab ", min_size=2, max_size=4), st.integers(0, 6), max_size=25
    ),
    texts=st.lists(st.text("ab ", min_size=1, max_size=20), min_size=1, max_size=10),
)
def test_handles_tied_ranks_and_out_of_order_merges(ranks, texts):
    def count_bpe_tokens(text):
        symbols = list(" " + text)
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in ranks
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
        return len(symbols)

    small_transducer = transducer.Transducer(
        MergeRules(ranks | dict.fromkeys("ab ", 9))
    )
    assert count_in_chunks(small_transducer, pa.array(texts), 4).tolist() == list(
        map(count_bpe_tokens, texts)
    )


def test_state_table_is_cleared_and_recompiled_when_full(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 3)
    for text in ("a first batch of words", "and a second one"):
        assert_counts(machine, library, [text], 4)


def test_handles_edge_case_rows_and_empty_input(spark, library):
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_rows_equal(count_tokens(edge_case_documents(spark), model_path()), expected)
    assert_rows_equal(count_tokens(documents(spark, [])), [])


def test_query_counts_tokens_for_every_document_without_shuffle(spark, library):
    counts_df = queries.token_counts(spark, get_data_dir("sf0.01"))
    expected_counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in generated_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(counts_df, [(*row, row[2] > 4096) for row in expected_counts])
    assert "Exchange" not in get_physical_plan(counts_df)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_physical_plan(
        counts_df
    )
