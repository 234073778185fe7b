"""Test benchmark contamination detection against a brute-force scan. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from coterie.llm import contamination, drop_contaminated, find_contamination
from coterie.plans.sizing import BROADCAST_SETTING
from tests.llm import corpora
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import assert_rows_equal, create_df, session_settings

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(
        re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER))
    )


def expected_rows(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words, matched_positions, item_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids |= ids - {None}
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), sorted(item_ids)


def make_contaminated_corpus(seed):
    """Generate short, overlapping benchmark items and documents containing fragments of them."""
    rng = random.Random(seed)
    shared_suffix = random_words(rng, 12, 30)
    items = [random_words(rng, rng.choice([2, 4, 9, 10, 25]), 30) for _ in range(40)]
    items[::5] = [words + shared_suffix for words in items[::5]]

    def make_fragment():
        words = rng.choice(items)
        start = rng.choice([0, 0, 1, 6])
        leak = rng.choice([" ", "-, ", "\n_"]).join(
            words[start : start + rng.randint(8, 30)]
        )
        return rng.choice(
            [leak, leak.upper(), leak + "é", " ".join(random_words(rng, 20, 30))]
        )

    rows = [
        (i, " ".join(make_fragment() for _ in range(rng.randint(0, 4))))
        for i in range(200)
    ]
    return rows, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]


@pytest.mark.parametrize(
    ("session", "shingle_words"), [("spark", 5), ("large_scale_spark", 1)]
)
def test_detects_overlapping_and_short_items(request, session, shingle_words):
    spark, (rows, items) = request.getfixturevalue(session), make_contaminated_corpus(
        shingle_words
    )
    docs = documents(spark, rows)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    expected = list(expected_rows(rows, items))
    assert 50 < sum(row[2] > 0 for row in expected) < 180
    assert_rows_equal(
        find_contamination(docs, benchmark, shingle_words=shingle_words), expected
    )


def test_prefilters_join_input_when_benchmark_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    rows, items = make_contaminated_corpus(5)
    rows += [
        (1000 + row, " ".join(f"w{row}x{word}" for word in range(500)))
        for row in range(200)
    ]
    expected = list(expected_rows(rows, items))
    join_counts = []
    original_lookup = contamination.lookup_counted

    def spy_lookup(positions, *args, **kwargs):
        join_counts.append(positions.count())
        return original_lookup(positions, *args, **kwargs)

    monkeypatch.setattr(contamination, "lookup_counted", spy_lookup)
    docs = documents(spark, rows)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    clean_rows = [row for row, report_row in zip(rows, expected) if not report_row[2]]
    with session_settings(spark, {BROADCAST_SETTING: "4000"}):
        assert_rows_equal(find_contamination(docs, benchmark), expected)
        assert_rows_equal(
            drop_contaminated(docs, benchmark).select("doc_id", "text"), clean_rows
        )
    assert join_counts[0] < sum(row[1] for row in expected) / 10


def test_selects_rarest_shingle_only_if_all_window_shingles_occur(spark):
    shingles = [
        ("a b c", 3, 0, 1),
        ("a b c", 3, 1, 2),
        ("a b d", 3, 0, 1),
        ("a b d", 3, 1, 3),
    ]
    rarest_shingles = contamination._select_rarest_shingles(
        create_df(
            spark, shingles, "passage string, length int, offset int, shingle bigint"
        ),
        create_df(spark, [(1,)] * 50 + [(2,)], "shingle bigint"),
    )
    assert_rows_equal(rarest_shingles, [(2, 1, 3)])


def test_handles_edge_case_rows(spark):
    texts = {row[0]: row[1] for row in edge_case_rows()}
    items = [
        (1, texts[1]),
        (1, texts[1]),
        (1, "WóRD"),
        (None, "again " * 12),
        (2, None),
        (3, "?!"),
    ]
    items += [(10, texts[-(2**63)][-900:]), (9, "x" * 40_000), (8, "Één")]
    docs = edge_case_documents(spark)
    benchmark = create_df(spark, items, ITEMS_SCHEMA).withColumns(
        dict.fromkeys(["words", "length"], lit(1))
    )
    expected = list(expected_rows(edge_case_rows(), items))
    assert_rows_equal(find_contamination(docs, benchmark), expected)
    clean_rows = [
        row for row, report_row in zip(edge_case_rows(), expected) if not report_row[2]
    ]
    assert_rows_equal(
        corpora.assert_passed_through(drop_contaminated(docs, benchmark), docs),
        clean_rows,
    )


def test_handles_empty_tables(spark):
    assert_rows_equal(
        find_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ),
        [],
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(result, [(1, 2, 0, [], [])])
