"""Tests for spelling variant grouping against an all-pairs reference. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql.functions import explode, lit, sequence

from coterie.llm import group_spellings, word_occurrences
from coterie.llm.tries import assign_node_ids
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, edge_case_documents
from tests.support import assert_rows_equal, create_df


def is_spelling_neighbor(a, b):
    prefix_length = len(commonprefix((a, b)))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def expected_rows(counts, min_length=6):
    words = {
        w: n
        for w, n in counts.items()
        if w is not None and len(w) >= min_length and n >= 5
    }
    neighbors = {
        word: [other for other in words if is_spelling_neighbor(word, other)]
        for word in words
    }
    forms = {}
    for word, n in words.items():
        candidates = (other for other in neighbors[word] if words[other] >= 5 * n)
        forms[word] = min(
            candidates, key=lambda other: (-words[other], other), default=None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (w, forms[w], find_root(w), n, len(neighbors[w]), words.get(forms[w]))
        for w, n in words.items()
    ]


def make_occurrences(spark, counts):
    extra_cols = (
        lit(0).alias(name)
        for name in [*CONFLICTING_COLUMNS, "n", "path", "block", "form"]
    )
    counts_df = create_df(spark, counts.items(), "word string, times int").repartition(
        3
    )
    return counts_df.select("word", explode(sequence(lit(1), "times")), *extra_cols)


def make_similar_word_counts(seed, count):
    rng = random.Random(seed)
    words = ("".join(rng.choices("aab😀￮", k=rng.randint(1, 7))) for _ in range(count))
    return {word: rng.choice([4, 5, 5, 5, 24, 25, 25, 125, 700]) for word in words}


def test_equal_prefixes_share_node_id_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("coterie.llm.tries.partitions_for", lambda *_: 40)
    words = sorted(make_similar_word_counts(1, 900))
    rows = sorted(
        assign_node_ids(create_df(spark, zip(words), "word string"), 0).collect()
    )
    assert [row.word for row in sorted(rows, key=lambda row: row.rank)] == words
    prefix_nodes = {
        (row.word[:depth], node) for row in rows for depth, node in enumerate(row.path)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(r.path) > len(r.word) or prefix_counts[r.word[: len(r.path)]] == 1
        for r in rows
    )


def test_groups_similar_words_with_repeated_characters_and_ties(
    large_scale_spark, monkeypatch
):
    monkeypatch.setattr("coterie.llm.tries.partitions_for", lambda *_: 9)
    counts = make_similar_word_counts(2, 1200)
    expected = expected_rows(counts, min_length=2)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_rows_equal(
        group_spellings(make_occurrences(large_scale_spark, counts), min_length=2),
        expected,
    )


def test_handles_long_variant_chains_long_words_and_nulls(spark):
    counts = {"ladder" + "s" * i: 5 ** (i + 1) for i in range(7)}
    long_word = "ab" * 20_000
    counts |= {
        long_word: 25,
        long_word[:30_000] + long_word[30_001:]: 5,
        long_word + "cc": 5,
        "x" * 40_000: 5,
    }
    counts |= {None: 9, "": 9, "adder": 999, "madder": 4, "lad\nder": 5, "lonesome": 5}
    assert_rows_equal(
        group_spellings(make_occurrences(spark, counts)), expected_rows(counts)
    )


def test_word_occurrences_handles_edge_case_rows_and_empty_input(spark):
    actual_df = word_occurrences(
        documents(spark, [(1, "ÉCOLE's naïve×Ωmega 42"), (2, None), (3, "")])
    )
    assert_rows_equal(actual_df, [(1, "École"), (1, "s"), (1, "naïve×"), (1, "mega")])
    assert (
        word_occurrences(edge_case_documents(spark)).filter("word = 'again'").count()
        == 3000
    )
    assert_rows_equal(group_spellings(word_occurrences(documents(spark, []))), [])
