"""Group rare spellings under frequent words at edit distance 1.

Each split of a word is keyed by two integers: its prefix's node in the trie of all words, and its
suffix's node in the trie of all reversed words (Belazzougui, "Faster and space-optimal edit
distance 1 dictionary", 2009). Two words differ by a substitution if and only if they share a key
around a skipped letter, and by an insertion if one's key around a skipped letter equals the other's
key at a plain split. Matches are exact, so no verification step is needed.

A key has at most one word per letter of the alphabet plus one, so there are no hot keys. A single
aggregation gives each key's word count and most frequent word, without a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
)

from coterie.llm.letters import extract_lowercase_words
from coterie.llm.tries import assign_node_ids
from coterie.plans.joins import lookup
from coterie.plans.scratch import (
    SavedTable,
    save,
    short_lived_shuffles,
    temporary_tables,
)

# ASCII letters and the letter range of Latin-1.
LATIN_WORD_PATTERN = "[a-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id, word`` for every match of ``pattern`` in the ASCII-lowercased text.

    Null and empty texts yield no rows, input is not deduplicated, and other columns are ignored.
    """
    return docs.select(
        "doc_id", explode(extract_lowercase_words(pattern)).alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    min_frequency_ratio: int = 5,
) -> DataFrame:
    """Group the spelling variants in ``word``, returning ``word, form, root, n, n_near, form_n``.

    Only words of at least ``min_length`` code points that occur ``n >= min_count`` times are
    considered. ``n_near`` counts a word's neighbours at edit distance 1 (one inserted, deleted or
    substituted code point). ``form`` is the most frequent neighbour, with ties broken by code-point
    order, provided its count ``form_n >= min_frequency_ratio * n``; otherwise both are null.
    ``root`` is the end of the chain of ``form`` links, or the word itself if it has no form.

    Nulls are dropped, run time is linear in word length, other columns are ignored, and empty input
    gives empty output.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("dominance must be above 1, or forms could go in a circle")
    spark = occurrences.sparkSession
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(expr("count(*) AS n"))
        .filter(col("n") >= min_count)
    )
    with short_lived_shuffles(spark), temporary_tables(spark) as keep:
        saved_counts = save(
            word_counts, "words", letters="coalesce(sum(length(word) + 1), 0)"
        )
        words = save(
            assign_node_ids(saved_counts.rows, **saved_counts.metrics), "prefixes"
        ).rows
        reversed_words = words.selectExpr(
            "reverse(word) AS word", "n", "rank AS id", "path AS prefixes"
        )
        splits = _find_candidate_splits(
            assign_node_ids(reversed_words, **saved_counts.metrics)
        )
        has_form = f"best.n >= {min_frequency_ratio} * n"
        neighbours = _neighbours(splits).selectExpr(
            "id",
            "n_near",
            f"IF({has_form}, -best.order, NULL) AS form_id",
            f"IF({has_form}, best.n, NULL) AS form_n",
        )
        neighbours = save(neighbours, "neighbours").rows
        grouped = words.selectExpr("rank AS id", "word", "n").join(
            neighbours, "id", "left"
        )
        grouped = grouped.join(
            _resolve_roots(neighbours).rows.select("id", "root_id"), "id", "left"
        )
        for role in ("form", "root"):
            word_lookup = words.selectExpr(f"rank AS {role}_id", f"word AS {role}")
            with_join_key = grouped.withColumn(
                f"{role}_id", coalesce(f"{role}_id", "id")
            )
            grouped = lookup(with_join_key, word_lookup, f"{role}_id")
        columns = (
            "word",
            "nullif(form, word) AS form",
            "root",
            "n",
            "coalesce(n_near, 0) AS n_near",
        )
        return keep(save(grouped.selectExpr(*columns, "form_n"), "spellings")).rows


def _find_candidate_splits(reversed_words: DataFrame) -> DataFrame:
    """Return ``id, n, before, after, skips, repeats`` for the splits that another word may share.

    ``repeats`` is true when the skipped letter equals the preceding one, in which case deleting
    either gives the same word.
    """
    positions_sql = "sequence(greatest(length - size(path), 0), size(prefixes) - 1)"
    return (
        reversed_words.selectExpr("*", "length(word) AS length")
        .filter("size(prefixes) + size(path) > length")
        .withColumn("letters", regexp_extract_all("word", lit("(?s)."), 0))
        .selectExpr("*", f"explode({positions_sql}) AS place")
        .selectExpr("*", "explode(array(0, 1)) AS skipped")
        .selectExpr(
            "id",
            "n",
            "prefixes[place] AS before",
            "get(path, length - place - skipped) AS after",
            "skipped = 1 AS skips",
            "get(letters, length - place - 1) <=> get(letters, length - place) AS repeats",
        )
        .filter("after IS NOT NULL")
    )


def _neighbours(splits: DataFrame) -> DataFrame:
    """Return ``id, n, n_near, best`` for each word with neighbours at edit distance 1.

    ``best`` identifies the most frequent among the word itself and its neighbours.
    """
    rank_key = "struct(n, -id AS order)"
    window_sql = "OVER (PARTITION BY before, after)"
    return (
        splits.selectExpr(
            "*",
            f"count(*) {window_sql} AS members",
            f"count_if(skips) {window_sql} AS longer",
            f"count_if(skips AND NOT repeats) {window_sql} AS insertions",
            f"max({rank_key}) {window_sql} AS best",
        )
        .filter("members > 1")
        .selectExpr(
            "id",
            "n",
            "best",
            "IF(skips, IF(repeats, longer, members) - 1, insertions) AS near",
        )
        .groupBy("id", "n")
        .agg(expr("sum(near) AS n_near"), expr("max(best) AS best"))
    )


def _resolve_roots(neighbours: DataFrame) -> SavedTable:
    """Save ``id, root_id`` for the words that have a form, resolving roots by pointer doubling."""
    pointers = neighbours.filter("form_id IS NOT NULL").selectExpr(
        "id", "form_id AS root_id"
    )
    while True:
        next_hops = pointers.selectExpr("id AS root_id", "root_id AS further")
        updated = lookup(pointers, next_hops, "root_id", "left").selectExpr(
            "id",
            "coalesce(further, root_id) AS root_id",
            "further IS NOT NULL AS moved",
        )
        roots = save(updated, "roots", moved="count_if(moved)")
        if not roots.metrics["moved"]:
            return roots
        pointers = roots.rows.drop("moved")
