"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, and those that share a length are grouped by a prefix hash. Only the
remaining duplicate candidates are hashed in full, and no text is shuffled for comparison. Getting a
text's length requires decoding it anyway, so a single scan computes both length and prefix hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from coterie.llm.rows import deduplicate_groups, packed
from coterie.plans.joins import lookup, lookup_counted
from coterie.plans.scratch import save

PREFIX_CHARS = 256
IS_CANDIDATE_SQL = "suspects IS NOT NULL"
DIGEST_SQL = "unhex(sha2(coalesce(row.text, ''), 256))"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_chars: int = PREFIX_CHARS,
    passthrough_cols: Sequence[str] = (),
    checksums: bool = False,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and ``passthrough_cols`` for each row.

    Texts are duplicates if they are byte-identical, with null treated as empty. Exactly one row per
    group is kept: the one with the largest ``doc_id``, with nulls sorting first and ties broken
    arbitrarily. Identical rows each count toward ``group_size``. Texts are always compared in full;
    ``prefix_chars`` only affects performance. Other columns are ignored, and empty input gives an
    empty result.

    If ``checksums`` is set, every text is hashed once and its SHA-256 is appended as
    ``text_sha256``. Even then, only rows that share a length and prefix are grouped by that hash.
    """
    projected = docs.select(
        "doc_id", "text", struct("doc_id", *passthrough_cols).alias("shown")
    )
    digests = _with_candidate_counts(projected, prefix_chars).selectExpr(
        "row.shown",
        f"{IS_CANDIDATE_SQL} AS is_suspect",
        f"IF({checksums} OR {IS_CANDIDATE_SQL}, {DIGEST_SQL}, NULL) AS digest",
        "struct(row.doc_id, monotonically_increasing_id() AS serial) AS rank",
    )
    rows = save(digests, "digests").rows
    candidates = rows.filter("is_suspect")
    groups = candidates.groupBy("digest").agg(
        expr("max(rank) AS best"), expr("count(*) AS size")
    )
    unique_rows = rows.filter("NOT is_suspect").selectExpr(
        "*", "rank AS best", "1L AS size"
    )
    return unique_rows.unionByName(lookup(candidates, groups, "digest")).select(
        "rank.doc_id",
        expr("best.doc_id AS keep_id"),
        expr("size AS group_size"),
        expr("rank = best AS kept"),
        *(col("shown")[name].alias(name) for name in passthrough_cols),
        *([expr("lower(hex(digest)) AS text_sha256")] if checksums else []),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    rows = _with_candidate_counts(docs, prefix_chars)
    return deduplicate_groups(
        rows, IS_CANDIDATE_SQL, DIGEST_SQL, "max_by(row, struct(row.doc_id))"
    )


def _with_candidate_counts(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Pack each row and add ``suspects``, its length-and-prefix group size (null if unique)."""
    text = coalesce("text", lit(""))
    length = octet_length(text)
    prefix_hash = xxhash64(length, substring(text, 1, prefix_chars))
    prefixes = save(
        docs.select(length.alias("length"), prefix_hash.alias("head")), "heads"
    ).rows
    same_length = lookup(
        prefixes, _find_duplicate_keys(prefixes, "length"), "length", "left_semi"
    )
    candidates = save(
        _find_duplicate_keys(same_length, "head"), "suspects", count="count(*)"
    )
    rows = packed(docs, head=prefix_hash)
    return lookup_counted(
        rows, candidates.rows, "head", "left", value_bytes=16, **candidates.metrics
    )


def _find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(expr("count(*) AS suspects")).filter("suspects > 1")
