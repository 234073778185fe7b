"""Benchmark contamination detection using only built-in Spark functions.

Each window of a benchmark item is a set of shingles. A text that contains the window contains all
of its shingles, so the rarest one is sufficient as a join key for prefix filtering (Chaudhuri,
Ganti and Kaushik, "A primitive operator for similarity joins", 2006). Positional filtering then
derives the window's start from the shingle's offset and checks that the window fits within the text
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). The remaining
candidates are verified word for word, so neither hash collisions nor the frequency ordering can
affect the result.

The corpus is not shuffled as long as the benchmark shingles, and later the candidate row keys, can
be broadcast. Otherwise a Bloom filter is broadcast, and only the rows that pass it are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode_outer, expr, lit

from coterie.llm.letters import extract_lowercase_words
from coterie.llm.rows import ROW_KEY_BYTES, packed, row_key
from coterie.plans.joins import lookup, lookup_counted
from coterie.plans.scratch import SavedTable, save, temporary_tables
from coterie.plans.sieve import BloomFilter
from coterie.plans.sizing import can_broadcast

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_BYTES = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, hits, items`` for each row of ``docs``.

    ``benchmark`` has the columns ``item_id, text``. Each item is split into sliding windows of
    ``window`` words; a shorter item forms a single window. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A word counts as a hit if it falls inside any
    matching window. ``hits`` holds the ``[start, end)`` ranges of these words, and ``items`` the
    sorted IDs of the items with a matching window. ``shingle_words`` only affects performance.

    Null or empty texts have no words, and such items produce no windows. An item with a null ID
    produces hits but is omitted from ``items``, and rows that share an ID count as one item.
    Duplicate rows and null IDs in ``docs`` are preserved, texts are never truncated, and other
    columns are ignored. Empty ``docs`` give an empty result, and an empty ``benchmark`` no hits.
    """
    word_counts, hits = _find_benchmark_matches(docs, benchmark, window, shingle_words)
    return lookup(word_counts.rows, hits.rows, "row_key", "left").selectExpr(
        "row_key.doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(hits, array()) AS hits",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, shingle_words: int = 5
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, preserving all columns."""
    word_counts, hits = _find_benchmark_matches(docs, benchmark, window, shingle_words)
    word_counts.discard()
    return _filter_by_membership(
        packed(docs, row_key=row_key()), hits, "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shingle_words: int
) -> tuple[SavedTable, SavedTable]:
    """Materialize the word count of every row and the hits of each distinct contaminated row."""
    if min(window, shingle_words) < 1:
        raise ValueError("window and shingle_words must be at least 1")
    texts = docs.select(row_key().alias("row_key"), "text")
    with temporary_tables(docs.sparkSession) as retain:
        widths = f"collect_set(least(length, {shingle_words}))"
        windows = save(
            _build_benchmark_windows(benchmark, window), "windows", widths=widths
        )
        widths = sorted(windows.metrics["widths"]) or [shingle_words]
        shingle_sets = _build_shingle_sets(windows.rows, shingle_words)
        shingles = save(
            shingle_sets.select("shingle").distinct(), "shingles", count="count(*)"
        )
        scan_results = save(
            _find_shingle_matches(texts, shingles, widths), "sightings"
        ).rows
        word_counts = retain(
            save(scan_results.filter("opens").select("row_key", "n_words"), "sizes")
        )

        matches = scan_results.filter("shingle IS NOT NULL")
        candidates = save(
            _find_candidate_spans(
                matches, _select_rarest_shingles(shingle_sets, matches)
            ),
            "candidates",
            count="count(*)",
        )
        occurrences = _verify_candidates(
            _filter_by_membership(texts, candidates, "left_semi"),
            candidates,
            windows.rows,
        )
        return word_counts, retain(
            save(
                _aggregate_hits_by_row(occurrences, windows.rows),
                "hits",
                count="count(*)",
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id, passage, length``."""
    return (
        benchmark.select(
            "item_id", extract_lowercase_words(WORD_PATTERN).alias("words")
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS first",
        )
        .selectExpr(
            "item_id",
            f"array_join(slice(words, first, {window}), ' ') AS passage",
            f"least(size(words), {window}) AS length",
        )
        .filter("length > 0")
        .distinct()
    )


def _shingle_hash_sql(start: str, width: str, max_width: int) -> str:
    """Return SQL that hashes ``width`` elements of ``words`` from ``start``, ignoring nulls."""
    word_exprs = (
        f"IF({i} < {width}, get(words, {start} + {i}), NULL)" for i in range(max_width)
    )
    return f"xxhash64({', '.join(word_exprs)})"


def _build_shingle_sets(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``passage, length, offset, shingle`` for every shingle of each distinct window."""
    offsets_sql = (
        f"explode(sequence(0, greatest(length - {shingle_words}, 0))) AS offset"
    )
    shingle_sql = _shingle_hash_sql("offset", "length", shingle_words)
    return (
        windows.select("passage", "length")
        .distinct()
        .selectExpr("*", "split(passage, ' ') AS words")
        .selectExpr("*", offsets_sql)
        .selectExpr("passage", "length", "offset", f"{shingle_sql} AS shingle")
    )


def _find_shingle_matches(
    texts: DataFrame, shingles: SavedTable, widths: list[int]
) -> DataFrame:
    """Return ``row_key, n_words, place, shingle`` for each occurrence of one of ``shingles``.

    This is the only full scan of the corpus's words. The first position of every row is flagged
    with ``opens`` and is returned even if no shingle matches there.
    """
    shingle_sql = _shingle_hash_sql("place", "width", widths[-1])
    positions = (
        texts.select("row_key", extract_lowercase_words(WORD_PATTERN).alias("words"))
        .selectExpr(
            "*", "explode_outer(sequence(0, greatest(size(words) - 1, 0))) AS place"
        )
        .withColumn("width", explode_outer(lit(widths)))
        .selectExpr(
            "row_key",
            "size(words) AS n_words",
            "place",
            f"place = 0 AND width = {widths[0]} AS opens",
            f"{shingle_sql} AS shingle",
        )
    )
    count = shingles.metrics["count"]
    if not can_broadcast(texts.sparkSession, count, SHINGLE_BYTES):
        flagged = BloomFilter(shingles.rows, count).mark(positions, "passes")
        positions = flagged.filter("passes OR opens").drop("passes")
    known_shingles = shingles.rows.selectExpr("shingle", "true AS is_known")
    return (
        lookup_counted(
            positions,
            known_shingles,
            "shingle",
            "left",
            count=count,
            value_bytes=SHINGLE_BYTES,
        )
        .filter("is_known OR opens")
        .withColumn("shingle", expr("IF(is_known, shingle, NULL)"))
        .drop("is_known")
    )


def _select_rarest_shingles(shingle_sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``shingle, offset, length`` for the rarest shingle of each window that could match.

    Windows are deduplicated on these three columns, so each shingle yields few rows regardless of
    how many items share it.
    """
    frequencies = matches.groupBy("shingle").agg(expr("count(*) AS sightings"))
    return (
        lookup(shingle_sets, frequencies, "shingle", "left")
        .groupBy("passage", "length")
        .agg(expr("min(struct(sightings, shingle, offset)) AS rarest"))
        .filter("rarest.sightings > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidate_spans(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the candidate ``(start, length)`` spans of each ``row_key`` into ``spots``."""
    return (
        lookup(matches, prefixes, "shingle")
        .selectExpr("row_key", "n_words", "place - offset AS start", "length")
        .filter("start >= 0 AND start + length <= n_words")
        .groupBy("row_key")
        .agg(expr("collect_set(struct(start, length)) AS spots"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: SavedTable, windows: DataFrame
) -> DataFrame:
    """Return ``row_key, start, end, passage`` for the spans that exactly match a window."""
    spans = (
        texts.groupBy("row_key")
        .agg(expr("min(text) AS text"))
        .join(candidates.rows, "row_key")
        .select(
            "row_key", "spots", extract_lowercase_words(WORD_PATTERN).alias("words")
        )
        .selectExpr("row_key", "words", "inline_outer(spots)")
        .selectExpr(
            "row_key",
            "start",
            "start + length AS end",
            "array_join(slice(words, start + 1, length), ' ') AS passage",
        )
    )
    passages = windows.select("passage").distinct()
    return save(lookup(spans, passages, "passage", "left_semi"), "occurrences").rows


def _aggregate_hits_by_row(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge each row's occurrences into ``n_hit`` and ``hits``, and list the matching ``items``."""
    window_sql = (
        "PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    hits = (
        occurrences.selectExpr(
            "*", f"max(end) OVER ({window_sql} 1 PRECEDING) AS reached"
        )
        .selectExpr(
            "*", f"count_if(start > reached) OVER ({window_sql} CURRENT ROW) AS stretch"
        )
        .groupBy("row_key", "stretch")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .groupBy("row_key")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, end))) AS hits"),
        )
    )
    items = (
        lookup(occurrences.select("row_key", "passage").distinct(), windows, "passage")
        .groupBy("row_key")
        .agg(expr("sort_array(collect_set(item_id)) AS items"))
    )
    return hits.join(items, "row_key")


def _filter_by_membership(rows: DataFrame, table: SavedTable, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` with ``table``, shuffling at most the rows that may match."""
    keys = table.rows.select("row_key")
    count = table.metrics["count"]
    if can_broadcast(rows.sparkSession, count, ROW_KEY_BYTES):
        return rows.join(broadcast(keys), "row_key", how)
    flagged = BloomFilter(keys, count).mark(rows, "passes")
    filtered = lookup(flagged.filter("passes"), keys, "row_key", how)
    if how == "left_anti":
        filtered = filtered.unionByName(flagged.filter("NOT passes"))
    return filtered.drop("passes")
