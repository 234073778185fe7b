"""Deduplicate passages by removing those that occur earlier in the corpus.

Comparing every window in the corpus would shuffle one row per word. Instead, recompression rounds
assign corpus-wide IDs to runs and pairs, and prune the windows around any that occur only once. The
remaining consecutive windows are grouped by a shared anchor symbol and shuffled on that anchor:

1. A group with a unique anchor contains no repeats.
2. A group with the same symbols as an earlier group is repeated in full.
3. The few remaining groups, such as those at the boundary of a repeat, are ambiguous
   (``CONTESTED``) and are compared window by window.

IDs represent exact words and windows are compared byte for byte, so hash collisions cannot cause
false matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coterie.llm import arrays, parcels
from coterie.llm.naming import REQUEST_FIELDS, IdAssignmentRound
from coterie.llm.recompression import (
    NO_ANCHOR,
    Symbols,
    num_pairing_rounds,
    build_run_request,
)
from coterie.llm.succession import DOCUMENT_KEY_COLUMNS, with_sort_keys
from coterie.llm.tasks import ColumnArrays, BatchData, iter_bundles, map_slices
from coterie.llm.words import SPACE, CASE_SENSITIVE_TABLE, Words, split_words
from coterie.plans.scratch import (
    SavedTable,
    save,
    short_lived_shuffles,
    temporary_tables,
)

LOCATION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "span"]
# A span packs the first window's index into its high bits and the window count into its low bits.
SPAN_BITS = 32
OCCURRENCE_FIELDS = "key bigint, content binary, position bigint, variant bigint, span bigint, verdict tinyint"
RESULT_FIELDS = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
OPEN, CONTESTED, REPEATED = range(3)
# Bytes of text compressed per bundle, and the estimated bytes of text per new symbol.
BUNDLE_BYTES = 8 << 20
BYTES_PER_SYMBOL = 12
# The number of ambiguous windows a task compares locally before the shuffle, and the number whose
# words it materializes at a time.
WINDOWS_PER_BUNDLE = 100_000
WINDOWS_PER_STEP = 10_000


def remove_repeats(
    docs: DataFrame, *, window: int = 20, keep_spacing: bool = True
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Windows are
    matched against the original input, and words are split on ASCII whitespace. For each row,
    returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word
    index ranges. With ``keep_spacing``, only a word's trailing whitespace is removed with it;
    otherwise the remaining words are joined by single spaces.

    Null text is treated as empty, and texts shorter than a window lose no words. Null IDs sort
    last. Different texts with the same ID are ordered deterministically. Rows with the same ID and
    text count as one document, and each gets that document's result. Other columns are ignored, and
    empty input gives empty output. IDs must be integers. A task needs memory of about 40 times the
    size of its longest text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts, _ = with_sort_keys(docs)
    with short_lived_shuffles(docs.sparkSession), temporary_tables(
        docs.sparkSession
    ) as keep:
        classified = keep(_classify_window_groups(texts, window)).rows
    ambiguous = texts.join(
        classified.where("size(contested) > 0").drop("repeated"), DOCUMENT_KEY_COLUMNS
    )
    # Map-side classification depends on row order, so sort to keep task retries deterministic.
    sorted_docs = ambiguous.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    classify = partial(_classify_ambiguous_windows, window=window)
    resolved = _classify_occurrences(
        map_slices(sorted_docs, OCCURRENCE_FIELDS, classify)
    )
    repeated = classified.join(
        resolved.selectExpr(*DOCUMENT_KEY_COLUMNS, "repeated AS more"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    spans = repeated.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "concat(repeated, coalesce(more, array())) AS repeated"
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(RESULT_FIELDS)])
    remove_spans = partial(
        _remove_repeated_spans, window=window, keep_spacing=keep_spacing
    )
    return map_slices(
        texts.join(spans, DOCUMENT_KEY_COLUMNS, "left"),
        schema,
        partial(map, remove_spans),
    )


def _classify_window_groups(texts: DataFrame, window: int) -> SavedTable:
    """Run the recompression rounds, materializing each one, then classify the window groups."""
    (total_bytes,) = texts.agg(expr("coalesce(sum(octet_length(text)), 0)")).first()
    num_buckets = parcels.choose_num_buckets(
        texts.sparkSession, total_bytes // BYTES_PER_SYMBOL
    )
    num_rounds = num_pairing_rounds(window) + 1
    rounds = [IdAssignmentRound(i, num_rounds, num_buckets) for i in range(num_rounds)]
    requests = save(
        map_slices(texts, REQUEST_FIELDS, partial(_compress_runs, rounds[0], window)),
        "runs",
    )
    for current_round, next_round in zip(rounds, rounds[1:]):
        paired = current_round.answer(
            requests.rows, REQUEST_FIELDS, partial(_compress_pairs, next_round, window)
        )
        previous_requests = requests
        requests = save(paired, "pairs")
        previous_requests.discard()
    window_groups = rounds[-1].answer(
        requests.rows, OCCURRENCE_FIELDS, partial(_emit_window_groups, window)
    )
    return save(_classify_occurrences(window_groups), "repeats")


def _compress_runs(
    first: IdAssignmentRound, window: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[BatchData]:
    bundles = iter_bundles(parts, BUNDLE_BYTES, lambda part: part.nbytes)
    for bundle_id, batch in zip(
        parcels.generate_bundle_ids(), map(pa.concat_batches, bundles)
    ):
        request = build_run_request(batch["text"], window)
        request.state.extend(batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS)
        yield from first.rows(bundle_id, request)


def _compress_pairs(
    following: IdAssignmentRound,
    window: int,
    bundle: int,
    state: list[np.ndarray],
    names: np.ndarray,
) -> Iterator[BatchData]:
    *symbol_state, positions, variants = state
    request = Symbols.named(symbol_state, names, window).request_pairs(
        following.number, window
    )
    request.state.extend([positions, variants])
    return following.rows(bundle, request)


def _emit_window_groups(
    window: int, _: int, state: list[np.ndarray], names: np.ndarray
) -> Iterator[BatchData]:
    *symbol_state, positions, variants = state
    symbols = Symbols.named(symbol_state, names, window)
    anchors, contents, doc_idx, starts, counts = symbols.stretches(window)
    location = (
        positions.take(doc_idx),
        variants.take(doc_idx),
        starts << SPAN_BITS | counts,
    )
    occurrences = pa.table(
        [anchors, contents, *location], ["key", "content", *LOCATION_COLUMNS]
    )
    yield _classify_arrow_table(occurrences.filter(anchors != NO_ANCHOR))
    unanchored = (
        occurrences.filter(anchors == NO_ANCHOR).select(LOCATION_COLUMNS).to_pandas()
    )
    yield _frame_to_arrays(
        unanchored.assign(key=_document_shuffle_keys(unanchored), verdict=CONTESTED)
    )


def _classify_ambiguous_windows(
    parts: Iterator[pa.RecordBatch], window: int
) -> Iterator[BatchData]:
    window_tables = (
        table for part in parts for table in _expand_ambiguous_spans(part, window)
    )
    return (
        _classify_arrow_table(pa.concat_tables(tables))
        for tables in iter_bundles(window_tables, WINDOWS_PER_BUNDLE)
    )


def _expand_ambiguous_spans(part: pa.RecordBatch, window: int) -> Iterator[pa.Table]:
    """Explode ambiguous spans into one row per window, with the window's words as ``content``."""
    words = split_words(part["text"], CASE_SENSITIVE_TABLE)
    strings = words.strings()
    window_starts = arrays.concat_ranges(*_unpack_spans(part["contested"], words))
    keys = arrays.hash_spans(words.hashes, window_starts, window_starts + window).view(
        np.int64
    )
    for offset in range(0, len(window_starts), WINDOWS_PER_STEP):
        starts = window_starts[offset : offset + WINDOWS_PER_STEP]
        window_words = strings.take((starts[:, None] + np.arange(window)).ravel())
        word_lists = arrays.to_list_array(
            window_words, window * np.arange(len(starts) + 1)
        )
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.table(
            {"key": keys[offset : offset + len(starts)]}
            | {"content": pc.binary_join(word_lists, pa.scalar(b" ", strings.type))}
            | {name: part[name].take(doc_idx) for name in DOCUMENT_KEY_COLUMNS}
            | {"span": (starts - words.offsets.take(doc_idx)) << SPAN_BITS | 1}
        )


def _classify_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each document's ``repeated`` and ``contested`` (ambiguous) spans.

    An occurrence is repeated if an earlier one has the same key and content. Otherwise, it is
    ambiguous if its key also appears with different content.
    """
    location = f"struct({', '.join(LOCATION_COLUMNS)})"
    window_spec = f"PARTITION BY key ORDER BY content, {', '.join(LOCATION_COLUMNS)}"
    unbounded_spec = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    verdict_sql = f"""CASE
        WHEN verdict <> {OPEN} THEN verdict
        WHEN lag(content) OVER ({window_spec}) = content
            THEN IF(lag({location}) OVER ({window_spec}) = {location}, {OPEN}, {REPEATED})
        WHEN min(content) OVER ({unbounded_spec}) < max(content) OVER ({unbounded_spec})
            OR max(verdict) OVER ({unbounded_spec}) <> {OPEN} THEN {CONTESTED}
        ELSE {OPEN} END AS verdict"""
    return (
        occurrences.selectExpr(*LOCATION_COLUMNS, verdict_sql)
        .where(f"verdict <> {OPEN}")
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            expr(f"collect_set(span) FILTER (WHERE verdict = {REPEATED}) AS repeated"),
            expr(
                f"collect_set(span) FILTER (WHERE verdict = {CONTESTED}) AS contested"
            ),
        )
    )


def _classify_arrow_table(occurrences: pa.Table) -> BatchData:
    """Classify occurrences locally, dictionary-encoding their contents for the comparison."""
    contents = occurrences["content"].combine_chunks().dictionary_encode()
    encoded = (
        occurrences.drop_columns("content")
        .to_pandas()
        .assign(content=contents.indices.to_numpy())
    )
    columns = _frame_to_arrays(_classify_locally(encoded))
    codes = pa.array(columns["content"], mask=columns["content"] < 0)
    return columns | {"content": contents.dictionary.take(codes)}


def _frame_to_arrays(frame: pd.DataFrame) -> dict:
    return {name: column.to_numpy() for name, column in frame.items()}


def _document_shuffle_keys(occurrences: pd.DataFrame) -> np.ndarray:
    """Return shuffle keys that partition already classified occurrences by document."""
    doc_keys = (occurrences["position"] ^ occurrences["variant"]).to_numpy()
    # Symbol IDs are non-negative, so negative keys cannot collide with unclassified window groups.
    return arrays.mix64(doc_keys.view(np.uint64)).view(np.int64) | np.int64(-(2**63))


def _classify_locally(occurrences: pd.DataFrame) -> pd.DataFrame:
    """Classify occurrences against each other on the map side, before the shuffle.

    Only the first occurrence of each key needs to be compared across tasks. The rest are classified
    here and rekeyed by document, so even a passage in a third of all documents creates no hot key.
    """
    has_shared_key = occurrences["key"].duplicated(keep=False)
    candidates = (
        occurrences[has_shared_key]
        .drop_duplicates()
        .sort_values(["key", "content", *LOCATION_COLUMNS])
    )
    is_ambiguous = candidates.groupby("key")["content"].transform("nunique") > 1
    verdicts = np.select(
        [candidates.duplicated(["key", "content"]), is_ambiguous], [REPEATED, CONTESTED]
    )
    is_final = candidates["key"].duplicated()
    classified = candidates.assign(
        key=np.where(is_final, _document_shuffle_keys(candidates), candidates["key"]),
        content=np.where(is_final, -1, candidates["content"]),
        verdict=verdicts,
    )
    return pd.concat([occurrences[~has_shared_key].assign(verdict=OPEN), classified])


def _unpack_spans(spans: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's batch-relative first word index and its window count."""
    values, offsets = arrays.from_list_array(spans)
    starts, counts = np.divmod(values.to_numpy(), 1 << SPAN_BITS)
    return starts + words.offsets.take(arrays.offsets_to_row_indices(offsets)), counts


def _remove_repeated_spans(
    part: pa.RecordBatch, window: int, keep_spacing: bool
) -> ColumnArrays:
    words = split_words(part["text"], CASE_SENSITIVE_TABLE)
    starts, counts = _unpack_spans(part["repeated"], words)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.hashes) + 1)
        for positions in (starts, starts + counts + window - 1)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    doc_idx = arrays.offsets_to_row_indices(words.offsets)
    run_starts = np.flatnonzero(arrays.run_start_mask(2 * doc_idx + is_removed))
    removed_runs = np.flatnonzero(is_removed.take(run_starts))
    first = run_starts.take(removed_runs)
    end = np.append(run_starts, len(doc_idx)).take(removed_runs + 1)
    doc_offsets = words.offsets.take(doc_idx.take(first))
    removed = [
        pa.array(positions - doc_offsets, pa.int32()) for positions in (first, end)
    ]
    return (
        part["doc_id"],
        (
            _remove_word_ranges(words, first, end)
            if keep_spacing
            else _join_kept_words(words, ~is_removed)
        ),
        words.counts,
        arrays.reduce_rows(np.add, is_removed, words.offsets),
        arrays.to_list_array(
            pa.StructArray.from_arrays(removed, ["start", "end"]),
            np.searchsorted(first, words.offsets),
        ),
    )


def _remove_word_ranges(words: Words, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Remove the word ranges ``[first, end)`` along with their trailing whitespace."""
    text_starts = words.origins[:-1]
    text_ends = words.origins[1:] - 1
    range_offsets = np.searchsorted(first, words.offsets)
    range_ends = np.append(words.starts, len(words.data)).take(end)
    range_ends = np.minimum(
        range_ends, text_ends.take(arrays.offsets_to_row_indices(range_offsets))
    )
    starts = np.insert(range_ends, range_offsets[:-1], text_starts)
    ends = np.insert(words.starts.take(first), range_offsets[1:], text_ends)
    offsets = arrays.counts_to_offsets(ends - starts).take(
        range_offsets + np.arange(len(range_offsets))
    )
    return arrays.from_bytes(
        words.data.take(arrays.concat_ranges(starts, ends - starts)), offsets
    )


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's words selected by ``keep_mask`` with single spaces."""
    keep_idx = np.flatnonzero(keep_mask)
    needs_space = ~arrays.run_start_mask(
        arrays.offsets_to_row_indices(words.offsets).take(keep_idx)
    )
    starts = words.starts.take(keep_idx) - needs_space
    lengths = words.ends.take(keep_idx) - starts
    data = words.data.take(arrays.concat_ranges(starts, lengths))
    offsets = arrays.counts_to_offsets(lengths)
    data[offsets[:-1][needs_space]] = SPACE
    return arrays.from_bytes(
        data, offsets.take(np.searchsorted(keep_idx, words.offsets))
    )
