"""Compress word sequences so that identical passages map to the same symbols wherever they occur.

Recompression first replaces each run of the same word with a symbol. It then repeatedly merges each
"left" symbol with the "right" symbol after it (Jeż, "Recompression: a simple and powerful
technique for word equations", 2016). Identical passages compress alike except near their ends.

This module compresses one bundle of texts and requests an ID for each new symbol. The ID also
encodes the symbol's corpus frequency as a grade. A window that produces a singleton symbol cannot
be a repeat, so the texts are pruned down to their repeated parts as the symbols grow.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from coterie.llm import arrays
from coterie.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64, counts_to_offsets
from coterie.llm.naming import NUM_GRADES, IdRequest
from coterie.llm.words import CASE_SENSITIVE_TABLE, split_words

# Sentinel symbol for text separators and pruned ranges. Like a singleton, it has frequency grade 0.
NO_ANCHOR = 0
# Each pairing round makes symbols a third longer, and is worthwhile while a window holds this many.
SYMBOLS_PER_WINDOW = 8


class WindowGroups(NamedTuple):
    """Groups of consecutive windows that share an anchor symbol.

    Attributes:
        anchors: Each group's anchor ID, or ``NO_ANCHOR`` if its windows determine no symbol.
        contents: Each group's serialized symbols. Groups with equal contents have identical words.
        owners: The index of the text containing each group.
        starts: The index of each group's first word within its text.
        counts: The number of windows in each group.
    """

    anchors: np.ndarray
    contents: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class Symbols(NamedTuple):
    """The symbol sequence of a bundle. Positions count words, plus a separator before each text.

    Attributes:
        names: The ID of each symbol.
        sizes: The number of positions each symbol covers.
        before: The length of each symbol's left context.
        after: The length of its right context. The words of a full context produce the same symbol
            wherever they occur.
        windows: A run-length encoded mask of the positions where a candidate repeat window starts,
            beginning with a run of non-candidates.
        origins: The position of each text's first word.
    """

    names: np.ndarray
    sizes: np.ndarray
    before: np.ndarray
    after: np.ndarray
    windows: np.ndarray
    origins: np.ndarray

    @classmethod
    def named(
        cls, state: list[np.ndarray], assigned_ids: np.ndarray, window: int
    ) -> Symbols:
        """Rebuild symbols from a request's ``state`` and ``assigned_ids``, pruning non-repeats."""
        known_ids, codes, *fields = state
        return cls(
            np.concatenate([assigned_ids, known_ids]).take(codes), *fields
        )._worn(window)

    def request_pairs(self, round_index: int, window: int) -> IdRequest:
        """Merge left-right pairs and request their IDs. A hash of a symbol's ID sets its side."""
        is_right = (mix64(self.names.view(np.uint64)) >> round_index & 1).astype(bool)
        is_repeated = self.names % NUM_GRADES > 0
        left_idx = np.flatnonzero(
            (is_right[1:] > is_right[:-1]) & is_repeated[1:] & is_repeated[:-1]
        )
        # Merged or not, a symbol now depends on the neighbour it could have been paired with.
        starts, ctx_starts, ctx_ends = self._extents()
        ctx_starts = np.where(
            is_right & is_repeated,
            np.minimum(ctx_starts, np.roll(ctx_starts, 1)),
            ctx_starts,
        )
        ctx_ends = np.where(
            is_repeated > is_right,
            np.maximum(ctx_ends, np.roll(ctx_ends, -1)),
            ctx_ends,
        )

        codes, known_ids = pd.factorize(self.names)
        pair_codes, pairs = pd.factorize(
            codes.take(left_idx) * len(known_ids) + codes.take(left_idx + 1)
        )
        child_ids = known_ids.take(np.column_stack(np.divmod(pairs, len(known_ids))))
        keys = _encode_varints(child_ids.ravel(), 2 * np.arange(len(child_ids) + 1))
        hashes = mix64(
            child_ids.view(np.uint64) @ np.array([GOLDEN_RATIO_64, 1], np.uint64)
        )

        keep_mask, is_unpaired = np.ones((2, len(codes)), bool)
        keep_mask[left_idx + 1] = is_unpaired[left_idx] = is_unpaired[left_idx + 1] = (
            False
        )
        is_used = np.zeros(len(known_ids), bool)
        is_used[codes[is_unpaired]] = True
        codes = (np.cumsum(is_used) - 1 + len(pairs)).take(codes)
        codes[left_idx] = pair_codes
        offsets = np.append(starts[keep_mask], self.sizes.sum())
        ctx_sizes = np.minimum(
            [offsets[:-1] - ctx_starts[keep_mask], ctx_ends[keep_mask] - offsets[1:]],
            window,
        )
        pending = Symbols(
            codes[keep_mask], np.diff(offsets), *ctx_sizes, self.windows, self.origins
        )
        return _build_id_request(pending, known_ids[is_used], keys, hashes)

    def stretches(self, window: int) -> WindowGroups:
        """Group consecutive candidate windows by anchor.

        A window's anchor is the rarest symbol whose context fits inside it, with ties going to the
        longest. This depends only on the window's words, so identical windows have the same anchor.
        """
        starts, ctx_starts, ctx_ends = self._extents()
        eligible_idx = np.flatnonzero(
            (ctx_ends - ctx_starts <= window) & (self.names != NO_ANCHOR)
        )
        ids = self.names.take(eligible_idx)
        num_windows = window + 1 - (ctx_ends - ctx_starts).take(eligible_idx)
        scores = (NUM_GRADES - ids % NUM_GRADES) << 8 | np.minimum(
            self.sizes.take(eligible_idx), 255
        )
        priorities = (
            scores << 48
            | (mix64(ids.view(np.uint64)) >> 48 << 32).view(np.int64)
            | eligible_idx
        )
        is_candidate = self._open_windows()
        windows = np.flatnonzero(is_candidate)
        max_priority = _max_covering_priority(
            priorities,
            ctx_ends.take(eligible_idx),
            num_windows,
            len(is_candidate) + window,
        )
        max_priority = max_priority.take(windows + window)
        group_offsets = np.flatnonzero(
            run_start_mask(max_priority)
            | run_start_mask(windows - np.arange(len(windows)))
        )
        group_starts = windows.take(group_offsets)
        counts = np.diff(group_offsets, append=len(windows))
        # Windows with no eligible symbol map to index 0, which always holds NO_ANCHOR.
        anchors = self.names.take(max_priority.take(group_offsets) & 0xFFFFFFFF)

        first_symbol_idx = np.searchsorted(starts, group_starts, "right") - 1
        lengths = (
            np.searchsorted(starts, group_starts + counts + window - 1)
            - first_symbol_idx
            + 2
        )
        offsets = counts_to_offsets(lengths)
        values = self.names.take(arrays.concat_ranges(first_symbol_idx - 2, lengths))
        values[offsets[:-1]], values[offsets[:-1] + 1] = (
            group_starts - starts.take(first_symbol_idx),
            counts,
        )
        doc_idx = np.searchsorted(self.origins, group_starts, "right") - 1
        starts_in_doc = group_starts - self.origins.take(doc_idx)
        return WindowGroups(
            anchors, _encode_varints(values, offsets), doc_idx, starts_in_doc, counts
        )

    def _extents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each symbol's start position, context start and context end."""
        offsets = counts_to_offsets(self.sizes)
        return offsets[:-1], offsets[:-1] - self.before, offsets[1:] + self.after

    def _open_windows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.windows)) % 2 == 1, self.windows)

    def _worn(self, window: int) -> Symbols:
        """Prune windows that produce a singleton; collapse uncovered symbols to ``NO_ANCHOR``."""
        (starts, ctx_starts, ctx_ends), is_candidate = (
            self._extents(),
            self._open_windows(),
        )
        singleton_idx = np.flatnonzero(
            (self.names % NUM_GRADES == 0) & (ctx_ends - ctx_starts <= window)
        )
        pruned_until = np.zeros(len(is_candidate), np.int64)
        np.maximum.at(
            pruned_until,
            np.maximum(ctx_ends.take(singleton_idx) - window, 0),
            ctx_starts.take(singleton_idx) + 1,
        )
        is_candidate &= np.maximum.accumulate(pruned_until) <= np.arange(
            len(is_candidate)
        )

        candidate_cumsum = counts_to_offsets(is_candidate)
        first_window = np.maximum(starts - window + 1, 0)
        is_covered = candidate_cumsum.take(starts + self.sizes) > candidate_cumsum.take(
            first_window
        )
        keep_idx = np.flatnonzero(is_covered | run_start_mask(is_covered))
        ids, before, after = (
            (column * is_covered).take(keep_idx)
            for column in (self.names, self.before, self.after)
        )
        sizes = np.diff(starts.take(keep_idx), append=len(is_candidate))
        return Symbols(
            ids, sizes, before, after, _run_length_encode(is_candidate), self.origins
        )


def num_pairing_rounds(window: int) -> int:
    """Return the number of pairing rounds for a window of ``window`` words."""
    return max(math.floor(math.log(window / SYMBOLS_PER_WINDOW, 4 / 3)), 0)


def build_run_request(texts: pa.Array, window: int) -> IdRequest:
    """Build an ID request with a symbol for each run of the same word (usually of length 1)."""
    words = split_words(texts, CASE_SENSITIVE_TABLE)
    tokens = words.strings().dictionary_encode()
    word_codes = tokens.indices.to_numpy()
    hashes = np.empty(len(tokens.dictionary), np.uint64)
    hashes[word_codes] = words.hashes
    doc_offsets = words.offsets + np.arange(1, len(texts) + 2)
    is_candidate = np.zeros(doc_offsets[-1], bool)
    is_candidate[
        arrays.concat_ranges(doc_offsets[:-1], np.maximum(words.counts - window + 1, 0))
    ] = True
    word_codes = np.insert(word_codes, words.offsets, -1)
    del words

    starts = np.flatnonzero(run_start_mask(word_codes))
    sizes = np.diff(starts, append=len(word_codes))
    word_codes = word_codes.take(starts)
    is_word = word_codes >= 0
    run_codes, runs = pd.factorize(sizes[is_word] << 32 | word_codes[is_word])
    lengths, run_word_codes = np.divmod(runs, 1 << 32)
    suffixes = (
        pa.array(lengths, mask=lengths == 1)
        .cast(pa.large_string())
        .cast(pa.large_binary())
    )
    separator = pa.scalar(b" ", pa.large_binary())
    keys = pc.binary_join_element_wise(
        tokens.dictionary.take(run_word_codes),
        suffixes,
        separator,
        null_handling="skip",
    )
    codes = np.full(len(starts), len(runs))
    codes[is_word] = run_codes
    ctx_sizes = is_word.astype(np.int64)
    pending = Symbols(
        codes,
        sizes,
        ctx_sizes,
        ctx_sizes,
        _run_length_encode(is_candidate),
        doc_offsets[:-1],
    )
    return _build_id_request(
        pending, np.array([NO_ANCHOR]), keys, hashes.take(run_word_codes)
    )


def _build_id_request(
    pending: Symbols, known_ids: np.ndarray, keys: pa.Array, hashes: np.ndarray
) -> IdRequest:
    """Build a request sorted by hash. ``pending`` codes index new symbols, then ``known_ids``."""
    order = np.argsort(hashes.view(np.int64))
    code_map = np.arange(len(order) + len(known_ids))
    code_map[order] = np.arange(len(order))
    state = [known_ids, code_map.take(pending.names), *pending[1:]]
    return IdRequest(state, keys.take(order), hashes.view(np.int64).take(order))


def _run_length_encode(mask: np.ndarray) -> np.ndarray:
    """Return the run lengths of ``mask``, whose first element must be false."""
    return np.diff(np.flatnonzero(run_start_mask(mask)), append=len(mask))


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints: 7 data bits and a continuation bit."""
    width = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    encoded = np.empty((len(values), width), np.uint8)
    for byte_idx in range(width):
        shifted = values >> 7 * byte_idx
        encoded[:, byte_idx] = np.where(shifted > 127, shifted & 127 | 128, shifted)
    is_used = np.ones(encoded.shape, bool)
    is_used[:, 1:] = encoded[:, :-1] > 127
    return arrays.from_bytes(
        encoded[is_used], counts_to_offsets(is_used.sum(axis=1)).take(offsets)
    )


def _max_covering_priority(
    priorities: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return the highest priority of any interval covering each of ``size`` positions, or 0.

    Each interval is the union of two power-of-two intervals, which are halved level by level.
    """
    levels = np.frexp(lengths)[1] - 1
    max_priority = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        length = 1 << level
        indices = np.flatnonzero(levels == level)
        max_priority[length:] = np.maximum(
            max_priority[length:], max_priority[:-length]
        )
        np.maximum.at(max_priority, starts.take(indices), priorities.take(indices))
        np.maximum.at(
            max_priority,
            (starts + lengths).take(indices) - length,
            priorities.take(indices),
        )
    return max_priority
