"""A deterministic transducer that reads UTF-8 bytes and emits BPE token counts.

A state tracks the partially matched pieces, each with the number of tokens that would precede it.
A transition emits the count common to all of them. The state space is finite but far larger than
any corpus visits, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from coterie.llm.merges import MergeRules

# This byte never occurs in valid UTF-8. It flushes pending tokens and resets to the start state.
END_OF_TEXT = 0xFF
START_STATE = 0
# The table is cleared between batches once it exceeds this many states (128 MB).
MAX_STATES = 1 << 17
AFTER_BYTE = -1


class _PartialMatch(NamedTuple):
    """A bitmask of candidate pieces that start with ``prefix``; bit 0 is piece index ``first``."""

    prefix: bytes
    first: int
    pieces: int
    tokens_before: int


class _State(NamedTuple):
    """A state with ``held`` tokens to flush if the text ends here, the final one being ``last``."""

    under_way: tuple[_PartialMatch, ...] = ()
    last: int = AFTER_BYTE
    held: int = 0
    missing_bytes: int = 0


class Transducer:
    """A lazily compiled transition table. Each entry is ``256 * next_state + emitted + 1``."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._clear()

    def trim(self) -> None:
        """Clear the table if it exceeds ``MAX_STATES``. Do not reuse state ids after this call."""
        if len(self._states) > MAX_STATES:
            self._clear()

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its entry state. Return exit states and token counts."""
        row_offsets = states.astype(np.int32) << 8
        emitted = np.full(len(chunks), -chunks.shape[1], np.int32)
        for column in np.ascontiguousarray(chunks.T):
            cells = row_offsets + column
            entries = self._table.take(cells)
            if not entries.all():
                for cell in set(cells[entries == 0].tolist()):
                    self._compile(cell)
                entries = self._table.take(cells)
            emitted += entries & 0xFF
            row_offsets = entries & ~0xFF
        return row_offsets >> 8, emitted

    def _clear(self) -> None:
        self._states = [_State()]
        self._numbers = {_State(): START_STATE}
        self._successors = {AFTER_BYTE: (1 << len(self._rules.pieces)) - 1}
        self._table = np.zeros(256, np.int32)

    def _compile(self, cell: int) -> None:
        state, emitted = self._step(self._states[cell >> 8], cell & 0xFF)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id << 8 == len(self._table):
                resized = np.zeros(2 * len(self._table), np.int32)
                resized[: len(self._table)] = self._table
                self._table = resized
        self._table[cell] = (state_id << 8) + emitted + 1

    def _step(self, state: _State, byte: int) -> tuple[_State, int]:
        if byte == END_OF_TEXT:
            return _State(), state.held
        matches = state.under_way
        missing_bytes = state.missing_bytes - 1
        if not state.missing_bytes:
            if state.last not in self._successors:
                self._successors[state.last] = self._rules.successors(state.last)
            matches += (
                _PartialMatch(b"", 0, self._successors[state.last], state.held),
            )
            missing_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)

        # Fall back to a single-byte token unless a piece ends here.
        last = AFTER_BYTE
        pending = state.held + 1
        next_matches = []
        pieces = self._rules.pieces
        for candidate in matches:
            prefix = candidate.prefix + bytes([byte])
            first = bisect_left(pieces, prefix, candidate.first)
            count = bisect_left(pieces, prefix + bytes([END_OF_TEXT]), first) - first
            mask = candidate.pieces >> (first - candidate.first) & ((1 << count) - 1)
            if mask & 1 and pieces[first] == prefix:
                last = first
                pending = candidate.tokens_before + 1
                mask = mask - 1
            if mask:
                next_matches.append((prefix, first, mask, candidate.tokens_before))

        emitted = min([pending, *(before for *_, before in next_matches)])
        matches = tuple(
            _PartialMatch(*rest, before - emitted) for *rest, before in next_matches
        )
        return _State(matches, last, pending - emitted, missing_bytes), emitted
