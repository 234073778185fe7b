"""Determine which pieces can be adjacent in the output of byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This
holds for a pair unless a merge across its boundary takes priority while the pieces are being built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

FINISHED = 2**30
NO_MERGE = FINISHED + 1


class _MergeStep(NamedTuple):
    """The first and last symbols of a partially merged piece, and the rank of its next merge."""

    first: str
    last: str
    rank: int


class _BoundaryInterval(NamedTuple):
    """The interval during which a symbol is at one end of a partially merged piece.

    Time is measured as the highest rank merged so far. ``peak`` is the highest rank merged during
    the interval; a cross-boundary merge applies only if it takes priority over that rank.
    """

    symbol: int
    since: int
    until: int
    peak: int


class MergeRules:
    """The pieces reachable through BPE merges, in byte order, and their valid successors."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        traces = {piece: _trace_merges(piece, ranks) for piece in sorted(ranks)}
        reachable = [piece for piece, steps in traces.items() if steps]
        index = {piece: i for i, piece in enumerate(reachable)}
        self.pieces = [piece.encode() for piece in reachable]

        self._right_ends = [
            list(_iter_boundary_intervals(traces[piece], "last", index))
            for piece in reachable
        ]
        left_ends = [
            (index[piece], *interval)
            for piece in reachable
            for interval in _iter_boundary_intervals(traces[piece], "first", index)
        ]
        self._left_ends = np.array(left_ends, np.int32).T.copy()
        self._merges: dict[int, dict[int, int]] = defaultdict(dict)
        for piece, rank in ranks.items():
            for split in range(1, len(piece)):
                if piece[:split] in index and piece[split:] in index:
                    self._merges[index[piece[:split]]][index[piece[split:]]] = rank

    def successors(self, piece: int) -> int:
        """Return a bitset of the pieces that can follow ``piece``."""
        piece_indices, symbols, since, until, peak = self._left_ends
        allowed = np.ones(len(self.pieces), bool)
        for interval in self._right_ends[piece]:
            candidates = {
                right: r
                for right, r in self._merges[interval.symbol].items()
                if r < interval.peak
            }
            if not candidates:
                continue
            merge_ranks = np.full(len(self.pieces), NO_MERGE, np.int32)
            merge_ranks[list(candidates)] = list(candidates.values())
            # Rank ties are broken by applying the leftmost merge first, hence the mix of < and <=.
            overlaps = (interval.since <= until) & (since < interval.until)
            allowed[piece_indices[overlaps & (merge_ranks.take(symbols) <= peak)]] = (
                False
            )
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _trace_merges(piece: str, ranks: Mapping[str, int]) -> list[_MergeStep]:
    """Return the merge steps that build ``piece`` from its characters, or [] if unreachable."""
    symbols, steps = list(piece), []
    if not all(symbol in ranks for symbol in symbols):
        return []
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, NO_MERGE) for left, right in pairwise(symbols)
        ]
        if (min_rank := min(pair_ranks)) == NO_MERGE:
            return []
        steps.append(_MergeStep(symbols[0], symbols[-1], min_rank))
        pos = pair_ranks.index(min_rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, _MergeStep(piece, piece, FINISHED)]


def _iter_boundary_intervals(
    steps: list[_MergeStep], side: str, index: Mapping[str, int]
) -> Iterator[_BoundaryInterval]:
    max_rank = -1
    for symbol, group in groupby(steps, attrgetter(side)):
        peak = max(step.rank for step in group)
        yield _BoundaryInterval(index[symbol], max_rank, max(max_rank, peak), peak)
        max_rank = max(max_rank, peak)
