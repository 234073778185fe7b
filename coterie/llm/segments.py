"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right.
    ``hits`` holds ``(position, score)`` for each element with a positive score, in ascending
    position order. All other elements score ``background_score``, which must be negative.
    """
    candidates: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first, before = position, total + background_score * (
            position - prev_position - 1
        )
        total, prev_position = before + score, position
        index = len(candidates) - 1
        while True:
            while index >= 0 and candidates[index].before >= before:
                index = candidates[index].lower
            if index < 0 or candidates[index].after >= total:
                break
            first, _, before, _, lower = candidates[index]
            del candidates[index:]
            index = lower
        candidates.append(_Candidate(first, position, before, total, index))
    return [
        Segment(first, last, after - before)
        for first, last, before, after, _ in candidates
    ]
