"""Configuration and stopping criteria for a community detection run."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Community detection parameters.

    A *sweep* updates all vertices at once. A *pass* is two sweeps, one in each label direction.
    A *level* is all the passes on one graph, which is then contracted for the next level.

    Attributes:
        resolution: Values above 1 produce smaller communities, values below 1 larger ones.
        min_progress: A pass counts as stalled unless its move count drops by more than this
            compared with the previous pass.
        max_stalls: Number of stalled passes after which a level ends.
        max_sweeps: Sweep limit per level, checked at the end of each pass.
        min_gain: Modularity gain that a level must exceed for the run to continue.
        min_passes: Minimum number of passes that a level must take for the run to continue.
        max_levels: Maximum number of levels in the hierarchy, or ``None`` for no limit.
        compat: Use the legacy arithmetic to reproduce results that were saved with it. Its
            score is not true modularity and can exceed 1; the README lists the differences.
    """

    resolution: float = 1.0
    min_progress: int = 1
    max_stalls: int = 1
    max_sweeps: int = 100_000
    min_gain: float = 0.001
    min_passes: int = 3
    max_levels: int | None = None
    compat: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.resolution < math.inf:
            raise ValueError("resolution must be a finite number above 0")
        if not self.min_gain >= 0:
            raise ValueError("min_gain must not be negative")
        if self.max_levels is not None and self.max_levels < 1:
            raise ValueError("max_levels must be at least 1")

    def ends_level(self, moves: Sequence[int]) -> bool:
        """Return whether a level should stop, given the move count of each of its passes."""
        stalls = sum(prev - curr <= self.min_progress for prev, curr in pairwise(moves))
        return (
            moves[-1] == 0
            or stalls >= self.max_stalls
            or 2 * len(moves) >= self.max_sweeps
        )

    def ends_run(
        self, level: int, passes: int, modularity: float, previous: float
    ) -> bool:
        """Return whether to stop after ``level``, given its modularity and the previous level's."""
        if self.max_levels is not None and level + 1 >= self.max_levels:
            return True
        return passes < self.min_passes or not modularity > previous + self.min_gain


DEFAULT_SETTINGS = Settings()
