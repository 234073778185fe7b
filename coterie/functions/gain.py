"""Modularity gain from moving a vertex into a community."""

from __future__ import annotations

import numpy as np

from coterie.functions.numbers import double


def scaled_gain_sql(
    total_weight: str, *, resolution: float = 1.0, compat: bool = False
) -> str:
    """Return SQL for a move's modularity gain multiplied by the graph's total weight.

    The expression reads ``link_weight`` (vertex to candidate), ``candidate_total``, the vertex's
    ``strength`` and ``is_current``. Omitting the division keeps scores and tie comparisons exact,
    provided weights are multiples of 0.5 and the products stay below 2**53.

    The legacy formula (``compat``) favours the current community: it counts the vertex's
    ``self_weight`` as a link to that community, unless the rest of the community has zero weight.
    """
    others_total = "(candidate_total - IF(is_current, strength, 0))"
    expected = f"{double(resolution)} * strength * {others_total}"
    if not compat:
        return f"({total_weight} * link_weight - {expected})"
    legacy_weight = "(link_weight + IF(is_current, self_weight, 0))"
    return f"IF(is_current AND {others_total} = 0, 0, {total_weight} * {legacy_weight} - {expected})"


def compute_scaled_gains(
    link_weight: np.ndarray,
    candidate_total: np.ndarray,
    is_current: np.ndarray,
    *,
    strength: np.ndarray,
    total_weight: np.ndarray | float,
    self_weight: np.ndarray | float = 0.0,
    resolution: float = 1.0,
    compat: bool = False,
) -> np.ndarray:
    """Compute :func:`scaled_gain_sql` in NumPy, in the same operation order so rounding matches."""
    others_total = candidate_total - is_current * strength
    expected = resolution * strength * others_total
    if not compat:
        return total_weight * link_weight - expected
    legacy_weight = link_weight + is_current * self_weight
    return np.where(
        is_current & (others_total == 0), 0, total_weight * legacy_weight - expected
    )
