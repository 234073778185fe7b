"""Betweenness centrality tests using a dense-matrix, all-pairs shortest path reference."""

from __future__ import annotations

import numpy as np
from tests.support import assert_rows_equal


def compute_exact_betweenness(edges):
    """Return ``(id, neighbors, betweenness)`` rows using a vectorized Brandes algorithm."""
    ids, endpoints = np.unique(np.array(edges), return_inverse=True)
    n = len(ids)
    adjacency = np.zeros((n, n))
    adjacency[endpoints[:, 0], endpoints[:, 1]] = adjacency[
        endpoints[:, 1], endpoints[:, 0]
    ] = 1
    path_counts = np.eye(n)
    frontiers = [np.eye(n, dtype=bool)]
    while frontiers[-1].any():
        active = frontiers[-1].any(axis=1)
        next_counts = np.zeros((n, n))
        next_counts[active] = (
            (path_counts * frontiers[-1])[active]
            @ adjacency
            * (path_counts[active] == 0)
        )
        path_counts += next_counts
        frontiers.append(next_counts > 0)
    dependencies = np.zeros((n, n))
    for frontier, next_frontier in zip(frontiers[-3:0:-1], frontiers[-2:1:-1]):
        active = next_frontier.any(axis=1)
        successor_sums = (
            next_frontier * (1 + dependencies) / np.maximum(path_counts, 1)
        )[active] @ adjacency
        dependencies[active] += (frontier * path_counts)[active] * successor_sums
    betweenness = dependencies.sum(axis=0) / max((n - 1) * (n - 2), 1)
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=0).astype(int).tolist(),
            betweenness.tolist(),
        )
    )


def test_exact_betweenness_on_path_and_cycle_graphs():
    assert compute_exact_betweenness([(1, 2), (2, 3)]) == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 0),
    ]
    assert_rows_equal(
        compute_exact_betweenness([(1, 2), (2, 3), (3, 4), (4, 1)]),
        [(v, 2, 1 / 6) for v in range(1, 5)],
    )
