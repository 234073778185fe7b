"""Brute-force reference implementations of the iterative operators, in exact arithmetic."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass
class Level:
    labels: dict[int, int]
    self_weight: dict[int, Fraction]
    degree: dict[int, Fraction]
    moves: list[int]
    modularity: Fraction

    def state(self) -> list[tuple]:
        """Return rows of id, community, community total, self weight and degree."""
        totals = sum_by(
            self.labels, {v: self.self_weight[v] + self.degree[v] for v in self.labels}
        )
        return [
            (v, c, float(totals[c]), float(self.self_weight[v]), float(self.degree[v]))
            for v, c in self.labels.items()
        ]


def to_exact_number(number: float) -> Fraction | int:
    return int(number) if number == int(number) else Fraction(number)


def sum_by(labels: Mapping[int, int], values: Mapping[int, Fraction]) -> Counter:
    sums = Counter()
    for vertex, value in values.items():
        sums[labels[vertex]] += value
    return sums


def adjacency_matrix(
    edges: Iterable[tuple], ids: Iterable[int] = ()
) -> dict[int, Counter]:
    """Return the symmetric weight matrix, counting each self-loop twice on the diagonal."""
    matrix = defaultdict(Counter, {vertex: Counter() for vertex in ids})
    for a, b, weight in ((*edge, 1)[:3] for edge in edges):
        matrix[a][b] += to_exact_number(weight)
        matrix[b][a] += to_exact_number(weight)
    return dict(matrix)


def settle(labels: dict[int, int], score_fn) -> tuple[dict[int, int], list[int]]:
    """Run passes until progress stalls. ``score_fn(labels)`` scores each vertex's candidates."""
    moves: list[int] = []
    while not moves or (moves[-1] and (len(moves) == 1 or moves[-1] < moves[-2] - 1)):
        moves.append(0)
        for select_label in (min, max):
            previous_labels, labels = labels, dict(labels)
            for vertex, candidates in score_fn(previous_labels).items():
                score, best_label = max(
                    ((s, c) for c, s in candidates.items()), default=(0, None)
                )
                if score > 0:
                    labels[vertex] = select_label(previous_labels[vertex], best_label)
            moves[-1] += sum(
                labels[vertex] != previous_labels[vertex] for vertex in labels
            )
    return labels, moves


def local_moving(
    matrix, start: Mapping[int, int] | None = None, resolution: float = 1
) -> Level:
    k = {v: sum(row.values()) for v, row in matrix.items()}
    m = sum(k.values())
    r = to_exact_number(resolution)

    def score_candidates(labels):
        totals = sum_by(labels, k)
        return {
            v: {
                c: m * w - r * k[v] * (totals[c] - (k[v] if c == labels[v] else 0))
                for c, w in sum_by(
                    labels, {u: x for u, x in row.items() if u != v}
                ).items()
            }
            for v, row in matrix.items()
        }

    labels, moves = settle(
        {v: (start or {}).get(v, v) for v in matrix}, score_candidates
    )
    self_weight = {v: row[v] for v, row in matrix.items()}
    degree = {v: k[v] - self_weight[v] for v in matrix}
    return Level(
        labels, self_weight, degree, moves, modularity(matrix, labels, resolution)
    )


def modularity(matrix, labels: Mapping[int, int], resolution: float = 1) -> Fraction:
    coarse = contract(matrix, labels)
    m = sum(sum(row.values()) for row in coarse.values())
    if m == 0:
        return Fraction(0)
    return sum(
        Fraction(row[c], m)
        - to_exact_number(resolution) * Fraction(sum(row.values()), m) ** 2
        for c, row in coarse.items()
    )


def contract(matrix, labels: Mapping[int, int]) -> dict[int, Counter]:
    coarse = {labels[vertex]: Counter() for vertex in matrix}
    for vertex, row in matrix.items():
        coarse[labels[vertex]].update(sum_by(labels, row))
    return coarse


def is_last(levels: list[Level], start: Fraction) -> bool:
    previous_q = levels[-2].modularity if len(levels) > 1 else start
    return len(levels[-1].moves) <= 2 or levels[-1].modularity - previous_q <= Fraction(
        1, 1000
    )


def louvain(
    matrix, resolution: float = 1, start: Fraction = Fraction(-1)
) -> list[Level]:
    levels = [local_moving(matrix, resolution=resolution)]
    while not is_last(levels, start):
        matrix = contract(matrix, levels[-1].labels)
        levels.append(local_moving(matrix, resolution=resolution))
    return levels


def legacy_louvain(edges: list[tuple], ids: Iterable[int] = ()) -> list[Level]:
    """Run Louvain with the legacy arithmetic on unweighted ``(src, dst)`` rows."""
    matrix = adjacency_matrix(edges, ids)
    degree = {v: sum(row.values()) for v, row in matrix.items()}
    levels = [
        legacy_level(matrix, dict.fromkeys(matrix, 0), degree, 2 * len(set(edges)))
    ]
    while not is_last(levels, Fraction(-1)):
        coarse = contract(matrix, levels[-1].labels)
        inherited_weight = sum_by(levels[-1].labels, levels[-1].self_weight)
        self_weight = {
            c: inherited_weight[c] + row.pop(c, 0) for c, row in coarse.items()
        }
        degree = {c: sum(matrix[c].values()) for c in coarse}
        matrix = coarse
        levels.append(
            legacy_level(matrix, self_weight, degree, sum(map(len, matrix.values())))
        )
    return levels


def legacy_level(matrix, self_weight, degree, m) -> Level:
    k = {v: self_weight[v] + degree[v] for v in matrix}

    def score_candidates(labels):
        totals = sum_by(labels, k)
        scores = defaultdict(dict)
        for v, row in matrix.items():
            for c, w in sum_by(labels, row).items():
                if c != labels[v]:
                    scores[v][c] = m * w - k[v] * totals[c]
                elif totals[c] != k[v]:
                    scores[v][c] = m * (w + self_weight[v]) - k[v] * (totals[c] - k[v])
        return scores

    labels, moves = settle({v: v for v in matrix}, score_candidates)
    totals = sum_by(labels, k)
    modularity_terms = (
        Fraction(
            (sum_by(labels, row)[labels[v]] + self_weight[v]) * m
            - k[v] * totals[labels[v]],
            m * m,
        )
        for v, row in matrix.items()
        if row
    )
    return Level(
        labels,
        self_weight,
        degree,
        moves,
        sum(max(term, 0) for term in modularity_terms),
    )


def top_labels(levels: list[Level]) -> dict[int, int]:
    labels = levels[0].labels
    for level in levels[1:]:
        labels = {vertex: level.labels[label] for vertex, label in labels.items()}
    return labels


def neighbor_sets(
    edges: Iterable[tuple], ids: Iterable[int] = ()
) -> dict[int, set[int]]:
    return {
        vertex: set(row) - {vertex}
        for vertex, row in adjacency_matrix(edges, ids).items()
    }


def intra_community_edges(
    edges: Iterable[tuple], labels: Mapping[int, int]
) -> list[tuple]:
    return [
        edge
        for edge in edges
        if edge[0] in labels and labels[edge[0]] == labels.get(edge[1])
    ]


def components(neighbors: Mapping[int, set[int]]) -> dict[int, int]:
    component_ids: dict[int, int] = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = root
                stack.extend(neighbors[vertex])
    return component_ids


def core_numbers(neighbors: Mapping[int, set[int]]) -> dict[int, int]:
    cores, remaining, k = {}, set(neighbors), 0
    while remaining:
        to_prune = {
            vertex for vertex in remaining if len(neighbors[vertex] & remaining) <= k
        }
        cores |= dict.fromkeys(to_prune, k)
        remaining -= to_prune
        k += not to_prune
    return cores


def spread(neighbors: Mapping[int, set[int]], seeds: Mapping[int, int]) -> list[tuple]:
    visited, hops, frontier = (
        {},
        0,
        {vertex: (label, 0) for vertex, label in seeds.items()},
    )
    while frontier:
        visited, hops, frontier = visited | frontier, hops + 1, {}
        for vertex in neighbors.keys() - visited.keys():
            votes = Counter(visited[u][0] for u in neighbors[vertex] if u in visited)
            if votes:
                frontier[vertex] = (
                    max((count, label) for label, count in votes.items())[1],
                    hops,
                )
    return [(vertex, *visited.get(vertex, (None, None))) for vertex in neighbors]


def pagerank(edges: list[tuple], damping: float = 0.85) -> dict[int, float]:
    """Solve for the stationary distribution of the full transition matrix."""
    index = {v: i for i, v in enumerate({v for edge in edges for v in edge[:2]})}
    n = len(index)
    transition = np.zeros((n, n))
    for src, dst, weight in edges:
        transition[index[src], index[dst]] += weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(n) - damping * transition.T, np.full(n, 1 - damping)
    ) / max(n, 1)
    return dict(zip(index, ranks.tolist()))


def rewire_edges(edges: Iterable[tuple], seed: int) -> list[tuple]:
    """Rewire the graph by pairing edge stubs in seeded hash order, preserving vertex degrees."""
    degrees = Counter(vertex for edge in edges for vertex in edge)
    stubs = sorted(
        (hashlib.sha256(f"{seed}:{vertex}:{i + 1}".encode()).hexdigest(), vertex)
        for vertex, degree in degrees.items()
        for i in range(degree)
    )
    return [(a, b) for (_, a), (_, b) in zip(stubs[::2], stubs[1::2])]


def truss_members(edges: Iterable[tuple], min_triangles: int) -> list[tuple]:
    """Return minimum edge, id, internal degree, size and membership count per community member."""
    adj = neighbor_sets(edges)
    while to_prune := [
        (a, b) for a in adj for b in adj[a] if len(adj[a] & adj[b]) < min_triangles
    ]:
        for a, b in to_prune:
            adj[a].discard(b)
    edge_adj = {
        (a, b): {
            (min(v, apex), max(v, apex)) for apex in adj[a] & adj[b] for v in (a, b)
        }
        for a in adj
        for b in adj[a]
        if a < b
    }
    degrees = Counter(
        (label, v) for edge, label in components(edge_adj).items() for v in edge
    )
    sizes = Counter(label for label, _ in degrees)
    memberships = Counter(v for _, v in degrees)
    return [
        (*label, v, n, sizes[label], memberships[v])
        for (label, v), n in degrees.items()
    ]
