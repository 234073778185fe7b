"""Expected results of the iterative queries, computed by brute force from a folder of tables."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby

from coterie.queries import get_reference_sql, with_common_views
from tests import brute_force as brute
from tests.support import connect_duckdb


class ExpectedResults:
    """Computes expected rows, with one method named after each query."""

    def __init__(self, folder: str) -> None:
        self._connection = connect_duckdb(folder)
        self._friends = self._rows("SELECT src, dst FROM friend_edges")
        self._chats = self._rows("FROM chat_edges")
        self._teams = dict(self._rows("FROM teams"))
        self._accounts = self._ids("SELECT numeric_id FROM accounts")
        self._listed = self._ids("SELECT numeric_id FROM team_members")

    def _rows(self, sql: str) -> list[tuple]:
        return self._connection.sql(with_common_views(sql)).fetchall()

    def _ids(self, sql: str) -> set[int]:
        return {vertex for (vertex,) in self._rows(sql)} - {None}

    def detect_communities_from_csv(self):
        ids = self._ids(
            "SELECT integers[6] FROM account_fields WHERE line NOT LIKE 'views%'"
        )
        return _states(
            brute.louvain(brute.adjacency_matrix(self._rows("FROM export_edges"), ids))
        )

    def detect_communities_compat(self):
        return [
            row[:3] + row[4:] for row in _states(brute.legacy_louvain(self._friends))
        ]

    def detect_weighted_communities(self):
        return _with_community_sizes(
            brute.top_labels(brute.louvain(brute.adjacency_matrix(self._chats)))
        )

    def detect_and_profile_communities(self):
        labels = brute.top_labels(
            brute.louvain(brute.adjacency_matrix(self._friends, self._accounts))
        )
        return _shares(labels, dict(self._rows("SELECT id, language FROM latest")))

    def louvain(self):
        edges = [tuple(self._teams.get(v, v) for v in edge) for edge in self._friends]
        return _states(brute.louvain(brute.adjacency_matrix(edges)))

    def write_modularity_history(self):
        summary = self._connection.sql(get_reference_sql("hierarchy_level_summary"))
        return summary.select("level, modularity").fetchall()

    def modularity_history(self):
        return [
            (
                index,
                len(level.labels),
                len(set(level.labels.values())),
                len(level.moves),
                sum(level.moves),
                float(level.modularity),
            )
            for index, level in enumerate(
                brute.louvain(brute.adjacency_matrix(self._friends))
            )
        ]

    def local_moving(self):
        level = brute.local_moving(
            brute.adjacency_matrix(self._friends, self._accounts)
        )
        return [(*row[:3], len(level.moves)) for row in level.state()]

    def resolution_scan(self):
        rows = []
        for resolution in (0.5, 1.0, 2.0):
            levels = brute.louvain(brute.adjacency_matrix(self._friends), resolution)
            sizes = Counter(brute.top_labels(levels).values())
            max_size = max(sizes.values(), default=0)
            rows.append(
                (resolution, len(levels), len(sizes), max_size, levels[-1].modularity)
            )
        return rows

    def detect_connected_communities(self):
        labels = brute.top_labels(brute.louvain(brute.adjacency_matrix(self._friends)))
        return _with_community_sizes(_intra_community_components(self._friends, labels))

    def modularity_significance(self):
        rows = []
        for trial in range(6):
            edges = brute.rewire_edges(self._friends, trial) if trial else self._friends
            top_level = brute.louvain(brute.adjacency_matrix(edges))[-1]
            pairs = set(map(frozenset, edges))
            communities = set(top_level.labels.values())
            rows.append(
                [trial, len(pairs), len(communities), float(top_level.modularity), None]
            )
        observed, *null_samples = (row[3] for row in rows)
        if statistics.stdev(null_samples) >= 1e-9:
            rows[0][4] = (observed - statistics.mean(null_samples)) / statistics.stdev(
                null_samples
            )
        return rows

    def overlapping_communities(self):
        return brute.truss_members(self._friends, 3)

    def track_communities_over_time(self):
        is_active = dict.fromkeys(self._rows("FROM friend_pairs"), True)
        changes = sorted(
            self._rows("SELECT changed_at, change_id, src, dst, is_add FROM changes")
        )
        rows, previous = [], {}
        for month, batch in groupby(
            changes, lambda change: change[0].date().replace(day=1)
        ):
            is_active |= {(src, dst): is_add for _, _, src, dst, is_add in batch}
            labels = brute.top_labels(
                brute.louvain(brute.adjacency_matrix(filter(is_active.get, is_active)))
            )
            current = {}
            for label in set(labels.values()):
                ids = {vertex for vertex in labels if labels[vertex] == label}
                matches = (
                    key
                    for key, old in previous.items()
                    if 2 * len(ids & old) > len(ids | old)
                )
                current[next(matches, (month, min(ids)))] = ids
            rows += [
                (month, v, *key, len(ids)) for key, ids in current.items() for v in ids
            ]
            previous = current
        return rows

    def subcommunities_within_teams(self):
        members = defaultdict(list)
        edges = defaultdict(list)
        for vertex, team in self._teams.items():
            members[team].append(vertex)
        for edge in brute.intra_community_edges(self._friends, self._teams):
            edges[self._teams[edge[0]]].append(edge)
        return [
            (vertex, team, label)
            for team, ids in members.items()
            for vertex, label, *_ in brute.local_moving(
                brute.adjacency_matrix(edges[team], ids)
            ).state()
        ]

    def resume_detection_from_saved_level(self):
        top_level = max(self._ids("SELECT level FROM level_vertices"), default=0)
        saved_vertices = self._rows(
            "SELECT id, min(community), min(self_weight) FROM level_vertices"
            f" WHERE level = {top_level} GROUP BY id"
        )
        labels = {vertex: label for vertex, label, _ in saved_vertices}
        edges = self._rows(
            f"SELECT src, dst, weight FROM level_edges WHERE level = {top_level}"
        )
        matrix = brute.adjacency_matrix(
            [edge for edge in edges if edge[0] in labels and edge[1] in labels]
            + [(vertex, vertex, weight / 2) for vertex, _, weight in saved_vertices]
        )
        saved_modularity = brute.modularity(matrix, labels)
        levels = brute.louvain(brute.contract(matrix, labels), start=saved_modularity)
        return [(top_level + 1 + row[0], *row[1:3]) for row in _states(levels)]

    def copurchase_brand_communities(self):
        brands = dict(self._rows("SELECT p_partkey, p_brand FROM part"))
        orders = self._rows(
            "SELECT list(DISTINCT p_partkey) FROM lineitem JOIN part ON l_partkey = p_partkey"
            " GROUP BY l_orderkey"
        )
        edges = [pair for (parts,) in orders for pair in combinations(parts, 2)]
        return _shares(
            brute.top_labels(brute.louvain(brute.adjacency_matrix(edges, brands))),
            brands,
        )

    def update_communities_after_changes(self):
        is_active = dict.fromkeys(self._rows("FROM friend_pairs"), True)
        changes = self._rows(
            "SELECT changed_at, change_id, src, dst, is_add FROM changes"
        )
        is_active |= {(src, dst): is_add for _, _, src, dst, is_add in sorted(changes)}
        matrix = brute.adjacency_matrix(filter(is_active.get, is_active), self._listed)
        labels = brute.local_moving(matrix, self._teams).labels
        return [(v, self._teams.get(v, v), label) for v, label in labels.items()]

    def connected_components(self):
        return _with_community_sizes(
            brute.components(brute.neighbor_sets(self._friends, self._accounts))
        )

    def split_disconnected_communities(self):
        components = _intra_community_components(self._friends, self._teams)
        counts = Counter(
            self._teams[component] for component in set(components.values())
        )
        return [
            (vertex, self._teams[vertex], component, size, counts[self._teams[vertex]])
            for vertex, component, size in _with_community_sizes(components)
        ]

    def spread_labels_to_unassigned(self):
        neighbors = brute.neighbor_sets(self._rows("FROM friend_pairs"), self._listed)
        return brute.spread(neighbors, self._teams)

    def community_core_numbers(self):
        teams = self._teams
        cores = brute.core_numbers(
            brute.neighbor_sets(
                brute.intra_community_edges(self._friends, teams), teams
            )
        )
        max_cores = {
            teams[vertex]: cores[vertex] for vertex in sorted(cores, key=cores.get)
        }
        return [
            (v, teams[v], core, 0 < core == max_cores[teams[v]])
            for v, core in cores.items()
        ]

    def community_pagerank(self):
        ranks = brute.pagerank(self._chats)
        labels = {vertex: self._teams.get(vertex, vertex) for vertex in ranks}
        totals = brute.sum_by(labels, ranks)
        return [(v, labels[v], rank, totals[labels[v]]) for v, rank in ranks.items()]


def _states(levels: list[brute.Level]) -> list[tuple]:
    return [
        (index, *row) for index, level in enumerate(levels) for row in level.state()
    ]


def _with_community_sizes(labels: dict[int, int]) -> list[tuple]:
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def _intra_community_components(
    edges: list[tuple], labels: dict[int, int]
) -> dict[int, int]:
    return brute.components(
        brute.neighbor_sets(brute.intra_community_edges(edges, labels), labels)
    )


def _shares(labels: dict[int, int], values: dict[int, str | None]) -> list[tuple]:
    sizes = Counter(labels[vertex] for vertex in values)
    counts = Counter((labels[vertex], value) for vertex, value in values.items())
    return [
        (c, value, n, sizes[c], n * 100 // sizes[c]) for (c, value), n in counts.items()
    ]
