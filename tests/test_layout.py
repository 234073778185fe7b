"""Tests for the community map layout and its exported files."""

from __future__ import annotations

import csv
from collections import Counter

import numpy as np
from coterie.queries.detection import export_community_map
from coterie.sources.tables import Tables
from tests.support import get_data_dir


def read_lists(csv_dir):
    rows = []
    for part_path in csv_dir.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_friendship_layout_clusters_vertices_by_community(spark):
    tables = Tables(spark, get_data_dir("sf0.01"))
    rows = sorted(export_community_map(spark, tables.folder).collect())
    ids, labels = (np.array([row[column] for row in rows]) for column in (0, 1))
    positions = np.array([complex(row.x, row.y) for row in rows])
    assert len(set(positions)) == len(rows) and all(
        0 < row.x < 1 and 0 < row.y < 1 for row in rows
    )

    distances = np.abs(positions[:, None] - positions)
    edges = np.searchsorted(ids, [row[:2] for row in tables.friendships().collect()])
    intra_edges = edges[
        (labels[edges[:, 0]] == labels[edges[:, 1]]) & (edges[:, 0] != edges[:, 1])
    ]
    random_baseline = 0
    for label, edge_count in Counter(labels[intra_edges[:, 0]]).items():
        members = np.flatnonzero(labels == label)
        random_baseline += (
            edge_count
            * distances[np.ix_(members, members)].sum()
            / (len(members) * (len(members) - 1))
        )
    edge_length_ratio = (
        distances[intra_edges[:, 0], intra_edges[:, 1]].sum() / random_baseline
    )
    np.fill_diagonal(distances, np.inf)
    neighbor_purity = np.mean(labels[distances.argmin(axis=1)] == labels)
    max_cell_fraction = max(
        Counter((int(20 * row.x), int(20 * row.y)) for row in rows).values()
    ) / len(rows)
    print(
        f"edges {edge_length_ratio:.3f}, nearest {neighbor_purity:.3f}, fullest cell {max_cell_fraction:.3f}"
    )
    assert (
        edge_length_ratio < 0.55 and neighbor_purity > 0.95 and max_cell_fraction < 0.04
    )
