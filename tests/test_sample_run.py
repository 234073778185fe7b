"""End-to-end tests on the sample network, from CSV input to saved levels and language report."""

from __future__ import annotations

import json

import pytest

from coterie import RunFolder
from coterie.cli import main
from tests import sample
from tests.odd_tables import vertex_line
from tests.support import assert_rows_equal

# Expected level 0 as {community: {vertex: degree}}, identical in both modes.
LEVEL_0 = {
    0: {0: 0},
    2: {2: 5, 5: 3, 6: 6, 7: 3, 8: 7},
    3: {1: 7, 3: 4, 4: 3, 9: 3, 10: 2},
    11: {11: 3},
    12: {12: 2, 14: 4},
    13: {13: 4, 15: 3},
    17: {16: 3, 17: 3, 18: 3, 19: 4},
    22: {20: 5, 21: 3, 22: 3, 23: 3},
}
LEVEL_1_EDGES = [
    (2, 3, 6),
    (2, 17, 2),
    (3, 13, 1),
    (11, 12, 1),
    (11, 13, 2),
    (12, 13, 2),
    (12, 22, 1),
    (17, 22, 1),
]
# Expected level 1 rows as (id, community, community_total, self_weight, degree).
LEVEL_1 = {
    "compat": [
        (0, 0, 0, 0, 0),
        (2, 2, 21, 16, 5),
        (3, 3, 16, 12, 4),
        (11, 11, 13, 0, 3),
        (12, 11, 13, 2, 2),
        (13, 11, 13, 2, 4),
        (17, 17, 13, 10, 3),
        (22, 22, 15, 12, 3),
    ],
    "default": [
        (0, 0, 0, 0, 0),
        (2, 2, 43, 16, 8),
        (3, 2, 43, 12, 7),
        (11, 11, 16, 0, 3),
        (12, 11, 16, 2, 4),
        (13, 11, 16, 2, 5),
        (17, 17, 13, 10, 3),
        (22, 12, 14, 12, 2),
    ],
}
MODULARITY = {
    "compat": {0: 3257 / 7396, 1: 55 / 256},
    "default": {0: 3248 / 7396, 1: 4066 / 7396, 2: 4066 / 7396},
}
COMMON_REPORT_ROWS = [
    (0, "TR", 1, 1, 100),
    (11, "FR", 5, 5, 100),
    (17, "JP", 4, 4, 100),
]
REPORT = {
    "compat": [
        (2, "EN", 4, 5, 80),
        (2, "FR", 1, 5, 20),
        (3, "EN", 4, 5, 80),
        (3, "FR", 1, 5, 20),
        (22, "DE", 4, 4, 100),
    ],
    "default": [(2, "EN", 8, 10, 80), (2, "FR", 2, 10, 20), (12, "DE", 4, 4, 100)],
}


@pytest.fixture(scope="module", params=["default", "compat"])
def mode(request):
    return request.param


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return sample.write_csv_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, exports, mode):
    output_dir = tmp_path_factory.mktemp(mode)
    command = [
        "detect",
        "--edges",
        exports[0],
        "--accounts",
        exports[1],
        "--output",
        str(output_dir),
    ]
    assert main(command + ["--compat"] * (mode == "compat")) == 0
    return output_dir


def format_vertex_lines(states):
    return sorted(vertex_line(*row[:2], *map(float, row[2:])) for row in states)


def test_level_0_vertices(run):
    states = [
        (vertex, community, sum(members.values()), 0, degree)
        for community, members in LEVEL_0.items()
        for vertex, degree in members.items()
    ]
    assert sample.read_folder(run / "level_0_vertices") == format_vertex_lines(states)


def test_level_0_edges_preserve_direction_only_in_compat_mode(run, mode):
    edges = sample.EDGES if mode == "compat" else map(sorted, sample.EDGES)
    expected = sorted(f"Edge({src},{dst},1.0)" for src, dst in edges)
    assert sample.read_folder(run / "level_0_edges") == expected


def test_level_1_vertices_and_edges(run, mode):
    assert sample.read_folder(run / "level_1_vertices") == format_vertex_lines(
        LEVEL_1[mode]
    )
    expected = sorted(
        f"Edge({src},{dst},{weight}.0)" for src, dst, weight in LEVEL_1_EDGES
    )
    assert sample.read_folder(run / "level_1_edges") == expected


def test_modularity_history_is_written_to_single_file(spark, run, mode):
    assert len(list((run / "qvalues").glob("part-*"))) == 1
    history = RunFolder(spark, str(run)).read_modularity_history()
    assert history == pytest.approx(MODULARITY[mode], abs=1e-12)


def test_input_line_counts_are_recorded(run):
    counts = json.loads((run / "input_edges.json").read_text())
    assert counts == {"good_lines": 43, "header_lines": 1, "bad_lines": 0}


def test_language_report(spark, run, exports, mode, tmp_path):
    command = [
        "report",
        "--folder",
        str(run),
        "--accounts",
        exports[1],
        "--output",
        str(tmp_path),
    ]
    assert main(command) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report"), COMMON_REPORT_ROWS + REPORT[mode]
    )
    membership_df = spark.read.parquet(f"{tmp_path}/membership")
    assert membership_df.columns == ["community", "id"]
    assert sorted(row.id for row in membership_df.collect()) == list(range(24))


def test_report_matched_by_id_uses_last_record_per_id(spark, run, exports, tmp_path):
    command = [
        "report",
        "--folder",
        str(run),
        "--accounts",
        exports[1],
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--match", "id", "--level", "0"]) == 0
    expected = [(0, "EN", 1), (2, "FR", 3), (2, "DE", 1), (2, "EN", 1), (3, "FR", 3)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report").drop("size", "percent"), expected
    )


def test_rejects_non_empty_output_dir(run, exports, capsys):
    paths_before = sorted(run.rglob("*"))
    assert main(["detect", "--edges", exports[0], "--output", str(run)]) == 1
    assert "is not empty" in capsys.readouterr().err
    assert sorted(run.rglob("*")) == paths_before


def test_resuming_completed_run_adds_no_files(run):
    paths_before = sorted(run.rglob("*"))
    assert main(["resume", "--folder", str(run)]) == 0
    assert sorted(run.rglob("*")) == paths_before
