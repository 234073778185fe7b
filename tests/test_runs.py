"""Tests for saving, overwriting and resuming runs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from coterie import RunFolder
from coterie.operators.saved_runs import audit_levels
from tests import sample
from tests.odd_tables import vertex_line
from tests.support import assert_rows_equal, create_edges_df, create_df

STATE_SCHEMA = "id bigint, community bigint, community_total double, self_weight double, degree double"


class SimulatedFailure(Exception):
    pass


def inject_save_failure(monkeypatch, failure_level):
    """Make a run fail after writing a level's edges but before writing its vertices."""
    original_write = RunFolder.write_level_vertices

    def write_or_fail(self, state, level):
        if level == failure_level:
            monkeypatch.undo()
            raise SimulatedFailure
        original_write(self, state, level)

    monkeypatch.setattr(RunFolder, "write_level_vertices", write_or_fail)


def collect_level_states(levels):
    return [
        (index, *row) for index, level in enumerate(levels) for row in level.state()
    ]


@pytest.mark.parametrize("format", ["text", "parquet"])
def test_levels_round_trip_exactly(spark, tmp_path, format):
    state = [
        (-1, 2**40, 1e7, 5e-4, 0.1 + 0.2),
        (2**63 - 1, -(2**63), 12345678.0, 0.0, 19.0),
    ]
    edges = [(-1, 2**40, 1e21), (3, 3, 0.5)]
    run = RunFolder(spark, str(tmp_path), format)
    for level in (0, 10):
        run.write_level_vertices(create_df(spark, state, STATE_SCHEMA), level)
    run.write_level_edges(create_edges_df(spark, edges), 0)
    assert_rows_equal(
        run.read_level_vertices(), [(level, *row) for level in (0, 10) for row in state]
    )
    assert_rows_equal(run.read_level_edges(), [(0, *edge) for edge in edges])
    with pytest.raises(AnalysisException, match="already exists"):
        run.write_level_edges(create_edges_df(spark, edges), 0)


def test_numbers_are_written_in_shortest_form(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    run.write_level_vertices(
        create_df(spark, [(1, 1, 1.2345e7, 1e7, 9999999.0)], STATE_SCHEMA), 0
    )
    run.write_modularity_history({1: 0.5, 0: -2e-5})
    expected = vertex_line(1, 1, "1.2345E7", "1.0E7", "9999999.0")
    assert sample.read_folder(tmp_path / "level_0_vertices") == [expected]
    assert (tmp_path / "qvalues" / "part-00000").read_text() == "(0,-2.0E-5)\n(1,0.5)\n"


def test_replacing_history_requires_overwrite_and_writes_single_file(spark, tmp_path):
    (tmp_path / "qvalues").mkdir()
    for part_file in ("part-00000", "part-00001"):
        (tmp_path / "qvalues" / part_file).write_text("(0,0.1)\n")
    with pytest.raises(FileExistsError, match="qvalues"):
        RunFolder(spark, str(tmp_path)).write_modularity_history({0: 0.7})
    run = RunFolder(spark, str(tmp_path), overwrite=True)
    run.write_level_modularity(0.2, 1)
    assert [path.read_text() for path in tmp_path.glob("qvalues/part*")] == [
        "(0,0.1)\n(1,0.2)\n"
    ]
    run.write_modularity_history({0: 0.7})
    assert [path.read_text() for path in tmp_path.glob("qvalues/part*")] == [
        "(0,0.7)\n"
    ]
