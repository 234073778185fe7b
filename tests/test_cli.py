"""Tests for CLI commands not covered by the run and streaming tests."""

from __future__ import annotations

import pytest

from coterie.cli import main
from coterie.queries import get_reference_sql
from tests.odd_tables import vertex_line
from tests.support import assert_matches_sql, assert_rows_equal


def test_query_writes_result_and_detail_tables(spark, odd_folder, tmp_path):
    assert (
        main(
            [
                "query",
                "contract_graph",
                "--tables",
                odd_folder,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    for table, query in {
        "result": "contract_graph",
        "details/edges": "community_edges",
    }.items():
        df = spark.read.parquet(f"{tmp_path}/{table}")
        assert_matches_sql(
            df.dtypes, df.collect(), get_reference_sql(query), odd_folder
        )


def test_profile_forwards_column_and_stopping_criteria(spark, odd_folder, tmp_path):
    options = ["--column", "mature", "--max-sweeps", "2"]
    assert (
        main(["profile", "--tables", odd_folder, "--output", str(tmp_path), *options])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/history").select("level", "passes"), [(0, 1)]
    )
    assert spark.read.parquet(f"{tmp_path}/report").columns[:2] == [
        "community",
        "mature",
    ]


@pytest.mark.usefixtures("spark")
def test_audit_prints_violation_counts_and_sizes(tmp_path, capsys):
    (tmp_path / "level_0_vertices").mkdir()
    (tmp_path / "level_0_vertices" / "part-00000").write_text(
        f"{vertex_line(1, 1)}\n" * 3
    )
    assert main(["audit", "--folder", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|0|0|2|0|0|NULL|0|" in stdout and "|0|1|0|1|1|1|0.0|0.0|" in stdout


@pytest.mark.usefixtures("spark")
def test_invalid_setting_fails_fast(tmp_path, capsys):
    assert (
        main(
            [
                "detect",
                "--edges",
                "none",
                "--output",
                str(tmp_path),
                "--resolution",
                "0",
            ]
        )
        == 1
    )
    assert "resolution" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
