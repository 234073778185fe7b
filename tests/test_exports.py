"""Tests for reading CSV exports. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import json
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from coterie import read_attributes_by_position, read_edges, read_vertices
from coterie.sources.exports import classify_edge_lines, read_lines
from tests.support import assert_rows_equal, create_df, session_settings

FIELDS = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.text(alphabet='+-019 .e"\t\n٣', max_size=4),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(FIELDS, max_size=3), min_size=60, max_size=120))
def test_edge_line_is_valid_iff_first_two_fields_are_bigints(spark, lines):
    def is_valid_id(text):
        return re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63

    lines_df = create_df(
        spark, [(",".join(fields),) for fields in lines], "line string"
    )
    valid_pairs = [
        fields[:2]
        for fields in lines
        if len(fields) > 1 and all(map(is_valid_id, fields[:2]))
    ]
    edges = classify_edge_lines(lines_df).filter("status = 'good'").select("src", "dst")
    assert_rows_equal(edges, [tuple(map(int, fields)) for fields in valid_pairs])


def test_read_edges_supports_gzip(spark, tmp_path):
    (tmp_path / "edges.csv.gz").write_bytes(gzip.compress(b"1,2\n3,4"))
    assert_rows_equal(read_edges(spark, str(tmp_path)), [(1, 2, 1.0), (3, 4, 1.0)])


def test_read_vertices_with_custom_schema(spark, tmp_path):
    (tmp_path / "shops.csv").write_text(
        "opened,shop,rating\n2020-02-29,7,4.5\n2021-02-29,8\n"
    )
    schema = {"opened": "date", "shop": "bigint", "rating": "double"}
    shops = read_vertices(spark, str(tmp_path), schema, id_field="shop")
    assert_rows_equal(
        shops, [(7, date(2020, 2, 29), 4.5, True), (8, None, None, False)]
    )


def test_line_numbers_are_stable_across_input_splits_and_part_files(spark, tmp_path):
    lines = ["header"] + ["" if n % 7 == 3 else f",,,,,,,L{n}" for n in range(2000)]
    for filename, part_lines in {"part-9": lines[:900], "part-10": lines[900:]}.items():
        (tmp_path / filename).write_text("".join(f"{line}\n" for line in part_lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1009"}):
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 15
        accounts = read_attributes_by_position(spark, str(tmp_path))
    assert_rows_equal(accounts, [(n, f"L{n}") for n in range(2000) if n % 7 != 3])
