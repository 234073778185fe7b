"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.sources.tables import SCHEMAS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_data_dir(scale: str) -> str:
    """Return the directory of the generated tables for scale factor ``scale``, e.g. ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_edges_df(spark: SparkSession, edges: Iterable[Sequence]) -> DataFrame:
    """Create an edge DataFrame from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    rows = [(*edge, 1.0)[:3] for edge in edges]
    return create_df(spark, rows, "src bigint, dst bigint, weight double")


def create_ids_df(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return create_df(spark, [(vertex,) for vertex in ids], "id bigint")


def create_membership_df(
    spark: SparkSession, labels: Mapping[int, int | None]
) -> DataFrame:
    return create_df(spark, labels.items(), "id bigint, community bigint")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def recorded_plans(spark: SparkSession | None = None) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block, optionally for one session."""
    plans: list[str] = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        if spark in (None, writer._df.sparkSession):
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, with a tolerance for floats and exact equality otherwise."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, records), key=_sort_key) for records in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    dtypes: list[tuple], rows: list[Sequence], sql: str, data_dir: str
) -> None:
    """Assert the schema and rows match DuckDB's result for ``sql`` on tables in ``data_dir``."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types)), dtypes
    assert_rows_equal(rows, expected.fetchall())


def _is_close(a: object, b: object) -> bool:
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
