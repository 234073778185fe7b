"""Helpers for running NumPy code over a DataFrame's text column in batches of about 1 MB."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Sized
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.plans.shipping import ship_package

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64
# Number of keys a task buffers before emitting their partial counts to Spark.
KEYS_PER_COUNT = 4_000_000

ColumnArrays = Sequence[pa.Array | np.ndarray | list]
# Either all columns in schema order, or a mapping by name in which omitted columns are null.
BatchData = ColumnArrays | Mapping[str, pa.Array | np.ndarray | list]
Part = TypeVar("Part", bound=Sized)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class PassthroughColumns:
    """Columns passed through a task under temporary aliases, so that any column name is safe.

    Attributes:
        rows: The full ``text``, the passthrough columns, and any extra task inputs.
        names: The original names of the passthrough columns.
        fields: The DDL schema of the remaining output columns.
    """

    rows: DataFrame
    names: Sequence[str]
    fields: str

    @classmethod
    def of(
        cls, docs: DataFrame, names: Sequence[str], fields: str, *inputs: Column
    ) -> PassthroughColumns:
        """Pass through the columns ``names``, which must not conflict with those in ``fields``."""
        check_column_conflicts(names, StructType.fromDDL(fields).names)
        aliased = (quoted_col(name).alias(f"kept{i}") for i, name in enumerate(names))
        extras = (column.alias(f"input{i}") for i, column in enumerate(inputs))
        return cls(
            docs.select(sanitize_text().alias("text"), *aliased, *extras), names, fields
        )

    @property
    def schema(self) -> StructType:
        """The output schema, before the original column names are restored."""
        return self.schema_with(self.fields)

    def schema_with(self, fields: str) -> StructType:
        """Return the schema of the passthrough columns followed by ``fields``."""
        passthrough_fields = self.rows.schema.fields[1 : 1 + len(self.names)]
        return StructType(passthrough_fields + StructType.fromDDL(fields).fields)

    def named(self, df: DataFrame) -> DataFrame:
        """Restore the original names of the passthrough columns in ``df``."""
        return df.toDF(*self.names, *df.columns[len(self.names) :])


def check_column_conflicts(
    keep_cols: Sequence[str], output_cols: Sequence[str]
) -> None:
    """Raise ``ValueError`` if a passthrough column has the same name as an output column."""
    if clashes := sorted({name.lower() for name in keep_cols} & set(output_cols)):
        raise ValueError(
            f"cannot keep {', '.join(clashes)}: rename it, as the result has its own"
        )


def map_slices(
    df: DataFrame,
    schema: StructType | str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchData]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition of ``df`` in slices. The ``text`` column must be non-null.

    A slice contains whole rows and ends with the row that reaches ``slice_bytes``, so task memory
    scales with the longest text rather than the partition size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[BatchData]:
        return func(
            b[rows] for b in batches for rows in _iter_slices(b["text"], slice_bytes)
        )

    return map_batches(df, schema, run)


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchData]],
) -> DataFrame:
    """Apply ``func`` to each partition of ``df``, using Spark's Arrow batches as they are."""
    schema, arrow_schema = _prepare_task(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_batch(data, arrow_schema) for data in func(batches))
        _release_memory()

    return df.mapInArrow(run, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    key_cols: Sequence[str],
    schema: StructType | str,
    func: Callable[..., Iterable[BatchData]],
) -> DataFrame:
    """Group one or two ``dfs`` by ``key_cols`` and call ``func`` per key with a table from each.

    Each group is loaded into memory, so the caller must bound its size.
    """
    schema, arrow_schema = _prepare_task(dfs[0].sparkSession, schema)

    def run(*groups: pa.Table) -> pa.Table:
        batches = [_to_batch(data, arrow_schema) for data in func(*groups)]
        _release_memory()
        return pa.Table.from_batches(batches, arrow_schema)

    first, *rest = (df.groupBy(*key_cols) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: run(left, right), schema
        )
    return first.applyInArrow(lambda group: run(group), schema)


def annotate(
    docs: DataFrame,
    keep: Sequence[str],
    fields: str,
    func: Callable[[pa.Array], ColumnArrays],
) -> DataFrame:
    """Return the ``keep`` columns and the ``fields`` that ``func`` computes from each text."""
    passthrough = PassthroughColumns.of(docs, keep, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        return ([*batch.columns[1:], *func(batch["text"])] for batch in batches)

    return passthrough.named(map_slices(passthrough.rows, passthrough.schema, run))


def apply_to_text(
    text: Column | str, dtype: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF with return type ``dtype``."""
    ship_package(SparkSession.active())

    def run(texts):
        return pa.concat_arrays([func(texts[rows]) for rows in _iter_slices(texts)])

    return arrow_udf(run, dtype)(sanitize_text(text))


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``key, count`` for the 64-bit keys that ``extract_keys`` returns across all slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for keys in iter_bundles(map(extract_keys, batches), KEYS_PER_COUNT):
            yield np.unique(np.concatenate(keys).view(np.int64), return_counts=True)

    # Counts are already aggregated map-side; shuffling right away avoids a second hash table.
    partial_counts = map_slices(df, "key bigint, count bigint", run).repartition("key")
    return partial_counts.groupBy("key").agg(expr("sum(count) AS count"))


def iter_bundles(
    parts: Iterable[Part], target_size: int, size_func: Callable[[Part], int] = len
) -> Iterator[list[Part]]:
    """Group consecutive parts, ending each group once its total size reaches ``target_size``."""
    bundle, bundle_size = [], 0
    for part in parts:
        bundle.append(part)
        bundle_size += size_func(part)
        if bundle_size >= target_size:
            yield bundle
            bundle, bundle_size = [], 0
    if bundle_size:
        yield bundle


def _prepare_task(
    spark: SparkSession, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    """Ship the package to the executors and return nullable Spark and Arrow output schemas."""
    ship_package(spark)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return schema, to_arrow_schema(schema)


def _to_batch(data: BatchData, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(data, Mapping):
        num_rows = len(next(iter(data.values())))
        data = [
            data[f.name] if f.name in data else pa.nulls(num_rows, f.type)
            for f in schema
        ]
    return pa.RecordBatch.from_arrays(list(data), schema=schema)


def _release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not withhold it from the JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
