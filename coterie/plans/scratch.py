"""Intermediate tables in shared storage.

Iterative algorithms truncate their lineage by writing Parquet and reading it back. A written table
survives executor loss and gives the optimizer accurate size statistics, whereas a checkpoint would
retain an estimate that every subsequent join inflates.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from coterie import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_DIR = f"coterie-{uuid.uuid4().hex}"
_owned_tables: set[str] = set()
_temporary_tables: ContextVar[set[str]] = ContextVar("temporary_tables")
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_checkpoint_root()


@cache
def _local_checkpoint_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='coterie-')}"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_checkpoint_root(spark)}/{_PROCESS_DIR}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage, registered for cleanup like a saved table."""
    path = new_shared_path(spark, purpose)
    _owned_tables.add(path)
    _temporary_tables.get(set()).add(path)
    return path


@dataclass(frozen=True)
class SavedTable:
    """A table written by :func:`save`, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        _delete_owned_table(self.rows.sparkSession, self.path)


def save(
    frame: DataFrame, purpose: str, *partition_by: str, **metrics: str
) -> SavedTable:
    """Write ``frame`` to shared storage and read it back as a plain Parquet scan.

    ``metrics`` are SQL aggregate expressions. They are observed in the write stage, so they need no
    extra job and count a retried task only once. Later filters on the ``partition_by`` columns
    benefit from partition pruning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    observation = Observation()
    if metrics:
        metric_exprs = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        frame = frame.observe(observation, *metric_exprs)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    saved_df = spark.read.schema(frame.schema).parquet(path)
    return SavedTable(saved_df, observation.get if metrics else {}, path)


def read_saved_tables(tables: Sequence[SavedTable]) -> DataFrame:
    """Read one or more saved tables with the same schema in a single scan."""
    first = tables[0].rows
    return first.sparkSession.read.schema(first.schema).parquet(
        *(table.path for table in tables)
    )


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[SavedTable], SavedTable]]:
    """On exit, delete the tables that this thread saved inside the context.

    Pass a table to the yielded function to retain it in the enclosing scope.
    """
    paths: set[str] = set()
    parent_paths = _temporary_tables.get(set())

    def keep(table: SavedTable) -> SavedTable:
        if table.path in paths:
            paths.remove(table.path)
            parent_paths.add(table.path)
        return table

    token = _temporary_tables.set(paths)
    try:
        yield keep
    finally:
        _temporary_tables.reset(token)
        for path in sorted(paths):
            _delete_owned_table(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the context as soon as it finishes.

    Shuffle files otherwise remain until garbage collection, so a chain of saved steps would need
    disk space for all its shuffles at once. An explicit session setting is never overridden.
    """
    with _cleanup_lock:
        owns_conf = (
            _cleanup_ref_counts[spark]
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_conf:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def discard_all(spark: SparkSession) -> None:
    """Delete every table saved by this process. Call this only after all results are written."""
    for path in sorted(_owned_tables):
        _delete_owned_table(spark, path)


def _delete_owned_table(spark: SparkSession, path: str) -> None:
    if path in _owned_tables:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _owned_tables.discard(path)
