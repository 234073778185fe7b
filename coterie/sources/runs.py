"""Storage for the levels of a community detection run.

A text run folder contains ``level_N_vertices``, ``level_N_edges`` and ``qvalues``. A Parquet run
folder contains the ``vertices``, ``edges`` and ``modularity`` tables, partitioned by ``level``,
plus ``qvalues``.

``_progress.json`` records the last committed level. Readers ignore higher levels, such as a
partial write from an interrupted run. If the file is missing, all levels are read.

An overwritten run or history is moved to ``_replaced`` rather than deleted. Spark and similar
readers skip that folder because of its leading underscore.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from coterie import files
from coterie.functions.level_text import (
    EDGE_LINES,
    MODULARITY_FOLDER,
    MODULARITY_PATTERN,
    MODULARITY_TEMPLATE,
    VERTEX_LINES,
    LineFormat,
)
from coterie.plans.literals import create_literal_table
from coterie.settings import Settings
from coterie.sources.exports import read_lines

Format = Literal["text", "parquet"]

PROGRESS_FILE = "_progress.json"
REPLACED_FOLDER = "_replaced"
MODULARITY_TABLE = "modularity"


def classify_level_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Filter ``folder, line`` rows by format; add ``level``, parsed fields and ``well_formed``."""
    # Explode a single-element array so downstream filters don't re-evaluate the regex per field.
    return (
        lines.filter(f"endswith(folder, '_{line_format.kind}')")
        .selectExpr("*", f"{line_format.level_of('folder')} AS level")
        .filter("level IS NOT NULL")
        .selectExpr("*", f"explode(array({line_format.split('line')})) AS _texts")
        .selectExpr(*lines.columns, "level", *line_format.values("_texts"))
        .selectExpr("*", f"{line_format.is_complete()} AS well_formed")
    )


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Return ``level`` and the state columns of well-formed vertex lines, including duplicates."""
    classified = classify_level_lines(lines, VERTEX_LINES)
    return classified.filter("well_formed").select("level", *VERTEX_LINES.fields)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Return ``level, src, dst, weight`` of the distinct well-formed edge lines.

    Parallel edges are merged before a level is written, so duplicate lines are safe to drop.
    """
    classified = classify_level_lines(
        lines.select("folder", "line").distinct(), EDGE_LINES
    )
    return classified.filter("well_formed").select("level", *EDGE_LINES.fields)


def history_table(spark: SparkSession, history: Mapping[int, float]) -> DataFrame:
    """Return the modularity of each level as rows of ``level, modularity``, in level order."""
    rows = [{"level": level, "modularity": history[level]} for level in sorted(history)]
    return create_literal_table(spark, rows, "level int, modularity double")


@dataclass(frozen=True)
class Progress:
    """A run's progress and settings. ``top_level`` is -1 until level 0 is committed."""

    top_level: int
    finished: bool
    settings: Settings


@dataclass(frozen=True)
class RunFolder:
    """Reads and writes the levels under ``root``. Replacing output requires ``overwrite``."""

    spark: SparkSession
    root: str
    format: Format = "text"
    overwrite: bool = False

    def __post_init__(self) -> None:
        if self.format not in ("text", "parquet"):
            raise ValueError(f"format must be 'text' or 'parquet', not {self.format!r}")

    def progress(self) -> Progress | None:
        """Return the run's progress, or ``None`` if there is no progress file."""
        path = f"{self.root}/{PROGRESS_FILE}"
        if not files.exists(self.spark, path):
            return None
        record = json.loads(files.read_text(self.spark, path))
        return Progress(
            record["top_level"], record["finished"], Settings(**record["settings"])
        )

    def record_progress(self, progress: Progress) -> None:
        """Write the progress file, committing all levels up to ``progress.top_level``."""
        files.write_text(
            self.spark, f"{self.root}/{PROGRESS_FILE}", json.dumps(asdict(progress))
        )

    def begin(self, settings: Settings) -> None:
        """Start a new run, moving any existing output in either format to ``_replaced``."""
        tables = (VERTEX_LINES.kind, EDGE_LINES.kind, MODULARITY_TABLE)
        pattern = "|".join(
            [VERTEX_LINES.folder_pattern, EDGE_LINES.folder_pattern, MODULARITY_FOLDER]
        )
        existing_paths = self._matching("", pattern)
        for table in tables:
            existing_paths += self._matching(f"{table}/", "level=[0-9]+")
        self._check_replaceable(existing_paths)
        self.record_progress(Progress(top_level=-1, finished=False, settings=settings))
        self._set_aside(existing_paths)

    def check_writable(self, level: int) -> None:
        """Fail fast if ``level`` cannot be written, before it is computed."""
        for line_format in (VERTEX_LINES, EDGE_LINES):
            path = self._path(line_format, level)
            if not self.overwrite and files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is left from an earlier attempt; overwrite it"
                )

    def write_level_vertices(self, state: DataFrame, level: int) -> None:
        """Write the vertex state of ``level``."""
        self._write(state, VERTEX_LINES, level)

    def write_level_edges(self, edges: DataFrame, level: int) -> None:
        """Write the edges of ``level``."""
        self._write(edges, EDGE_LINES, level)

    def write_modularity_history(self, history: Mapping[int, float]) -> None:
        """Make ``qvalues`` a single file with one ``(level,modularity)`` line per level."""
        existing_paths = self._matching("", MODULARITY_FOLDER)
        self._check_replaceable(existing_paths)
        self._set_aside(existing_paths)
        self._put_history(history)

    def write_level_modularity(self, modularity: float, level: int) -> None:
        """Upsert the modularity of ``level`` into the history, dropping any higher levels."""
        history = self.read_modularity_history()
        lower_levels = {lvl: score for lvl, score in history.items() if lvl < level}
        self._put_history(lower_levels | {level: modularity})
        if self.format == "parquet":
            level_df = history_table(self.spark, {level: modularity}).drop("level")
            level_df.write.mode(self._mode).parquet(
                f"{self.root}/{MODULARITY_TABLE}/level={level}"
            )

    def read_modularity_history(self) -> dict[int, float]:
        """Return the saved modularity of each level."""
        paths = files.list_data_files(self.spark, f"{self.root}/{MODULARITY_FOLDER}")
        text = "\n".join(files.read_text(self.spark, path) for path in paths)
        matches = (re.fullmatch(MODULARITY_PATTERN, line) for line in text.splitlines())
        return {int(match[1]): float(match[2]) for match in matches if match}

    def read_lines(self) -> DataFrame:
        """Return ``folder, line`` for all level folders of a run that was saved as text."""
        return self._read_lines(VERTEX_LINES).unionByName(self._read_lines(EDGE_LINES))

    def read_level_vertices(self) -> DataFrame:
        """Return the state of all levels with a ``level`` column, skipping malformed lines."""
        if self.format == "parquet":
            return self._read_table(VERTEX_LINES)
        return parse_vertex_lines(self._read_lines(VERTEX_LINES))

    def read_level_edges(self) -> DataFrame:
        """Return the edges of all levels with a ``level`` column, skipping malformed lines."""
        if self.format == "parquet":
            return self._read_table(EDGE_LINES)
        return parse_edge_lines(self._read_lines(EDGE_LINES))

    def read_hierarchy(self) -> DataFrame:
        """Return ``level, id, community`` for all levels."""
        return self.read_level_vertices().select("level", "id", "community")

    @property
    def _mode(self) -> str:
        return "overwrite" if self.overwrite else "errorifexists"

    def _put_history(self, history: Mapping[int, float]) -> None:
        """Write the history to the first ``qvalues`` shard and move the rest to ``_replaced``."""
        table = history_table(self.spark, history)
        lines = table.select(
            format_string(f"{MODULARITY_TEMPLATE}\n", *table.columns)
        ).collect()
        shards = self._matching(f"{MODULARITY_FOLDER}/", "[^_.].*")
        first, *extra_shards = shards or [f"{MODULARITY_FOLDER}/part-00000"]
        files.write_text(
            self.spark, f"{self.root}/{first}", "".join(line for (line,) in lines)
        )
        self._set_aside(extra_shards)

    def _matching(self, folder: str, pattern: str) -> list[str]:
        """Return root-relative paths of the entries in ``folder`` whose names match ``pattern``."""
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return [folder + name for name in names if re.fullmatch(pattern, name)]

    def _check_replaceable(self, paths: Sequence[str]) -> None:
        if paths and not self.overwrite:
            raise FileExistsError(
                f"{self.root}/{paths[0]} exists already; overwrite it"
            )

    def _set_aside(self, paths: Sequence[str]) -> None:
        backup_root = f"{self.root}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
        for path in paths:
            files.rename(self.spark, f"{self.root}/{path}", f"{backup_root}/{path}")

    def _path(self, line_format: LineFormat, level: int) -> str:
        if self.format == "parquet":
            return f"{self.root}/{line_format.kind}/level={level}"
        return f"{self.root}/{line_format.folder(level)}"

    def _write(self, df: DataFrame, line_format: LineFormat, level: int) -> None:
        columns = (
            line_format.fields if self.format == "parquet" else [line_format.render()]
        )
        df.select(*columns).write.save(
            self._path(line_format, level), self.format, self._mode
        )

    def _read_table(self, line_format: LineFormat) -> DataFrame:
        table = self.spark.read.parquet(f"{self.root}/{line_format.kind}")
        if progress := self.progress():
            table = table.filter(f"level <= {progress.top_level}")
        return table.select("level", *line_format.fields)

    def _read_lines(self, line_format: LineFormat) -> DataFrame:
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"no run folder at {self.root}")
        progress = self.progress()
        # Add the folder name as a literal so a level filter prunes the other scans from the plan.
        scans = [
            create_literal_table(self.spark, [], "folder string, line string").limit(0)
        ]
        for name in files.list_names(self.spark, self.root):
            match = re.fullmatch(line_format.folder_pattern, name)
            if match and (progress is None or int(match[1]) <= progress.top_level):
                lines = read_lines(self.spark, f"{self.root}/{name}")
                scans.append(lines.selectExpr(f"'{name}' AS folder", "line"))
        return reduce(DataFrame.unionByName, scans)
