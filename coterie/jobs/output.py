"""Writer for a job's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coterie import files

log = logging.getLogger(__name__)


class Output:
    """Writes a job's tables and metrics under ``root``.

    Fails fast if the directory is not empty, unless ``overwrite`` is set. Even then, only the
    tables that the job writes are replaced.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, overwrite: bool = False
    ) -> None:
        if not overwrite and files.list_names(spark, root):
            raise FileExistsError(
                f"{root} is not empty; choose another folder or overwrite it"
            )
        self.spark = spark
        self.root = root
        self.overwrite = overwrite

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and return a DataFrame that reads it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path, mode=self._mode, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to the directory ``name`` as CSV files, each with a header (RFC 4180)."""
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(
            f"{self.root}/{name}",
            self._mode,
            header=True,
            escape='"',
            **whitespace_options,
        )

    def write_figures(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_text(
            self.spark, f"{self.root}/{name}.json", json.dumps(metrics) + "\n"
        )

    @property
    def _mode(self) -> str:
        return "overwrite" if self.overwrite else "errorifexists"
