"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from coterie import files
from coterie.plans.sizing import partitions_for
from coterie.sources.batches import BatchTable
from coterie.sources.exports import as_lines


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text files that arrive in ``folder`` as rows of ``line``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return as_lines(reader.text(folder, lineSep="\n"))


def replay(table: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches, to backfill a streaming job.

    The first successful call stages the table in ``folder``. Later calls stream the same files,
    so existing checkpoints stay valid. Row order is not guaranteed, and none of the jobs depends
    on it.
    """
    spark = table.sparkSession
    staging_table = BatchTable(spark, folder, table.schema.toDDL())
    if not staging_table.live_paths():
        files_per_batch = partitions_for(spark, math.ceil(table.count() / num_batches))
        staging_table.merge_batch(table.repartition(num_batches * files_per_batch), 0)
    (path,) = staging_table.live_paths()
    files_per_batch = max(
        1, math.ceil(len(files.list_data_files(spark, path)) / num_batches)
    )
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
