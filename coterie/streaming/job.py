"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coterie.streaming.sources import replay


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    Recreate the job with the same ``root`` to resume from the checkpoint.
    """

    def __init__(self, root: str) -> None:
        self.root = root

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start consuming ``stream``; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.foreachBatch(self.apply_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream``, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def backfill(self, table: DataFrame) -> DataFrame:
        """Process a stored table as a stream, resuming from the checkpoint of any earlier run."""
        return self.drain(replay(table, f"{self.root}/input"))
