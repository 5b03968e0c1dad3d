"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farehouse.sources.folders import Folder


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subfolders using ``schema``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    ``checkpoint`` must be on shared storage; a restarted query resumes from it. ``every`` is the
    trigger interval, such as ``"10 minutes"``. Without it, the query processes all available data
    and stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started query's ID, which is stable across restarts and unique per checkpoint."""
        return json.loads(Folder(spark, self.checkpoint).read_text("metadata"))["id"]
