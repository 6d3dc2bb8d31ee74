"""Streams of landed files merged into keyed tables with ``foreachBatch``.

Progress lives in a checkpoint folder in the shared workspace, so a
restarted query resumes after the last committed batch.  ``foreachBatch``
is at-least-once: every merge here is idempotent, so a batch replayed
after a failure leaves the tables as they were.  No watermark is used:
late rows are corrections and must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_available(spark: SparkSession, source: str, schema: StructType,
                  on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  files_per_batch: int | None = None, fmt: str = "parquet") -> None:
    """Process every file landed under ``source`` not yet seen by ``checkpoint``, then stop."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.load(source).writeStream.foreachBatch(on_batch)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
