"""Append-only tables that several steps of a run fill together, each run once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.sinks.tables import Workspace

BATCH = "batch"


class Batches:
    """Numbered batches that appear in all their tables at once.

    A run writes the next number's partition of each table and then commits.  What
    a stopped run left is not read and gets replaced by the next one, so no row is
    lost or doubled.
    """

    def __init__(self, ws: Workspace, name: str):
        self.ws, self.note = ws, f"_marks/{name}.batches"
        self.number = int(ws.read_note(self.note) or 0)

    def append(self, rows: DataFrame, table: str) -> DataFrame:
        """Write the batch's rows of a table, and return them as stored."""
        self.ws.replace_partitions(rows.withColumn(BATCH, F.lit(self.number)), table, [BATCH], cluster=False)
        return self._stored(table, rows.schema).where(F.col(BATCH) == self.number).drop(BATCH)

    def commit(self) -> None:
        self.number += 1
        self.ws.write_note(self.note, str(self.number))

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Rows of all committed batches; ``schema`` is that of the rows appended."""
        return self._stored(table, schema).where(F.col(BATCH) < self.number).drop(BATCH)

    def _stored(self, table: str, schema: StructType) -> DataFrame:
        # the schema is given, as a table may have no files yet
        whole = StructType([*schema, StructField(BATCH, IntegerType())])
        if not self.ws.exists(table):
            return self.ws.spark.createDataFrame([], whole)
        return self.ws.spark.read.schema(whole).parquet(self.ws.path(table))
