"""Parquet tables kept in a workspace folder below the cluster's shared folder.

Plain Parquet has no MERGE, so keyed writes rewrite the touched partitions
with one dynamic partition overwrite.  It may read the table itself: Spark
swaps the partitions only when the job commits.  Tables are partitioned on a
function of their key (a reading's date, a hash bucket), so a row never changes
partition and a run rewrites only the partitions it touches.  This assumes one
writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructField, StructType

from quarry.session import shared_folder


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(micros: int | None) -> dt.datetime | None:
    """A UTC time from microseconds since 1970, whatever the driver's time zone."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


class Workspace:
    """A folder of named Parquet tables, plus their high-water marks."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # schemas of tables written or read here, so that no job infers them again
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """A new, empty workspace below the shared folder, unique to this run."""
        return cls(spark, f"{shared_folder(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}")

    # -- filesystem helpers ----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        p, fs = self._fs(self.path(table))
        return bool(fs.exists(p))

    def namespace(self, name: str) -> str:
        """Create a namespace folder if missing and return its path."""
        p, fs = self._fs(self.path(name))
        fs.mkdirs(p)
        return self.path(name)

    def size(self, table: str) -> int:
        """Bytes of the table's files."""
        p, fs = self._fs(self.path(table))
        return fs.getContentSummary(p).getLength()

    # -- reads -------------------------------------------------------------------
    def read(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The table, or an empty frame of ``schema`` (None without one) if missing."""
        if self.exists(table):
            known = self._schemas.get(table)
            df = (self.spark.read.schema(known) if known else self.spark.read).parquet(self.path(table))
            self._schemas[table] = df.schema
            return df
        if schema is not None:
            return self.spark.createDataFrame([], schema)
        return None

    # -- writes ------------------------------------------------------------------
    @staticmethod
    def _cluster(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Group rows of one table partition into few files.

        A rebalance on the partition columns lets adaptive execution merge
        small partitions and split a large (skewed) one into files of the
        advisory size, instead of every task writing into every partition.
        """
        return df.hint("rebalance", *partition_by) if partition_by else df

    def overwrite(self, df: DataFrame, table: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> None:
        """Rebuild the whole table."""
        df = self._cluster(df, partition_by)
        if sort_by:
            # range partitions in order: the files are sorted and so is the table
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        self._schemas[table] = StructType(
            [StructField(f.name, f.dataType) for f in df.schema if f.name not in partition_by]
            + [StructField(c, df.schema[c].dataType) for c in partition_by])
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table))

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        w = self._cluster(df, partition_by).write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, partition_by: Sequence[str], cluster: bool = True) -> None:
        """Replace exactly the partitions present in ``df``; others stay untouched.

        ``df`` may read the table itself.  Rows of a single partition need no
        ``cluster``-ing: every task then writes one file as it is.
        """
        if not self.exists(table) and cluster:
            self.overwrite(df, table, partition_by)
            return
        ((self._cluster(df, partition_by) if cluster else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by).parquet(self.path(table)))

    def keep_batch(self, df: DataFrame, table: str, **facts: Column) -> tuple[DataFrame, dict]:
        """Write a run's batch for ``table`` once; return it as stored, with aggregates taken on the way.

        The stored batch stands until the next one for the same table.
        """
        seen = Observation(f"batch {uuid.uuid4().hex}")
        self.overwrite(df.observe(seen, *[c.alias(name) for name, c in facts.items()]), f"_batches/{table}")
        return self.read(f"_batches/{table}"), seen.get

    # -- notes and marks -------------------------------------------------------------
    def read_note(self, name: str) -> str | None:
        """The text of a small file, or None if it is missing."""
        if not self.exists(name):
            return None
        p, fs = self._fs(self.path(name))
        stream = fs.open(p)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text

    def write_note(self, name: str, text: str) -> None:
        """Store a text in a small file that replaces the last one in a single step."""
        fresh, fs = self._fs(f"{self.path(name)}-{uuid.uuid4().hex[:12]}")
        out = fs.create(fresh)
        out.write(bytearray(text.encode()))
        out.close()
        self.swap_in(fresh, name)

    def swap_in(self, fresh, name: str) -> None:
        """Move a file to ``name`` in one step, over the one that may be there."""
        p, fs = self._fs(self.path(name))
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        how = self.spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration()).rename(fresh, p, how)

    def swap_folder(self, fresh: str, name: str) -> None:
        """Put a finished folder in the place of ``name``; the one that was there stays beside it under another name."""
        (new, fs), (p, _) = self._fs(self.path(fresh)), self._fs(self.path(name))
        if fs.exists(p):
            old, _ = self._fs(f"{self.path(name)}-replaced-{uuid.uuid4().hex[:12]}")
            if not fs.rename(p, old):
                raise OSError(f"can't move {p}")
        if not fs.rename(new, p):
            raise OSError(f"can't move {new} to {p}")

    def read_mark(self, target: str) -> dt.datetime | None:
        """The stored high-water mark of ``target`` in UTC, or None before its first run."""
        text = self.read_note(f"_marks/{target}")
        return instant(int(text)) if text else None

    def write_mark(self, target: str, mark: dt.datetime) -> None:
        self.write_note(f"_marks/{target}", str((mark - EPOCH) // dt.timedelta(microseconds=1)))
