"""Keyed writes as pure DataFrame transforms: upserts, replacements, increments.

None of these touch storage; ``quarry.sinks`` persists their results.  Each
costs one shuffle on the key, which the following write can reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.operators.relational import latest_per_key


def fail_on_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> DataFrame:
    """Pass rows through, failing the job if any key occurs twice."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.concat(F.lit(f"duplicate key in {what}: "),
                   F.to_json(F.struct(*[F.col(k) for k in keys])))
    return (df.withColumn("__n", n)
              .withColumn("__n", F.when(F.col("__n") > 1, F.raise_error(msg)).otherwise(F.col("__n")))
              .where(F.col("__n") >= 1).drop("__n"))


def merge_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` among stored and new rows.

    On a full tie the batch row wins, so replaying a batch is a no-op and a
    late, older batch never replaces a newer stored row.
    """
    pooled = (target.withColumn("__src", F.lit(1))
              .unionByName(batch.select(*target.columns).withColumn("__src", F.lit(0))))
    return latest_per_key(pooled, keys, [*order, F.col("__src").asc()]).drop("__src")


def filter_new_rows(source: DataFrame, ts_col: str, mark) -> DataFrame:
    """Rows strictly newer than the mark; no filter when there is no mark yet.

    The mark is a literal, so the filter reaches the Parquet scan.
    """
    if mark is None:
        return source
    return source.where(F.col(ts_col) > F.lit(mark))


def incremental_replace(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch."""
    if target is None:
        return batch
    gone = batch.select(*keys).distinct()
    return target.join(gone, list(keys), "left_anti").unionByName(batch.select(*target.columns))
