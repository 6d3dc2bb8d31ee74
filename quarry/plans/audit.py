"""Run records: one audit row per job run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.sinks import Workspace

RUN_SCHEMA = StructType([
    StructField("status", StringType()), StructField("rows", LongType()),
    StructField("run_time", StringType()), StructField("error_msg", StringType()),
    StructField("recorded_at", TimestampType()),
])


def record_run(ws: Workspace, table: str, status: str, rows: int, at: dt.datetime,
               error_msg: str = "", run_time: str | None = None) -> None:
    """Append one run record (status, rows, run time text, error message)."""
    text = run_time if run_time is not None else at.strftime("%Y-%m-%d %H:%M:%S")
    row = ws.spark.createDataFrame([(status, int(rows), text, error_msg, at)], RUN_SCHEMA)
    ws.append(row.coalesce(1), table)
