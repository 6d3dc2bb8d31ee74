"""Streaming versions of the weather upsert, scan staging and movie staging jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.operators.incremental import LatestTable
from quarry.plans import movies as M, returns as R, weather as W, weather_jobs
from quarry.sinks import Workspace
from quarry.streaming.keyed import run_available


def weather_upsert_stream(ws: Workspace, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert streamed readings into the raw table: per key the latest fetch wins
    (the batch on ties), no key is deleted and no late correction dropped."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        weather_jobs.upsert_raw(ws, W.latest_readings(batch))

    run_available(ws.spark, source, W.READINGS_SCHEMA, on_batch, ws.path("_checkpoints/weather"),
                  files_per_batch)
    return weather_jobs.read_raw(ws)


def scans_latest_table(ws: Workspace) -> LatestTable:
    """Latest raw scan per (pallet, item) under the staging rule; staging cleans it."""
    return LatestTable(ws, "staging/latest_scans", R.SCAN_KEY, R.scan_order, R.SCANS_SCHEMA)


def scans_stream_staging(ws: Workspace, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge streamed scan loads into staging; an older late load never replaces a newer scan."""
    table = scans_latest_table(ws)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        table.merge(batch.select(*R.SCAN_COLUMNS))

    run_available(ws.spark, source, R.SCANS_SCHEMA, on_batch, ws.path("_checkpoints/scans"),
                  files_per_batch)
    return R.clean_scans(table.read())


def movies_stream_staging(ws: Workspace, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge streamed listing loads into movie staging: the latest load wins per movie."""
    table = LatestTable(ws, "staging/latest_listings", ["id"], M.listing_order, M.LISTINGS_SCHEMA)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        table.merge(batch)

    run_available(ws.spark, source, M.LISTINGS_SCHEMA, on_batch, ws.path("_checkpoints/listings"),
                  files_per_batch)
    return M.shape_movies(table.read())
