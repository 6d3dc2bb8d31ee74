"""Reports over several tables against DuckDB and against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import  returns, weather, weather_jobs
from quarry.sinks import Workspace
from quarry.sources import scan_table
from conftest import rows


def test_quality_loss_counts_only_graded_items(spark):
    items = [("x", "in", "out", "A", "C", 2.0), ("x", "in", "out", "B", "A", 5.0), ("x", "in", "out", "E", "D", 7.0),
             ("x", "in", None, None, "A", 1.0)]
    stg = spark.createDataFrame(items, "site string, source_channel string, destination_channel string, "
                                       "source_quality string, destination_quality string, weight_kg double")
    assert set(map(tuple, returns.quality_loss(stg).collect())) == {
        ("x", "in", "out", 3, 2, 1, 0.5, 2.0), ("x", "in", None, 1, 0, 0, None, None)}


def test_backfill_joins_days_in_a_row(spark):
    """Readings at 22:00 on the 1st and at 01:00 on the 4th; the 23:00 one has no temperature."""
    raw = spark.createDataFrame([("s", "2026-01-01 22:00", 1.0), ("s", "2026-01-01 23:00", None), ("s", "2026-01-04 01:00", 2.0),
                                 ("t", "2026-01-01 05:00", 1.0), ("nowhere", "2026-01-01 05:00", None)],
                                "station_id string, time string, temperature_2m double").selectExpr(
        "station_id", "cast(time AS timestamp_ntz) AS time", "temperature_2m")
    stations = spark.createDataFrame([("s", 1.0, 2.0), ("t", 1.0, 2.0), ("nowhere", None, 2.0)], "station_id string, lat double, lon double")
    assert list(map(tuple, weather.backfill_ranges(raw, stations).collect())) == [
        ("s", dt.date(2026, 1, 1), dt.date(2026, 1, 4), 1.0, 2.0, 1 + 24 + 24 + 1)]


def test_second_backfill_changes_nothing(spark, small):
    ws = Workspace.fresh(spark, "test-backfill")
    readings, responses, stations = (scan_table(spark, small, f"weather_{t}") for t in ("readings", "responses", "stations"))
    weather_jobs.store_raw(ws, weather.latest_readings(readings))
    first = weather_jobs.backfill(ws, responses, stations).agg(F.sum("missing_hours"), F.sum("filled_hours")).first()
    before = rows(weather_jobs.read_raw(ws)), rows(weather_jobs.read_daily(ws))
    second = weather_jobs.backfill(ws, responses, stations).agg(F.sum("missing_hours"), F.sum("filled_hours")).first()
    assert (rows(weather_jobs.read_raw(ws)), rows(weather_jobs.read_daily(ws))) == before
    assert first[1] > 0 and second[0] == first[0] - first[1] and second[1] == 0
