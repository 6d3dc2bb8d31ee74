"""Weather jobs: each takes (spark, folder of landed tables) and returns a DataFrame.

Jobs that keep tables between runs write them to a fresh workspace below
the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from pyspark.sql.types import StructField, StructType

from quarry.functions import utc_date
from quarry.operators.incremental import DAY, land_by_day
from quarry.plans import weather as W
from quarry.sinks import Workspace
from quarry.sources import scan_table
from quarry.sources.api import fetch, land_answers

RAW = "raw/weather_readings"
DAILY = "marts/fct_weather_daily"
HOURLY = "marts/fct_weather"
QUARANTINE = "quarantine/weather_responses"
GAPS = "planning/weather_gaps"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "weather_readings").select(*W.READING_COLUMNS)


# -- persisted raw table -------------------------------------------------------------

def store_raw(ws: Workspace, raw: DataFrame) -> None:
    """(Re)build the raw table, partitioned by reading date so a reading never moves."""
    ws.overwrite(W.with_partition(raw), RAW, [W.PARTITION])


def read_raw(ws: Workspace) -> DataFrame:
    return ws.read(RAW, W.READINGS_SCHEMA).select(*W.READING_COLUMNS)


def upsert_raw(ws: Workspace, batch: DataFrame) -> tuple[DataFrame, list]:
    """Merge a batch of readings (one per key) into the raw table.

    Only the date partitions the batch touches are read and rewritten.
    Returns the batch as stored and those dates: none if it is empty, and then
    nothing changes.
    """
    batch, facts = ws.keep_batch(batch, RAW, dates=F.collect_set(F.to_date("time")))
    dates = list(facts["dates"])
    if not dates:
        return batch, dates
    if not ws.exists(RAW):
        store_raw(ws, batch)
        return batch, dates
    stored = ws.read(RAW).where(F.col(W.PARTITION).isin(dates)).select(*W.READING_COLUMNS)
    merged = W.upsert_readings(stored, batch)
    ws.replace_partitions(W.with_partition(merged), RAW, [W.PARTITION])
    return batch, dates


def set_aside_responses(ws: Workspace, responses: DataFrame) -> None:
    """Record the responses dropped for their status or unequal arrays, each once."""
    rejected = W.rejected_responses(responses)
    if ws.exists(QUARANTINE):
        rejected = rejected.join(ws.read(QUARANTINE).select("response_id"), "response_id", "left_anti").select(
            *rejected.columns)
    ws.append(rejected, QUARANTINE)


def load_responses(ws: Workspace, responses: DataFrame) -> None:
    """Land one batch of API responses: set the bad ones aside, upsert the readings."""
    set_aside_responses(ws, responses)
    upsert_raw(ws, W.response_readings(responses))


def rebuild_marts(ws: Workspace) -> DataFrame:
    """Staging view, hourly comfort fact and daily table, rebuilt from the raw table."""
    stg = W.stg_weather(read_raw(ws))
    stg.createOrReplaceTempView("stg_weather")
    ws.overwrite(W.fct_weather(stg), HOURLY)
    ws.overwrite(W.fct_weather_daily(stg), DAILY, sort_by=["report_date"])
    return ws.read(DAILY)


# -- registered queries -----------------------------------------------------------------

def raw_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all stored readings as one keyed upsert and return the raw table."""
    ws = Workspace.fresh(spark, "weather-raw")
    store_raw(ws, W.latest_readings(_readings(spark, folder)))
    return read_raw(ws)


def backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Station and date ranges whose hours are missing from the stored history."""
    return W.backfill_ranges(W.latest_readings(_readings(spark, folder)), scan_table(spark, folder, "weather_stations"))


def backfill(ws: Workspace, responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Land the answers for the hours missing from the raw table, and report what each range got back.

    Only planned days are taken from the answers.  The daily table follows for the
    days touched.  Landing the same answers again changes nothing.
    """
    ws.overwrite(W.missing_hours(read_raw(ws), stations), GAPS)
    gaps = ws.read(GAPS)
    asked = responses.withColumn("day", F.explode(F.sequence("start_date", "end_date"))).join(
        gaps, ["station_id", "day"], "left_semi").select("response_id").distinct()
    rows = W.response_readings(responses.join(asked, "response_id", "left_semi")).withColumn("day", F.to_date("time"))
    batch, dates = upsert_raw(ws, rows.join(gaps, ["station_id", "day"], "left_semi").select(*W.READING_COLUMNS))
    if dates:
        refresh_daily_for(ws, batch, dates)
    present = read_raw(ws).groupBy("station_id", F.to_date("time").alias("day")).agg(W.hours_with_temperature().alias("present"))
    filled = F.bit_count(F.col("missing").bitwiseAND(F.coalesce("present", F.lit(0))))
    return gaps.join(present, ["station_id", "day"], "left").groupBy("station_id", "start_date", "end_date").agg(
        F.sum(F.bit_count("missing")).alias("missing_hours"), F.sum(filled).alias("filled_hours"))


def backfill_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill of the stored history from the recorded API answers."""
    ws = Workspace.fresh(spark, "weather-backfill")
    store_raw(ws, W.latest_readings(_readings(spark, folder)))
    return backfill(ws, scan_table(spark, folder, "weather_responses", W.RESPONSES_SCHEMA), scan_table(spark, folder, "weather_stations"))


def comfort_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stations by comfort: how much of the time each class takes, and its longest spell."""
    return W.comfort_report(W.fct_weather(stg_weather_query(spark, folder)), scan_table(spark, folder, "weather_stations"))


def stg_weather_query(spark: SparkSession, folder: str) -> DataFrame:
    return W.stg_weather(W.latest_readings(_readings(spark, folder)))


def fct_weather_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly comfort fact, written as a fully rebuilt table and read back."""
    ws = Workspace.fresh(spark, "weather-hourly")
    ws.overwrite(W.fct_weather(stg_weather_query(spark, folder)), HOURLY)
    return ws.read(HOURLY)


def fct_weather_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics, written as a rebuilt table sorted by report date."""
    ws = Workspace.fresh(spark, "weather-daily")
    ws.overwrite(W.fct_weather_daily(stg_weather_query(spark, folder)), DAILY,
                 sort_by=["report_date"])
    return ws.read(DAILY)


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics as a lazy plan, with no write."""
    return W.fct_weather_daily(stg_weather_query(spark, folder))


def responses_flatten_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour of the usable responses; the others are reported in a table beside."""
    responses = scan_table(spark, folder, "weather_responses", W.RESPONSES_SCHEMA)
    set_aside_responses(Workspace.fresh(spark, "weather-responses"), responses)
    return W.flatten_responses(responses)


def extract_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw table plus a batch of API responses, landed by keyed upsert."""
    ws = Workspace.fresh(spark, "weather-load")
    store_raw(ws, W.latest_readings(_readings(spark, folder)))
    load_responses(ws, scan_table(spark, folder, "weather_responses", W.RESPONSES_SCHEMA))
    return read_raw(ws)


def refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whole weather run: land responses, rebuild staging, hourly fact and daily table."""
    ws = Workspace.fresh(spark, "weather-refresh")
    store_raw(ws, W.latest_readings(_readings(spark, folder)))
    load_responses(ws, scan_table(spark, folder, "weather_responses", W.RESPONSES_SCHEMA))
    return rebuild_marts(ws)


def lookback_query(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 3, 1),
                   days_back: int = 1) -> DataFrame:
    return W.lookback_window(_readings(spark, folder), as_of, days_back)


def refetch_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return W.refetch_audit(_readings(spark, folder))


def unknown_station_query(spark: SparkSession, folder: str) -> DataFrame:
    return W.unknown_station_readings(_readings(spark, folder),
                                      scan_table(spark, folder, "weather_stations"))


def daily_by_location_query(spark: SparkSession, folder: str) -> DataFrame:
    return W.daily_by_location(daily_stats(spark, folder),
                               scan_table(spark, folder, "weather_stations"))


# -- incremental daily table -------------------------------------------------------------

def refresh_daily_for(ws: Workspace, batch: DataFrame, dates: list) -> None:
    """Recompute daily rows only for the station-days the batch touches, all on ``dates``.

    Those date partitions of the daily table are rewritten: untouched
    station-days are copied, touched ones recomputed from the raw table, and one
    left with no temperature goes.  A date left with no row at all keeps a row of
    NULLs, as an overwrite can't empty a partition; ``read_daily`` skips it.
    """
    touched = batch.select("station_id", F.to_date("time").alias("report_date"))
    raw = (ws.read(RAW).where(F.col(W.PARTITION).isin(dates))
             .withColumnRenamed(W.PARTITION, "report_date")
             .join(touched, ["station_id", "report_date"], "left_semi")
             .select(*W.READING_COLUMNS))
    daily = W.fct_weather_daily(W.stg_weather(raw)).select(*W.DAILY_COLUMNS)
    if ws.exists(DAILY):
        kept = (ws.read(DAILY).where(F.col("report_date").isin(dates))
                  .join(touched, ["station_id", "report_date"], "left_anti"))
        daily = daily.unionByName(kept.where("min_temp IS NOT NULL").select(*W.DAILY_COLUMNS))
    written = Observation()
    ws.replace_partitions(daily.observe(written, F.collect_set("report_date").alias("dates")), DAILY, ["report_date"])
    emptied = set(dates) - set(written.get["dates"])
    if emptied:
        markers = ws.spark.createDataFrame([(d,) for d in emptied], "report_date date").select(
            *[F.col(c) if c == "report_date" else F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in W.DAILY_COLUMNS])
        ws.replace_partitions(markers, DAILY, ["report_date"])


def read_daily(ws: Workspace) -> DataFrame:
    none = W.fct_weather_daily(W.stg_weather(ws.spark.createDataFrame([], W.READINGS_SCHEMA)))
    return ws.read(DAILY, none.schema).where(F.col("min_temp").isNotNull()).select(*W.DAILY_COLUMNS)


def daily_incremental_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily table once per UTC fetch day, ascending, each run touching only
    the station-days its readings touch; the end state equals a full rebuild."""
    ws = Workspace.fresh(spark, "weather-daily-inc")
    landed = land_by_day(ws, _readings(spark, folder), "fetched_at", "landing/weather_readings")
    for day in [r[0] for r in landed.select(DAY).distinct().orderBy(DAY).collect()]:
        run_daily_increment(ws, landed.where(F.col(DAY) == F.lit(day)).drop(DAY))
    return read_daily(ws)


def run_daily_increment(ws: Workspace, fetched: DataFrame) -> None:
    """One incremental run: upsert a day's fetched readings, then refresh touched days.

    Replaying a run changes nothing: the upsert keeps the same latest rows
    and the touched station-days recompute to the same values.
    """
    batch, dates = upsert_raw(ws, W.latest_readings(fetched))
    if dates:
        refresh_daily_for(ws, batch, dates)


# -- API extraction --------------------------------------------------------------------------

FORECAST_FIELDS = "temperature_2m,relative_humidity_2m,wind_speed_10m"


def fetch_station_readings(ws: Workspace, stations: DataFrame, transport, url: str, start: dt.date,
                           end: dt.date) -> DataFrame:
    """One API request per station for [start, end]; the answers are landed, then flattened.

    An answer's body is ``{"hourly": {...parallel arrays...}}``.  Stations without
    coordinates are not asked for; failed requests and malformed bodies give no rows.
    """
    asked = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.monotonically_increasing_id().alias("response_id"), "station_id", "lat", "lon",
        F.lit(start.isoformat()).alias("start_date"), F.lit(end.isoformat()).alias("end_date"))
    got = land_answers(ws, fetch(asked, transport, url, {
        "latitude": "lat", "longitude": "lon", "start_date": "start_date", "end_date": "end_date"},
        {"hourly": FORECAST_FIELDS}).withColumn("fetched_at", F.current_timestamp()), "landing/weather_answers")
    body = F.from_json("body", StructType([StructField("hourly", W.RESPONSES_SCHEMA["hourly"].dataType)]))
    return station_readings(got.select(
        "response_id", "station_id", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"),
        F.col("status").alias("status_code"), "fetched_at", body["hourly"].alias("hourly")), start, end)


def station_readings(answers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Current reading per station and hour within [start, end], from answers in the landed shape."""
    rows = W.response_readings(answers)
    day = F.to_date("time")
    return W.latest_readings(rows.where((day >= F.lit(start)) & (day <= F.lit(end))).select(*W.READING_COLUMNS))


def station_replay_query(spark: SparkSession, folder: str, start: dt.date = dt.date(2026, 1, 1),
                         end: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Readings of every station with coordinates, from the recorded API answers."""
    stations = scan_table(spark, folder, "weather_stations").where("lat IS NOT NULL AND lon IS NOT NULL")
    answers = scan_table(spark, folder, "weather_responses", W.RESPONSES_SCHEMA)
    return station_readings(answers.join(stations.select("station_id"), "station_id", "left_semi"), start, end)
