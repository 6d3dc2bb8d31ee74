"""Hourly weather: raw readings -> keyed upsert -> staging -> comfort fact and daily stats.

Raw readings are keyed by (station_id, time).  A reading may be fetched
again later with corrected values; the latest fetch is the truth, even
where it is NULL.  The raw table is partitioned by the reading's date, so a
correction rewrites only the partitions of the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from quarry.functions import (arrays_equal_length, exact_mean_half_up, nan_to_null,
                              round_half_even, round_half_up, surrogate_key, timestamp_text,
                              utc_date, utc_wall_time)
from quarry.operators.merge import merge_latest
from quarry.operators.relational import anti_join, classify, latest_per_key
from quarry.sinks import Workspace
from quarry.sources import scan_table

KEY = ["station_id", "time"]
MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
READING_COLUMNS = [*KEY, *MEASURES, "fetched_at"]
PARTITION = "reading_date"

READINGS_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("time", TimestampNTZType()),
    StructField("temperature_2m", DoubleType()), StructField("relative_humidity_2m", LongType()),
    StructField("wind_speed_10m", DoubleType()), StructField("fetched_at", TimestampType()),
])

RESPONSES_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("station_id", StringType()),
    StructField("start_date", DateType()), StructField("end_date", DateType()),
    StructField("status_code", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("hourly", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m", ArrayType(DoubleType())),
        StructField("relative_humidity_2m", ArrayType(LongType())),
        StructField("wind_speed_10m", ArrayType(DoubleType())),
    ])),
])

STATIONS_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("station_name", StringType()),
    StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("elevation_m", IntegerType()), StructField("active", StringType()),
])


# -- raw layer -------------------------------------------------------------------

def prepare_readings(readings: DataFrame) -> DataFrame:
    """Reading columns in order, NaN temperatures as NULL."""
    return readings.select(*KEY, nan_to_null("temperature_2m").alias("temperature_2m"),
                           "relative_humidity_2m", "wind_speed_10m", "fetched_at")


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per (station_id, time): the measures of its latest fetch, NULLs included.

    One hash aggregate with map-side partial aggregation (so a hot station
    costs one partial row per task): the maximum and minimum of
    (fetch time, measures) under opposite orders agree unless two
    different rows share the latest fetch, which fails the job.  Exact
    repeats agree with themselves and count once.
    """
    r = prepare_readings(readings)
    m = F.struct(*[F.col(c) for c in MEASURES])
    g = r.groupBy(*KEY).agg(
        F.max(F.struct(F.col("fetched_at").alias("f"), m.alias("m"))).alias("hi"),
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("f"), m.alias("m"))).alias("lo"))
    conflict = ~F.col("hi.m").eqNullSafe(F.col("lo.m"))
    msg = F.concat(F.lit("two different readings share a key and fetch time: "),
                   F.col("station_id"), F.lit(" "), timestamp_text("time"))
    checked = g.withColumn("hi", F.when(conflict, F.raise_error(msg)).otherwise(F.col("hi")))
    return checked.select(*KEY, *[F.col(f"hi.m.{c}").alias(c) for c in MEASURES],
                          F.col("hi.f").alias("fetched_at"))


def with_partition(raw: DataFrame) -> DataFrame:
    return raw.withColumn(PARTITION, F.to_date("time"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no readings, with the reason: a failed call or unequal arrays."""
    h = [F.col(f"hourly.{c}") for c in ["time", *MEASURES]]
    reason = (F.when(F.col("status_code") != 200, F.lit("status"))
               .when(F.col("hourly").isNull(), F.lit("no_payload"))
               .when(~arrays_equal_length(*h), F.lit("unequal_arrays")))
    return (responses.withColumn("reason", reason).where(F.col("reason").isNotNull())
                     .select("response_id", "station_id", "status_code", "fetched_at", "reason"))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One tagged row per response and array position (status 200, equal arrays only)."""
    h = [F.col(f"hourly.{c}") for c in ["time", *MEASURES]]
    ok = responses.where((F.col("status_code") == 200) & F.col("hourly").isNotNull()
                         & arrays_equal_length(*h))
    zipped = F.arrays_zip(*[c.alias(n) for c, n in zip(h, ["t", *MEASURES])])
    rows = ok.select("response_id", "station_id", "fetched_at", F.inline(zipped))
    return rows.select("response_id", "station_id",
                       F.to_timestamp_ntz(F.col("t"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("time"),
                       *MEASURES, "fetched_at")


def response_readings(responses: DataFrame) -> DataFrame:
    """Latest reading per key among the responses: later fetch, then larger response id."""
    flat = flatten_responses(responses).withColumn(
        "temperature_2m", nan_to_null("temperature_2m"))
    best = latest_per_key(flat, KEY, [F.col("fetched_at").desc(), F.col("response_id").desc()])
    return best.select(*READING_COLUMNS)


def upsert_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Pool stored and new readings; per key the latest fetch wins, the batch on ties."""
    return merge_latest(stored.select(*READING_COLUMNS), batch.select(*READING_COLUMNS),
                        KEY, [F.col("fetched_at").desc()])


# -- staging and marts -------------------------------------------------------------

def stg_weather(raw: DataFrame) -> DataFrame:
    """Readings with a temperature, a surrogate id and the temperature at one place."""
    return (raw.where(nan_to_null("temperature_2m").isNotNull())
               .select(surrogate_key("station_id", timestamp_text("time")).alias("weather_id"),
                       "station_id",
                       F.col("time").alias("weather_timestamp"),
                       round_half_up("temperature_2m", 1).alias("temp_celsius"),
                       F.col("relative_humidity_2m").alias("humidity_pct"),
                       F.col("wind_speed_10m").alias("wind_speed_kmh")))


def comfort_status(temp: Column, humidity: Column) -> Column:
    """First match wins; an unknown humidity makes its rule not match."""
    return classify([
        (temp.between(20, 25) & (humidity < 50), "Perfect"),
        ((temp > 30) | (humidity > 80), "Sticky"),
        (temp < 5, "Freezing"),
    ], "Normal")


def fct_weather(stg: DataFrame) -> DataFrame:
    """Hourly fact: whole-degree temperature and a comfort class per reading."""
    return stg.select("station_id", "weather_timestamp",
                      round_half_up("temp_celsius", 0).alias("temp_rounded"),
                      "humidity_pct", "wind_speed_kmh",
                      comfort_status(F.col("temp_celsius"), F.col("humidity_pct")).alias("comfort_status"))


DAILY_COLUMNS = ["station_id", "report_date", "min_temp", "max_temp", "avg_temp",
                 "max_wind_speed", "avg_humidity"]


def fct_weather_daily(stg: DataFrame) -> DataFrame:
    """Per station and calendar day: min, max and mean temperature, max wind, mean humidity.

    Means are exact: sums of integers (tenths of a degree, whole percent)
    divided and rounded half away from zero in decimal arithmetic.
    """
    tenths = (F.col("temp_celsius") * 10).cast("long")
    g = stg.groupBy("station_id", F.to_date("weather_timestamp").alias("report_date")).agg(
        F.min("temp_celsius").alias("tmin"), F.max("temp_celsius").alias("tmax"),
        F.sum(tenths).alias("tsum"), F.count("temp_celsius").alias("tn"),
        F.max("wind_speed_kmh").alias("wmax"),
        F.sum("humidity_pct").alias("hsum"), F.count("humidity_pct").alias("hn"))
    return g.select(
        "station_id", "report_date",
        round_half_up("tmin", 0).alias("min_temp"),
        round_half_up("tmax", 0).alias("max_temp"),
        exact_mean_half_up("tsum", F.col("tn") * 10).cast("decimal(10,0)").alias("avg_temp"),
        round_half_even("wmax", 0).alias("max_wind_speed"),
        exact_mean_half_up("hsum", "hn").cast("decimal(10,0)").alias("avg_humidity"))


def lookback_window(readings: DataFrame, as_of: dt.date, days_back: int = 1) -> DataFrame:
    """Rows whose reading date lies in [as_of - days_back, as_of - 1 day], as stored."""
    lo = as_of - dt.timedelta(days=days_back)
    # compare on the timestamp itself so the bounds reach the Parquet scan
    # and write them as text: a Python time would pass through the driver's time zone
    midnight = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    return readings.where((F.col("time") >= midnight(lo)) & (F.col("time") < midnight(as_of)))


def refetch_audit(readings: DataFrame) -> DataFrame:
    """Per station and day: keys, keys fetched more than once, keys whose values changed,
    and the longest delay in whole hours from reading to latest fetch."""
    m = F.struct(*[F.col(c) for c in MEASURES])
    per_key = readings.groupBy(*KEY).agg(
        (F.min("fetched_at") < F.max("fetched_at")).alias("refetched"),
        F.min_by(m, "fetched_at").alias("first_m"),
        F.max_by(m, "fetched_at").alias("last_m"),
        F.max("fetched_at").alias("last_fetch"))
    per_key = per_key.select(
        "station_id", F.to_date("time").alias("report_date"),
        "refetched",
        (~F.col("first_m").eqNullSafe(F.col("last_m"))).alias("corrected"),
        F.timestamp_diff("HOUR", F.col("time"), utc_wall_time("last_fetch")).alias("delay"))
    return per_key.groupBy("station_id", "report_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("refetched").alias("refetched"),
        F.count_if("corrected").alias("corrected"),
        F.max("delay").cast("bigint").alias("max_delay_hours"))


def unknown_station_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Relationship check: readings naming a station absent from the station table."""
    child = readings.where(F.col("station_id").isNotNull()).select("station_id", "time", "fetched_at")
    return anti_join(child, stations.select("station_id").where("station_id IS NOT NULL"),
                     ["station_id"])


def daily_by_location(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily rows with station name and coordinates; unknown stations keep NULLs."""
    st = stations.select("station_id", "station_name", "lat", "lon")
    return daily.join(st, "station_id", "left").select(
        "station_id", "report_date", "station_name", "lat", "lon", *DAILY_COLUMNS[2:])


def hours_with_temperature() -> Column:
    """Aggregate: a bit for each hour of the day that has a temperature."""
    return F.bit_or(F.when(nan_to_null("temperature_2m").isNotNull(), F.expr("shiftleft(1, hour(time))")))


def missing_hours(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Days on which a station lacks hourly temperatures: ``missing`` has a bit for each such hour.

    A station's history runs from its first to its last stored hour.  Days in a
    row share their ``start_date`` and ``end_date``.  Stations without coordinates
    can't be requested and are left out.
    """
    hour = F.hour("time")
    days = raw.where("time IS NOT NULL").groupBy("station_id", F.to_date("time").alias("day")).agg(
        hours_with_temperature().alias("present"), F.min(hour).alias("from_hour"), F.max(hour).alias("to_hour"))
    spans = days.groupBy("station_id").agg(
        F.min(F.struct("day", "from_hour")).alias("first"), F.max(F.struct("day", "to_hour")).alias("last"))
    wanted = stations.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id", "lat", "lon").join(spans, "station_id")
    calendar = wanted.select("*", F.explode(F.sequence("first.day", "last.day")).alias("day"))
    start = F.when(F.col("day") == F.col("first.day"), F.col("first.from_hour")).otherwise(0)
    end = F.when(F.col("day") == F.col("last.day"), F.col("last.to_hour")).otherwise(23)
    spanned = F.call_function("shiftleft", F.lit(1), end + 1) - F.call_function("shiftleft", F.lit(1), start)
    missing = spanned.bitwiseAND(F.bitwise_not(F.coalesce("present", F.lit(0))))
    gaps = calendar.join(days.select("station_id", "day", "present"), ["station_id", "day"], "left").select(
        "station_id", "lat", "lon", "day", missing.alias("missing")).where("missing <> 0")
    # days in a row keep the same distance to their rank
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    run = Window.partitionBy("station_id", "run")
    return gaps.withColumn("run", F.date_sub("day", rank)).select(
        "station_id", "lat", "lon", "day", "missing", F.min("day").over(run).alias("start_date"), F.max("day").over(run).alias("end_date"))


def backfill_ranges(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Date ranges to request again: consecutive days on which a station lacks hourly temperatures."""
    return missing_hours(raw, stations).groupBy("station_id", "start_date", "end_date", "lat", "lon").agg(
        F.sum(F.bit_count("missing")).alias("missing_hours"))


def comfort_report(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and comfort class: readings, their share, and the longest spell without a missing hour."""
    order = Window.partitionBy("station_id").orderBy("weather_timestamp")
    before = F.lag(F.struct("comfort_status", F.expr("weather_timestamp + INTERVAL 1 HOUR").alias("next"))).over(order)
    goes_on = before.eqNullSafe(F.struct("comfort_status", F.col("weather_timestamp").alias("next")))
    spells = (hourly.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("spell", F.sum("starts").over(order))
              .groupBy("station_id", "comfort_status", "spell").agg(F.count(F.lit(1)).alias("n"), F.min("weather_timestamp").alias("start")))
    # the longest spell, and the earliest of these
    classes = spells.groupBy("station_id", "comfort_status").agg(
        F.sum("n").alias("readings"), F.min(F.struct((-F.col("n")).alias("less"), "start")).alias("best"))
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("station_id"))
    return classes.withColumn("share", share).join(stations.select("station_id", "station_name"), "station_id", "left").select(
        "station_id", "comfort_status", "station_name", "readings", "share", (-F.col("best.less")).alias("longest_spell"),
        F.col("best.start").alias("spell_start"))
