"""API requests that brought no usable answer, and whether another request made up for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.functions import json_object
from quarry.sources import scan_table

FAILED_REQUESTS_SQL = """
WITH requests AS (
  SELECT 'weather' AS source, response_id AS request_id, status_code,
         [station_id, start_date::VARCHAR, end_date::VARCHAR] AS target,
         hourly IS NULL AS is_empty,
         NOT coalesce(len(hourly.time) = len(hourly.temperature_2m) AND len(hourly.time) = len(hourly.relative_humidity_2m)
                      AND len(hourly.time) = len(hourly.wind_speed_10m), false) AS is_malformed
  FROM weather_responses
  UNION ALL
  SELECT 'movie_page', request_id, status_code, [run_at::VARCHAR, page::VARCHAR], body IS NULL,
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
  FROM movie_api_pages
  UNION ALL
  SELECT 'movie_lookup', request_id, status_code, [movie_id::VARCHAR, endpoint],
         body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0 END, false),
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
  FROM movie_api_lookups),
graded AS (
  SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'status' WHEN is_empty THEN 'empty'
                 WHEN is_malformed THEN 'malformed' END AS reason
  FROM requests)
SELECT source, request_id, status_code, reason, recovered
FROM (SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY source, target) AS recovered FROM graded)
WHERE reason IS NOT NULL
"""


def _graded(requests: DataFrame, source: str, key: str, target: list[Column], empty: Column, well_formed: Column) -> DataFrame:
    # whole values as text: equal targets give equal lists
    target = F.array(*[c.cast("string") for c in target])
    reason = (F.when(~F.col("status_code").eqNullSafe(200), "status").when(empty, "empty")
               .when(~F.coalesce(well_formed, F.lit(False)), "malformed"))
    return requests.select(F.lit(source).alias("source"), F.col(key).alias("request_id"), "status_code", reason.alias("reason"),
                           target.alias("target"))


def failed_requests(weather: DataFrame, pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per failed request: its reason, and whether its target has a usable answer from another one."""
    times = F.size("hourly.time")
    # size() of a NULL list is NULL or -1, depending on the session
    even = F.col("hourly.time").isNotNull()
    for values in ("temperature_2m", "relative_humidity_2m", "wind_speed_10m"):
        even = even & F.col(f"hourly.{values}").isNotNull() & (F.size(f"hourly.{values}") == times)
    fields = json_object("body")
    no_body = F.col("body").isNull()
    requests = _graded(weather, "weather", "response_id", [F.col(c) for c in ("station_id", "start_date", "end_date")], F.col("hourly").isNull(), even)
    requests = requests.unionByName(
        _graded(pages, "movie_page", "request_id", [F.unix_micros("run_at"), F.col("page")], no_body, fields.isNotNull())).unionByName(
        _graded(lookups, "movie_lookup", "request_id", [F.col("movie_id"), F.col("endpoint")],
                no_body | F.coalesce(F.size(fields) == 0, F.lit(False)), fields.isNotNull()))
    usable = requests.where("reason IS NULL").select("source", "target", F.lit(True).alias("made_up")).distinct()
    return requests.where("reason IS NOT NULL").join(usable, ["source", "target"], "left").select(
        "source", "request_id", "status_code", "reason", F.coalesce("made_up", F.lit(False)).alias("recovered"))


def failed_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    return failed_requests(*(scan_table(spark, folder, t) for t in ("weather_responses", "movie_api_pages", "movie_api_lookups")))
