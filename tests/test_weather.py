import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import weather as W, weather_jobs as J, weather_sql as S
from quarry.sinks import Workspace
from conftest import duck_rows, rows

FETCH = dt.datetime(2026, 1, 16, 2, tzinfo=dt.timezone.utc)


def hours(spark, data):
    rows_ = [("S1", dt.datetime(2026, 1, 15, h), t, hum, w, FETCH) for h, t, hum, w in data]
    return spark.createDataFrame(rows_, W.READINGS_SCHEMA)


EXAMPLE = [(0, 20.0, 49, 3.0), (1, 25.04, 40, 12.5), (2, 25.05, 40, 4.0), (3, 30.5, 10, 4.0),
           (4, -2.5, 90, 4.0), (5, 4.9, 80, 4.0), (6, 22.0, None, None), (7, None, 99, 50.0)]


def test_staging_and_comfort_classes(spark):
    stg = W.stg_weather(W.latest_readings(hours(spark, EXAMPLE)))
    fact = {r["weather_timestamp"].hour: r for r in W.fct_weather(stg).collect()}
    assert sorted(fact) == [0, 1, 2, 3, 4, 5, 6]
    assert [fact[h]["comfort_status"] for h in range(7)] == \
        ["Perfect", "Perfect", "Normal", "Sticky", "Sticky", "Freezing", "Normal"]
    temps = {r["weather_timestamp"].hour: r["temp_celsius"] for r in stg.collect()}
    assert temps[1] == Decimal("25.0") and temps[2] == Decimal("25.1")


def test_daily_rounding(spark):
    stg = W.stg_weather(W.latest_readings(hours(spark, EXAMPLE)))
    d = W.fct_weather_daily(stg).first()
    assert (d["min_temp"], d["max_temp"], d["avg_temp"]) == (Decimal(-3), Decimal(31), Decimal(18))
    assert d["max_wind_speed"] == 12.0 and d["avg_humidity"] == Decimal(52)


def test_later_fetch_wins_even_with_null(spark):
    first = hours(spark, EXAMPLE)
    again = spark.createDataFrame([("S1", dt.datetime(2026, 1, 15, 0), 20.0, 49, None,
                                    FETCH + dt.timedelta(days=1)),
                                   ("S1", dt.datetime(2026, 1, 15, 8), 10.0, 60, 2.0, FETCH)],
                                  W.READINGS_SCHEMA)
    raw = W.latest_readings(first.unionByName(again))
    assert raw.count() == 9
    assert raw.where("hour(time) = 0").first()["wind_speed_10m"] is None


def test_conflicting_fetch_fails(spark):
    bad = hours(spark, [(0, 1.0, 1, 1.0), (0, 2.0, 1, 1.0)])
    with pytest.raises(Exception, match="share a key"):
        W.latest_readings(bad).collect()


def test_exact_repeats_count_once(spark):
    assert W.latest_readings(hours(spark, [(0, 1.0, 1, 1.0), (0, 1.0, 1, 1.0)])).count() == 1


@pytest.mark.parametrize("job,sql", [
    (J.daily_stats, S.DAILY_STATS_SQL),
    (J.stg_weather_query, S.STAGED_READINGS_SQL),
    (J.refetch_audit_query, S.REFETCH_AUDIT_SQL),
    (J.responses_flatten_query, S.FLATTENED_RESPONSES_SQL),
    (J.daily_by_location_query, S.DAILY_BY_LOCATION_SQL),
    (J.unknown_station_query, S.UNKNOWN_STATION_SQL),
])
def test_matches_reference_sql(spark, small, job, sql):
    assert rows(job(spark, small)) == duck_rows(small, sql)


def test_refresh_matches_sql_and_rerun_is_stable(spark, small):
    ws = Workspace.fresh(spark, "test-weather-refresh")
    J.store_raw(ws, W.latest_readings(J._readings(spark, small)))
    responses = J.scan_table(spark, small, "weather_responses", W.RESPONSES_SCHEMA)
    J.load_responses(ws, responses)
    first = rows(J.rebuild_marts(ws))
    assert first == duck_rows(small, S.REFRESHED_DAILY_SQL)
    J.load_responses(ws, responses)
    assert rows(J.rebuild_marts(ws)) == first


def test_daily_increments_equal_full_rebuild(spark, small):
    ws = Workspace.fresh(spark, "test-weather-inc")
    readings = J._readings(spark, small)
    days = sorted(r[0] for r in readings.select(J.utc_date("fetched_at")).distinct().collect())
    for day in days[:4] + [days[2]]:  # includes a replayed day
        J.run_daily_increment(ws, readings.where(J.utc_date("fetched_at") == F.lit(day)))
    rest = readings.where(J.utc_date("fetched_at") > F.lit(days[3]))
    J.run_daily_increment(ws, rest)
    assert rows(J.read_daily(ws)) == duck_rows(small, S.DAILY_STATS_SQL)


def test_correction_from_nan_to_null_counts(spark):
    rows = [("A", "2026-01-01 01:00:00", x, "2026-01-02 0%d:00:00" % i) for i, x in enumerate((float("nan"), None))]
    rows += [("A", "2026-01-01 02:00:00", float("nan"), "2026-01-02 0%d:00:00" % i) for i in range(2)]
    df = spark.createDataFrame(rows, "station_id string, time string, temperature_2m double, fetched_at string").selectExpr(
        "station_id", "cast(time AS timestamp_ntz) AS time", "temperature_2m", "1L AS relative_humidity_2m",
        "1D AS wind_speed_10m", "cast(fetched_at AS timestamp) AS fetched_at")
    got = W.refetch_audit(df).first()
    assert (got.readings, got.refetched, got.corrected) == (2, 2, 1)


def test_a_daily_run_reads_only_its_fetch_day(spark, tmp_path, monkeypatch):
    spark.range(3).selectExpr(
        "'A' AS station_id", "timestamp_ntz '2026-01-01 05:00:00' AS time", "double(id) AS temperature_2m", "id AS relative_humidity_2m",
        "double(id) AS wind_speed_10m", "timestamp '2026-01-01 23:30:00Z' + make_interval(0, 0, 0, 0, int(id)) AS fetched_at",
    ).write.parquet(str(tmp_path / "weather_readings.parquet"))
    runs = []
    monkeypatch.setattr(J, "run_daily_increment", lambda ws, fetched: runs.append(fetched))
    J.daily_incremental_query(spark, str(tmp_path))
    assert [[r.temperature_2m for r in run.orderBy("fetched_at").collect()] for run in runs] == [[0.0], [1.0, 2.0]]
    assert all("PartitionFilters: [isnotnull(landed_day" in run._jdf.queryExecution().toString() for run in runs)
