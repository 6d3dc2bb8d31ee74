"""Reference SQL (DuckDB dialect) stating what the weather models return.

Each constant reads the landed tables as views under their own names.
Tests run them in DuckDB and compare with the Spark jobs.
"""

# One current row per (station_id, time): the latest fetch wins, NaN is NULL.
LATEST_READINGS_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, time,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         relative_humidity_2m, wind_speed_10m, fetched_at
  FROM weather_readings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, time ORDER BY fetched_at DESC) AS rn FROM r)
SELECT station_id, time, temperature_2m, relative_humidity_2m, wind_speed_10m, fetched_at
FROM ranked WHERE rn = 1
"""

# Staging over the current readings.
STAGED_READINGS_SQL = f"""
WITH raw AS ({LATEST_READINGS_SQL})
SELECT md5(station_id || strftime(time, '%Y-%m-%d %H:%M:%S')) AS weather_id,
       station_id, time AS weather_timestamp,
       round(temperature_2m::DECIMAL(38,10), 1)::DECIMAL(10,1) AS temp_celsius,
       relative_humidity_2m AS humidity_pct, wind_speed_10m AS wind_speed_kmh
FROM raw WHERE temperature_2m IS NOT NULL
"""

# Hourly comfort fact.
HOURLY_COMFORT_SQL = f"""
WITH stg AS ({STAGED_READINGS_SQL})
SELECT station_id, weather_timestamp,
       round(temp_celsius, 0)::DECIMAL(10,0) AS temp_rounded,
       humidity_pct, wind_speed_kmh,
       CASE WHEN temp_celsius BETWEEN 20 AND 25 AND humidity_pct < 50 THEN 'Perfect'
            WHEN temp_celsius > 30 OR humidity_pct > 80 THEN 'Sticky'
            WHEN temp_celsius < 5 THEN 'Freezing'
            ELSE 'Normal' END AS comfort_status
FROM stg
"""

# Exact half-away-from-zero rounding of s / n for integers s, n > 0.
_ROUND_DIV = "(CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) ELSE -((2 * (-{s}) + {n}) // (2 * {n})) END)"


def _daily_sql(stg: str) -> str:
    return f"""
WITH stg AS ({stg}),
g AS (
  SELECT station_id, weather_timestamp::DATE AS report_date,
         min(temp_celsius) AS tmin, max(temp_celsius) AS tmax,
         sum((temp_celsius * 10)::BIGINT)::HUGEINT AS tsum, count(temp_celsius)::HUGEINT AS tn,
         max(wind_speed_kmh) AS wmax,
         sum(humidity_pct)::HUGEINT AS hsum, count(humidity_pct)::HUGEINT AS hn
  FROM stg GROUP BY ALL)
SELECT station_id, report_date,
       round(tmin, 0)::DECIMAL(10,0) AS min_temp,
       round(tmax, 0)::DECIMAL(10,0) AS max_temp,
       {_ROUND_DIV.format(s='tsum', n='(tn * 10)')}::DECIMAL(10,0) AS avg_temp,
       round_even(wmax, 0) AS max_wind_speed,
       CASE WHEN hn > 0 THEN {_ROUND_DIV.format(s='hsum', n='hn')} END::DECIMAL(10,0) AS avg_humidity
FROM g
"""


# Daily statistics per station and calendar day.
DAILY_STATS_SQL = _daily_sql(STAGED_READINGS_SQL)

# Readings inside the default lookback window (the day before 2026-03-01).
LOOKBACK_WINDOW_SQL = """
SELECT station_id, time, temperature_2m, relative_humidity_2m, wind_speed_10m, fetched_at
FROM weather_readings
WHERE time::DATE BETWEEN DATE '2026-03-01' - INTERVAL 1 DAY AND DATE '2026-03-01' - INTERVAL 1 DAY
"""

# Readings whose station is not in the station table.
UNKNOWN_STATION_SQL = """
SELECT r.station_id, r.time, r.fetched_at
FROM weather_readings r
WHERE r.station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_stations s WHERE s.station_id = r.station_id)
"""

# Daily statistics with station name and coordinates.
DAILY_BY_LOCATION_SQL = f"""
WITH d AS ({DAILY_STATS_SQL})
SELECT d.station_id, d.report_date, s.station_name, s.lat, s.lon,
       d.min_temp, d.max_temp, d.avg_temp, d.max_wind_speed, d.avg_humidity
FROM d LEFT JOIN weather_stations s ON s.station_id = d.station_id
"""

# Response arrays flattened to one row per response and hour.
FLATTENED_RESPONSES_SQL = """
WITH ok AS (
  SELECT * FROM weather_responses
  WHERE status_code = 200 AND hourly IS NOT NULL
    AND len(hourly.time) = len(hourly.temperature_2m)
    AND len(hourly.time) = len(hourly.relative_humidity_2m)
    AND len(hourly.time) = len(hourly.wind_speed_10m))
SELECT response_id, station_id,
       strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS time,
       hourly.temperature_2m[i] AS temperature_2m,
       hourly.relative_humidity_2m[i] AS relative_humidity_2m,
       hourly.wind_speed_10m[i] AS wind_speed_10m,
       fetched_at
FROM ok, range(1, len(hourly.time) + 1) AS t(i)
"""

# Stored readings plus response readings: latest fetch wins, responses on ties.
LANDED_READINGS_SQL = f"""
WITH stored AS ({LATEST_READINGS_SQL}),
resp AS ({FLATTENED_RESPONSES_SQL}),
pooled AS (
  SELECT station_id, time, temperature_2m, relative_humidity_2m, wind_speed_10m, fetched_at,
         1 AS src, NULL::BIGINT AS response_id FROM stored
  UNION ALL
  SELECT station_id, time,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END,
         relative_humidity_2m, wind_speed_10m, fetched_at, 0, response_id FROM resp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, time
                               ORDER BY fetched_at DESC, src, response_id DESC) AS rn
  FROM pooled)
SELECT station_id, time, temperature_2m, relative_humidity_2m, wind_speed_10m, fetched_at
FROM ranked WHERE rn = 1
"""

# The weather run's daily table: staging and daily stats over the landed readings.
REFRESHED_DAILY_SQL = _daily_sql(
    STAGED_READINGS_SQL.replace(f"WITH raw AS ({LATEST_READINGS_SQL})",
                                f"WITH raw AS ({LANDED_READINGS_SQL})"))

# Per station and day: keys, refetched keys, corrected keys, longest delay.
REFETCH_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, time, temperature_2m, relative_humidity_2m, wind_speed_10m, fetched_at
  FROM weather_readings),
k AS (
  SELECT station_id, time,
         count(DISTINCT fetched_at) AS fetches,
         arg_min({'t': temperature_2m, 'h': relative_humidity_2m, 'w': wind_speed_10m}, fetched_at) AS first_m,
         arg_max({'t': temperature_2m, 'h': relative_humidity_2m, 'w': wind_speed_10m}, fetched_at) AS last_m,
         max(fetched_at) AS last_fetch
  FROM r GROUP BY ALL)
SELECT station_id, time::DATE AS report_date,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE fetches >= 2)::BIGINT AS refetched,
       count(*) FILTER (WHERE first_m IS DISTINCT FROM last_m)::BIGINT AS corrected,
       max(trunc((epoch(timezone('UTC', last_fetch)) - epoch(time)) / 3600))::BIGINT AS max_delay_hours
FROM k GROUP BY ALL
"""

BACKFILL_RANGES_SQL = f"""
WITH raw AS (SELECT station_id, date_trunc('hour', time) AS h, temperature_2m FROM ({LATEST_READINGS_SQL})),
hours AS (
  SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM raw GROUP BY station_id),
gaps AS (
  SELECT station_id, h::DATE AS day, count(*) AS missing
  FROM hours ANTI JOIN (SELECT * FROM raw WHERE temperature_2m IS NOT NULL) USING (station_id, h) GROUP BY ALL),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INT AS run FROM gaps)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, lat, lon, sum(missing) AS missing_hours
FROM runs JOIN weather_stations USING (station_id) WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY station_id, lat, lon, run
"""


# Missing hours of the planned ranges, and how many of them have a temperature once all answers are landed.
BACKFILL_RESULT_SQL = f"""
WITH raw AS (SELECT station_id, date_trunc('hour', time) AS h, temperature_2m FROM ({LATEST_READINGS_SQL})),
hours AS (
  SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM raw GROUP BY station_id),
gaps AS (SELECT * FROM hours ANTI JOIN (SELECT * FROM raw WHERE temperature_2m IS NOT NULL) USING (station_id, h)),
landed AS (SELECT DISTINCT station_id, date_trunc('hour', time) AS h FROM ({LANDED_READINGS_SQL})
           WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m))
SELECT r.station_id, start_date, end_date, missing_hours, count(landed.h) AS filled_hours
FROM ({BACKFILL_RANGES_SQL}) r JOIN gaps g ON g.station_id = r.station_id AND g.h::DATE BETWEEN start_date AND end_date
LEFT JOIN landed ON landed.station_id = g.station_id AND landed.h = g.h
GROUP BY ALL
"""

COMFORT_REPORT_SQL = f"""
WITH hourly AS (SELECT station_id, weather_timestamp AS t, comfort_status FROM ({HOURLY_COMFORT_SQL})),
marked AS (SELECT *, coalesce(lag(comfort_status) OVER w = comfort_status AND lag(t) OVER w + INTERVAL 1 HOUR = t, false) AS goes_on
           FROM hourly WINDOW w AS (PARTITION BY station_id ORDER BY t)),
spells AS (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY station_id ORDER BY t) AS spell FROM marked),
sizes AS (SELECT station_id, comfort_status, count(*) AS n, min(t) AS start FROM spells GROUP BY station_id, comfort_status, spell),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id, comfort_status ORDER BY n DESC, start) AS place,
                  sum(n) OVER (PARTITION BY station_id, comfort_status) AS readings, sum(n) OVER (PARTITION BY station_id) AS whole FROM sizes)
SELECT station_id, comfort_status, station_name, readings, readings / whole AS share, n AS longest_spell, start AS spell_start
FROM ranked LEFT JOIN weather_stations USING (station_id) WHERE place = 1
"""
