"""Reference SQL (DuckDB dialect) stating what the movie models return."""

_LISTING_TIES = "title ASC NULLS FIRST, original_language ASC NULLS FIRST, original_title ASC NULLS FIRST, overview ASC NULLS FIRST, release_date ASC NULLS FIRST, popularity ASC NULLS FIRST, vote_count ASC NULLS FIRST, vote_average ASC NULLS FIRST, adult ASC NULLS FIRST, genre_ids ASC NULLS FIRST"

_DETAIL_ORDER = ("loaded_at DESC NULLS FIRST, title ASC NULLS FIRST, release_date ASC NULLS FIRST, "
                 "status ASC NULLS FIRST, runtime ASC NULLS FIRST, budget ASC NULLS FIRST, "
                 "revenue ASC NULLS FIRST, genres ASC NULLS FIRST, ext_ref ASC NULLS FIRST")

# The last run of the incremental jobs sees lookups stamped up to one hour
# after the newest listing load.
_LAST_RUN = "(SELECT max(loaded_at) + INTERVAL 1 HOUR FROM movie_listings)"


def _stg_movies(listings: str) -> str:
    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, page ASC, {_LISTING_TIES}) AS rn
           FROM {listings})
SELECT id AS movie_id, title, original_language AS language,
       CAST(nullif(release_date, '') AS DATE) AS release_date, popularity,
       vote_count::DOUBLE AS vote_count,
       round(vote_average::DECIMAL(38,10), 1)::DECIMAL(10,1) AS vote_avg, loaded_at
FROM r WHERE rn = 1
"""


def _stg_details(details: str) -> str:
    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_DETAIL_ORDER}) AS rn
           FROM {details})
SELECT id AS movie_id, CAST(nullif(release_date, '') AS DATE) AS release_date, title,
       status AS release_status, nullif(runtime, 0) AS runtime_minutes,
       nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue, loaded_at
FROM r WHERE rn = 1
"""


def _dim(movies: str, details: str) -> str:
    return f"""
WITH m AS ({movies}), d AS ({details})
SELECT m.movie_id, m.title, m.language, m.release_date, d.runtime_minutes, d.release_status,
       m.popularity, m.vote_avg, greatest(m.loaded_at, d.loaded_at) AS updated_at
FROM m LEFT JOIN d ON d.movie_id = m.movie_id
"""


_ROUND_DIV = "(CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) ELSE -((2 * (-{s}) + {n}) // (2 * {n})) END)"


def _fact(details: str) -> str:
    q = _ROUND_DIV.format(s="((revenue - budget)::HUGEINT * 10000)", n="budget::HUGEINT")
    return f"""
WITH d AS ({details})
SELECT movie_id, budget, revenue, revenue - budget AS profit,
       CASE WHEN budget > 0 AND revenue IS NOT NULL THEN ({q}::DOUBLE / 100)::DECIMAL(38,2) END
         AS roi_percentage,
       loaded_at AS updated_at
FROM d
"""


# Staged listings: each movie's latest load.
STAGED_MOVIES_SQL = _stg_movies("movie_listings")
# Staged details: each movie's latest lookup.
STAGED_DETAILS_SQL = _stg_details("movie_details")
# Movie dimension.
MOVIE_DIMENSION_SQL = _dim(STAGED_MOVIES_SQL, STAGED_DETAILS_SQL)
# Financial fact.
FINANCIALS_SQL = _fact(STAGED_DETAILS_SQL)

_VISIBLE_DETAILS = f"(SELECT * FROM movie_details WHERE loaded_at <= {_LAST_RUN})"
# Details staging and marts as the incremental runs leave them.
INCREMENTAL_DETAILS_SQL = _stg_details(_VISIBLE_DETAILS)
INCREMENTAL_DIMENSION_SQL = _dim(STAGED_MOVIES_SQL, INCREMENTAL_DETAILS_SQL)
INCREMENTAL_FINANCIALS_SQL = _fact(INCREMENTAL_DETAILS_SQL)
# Append-only copy of the lookups seen by the runs.
DETAILS_COPY_SQL = f"SELECT * FROM {_VISIBLE_DETAILS}"

# Cast staging: latest credits document per movie, one row per element.
STAGED_CREDITS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, "cast" ASC NULLS FIRST) AS rn
           FROM movie_credits),
e AS (SELECT id, loaded_at, unnest(json_extract("cast", '$[*]')) AS el FROM r WHERE rn = 1)
SELECT id AS movie_id, (el ->> 'id')::BIGINT AS actor_id, el ->> 'name' AS actor_name, loaded_at FROM e
"""

# Cast staging as the incremental runs leave it: per (movie, actor) the rows
# of the latest document containing the pair; NULL actor ids accumulate.
INCREMENTAL_CREDITS_SQL = f"""
WITH docs AS (SELECT * FROM movie_credits WHERE loaded_at <= {_LAST_RUN}),
e AS (SELECT id AS movie_id, loaded_at, unnest(json_extract("cast", '$[*]')) AS el FROM docs),
rows AS (SELECT movie_id, (el ->> 'id')::BIGINT AS actor_id, el ->> 'name' AS actor_name, loaded_at FROM e),
latest AS (SELECT movie_id, actor_id, max(loaded_at) AS m FROM rows WHERE actor_id IS NOT NULL GROUP BY ALL)
SELECT r.* FROM rows r JOIN latest l
  ON l.movie_id = r.movie_id AND l.actor_id = r.actor_id AND l.m = r.loaded_at
UNION ALL
SELECT * FROM rows WHERE actor_id IS NULL
"""

# Distinct actor id and name pairs.
ACTORS_SQL = f"SELECT DISTINCT actor_id, actor_name FROM ({STAGED_CREDITS_SQL})"

_VALID_GENRES = "coalesce(json_type(TRY_CAST(genres AS JSON)) = 'ARRAY', FALSE)"

# Distinct genre id and name pairs over every raw detail load.
GENRES_SQL = f"""
WITH e AS (SELECT unnest(json_extract(genres, '$[*]')) AS el FROM movie_details WHERE {_VALID_GENRES})
SELECT DISTINCT (el ->> 'id')::INT AS genre_id, el ->> 'name' AS genre_name FROM e
"""

# Detail rows with malformed genres text.
GENRE_QUARANTINE_SQL = f"""
SELECT id, loaded_at, genres FROM movie_details
WHERE genres IS NOT NULL AND NOT coalesce(json_type(TRY_CAST(genres AS JSON)) = 'ARRAY', FALSE)
"""

# Movie-genre pairs from each movie's latest lookup.
BRIDGE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_DETAIL_ORDER}) AS rn FROM movie_details),
e AS (SELECT id, unnest(json_extract(genres, '$[*]')) AS el FROM r WHERE rn = 1 AND {_VALID_GENRES})
SELECT DISTINCT id AS movie_id, (el ->> 'id')::INT AS genre_id FROM e WHERE (el ->> 'id') IS NOT NULL
"""

# Key checks on the movie marts.
MOVIE_MART_CHECKS_SQL = f"""
WITH dim AS ({MOVIE_DIMENSION_SQL}), fact AS ({FINANCIALS_SQL}), g AS ({GENRES_SQL}),
c AS (
  SELECT 'unique_dim_movie_movie_id' AS check_name, 'dim_movie' AS model, 'movie_id' AS "column",
    (SELECT count(*) FROM (SELECT movie_id FROM dim WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_dim_movie_movie_id', 'dim_movie', 'movie_id',
    (SELECT count(*) FROM dim WHERE movie_id IS NULL)
  UNION ALL SELECT 'unique_fact_movie_financials_movie_id', 'fact_movie_financials', 'movie_id',
    (SELECT count(*) FROM (SELECT movie_id FROM fact WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_fact_movie_financials_movie_id', 'fact_movie_financials', 'movie_id',
    (SELECT count(*) FROM fact WHERE movie_id IS NULL)
  UNION ALL SELECT 'relationship_fact_movie_financials_movie_id', 'fact_movie_financials', 'movie_id',
    (SELECT count(*) FROM fact f WHERE f.movie_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.movie_id = f.movie_id))
  UNION ALL SELECT 'unique_dim_genres_genre_id', 'dim_genres', 'genre_id',
    (SELECT count(*) FROM (SELECT genre_id FROM g WHERE genre_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_dim_genres_genre_id', 'dim_genres', 'genre_id',
    (SELECT count(*) FROM g WHERE genre_id IS NULL))
SELECT check_name, model, "column", failures::BIGINT AS failures,
       CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM c
"""

# Ids carrying more than one name in the actor and genre dimensions.
NAME_CONFLICTS_SQL = f"""
WITH n AS (
  SELECT DISTINCT 'actor' AS dimension, actor_id::BIGINT AS id, actor_name AS name FROM ({ACTORS_SQL})
  UNION
  SELECT DISTINCT 'genre', genre_id::BIGINT, genre_name FROM ({GENRES_SQL})),
k AS (SELECT *, count(*) OVER (PARTITION BY dimension, id) AS names FROM n
      WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT dimension, id, name, names::BIGINT AS names FROM k WHERE names >= 2
"""

# First occurrence of each id per listing load, as landed in the raw table.
RAW_LISTINGS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id, loaded_at ORDER BY page, {_LISTING_TIES}) AS rn FROM movie_listings)
SELECT id, title, original_language, original_title, overview, release_date, popularity, vote_count,
       vote_average, adult, genre_ids, loaded_at
FROM r WHERE rn = 1
"""

# The 100 most popular movies of each load.
TOP_POPULAR_SQL = f"""
WITH f AS ({RAW_LISTINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY loaded_at ORDER BY popularity DESC, id ASC) AS rk FROM f)
SELECT loaded_at, rk::INT AS rank, id AS movie_id, title, popularity FROM r WHERE rk <= 100
"""

# Staged movies released in 2026.
RELEASED_IN_YEAR_SQL = f"""
SELECT * FROM ({STAGED_MOVIES_SQL}) WHERE release_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
"""

# Staged movies with no detail lookup at all.
WITHOUT_DETAILS_SQL = f"""
SELECT movie_id, title, loaded_at FROM ({STAGED_MOVIES_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.id = m.movie_id)
"""

# Cast changes between consecutive credit loads.
CAST_CHANGES_SQL = """
WITH docs AS (
  SELECT id, loaded_at,
         CASE WHEN coalesce(json_type(TRY_CAST("cast" AS JSON)) = 'ARRAY', FALSE)
              THEN list_distinct(list_filter(list_transform(json_extract("cast", '$[*]'),
                                 lambda x: (x ->> 'id')::BIGINT), lambda x: x IS NOT NULL))
              ELSE []::BIGINT[] END AS ids
  FROM movie_credits),
seq AS (SELECT *, lag(ids) OVER (PARTITION BY id ORDER BY loaded_at) AS prev,
               row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS k FROM docs)
SELECT id AS movie_id, loaded_at, a AS actor_id, 'added' AS change
FROM seq, unnest(ids) AS t(a) WHERE k > 1 AND NOT list_contains(prev, a)
UNION ALL
SELECT id, loaded_at, a, 'removed' FROM seq, unnest(prev) AS t(a) WHERE k > 1 AND NOT list_contains(ids, a)
"""

# Newest load stamp and row count of each raw table.
HIGH_WATER_MARKS_SQL = """
SELECT 'movie_listings' AS source_table, max(loaded_at) AS mark, count(*)::BIGINT AS row_count FROM movie_listings
UNION ALL SELECT 'movie_details', max(loaded_at), count(*) FROM movie_details
UNION ALL SELECT 'movie_credits', max(loaded_at), count(*) FROM movie_credits
UNION ALL SELECT 'inbound_scans', max(loaded_at), count(*) FROM inbound_scans
UNION ALL SELECT 'weather_readings', max(fetched_at), count(*) FROM weather_readings
"""

# Movie history, brute force: the dimension one hour after every listing load,
# compared run by run.
MOVIE_HISTORY_SQL = f"""
WITH runs AS (SELECT DISTINCT loaded_at + INTERVAL 1 HOUR AS as_of FROM movie_listings),
l AS (SELECT r.as_of, x.*, row_number() OVER (PARTITION BY r.as_of, x.id ORDER BY x.loaded_at DESC, x.page, {', '.join('x.' + p for p in _LISTING_TIES.split(', '))}) AS rn
      FROM runs r JOIN movie_listings x ON x.loaded_at <= r.as_of),
d AS (SELECT r.as_of, x.*, row_number() OVER (PARTITION BY r.as_of, x.id ORDER BY {', '.join('x.' + p for p in _DETAIL_ORDER.split(', '))}) AS rn
      FROM runs r JOIN movie_details x ON x.loaded_at <= r.as_of),
cur AS (
  SELECT l.as_of, l.id AS movie_id, l.title, l.original_language AS language,
         CAST(nullif(l.release_date, '') AS DATE) AS release_date,
         nullif(d.runtime, 0) AS runtime_minutes, d.status AS release_status, l.popularity,
         round(l.vote_average::DECIMAL(38,10), 1)::DECIMAL(10,1) AS vote_avg,
         greatest(l.loaded_at, d.loaded_at) AS updated_at
  FROM l LEFT JOIN d ON d.as_of = l.as_of AND d.id = l.id AND d.rn = 1
  WHERE l.rn = 1),
obs AS (
  SELECT *, lag({{'p': popularity, 's': release_status, 'r': release_date}})
              OVER (PARTITION BY movie_id ORDER BY as_of) AS prev,
            row_number() OVER (PARTITION BY movie_id ORDER BY as_of) AS k
  FROM cur),
v AS (SELECT * FROM obs WHERE k = 1 OR prev IS DISTINCT FROM {{'p': popularity, 's': release_status, 'r': release_date}})
SELECT movie_id, title, language, release_date, runtime_minutes, release_status, popularity, vote_avg,
       updated_at,
       md5(movie_id::VARCHAR || '|' || strftime(timezone('UTC', as_of), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       as_of AS scd_updated_at, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY movie_id ORDER BY as_of) AS valid_to
FROM v
"""

GENRE_PERFORMANCE_SQL = f"""
WITH sums AS (
  SELECT genre_id, year(release_date) AS release_year, count(*) AS movies,
         count(*) FILTER (budget IS NOT NULL AND revenue IS NOT NULL) AS priced_movies,
         sum(budget::HUGEINT) FILTER (revenue IS NOT NULL) AS budget, sum(revenue::HUGEINT) FILTER (budget IS NOT NULL) AS revenue
  FROM ({BRIDGE_SQL}) JOIN ({MOVIE_DIMENSION_SQL}) USING (movie_id)
  LEFT JOIN (SELECT movie_id, budget, revenue FROM ({FINANCIALS_SQL})) USING (movie_id)
  GROUP BY ALL)
SELECT genre_id, release_year, genre_name, movies, priced_movies, budget, revenue, revenue - budget AS profit,
       CASE WHEN budget > 0 THEN sign(revenue - budget) * ((abs(revenue - budget) * 20000 + budget) // (2 * budget)) / 100 END AS roi_percentage
FROM sums LEFT JOIN (SELECT genre_id, min(genre_name) AS genre_name FROM ({GENRES_SQL}) GROUP BY genre_id) USING (genre_id)
"""

CHANGES_BETWEEN_SQL = f"""
WITH history AS ({MOVIE_HISTORY_SQL}),
old AS (SELECT * FROM history WHERE valid_from <= '2026-03-01 00:00:00+00' AND (valid_to IS NULL OR valid_to > '2026-03-01 00:00:00+00')),
fresh AS (SELECT * FROM history WHERE valid_from <= '2026-03-08 00:00:00+00' AND (valid_to IS NULL OR valid_to > '2026-03-08 00:00:00+00'))
SELECT movie_id, old.movie_id IS NULL AS is_new, fresh.title, old.popularity, fresh.popularity, old.release_status, fresh.release_status,
       old.release_date, fresh.release_date
FROM fresh LEFT JOIN old USING (movie_id)
WHERE old.movie_id IS NULL OR (old.popularity, old.release_status, old.release_date)
      IS DISTINCT FROM (fresh.popularity, fresh.release_status, fresh.release_date)
"""
