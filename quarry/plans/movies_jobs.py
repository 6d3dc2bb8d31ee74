"""Movie jobs: each takes (spark, folder of landed tables) and returns a DataFrame.

Incremental jobs run once per listing load, in load order, against tables
persisted in a fresh workspace; the driver only loops over load stamps
(one per load), never over rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from quarry.functions import latest_of, utc_date
from quarry.operators.history import History, scd2_replay
from quarry.operators.incremental import DAY, AppendTarget, KeyedTarget, land_by_day
from quarry.operators.merge import filter_new_rows
from quarry.operators.relational import latest_per_key, tiebreak_order
from quarry.plans import movies as M
from quarry.sinks import Workspace, instant
from quarry.sources import scan_table

STG_MOVIES = "staging/stg_movies"
STG_DETAILS = "staging/stg_movie_details"
STG_CREDITS = "staging/stg_movie_credits"
DIM_MOVIE = "marts/dim_movie"
FACT = "marts/fact_movie_financials"
HISTORY = "snapshots/movies_snapshot"
DETAILS_COPY = "raw_copy/movie_details"
LOOKUP_DELAY = dt.timedelta(hours=1)


def _listings(spark, folder):
    return scan_table(spark, folder, "movie_listings").select(*M.LISTINGS_SCHEMA.fieldNames())


def _details(spark, folder):
    return scan_table(spark, folder, "movie_details").select(*M.DETAILS_SCHEMA.fieldNames())


def _credits(spark, folder):
    return scan_table(spark, folder, "movie_credits").select(*M.CREDITS_SCHEMA.fieldNames())


def load_stamps(listings: DataFrame) -> list:
    """Distinct listing load stamps in order: one value per load."""
    return [r[0] for r in listings.select("loaded_at").distinct().orderBy("loaded_at").collect()]


def newest_load(listings: DataFrame) -> dt.datetime | None:
    """Stamp of the newest listing load in UTC; None without loads."""
    return instant(listings.agg(F.unix_micros(F.max("loaded_at"))).first()[0])


def _upto(df: DataFrame, as_of) -> DataFrame:
    return df.where(F.col("loaded_at") <= F.lit(as_of))


def _landed(ws: Workspace, rows: DataFrame, table: str) -> DataFrame:
    return land_by_day(ws, rows, "loaded_at", f"landing/{table}")


def _arrived(landed: DataFrame, as_of, mark) -> DataFrame:
    """Rows of a table landed by day that are there at ``as_of``, without the days before that of the mark."""
    rows = _upto(landed, as_of).where(F.col(DAY) <= utc_date(F.lit(as_of)))
    return (rows if mark is None else rows.where(F.col(DAY) >= utc_date(F.lit(mark)))).drop(DAY)


# -- full rebuilds ------------------------------------------------------------------------

def stg_movies_query(spark, folder):
    return M.stg_movies(_listings(spark, folder))


def stg_details_query(spark, folder):
    return M.stg_movie_details(_details(spark, folder))


def stg_credits_query(spark, folder):
    return M.stg_movie_credits(_credits(spark, folder))


def dim_movie_query(spark, folder):
    return M.dim_movie(stg_movies_query(spark, folder), stg_details_query(spark, folder))


def fact_query(spark, folder):
    return M.fact_movie_financials(stg_details_query(spark, folder))


def dim_actors_query(spark, folder):
    return M.dim_actors(stg_credits_query(spark, folder))


def dim_genres_query(spark, folder):
    """Genre dimension; detail rows with malformed genres text are set aside in a table."""
    details = _details(spark, folder)
    Workspace.fresh(spark, "movie-genres").overwrite(M.genre_quarantine(details), "quarantine/movie_genres")
    return M.dim_genres(details)


def bridge_query(spark, folder):
    return M.bridge_movie_genre(_details(spark, folder))


def genre_quarantine_query(spark, folder):
    """Malformed genre rows, written to their own quarantine table and read back."""
    ws = Workspace.fresh(spark, "movies-quarantine")
    ws.overwrite(M.genre_quarantine(_details(spark, folder)), "quarantine/movie_genres")
    return ws.read("quarantine/movie_genres")


def mart_checks_query(spark, folder):
    return M.mart_checks(dim_movie_query(spark, folder), fact_query(spark, folder),
                         dim_genres_query(spark, folder))


def name_conflicts_query(spark, folder):
    return M.name_conflicts(dim_actors_query(spark, folder), dim_genres_query(spark, folder))


def top_popular_query(spark, folder):
    return M.top_popular_per_load(_listings(spark, folder))


def released_in_year_query(spark, folder, start=dt.date(2026, 1, 1), end=dt.date(2026, 12, 31)):
    return M.released_between(stg_movies_query(spark, folder), start, end)


def without_details_query(spark, folder):
    return M.without_details(stg_movies_query(spark, folder), _details(spark, folder))


def cast_changes_query(spark, folder):
    return M.cast_changes(_credits(spark, folder))


def high_water_marks_query(spark, folder):
    """Newest load stamp and row count of each raw table."""
    sources = [("movie_listings", "loaded_at"), ("movie_details", "loaded_at"),
               ("movie_credits", "loaded_at"), ("inbound_scans", "loaded_at"),
               ("weather_readings", "fetched_at")]
    out = None
    for name, col in sources:
        one = scan_table(spark, folder, name).agg(
            F.lit(name).alias("source_table"), F.max(col).cast("timestamp").alias("mark"),
            F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


# -- raw landing -------------------------------------------------------------------------------

def land_listing_loads(ws: Workspace, listings: DataFrame) -> DataFrame:
    """Append the loads newer than those landed before to the raw movies table, and return it.

    Keeps the first occurrence per id and load, nested fields as JSON text.
    """
    return _land(ws, M.raw_movies(listings), "raw/raw_movies")


def land_lookups(ws: Workspace, details: DataFrame, credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append newer detail and credit lookups to their raw tables, and return these."""
    return _land(ws, details, "raw/raw_movie_details"), _land(ws, credits, "raw/raw_movie_credits")


def _land(ws: Workspace, rows: DataFrame, table: str) -> DataFrame:
    ws.namespace("raw")
    target = AppendTarget(ws, table, "loaded_at", rows.schema)
    target.run(rows)
    return target.read()


def extract_load_query(spark, folder):
    """Land every listing load, and the detail and credit lookups, as raw tables."""
    ws = Workspace.fresh(spark, "movies-raw")
    land_lookups(ws, _details(spark, folder), _credits(spark, folder))
    return land_listing_loads(ws, _listings(spark, folder))


# -- incremental chain -------------------------------------------------------------------------

class MovieTargets:
    """The incrementally maintained movie tables of one workspace."""

    def __init__(self, ws: Workspace, buckets: int = 16):
        self.ws = ws
        listings, details, credits = (ws.spark.createDataFrame([], s) for s in (M.LISTINGS_SCHEMA, M.DETAILS_SCHEMA, M.CREDITS_SCHEMA))
        movies, staged = M.stg_movies(listings), M.stg_movie_details(details)
        self.movies = KeyedTarget(ws, STG_MOVIES, ["movie_id"], "loaded_at", movies.schema, buckets=buckets)
        self.details = KeyedTarget(ws, STG_DETAILS, ["movie_id"], "loaded_at", staged.schema, buckets=buckets)
        self.credits = KeyedTarget(ws, STG_CREDITS, ["movie_id", "actor_id"], "loaded_at", M.stg_movie_credits(credits).schema,
                                   bucket_keys=["movie_id"], buckets=buckets)
        self.dim = KeyedTarget(ws, DIM_MOVIE, ["movie_id"], "updated_at", M.dim_movie(movies, staged).schema, buckets=buckets)
        self.fact = KeyedTarget(ws, FACT, ["movie_id"], "updated_at", M.fact_movie_financials(staged).schema, buckets=buckets)

    def run_movies(self, listings: DataFrame):
        return self.movies.run(listings, M.stg_movies)

    def run_details(self, details: DataFrame):
        return self.details.run(details, M.stg_movie_details)

    def run_credits(self, credits: DataFrame):
        return self.credits.run(credits, M.stg_movie_credits)

    def run_dim(self, touched: DataFrame | None):
        """Join staging for the touched movies, keep rows past the dimension's mark."""
        if touched is None:
            return None
        ids = touched.select("movie_id").distinct()
        joined = M.dim_movie(*(t.read().join(ids, "movie_id", "left_semi") for t in (self.movies, self.details)))
        return self.dim.replace(filter_new_rows(joined, "updated_at", self.dim.mark()))

    def run_fact(self, details_batch: DataFrame | None):
        if details_batch is None:
            return None
        rows = M.fact_movie_financials(details_batch)
        return self.fact.replace(filter_new_rows(rows, "updated_at", self.fact.mark()))


def _touched(*batches):
    live = [b.select("movie_id") for b in batches if b is not None]
    if not live:
        return None
    out = live[0]
    for b in live[1:]:
        out = out.unionByName(b)
    return out


def stg_movies_incremental_query(spark, folder):
    listings = _listings(spark, folder)
    ws = Workspace.fresh(spark, "movies-inc")
    t, landed = MovieTargets(ws), _landed(ws, listings, "movie_listings")
    for stamp in load_stamps(listings):
        t.run_movies(_arrived(landed, stamp, t.movies.mark()))
    return t.movies.read()


def stg_details_incremental_query(spark, folder):
    listings, details = _listings(spark, folder), _details(spark, folder)
    ws = Workspace.fresh(spark, "details-inc")
    t, landed = MovieTargets(ws), _landed(ws, details, "movie_details")
    for stamp in load_stamps(listings):
        t.run_details(_arrived(landed, stamp + LOOKUP_DELAY, t.details.mark()))
    return t.details.read()


def stg_credits_incremental_query(spark, folder):
    listings, credits = _listings(spark, folder), _credits(spark, folder)
    ws = Workspace.fresh(spark, "credits-inc")
    t, landed = MovieTargets(ws), _landed(ws, credits, "movie_credits")
    for stamp in load_stamps(listings):
        t.run_credits(_arrived(landed, stamp + LOOKUP_DELAY, t.credits.mark()))
    return t.credits.read()


def dim_movie_incremental_query(spark, folder):
    listings, details = _listings(spark, folder), _details(spark, folder)
    ws = Workspace.fresh(spark, "dim-inc")
    t, landed, looked_up = MovieTargets(ws), _landed(ws, listings, "movie_listings"), _landed(ws, details, "movie_details")
    for stamp in load_stamps(listings):
        as_of = stamp + LOOKUP_DELAY
        m = t.run_movies(_arrived(landed, as_of, t.movies.mark()))
        d = t.run_details(_arrived(looked_up, as_of, t.details.mark()))
        t.run_dim(_touched(m, d))
    return t.dim.read()


def fact_incremental_query(spark, folder):
    listings, details = _listings(spark, folder), _details(spark, folder)
    ws = Workspace.fresh(spark, "fact-inc")
    t, landed = MovieTargets(ws), _landed(ws, details, "movie_details")
    for stamp in load_stamps(listings):
        d = t.run_details(_arrived(landed, stamp + LOOKUP_DELAY, t.details.mark()))
        t.run_fact(d)
    return t.fact.read()


def details_append_query(spark, folder):
    listings, details = _listings(spark, folder), _details(spark, folder)
    ws = Workspace.fresh(spark, "details-copy")
    copy, landed = AppendTarget(ws, DETAILS_COPY, "loaded_at", details.schema), _landed(ws, details, "movie_details")
    for stamp in load_stamps(listings):
        copy.run(_arrived(landed, stamp + LOOKUP_DELAY, ws.read_mark(DETAILS_COPY)))
    return copy.read()


# -- movie history --------------------------------------------------------------------------------

def run_calendar_lookup(events: DataFrame, time_col: str, runs: DataFrame) -> DataFrame:
    """Attach to each event the first run time at or after it (NULL after the last run).

    A range lookup done as an equi-join on the calendar day: the run
    calendar (one row per day of its span, holding that day's run times and
    the next run after the day) is bounded by the number of days, not by
    the data, and is broadcast.
    """
    day = lambda c: utc_date(c)
    cal = runs.select(day("as_of").alias("day"), "as_of")
    per_day = cal.groupBy("day").agg(F.array_sort(F.collect_list("as_of")).alias("times"))
    span = events.select(day(time_col).alias("d")).agg(F.min("d").alias("lo")).crossJoin(
        cal.agg(F.min("day").alias("c_lo"), F.max("day").alias("hi")))
    days = span.select(F.explode(F.sequence(F.least("lo", "c_lo"), F.col("hi"))).alias("day"))
    grid = days.join(per_day, "day", "left")
    following = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    grid = grid.withColumn("next_day_run", F.element_at(
        F.first("times", ignorenulls=True).over(following), 1))
    e = events.withColumn("__day", day(time_col)).join(
        F.broadcast(grid.withColumnRenamed("day", "__day")), "__day", "left")
    same_day = F.element_at(F.filter("times", lambda x: x >= F.col(time_col)), 1)
    return e.withColumn("as_of", F.coalesce(same_day, F.col("next_day_run"))).drop(
        "__day", "times", "next_day_run")


def movie_observations(listings: DataFrame, details: DataFrame) -> DataFrame:
    """dim_movie rows at every run time where a movie's listing or details changed.

    Runs happen one hour after each listing load; a listing or detail lookup
    becomes visible at the first run at or after its stamp.  Per movie, the latest
    listing and the latest lookup seen so far are carried forward in time.
    """
    runs = listings.select((F.col("loaded_at") + F.expr("INTERVAL 1 HOUR")).alias("as_of")).distinct()
    lst = run_calendar_lookup(M.first_listing_per_load(listings), "loaded_at", runs)
    lst = latest_per_key(lst, ["id", "as_of"], [F.col("loaded_at").desc()])
    lst = lst.select("id", "as_of", F.struct(*M.RAW_LISTING_COLUMNS).alias("L"))
    det_order = [F.col("loaded_at").desc_nulls_first(), *tiebreak_order(details, ["id", "loaded_at"])]
    det = run_calendar_lookup(details, "loaded_at", runs).where(F.col("as_of").isNotNull())
    det = latest_per_key(det, ["id", "as_of"], det_order)
    det = det.select("id", "as_of", F.struct(*M.DETAILS_SCHEMA.fieldNames()).alias("D"))
    ev = (lst.withColumn("D", F.lit(None).cast(det.schema["D"].dataType))
             .unionByName(det.withColumn("L", F.lit(None).cast(lst.schema["L"].dataType))))
    ev = ev.groupBy("id", "as_of").agg(F.first("L", ignorenulls=True).alias("L"),
                                        F.first("D", ignorenulls=True).alias("D"))
    w = Window.partitionBy("id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("L", F.last("L", ignorenulls=True).over(w)).withColumn(
        "D", F.last("D", ignorenulls=True).over(w)).where(F.col("L").isNotNull())
    shaped = ev.select(
        F.col("L.id").alias("movie_id"), F.col("L.title").alias("title"),
        F.col("L.original_language").alias("language"),
        M.parse_date(F.col("L.release_date")).alias("release_date"),
        F.col("D.runtime").alias("runtime"), F.col("D.status").alias("release_status"),
        F.col("L.popularity").alias("popularity"),
        M.round_half_up(F.col("L.vote_average"), 1).alias("vote_avg"),
        latest_of(F.col("L.loaded_at"), F.col("D.loaded_at")).alias("updated_at"), "as_of")
    return shaped.select(
        "movie_id", "title", "language", "release_date",
        M.zero_to_null("runtime").alias("runtime_minutes"), "release_status", "popularity",
        "vote_avg", "updated_at", "as_of")


def movie_history(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Final type-2 movie history after a snapshot one hour after every listing load."""
    return scd2_replay(movie_observations(listings, details), ["movie_id"], M.SNAPSHOT_CHECKS,
                       "as_of", names=M.SNAPSHOT_META)


def stored_history(ws: Workspace) -> History:
    """The movie history of a workspace."""
    return History(ws, HISTORY, MovieTargets(ws).dim.read(), ["movie_id"], M.SNAPSHOT_CHECKS, M.SNAPSHOT_META)


def snapshot_query(spark, folder):
    """Movie history after a snapshot one hour after every listing load, stored for the runs that follow."""
    listings, stored = _listings(spark, folder), stored_history(Workspace.fresh(spark, "movies-history"))
    newest = newest_load(listings)
    return stored.rebuild(movie_history(listings, _details(spark, folder)), newest + LOOKUP_DELAY) if newest else stored.read()


def refresh(ws: Workspace, listings: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """Whole movie run: land raw loads, bring staging and marts up to date by keyed
    replacement past each mark, rebuild actors, genres and the bridge, snapshot the
    dimension at the newest listing stamp, write the check report.

    A second run on the same loads changes nothing.  Without any listing load the
    tables are empty and no snapshot is taken.
    """
    raw_m = land_listing_loads(ws, listings)
    raw_d, raw_c = land_lookups(ws, details, credits)
    t = MovieTargets(ws)
    m = t.run_movies(raw_m)
    d = t.run_details(raw_d)
    t.run_credits(raw_c)
    t.run_dim(_touched(m, d))
    t.run_fact(d)
    ws.overwrite(M.dim_actors(t.credits.read()), "marts/dim_actors")
    ws.overwrite(M.dim_genres(raw_d), "marts/dim_genres")
    ws.overwrite(M.bridge_movie_genre(raw_d), "marts/bridge_movie_genre")
    ws.overwrite(M.genre_quarantine(raw_d), "quarantine/movie_genres")
    dim = t.dim.read()
    as_of, history = newest_load(raw_m), stored_history(ws)
    if as_of:
        # rows of the dimension that changed since the last snapshot are stamped later than it
        history.run(filter_new_rows(dim, "updated_at", history.newest_run()), as_of)
    ws.overwrite(M.mart_checks(dim, t.fact.read(), ws.read("marts/dim_genres")).coalesce(1),
                 "checks/movies")
    return t.dim.read()


def refresh_query(spark, folder):
    return refresh(Workspace.fresh(spark, "movies-refresh"), _listings(spark, folder), _details(spark, folder),
                   _credits(spark, folder))


def genre_performance_query(spark, folder):
    """The movie marts by genre and release year."""
    details = _details(spark, folder)
    staged = M.stg_movie_details(details)
    return M.genre_performance(M.bridge_movie_genre(details), M.dim_movie(M.stg_movies(_listings(spark, folder)), staged),
                               M.fact_movie_financials(staged), M.dim_genres(details))


def changes_between_query(spark, folder, start=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                          end=dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)):
    """What changed in the movie catalogue between two instants, from the movie history."""
    return M.changes_between(movie_history(_listings(spark, folder), _details(spark, folder)), start, end)
