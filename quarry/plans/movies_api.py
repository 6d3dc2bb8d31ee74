"""Movie extraction from a paged listing API with detail and credit lookups.

Answers are stored as they came before anything reads them.  A lookup is asked for
until it has a usable answer or its tries are used up, over all runs together, so a
run started again asks only for what is still open.  The API is an argument: a
function that turns the requests of a round, a DataFrame, into answers.  It may
call the network or look the answers up among recorded ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions import json_object
from quarry.operators.relational import latest_per_key, stamp_batch
from quarry.plans import movies as M
from quarry.sinks import Batches, Workspace
from quarry.sources import scan_table
from quarry.sources.api import fetch, fetch_urls

RAW_MOVIES, RAW_DETAILS, RAW_CREDITS = "raw/raw_movies", "raw/raw_movie_details", "raw/raw_movie_credits"
PAGES, LOOKUPS, TRIES = "landing/movie_pages", "landing/movie_lookups", "landing/movie_tries"
ENDPOINTS = {"details": RAW_DETAILS, "credits": RAW_CREDITS}

LISTING_RESULT = StructType([f for f in M.LISTINGS_SCHEMA.fields
                             if f.name not in ("page", "loaded_at", "genre_ids")]
                            + [StructField("genre_ids", ArrayType(LongType()))])
DETAIL_RESULT = StructType([
    StructField("title", StringType()), StructField("release_date", StringType()),
    StructField("status", StringType()), StructField("runtime", LongType()),
    StructField("budget", LongType()), StructField("revenue", LongType()),
    StructField("genres", ArrayType(StructType([StructField("id", LongType()),
                                                StructField("name", StringType())]))),
])
CREDIT_RESULT = StructType([StructField("cast", ArrayType(StructType([
    StructField("id", LongType()), StructField("name", StringType()),
    StructField("character", StringType()), StructField("order", LongType())])))])
WITH_NULLS = {"ignoreNullFields": "false"}

Ask = Callable[[DataFrame], DataFrame]


# -- answers to rows ------------------------------------------------------------------------------

def is_usable() -> Column:
    """Whether a lookup was answered with status 200 and a JSON object that has fields."""
    return (F.col("status_code") == 200) & F.coalesce(F.size(json_object("body")) > 0, F.lit(False))


def listing_rows(answers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows of the pages (``page``, ``status_code``, ``body``, ``loaded_at``) that succeeded.

    With columns to ``keep``, each row has them and its ``position`` on the page.
    """
    results = F.from_json("body", StructType([StructField("results", ArrayType(LISTING_RESULT))]))["results"]
    rows = answers.where("status_code = 200").select("page", "loaded_at", *keep, F.posexplode(results).alias("position", "r"))
    return (rows.select("page", "loaded_at", *keep, "position", "r.*").withColumn("genre_ids", F.to_json("genre_ids"))
                .select(*M.LISTINGS_SCHEMA.fieldNames(), *keep, *(["position"] if keep else [])))


def detail_fields(answers: DataFrame, *keep: str) -> DataFrame:
    """The fields of usable details answers, nested ones as JSON text."""
    rows = answers.where((F.col("endpoint") == "details") & is_usable()).select(*keep, F.from_json("body", DETAIL_RESULT).alias("r"))
    return rows.select(*keep, "r.title", "r.release_date", "r.status", "r.runtime", "r.budget", "r.revenue",
                       F.to_json("r.genres", WITH_NULLS).alias("genres"))


def credit_fields(answers: DataFrame, *keep: str) -> DataFrame:
    """The cast of usable credits answers as JSON text."""
    rows = answers.where((F.col("endpoint") == "credits") & is_usable())
    return rows.select(*keep, F.to_json(F.from_json("body", CREDIT_RESULT)["cast"], WITH_NULLS).alias("cast"))


def lookup_rows(answers: DataFrame) -> DataFrame:
    """Details and cast of each movie, from its latest lookups that gave a usable answer.

    ``answers`` has ``movie_id``, ``endpoint`` (``details`` or ``credits``),
    ``status_code``, ``body`` and ``fetched_at``.  A movie with only one of the two
    keeps NULLs for the other; one with neither has no row.
    """
    order = [F.col("fetched_at").desc(), F.col("body")]
    details, credits = (latest_per_key(fields(answers, "movie_id", "fetched_at", "body"), ["movie_id"], order).drop("body")
                        .withColumnRenamed("fetched_at", f"{name}_at")
                        for name, fields in (("details", detail_fields), ("credits", credit_fields)))
    return details.select("movie_id", "title", "release_date", "status", "runtime", "budget", "revenue", "genres", "details_at").join(
        credits.select("movie_id", "cast", "credits_at"), "movie_id", "full")


# -- loading recorded answers -------------------------------------------------------------------------

class MovieExtraction:
    """The landed answers and the three raw movie tables of one workspace.

    Listing pages and lookups are each loaded in batches of their own; a stopped
    run leaves nothing behind that a later one reads.
    """

    def __init__(self, ws: Workspace):
        self.ws = ws
        ws.namespace("raw")

    def load_pages(self, pages: DataFrame) -> None:
        """Store page answers that were not landed before, and append the listings on them.

        ``pages`` has ``request_id``, ``run_at``, ``page``, ``status_code`` and
        ``body``.  All listings of a run carry its time as their load stamp; every
        appearance of a movie is kept, with its place.
        """
        batches = Batches(self.ws, PAGES)
        fresh = self._not_landed(batches, pages.select("request_id", "run_at", "page", "status_code", "body"), PAGES)
        stored = batches.append(fresh, PAGES)
        if not stored.isEmpty():
            listed = listing_rows(stored.withColumnRenamed("run_at", "loaded_at"), ("request_id",))
            batches.append(listed.where("id IS NOT NULL"), RAW_MOVIES)
            batches.commit()

    def load_lookups(self, lookups: DataFrame, loaded_at: dt.datetime) -> None:
        """Store lookup answers that were not landed before, and append what usable ones say.

        ``lookups`` has ``request_id``, ``movie_id``, ``endpoint``, ``status_code``,
        ``fetched_at`` and ``body``.  The rows of one call carry one load stamp.
        """
        batches = Batches(self.ws, LOOKUPS)
        columns = ["request_id", "movie_id", "endpoint", "status_code", "fetched_at", "body"]
        stored = batches.append(self._not_landed(batches, lookups.select(*columns), LOOKUPS), LOOKUPS)
        if not stored.isEmpty():
            self._append_lookups(batches, stored, loaded_at)
            batches.commit()

    @staticmethod
    def _not_landed(batches: Batches, answers: DataFrame, table: str) -> DataFrame:
        return answers.join(batches.read(table, answers.schema).select("request_id"), "request_id", "left_anti").select(*answers.columns)

    @staticmethod
    def _append_lookups(batches: Batches, stored: DataFrame, loaded_at: dt.datetime) -> None:
        for fields, table in ((detail_fields, RAW_DETAILS), (credit_fields, RAW_CREDITS)):
            rows = fields(stored, "movie_id", "request_id", "fetched_at").withColumnRenamed("movie_id", "id")
            batches.append(stamp_batch(rows, loaded_at=F.lit(loaded_at).cast("timestamp")), table)

    def listings(self) -> DataFrame:
        """First appearance of each movie in each run: smallest page, then request, then place on the page."""
        whole = StructType([*M.LISTINGS_SCHEMA, StructField("request_id", LongType()), StructField("position", IntegerType())])
        return latest_per_key(Batches(self.ws, PAGES).read(RAW_MOVIES, whole), ["loaded_at", "id"],
                              [F.col(c) for c in ("page", "request_id", "position")])

    def answered(self) -> DataFrame:
        """``id``, ``endpoint``, ``request_id`` and ``fetched_at`` of every usable answer."""
        schema = StructType.fromDDL("id long, request_id long, fetched_at timestamp")
        details, credits = (Batches(self.ws, LOOKUPS).read(table, schema).withColumn("endpoint", F.lit(endpoint))
                            for endpoint, table in ENDPOINTS.items())
        return details.unionByName(credits)

    def report(self) -> DataFrame:
        """Each movie of each run, and whether its details and credits were loaded."""
        flags = [F.bool_or(F.col("endpoint") == endpoint).alias(f"{endpoint}_loaded") for endpoint in ENDPOINTS]
        loaded = self.answered().groupBy("id").agg(*flags)
        return self.listings().join(loaded, "id", "left").select(
            F.col("loaded_at").alias("run_at"), "id", "title", "release_date", "popularity", "page",
            *[F.coalesce(f"{endpoint}_loaded", F.lit(False)).alias(f"{endpoint}_loaded") for endpoint in ENDPOINTS])

    # -- lookups that are asked for until they are answered --------------------------------------------

    def finish_lookups(self, ids: DataFrame, ask: Ask, max_tries: int = 3, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Ask for details and credits of every ``id`` until each has a usable answer, at most ``max_tries`` times.

        ``ask`` gets ``movie_id``, ``endpoint`` and ``attempt`` (from 1) and returns
        them with ``status_code``, ``body``, ``request_id`` and ``fetched_at``; a
        request that it leaves out had no answer.  Each round is stored, failures
        too, before the next one begins, and tries of earlier runs count.  Returns
        ``id``, ``endpoint``, ``tries``, ``loaded``, and the ``request_id`` and
        ``fetched_at`` of the usable answer.
        """
        endpoints = F.explode(F.array(*map(F.lit, ENDPOINTS))).alias("endpoint")
        wanted = ids.where("id IS NOT NULL").select("id").distinct().select("id", endpoints)
        stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
        for _ in range(max_tries):
            batches = Batches(self.ws, LOOKUPS)
            still_open = self._state(wanted).where(~F.col("loaded") & (F.col("tries") < max_tries))
            if still_open.isEmpty():
                break
            asked = still_open.select(F.col("id").alias("movie_id"), "endpoint", (F.col("tries") + 1).alias("attempt"))
            answers = ask(asked).select("movie_id", "endpoint", "attempt", "status_code", "body", "request_id", "fetched_at")
            stored = batches.append(asked.join(answers, ["movie_id", "endpoint", "attempt"], "left"), TRIES)
            self._append_lookups(batches, stored, stamp)
            batches.commit()
        return self._state(wanted)

    def _state(self, wanted: DataFrame) -> DataFrame:
        """Every wanted lookup with its tries so far and its first usable answer."""
        schema = StructType.fromDDL("movie_id long, endpoint string")
        tries = Batches(self.ws, LOOKUPS).read(TRIES, schema).groupBy(F.col("movie_id").alias("id"), "endpoint").agg(
            F.count(F.lit(1)).cast("int").alias("tries"))
        answers = self.answered().groupBy("id", "endpoint").agg(F.min(F.struct("fetched_at", "request_id")).alias("answer"))
        return wanted.join(tries, ["id", "endpoint"], "left").join(answers, ["id", "endpoint"], "left").select(
            "id", "endpoint", F.coalesce("tries", F.lit(0)).alias("tries"), F.col("answer").isNotNull().alias("loaded"),
            "answer.request_id", "answer.fetched_at")


def recorded(lookups: DataFrame) -> Ask:
    """An API that answers each attempt at a lookup with the next recorded answer, until they run out."""
    order = Window.partitionBy("movie_id", "endpoint").orderBy("fetched_at", "request_id")
    answers = lookups.withColumn("attempt", F.row_number().over(order))
    return lambda asked: asked.join(answers, ["movie_id", "endpoint", "attempt"])


# -- asking over the network ------------------------------------------------------------------------------

def network(transport, details_url: str, credits_url: str) -> Ask:
    """An API of two addresses that take a movie id; one call per lookup, made on the executors."""
    def ask(asked: DataFrame) -> DataFrame:
        url = F.when(F.col("endpoint") == "details", F.format_string(details_url, "movie_id")).otherwise(
            F.format_string(credits_url, "movie_id"))
        return fetch_urls(asked.withColumn("url", url), transport, "url").withColumnRenamed("status", "status_code").withColumns(
            {"request_id": F.lit(None).cast("long"), "fetched_at": F.current_timestamp()})

    return ask


def fetch_listing_pages(ws: Workspace, transport, url: str, max_pages: int = 5, release_from: str | None = None,
                        release_to: str | None = None, run_at: dt.datetime | None = None) -> DataFrame:
    """Ask for listing pages 1..max_pages by popularity in a release window and load them; returns the run's listings.

    A failed page loses only its own rows.
    """
    params = {"sort_by": "popularity.desc"}
    if release_from:
        params["primary_release_date.gte"] = release_from
    if release_to:
        params["primary_release_date.lte"] = release_to
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    # ids that differ between runs: microseconds and the page
    pages = ws.spark.range(1, max_pages + 1).select(F.col("id").cast("int").alias("page"), (
        F.unix_micros(F.lit(run_at).cast("timestamp")) * 1000 + F.col("id")).alias("request_id"))
    got = stamp_batch(fetch(pages, transport, url, {"page": "page"}, params, max_pages), run_at=F.lit(run_at).cast("timestamp"))
    extraction = MovieExtraction(ws)
    extraction.load_pages(got.withColumnRenamed("status", "status_code"))
    return extraction.listings().where(F.col("loaded_at") == F.lit(run_at)).select(*M.LISTINGS_SCHEMA.fieldNames())


# -- registered queries -----------------------------------------------------------------------------------

def load_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole extraction from recorded answers: what each movie of each run got."""
    extraction = MovieExtraction(Workspace.fresh(spark, "movies-api"))
    extraction.load_pages(scan_table(spark, folder, "movie_api_pages"))
    extraction.load_lookups(scan_table(spark, folder, "movie_api_lookups"), dt.datetime.now(dt.timezone.utc))
    return extraction.report()


def resume_query(spark: SparkSession, folder: str, max_tries: int = 3) -> DataFrame:
    """Tries and result of every detail and credit lookup of the listed movies, asked for until answered."""
    extraction = MovieExtraction(Workspace.fresh(spark, "movies-api-resume"))
    extraction.load_pages(scan_table(spark, folder, "movie_api_pages"))
    return extraction.finish_lookups(extraction.listings().select("id"), recorded(scan_table(spark, folder, "movie_api_lookups")),
                                     max_tries)


def listing_replay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows of every run, from the recorded page answers."""
    return listing_rows(scan_table(spark, folder, "movie_api_pages").withColumnRenamed("run_at", "loaded_at"))


def lookup_replay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Details and cast of every listed movie, from the recorded lookup answers."""
    listed = scan_table(spark, folder, "movie_listings").select(F.col("id").alias("movie_id")).distinct()
    return lookup_rows(scan_table(spark, folder, "movie_api_lookups").join(listed, "movie_id", "left_semi"))
