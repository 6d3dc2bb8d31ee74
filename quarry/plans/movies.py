"""Movie catalogue: paged listing loads and per-movie lookups -> staging -> star schema
and movie history.

Raw tables are append-only, one row per movie per load, each load stamped
with ``loaded_at``.  Staging keeps each movie's latest load; nested fields
(genres, cast) arrive as JSON text and are parsed with declared element
schemas inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from quarry.functions import (exact_mean_half_up, is_json_array, json_int, latest_of, parse_date, parse_json_array,
                              profit, roi_percentage, round_half_up, zero_to_null)
from quarry.operators.quality import Check, check_report, not_null, relationship, unique
from quarry.operators.relational import latest_per_key, tiebreak_order, top_k_per_group

LISTINGS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("title", StringType()),
    StructField("original_language", StringType()), StructField("original_title", StringType()),
    StructField("overview", StringType()), StructField("release_date", StringType()),
    StructField("popularity", DoubleType()), StructField("vote_count", LongType()),
    StructField("vote_average", DoubleType()), StructField("adult", BooleanType()),
    StructField("genre_ids", StringType()), StructField("page", IntegerType()),
    StructField("loaded_at", TimestampType()),
])
RAW_LISTING_COLUMNS = [c for c in LISTINGS_SCHEMA.fieldNames() if c != "page"]
DETAILS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("title", StringType()),
    StructField("release_date", StringType()), StructField("status", StringType()),
    StructField("runtime", LongType()), StructField("budget", LongType()),
    StructField("revenue", LongType()), StructField("genres", StringType()),
    StructField("ext_ref", StringType()), StructField("loaded_at", TimestampType()),
])
CREDITS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("cast", StringType()),
    StructField("loaded_at", TimestampType()),
])

# JSON elements: ids are read as text first, so 7 and "7" agree.
GENRE_ELEMENT = StructType([StructField("id", StringType()), StructField("name", StringType())])
CAST_ELEMENT = StructType([StructField("id", StringType()), StructField("name", StringType()),
                           StructField("character", StringType()), StructField("order", StringType())])

STG_MOVIES_COLUMNS = ["movie_id", "title", "language", "release_date", "popularity", "vote_count",
                      "vote_avg", "loaded_at"]
STG_DETAILS_COLUMNS = ["movie_id", "release_date", "title", "release_status", "runtime_minutes",
                       "budget", "revenue", "loaded_at"]
DIM_MOVIE_COLUMNS = ["movie_id", "title", "language", "release_date", "runtime_minutes",
                     "release_status", "popularity", "vote_avg", "updated_at"]
FACT_COLUMNS = ["movie_id", "budget", "revenue", "profit", "roi_percentage", "updated_at"]
CREDIT_COLUMNS = ["movie_id", "actor_id", "actor_name", "loaded_at"]
SNAPSHOT_CHECKS = ["popularity", "release_status", "release_date"]
SNAPSHOT_META = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


# -- raw landing ----------------------------------------------------------------------

def first_listing_per_load(listings: DataFrame) -> DataFrame:
    """Within each load, an id listed on several pages keeps its first (smallest) page."""
    return latest_per_key(listings, ["id", "loaded_at"],
                          [F.col("page").asc_nulls_last(), *tiebreak_order(listings, ["id", "loaded_at", "page"])])


def raw_movies(listings: DataFrame) -> DataFrame:
    """Listing rows as landed in the raw table: first occurrence per load, page dropped."""
    return first_listing_per_load(listings).select(*RAW_LISTING_COLUMNS)


# -- staging --------------------------------------------------------------------------

def listing_order(df: DataFrame) -> list[Column]:
    """Latest load first, smallest page within a load, then the remaining columns
    ascending (NULLs first) so that two different rows on one page pick the same row."""
    order = [F.col("loaded_at").desc_nulls_first()]
    if "page" in df.columns:
        order.append(F.col("page").asc_nulls_last())
    return order + tiebreak_order(df, ["id", "loaded_at", "page"])


def shape_movies(rows: DataFrame) -> DataFrame:
    """Typed staging columns of listing rows."""
    return rows.select(
        F.col("id").alias("movie_id"), "title", F.col("original_language").alias("language"),
        parse_date("release_date").alias("release_date"), "popularity",
        F.col("vote_count").cast("double").alias("vote_count"),
        round_half_up("vote_average", 1).alias("vote_avg"), "loaded_at")


def stg_movies(listings: DataFrame) -> DataFrame:
    """One row per movie from its latest listing load (smallest page within a load)."""
    return shape_movies(latest_per_key(listings, ["id"], listing_order(listings)))


def latest_details(details: DataFrame) -> DataFrame:
    """Latest detail lookup per id; ties by the remaining columns, NULLs first."""
    order = [F.col("loaded_at").desc_nulls_first(), *tiebreak_order(details, ["id", "loaded_at"])]
    return latest_per_key(details, ["id"], order)


def shape_details(rows: DataFrame) -> DataFrame:
    """Typed details staging: blank dates NULL, zeros as unknown."""
    return rows.select(
        F.col("id").alias("movie_id"), parse_date("release_date").alias("release_date"), "title",
        F.col("status").alias("release_status"),
        zero_to_null("runtime").alias("runtime_minutes"),
        zero_to_null("budget").alias("budget"), zero_to_null("revenue").alias("revenue"),
        "loaded_at")


def stg_movie_details(details: DataFrame) -> DataFrame:
    return shape_details(latest_details(details))


def latest_credits(credits: DataFrame) -> DataFrame:
    order = [F.col("loaded_at").desc_nulls_first(), *tiebreak_order(credits, ["id", "loaded_at"])]
    return latest_per_key(credits, ["id"], order)


def expand_cast(docs: DataFrame) -> DataFrame:
    """One row per cast element of each credits document; malformed text fails the job."""
    exploded = docs.select("id", "loaded_at",
                           F.explode(parse_json_array("cast", CAST_ELEMENT, strict=True)).alias("e"))
    return exploded.select(F.col("id").alias("movie_id"), json_int(F.col("e.id")).alias("actor_id"),
                           F.col("e.name").alias("actor_name"), "loaded_at")


def stg_movie_credits(credits: DataFrame) -> DataFrame:
    """Each movie's latest credits document, one row per cast entry (duplicates kept)."""
    return expand_cast(latest_credits(credits))


# -- marts ------------------------------------------------------------------------------

def dim_movie(movies: DataFrame, details: DataFrame) -> DataFrame:
    """Listing fields plus runtime and status from details; stamped with the later load."""
    d = details.select("movie_id", "runtime_minutes", "release_status",
                       F.col("loaded_at").alias("__d_loaded"))
    j = movies.join(d, "movie_id", "left")
    return j.select("movie_id", "title", "language", "release_date", "runtime_minutes",
                    "release_status", "popularity", "vote_avg",
                    latest_of("loaded_at", "__d_loaded").alias("updated_at"))


def fact_movie_financials(details: DataFrame) -> DataFrame:
    """Budget, revenue, profit and return on investment per movie."""
    return details.select("movie_id", "budget", "revenue",
                          profit("revenue", "budget").alias("profit"),
                          roi_percentage("revenue", "budget").alias("roi_percentage"),
                          F.col("loaded_at").alias("updated_at"))


def dim_actors(credits_stg: DataFrame) -> DataFrame:
    return credits_stg.select("actor_id", "actor_name").distinct()


def genre_elements(details: DataFrame) -> DataFrame:
    """Genre elements of detail rows whose genres text is a valid JSON array."""
    ok = details.where(F.coalesce(is_json_array("genres"), F.lit(False)))
    e = ok.select("id", "loaded_at",
                  F.explode(parse_json_array("genres", GENRE_ELEMENT, strict=False)).alias("g"))
    return e.select("id", "loaded_at", json_int(F.col("g.id"), "int").alias("genre_id"),
                    F.col("g.name").alias("genre_name"))


def dim_genres(details: DataFrame) -> DataFrame:
    """Distinct genre id and name pairs over every raw detail load."""
    return genre_elements(details).select("genre_id", "genre_name").distinct()


def genre_quarantine(details: DataFrame) -> DataFrame:
    """Detail rows whose genres text is not a valid JSON array."""
    return details.where(F.col("genres").isNotNull() & ~is_json_array("genres")).select(
        "id", "loaded_at", "genres")


def bridge_movie_genre(details: DataFrame) -> DataFrame:
    """Movie-to-genre pairs from each movie's latest detail load, without repeats."""
    e = genre_elements(latest_details(details))
    return (e.where(F.col("genre_id").isNotNull())
             .select(F.col("id").alias("movie_id"), "genre_id").distinct())


def mart_checks(dim: DataFrame, fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Declared key checks on the movie marts."""
    return check_report({"dim_movie": dim, "fact_movie_financials": fact, "dim_genres": genres}, [
        Check("unique_dim_movie_movie_id", "dim_movie", "movie_id", unique()),
        Check("not_null_dim_movie_movie_id", "dim_movie", "movie_id", not_null()),
        Check("unique_fact_movie_financials_movie_id", "fact_movie_financials", "movie_id", unique()),
        Check("not_null_fact_movie_financials_movie_id", "fact_movie_financials", "movie_id", not_null()),
        Check("relationship_fact_movie_financials_movie_id", "fact_movie_financials", "movie_id",
              relationship("dim_movie", "movie_id")),
        Check("unique_dim_genres_genre_id", "dim_genres", "genre_id", unique()),
        Check("not_null_dim_genres_genre_id", "dim_genres", "genre_id", not_null()),
    ])


def name_conflicts(actors: DataFrame, genres: DataFrame) -> DataFrame:
    """Actor and genre ids carrying more than one distinct name, one row per spelling."""
    both = (actors.select(F.lit("actor").alias("dimension"), F.col("actor_id").cast("bigint").alias("id"),
                          F.col("actor_name").alias("name"))
            .unionByName(genres.select(F.lit("genre").alias("dimension"),
                                       F.col("genre_id").cast("bigint").alias("id"),
                                       F.col("genre_name").alias("name"))))
    named = both.where(F.col("id").isNotNull() & F.col("name").isNotNull()).distinct()
    names = F.count(F.lit(1)).over(Window.partitionBy("dimension", "id"))
    return named.withColumn("names", names).where(F.col("names") >= 2)


# -- reports ---------------------------------------------------------------------------------

def top_popular_per_load(listings: DataFrame, k: int = 100) -> DataFrame:
    """The k most popular movies of each load (popularity desc, id asc), ranked 1..k.

    The rank filter is planned as a WindowGroupLimit before the shuffle, so
    each task sends at most k rows per load however large a load is.
    """
    first = first_listing_per_load(listings)
    ranked = top_k_per_group(first, ["loaded_at"],
                             [F.col("popularity").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("loaded_at", F.col("rank").cast("int").alias("rank"),
                         F.col("id").alias("movie_id"), "title", "popularity")


def released_between(stg: DataFrame, start, end) -> DataFrame:
    return stg.where(F.col("release_date").between(F.lit(start), F.lit(end)))


def without_details(stg: DataFrame, details: DataFrame) -> DataFrame:
    ids = details.select(F.col("id").alias("movie_id")).where("movie_id IS NOT NULL")
    return stg.join(ids, "movie_id", "left_anti").select("movie_id", "title", "loaded_at")


def cast_changes(credits: DataFrame) -> DataFrame:
    """Actors added to or dropped from each movie's cast between consecutive loads."""
    parsed = parse_json_array("cast", CAST_ELEMENT, strict=False)
    ids = F.array_distinct(F.array_compact(F.transform(
        F.coalesce(parsed, F.array().cast("array<struct<id:string,name:string,character:string,order:string>>")),
        lambda e: json_int(e["id"]))))
    docs = credits.select("id", "loaded_at", ids.alias("ids"))
    w = Window.partitionBy("id").orderBy("loaded_at")
    docs = docs.withColumn("prev", F.lag("ids").over(w)).withColumn("k", F.row_number().over(w))

    def changed(these: str, others: str, change: str) -> Column:
        return F.transform(F.array_except(these, others), lambda actor: F.struct(actor.alias("actor_id"), F.lit(change).alias("change")))

    changes = [changed("ids", "prev", "added"), changed("prev", "ids", "removed")]
    return docs.where(F.col("k") > 1).select(F.col("id").alias("movie_id"), "loaded_at", F.inline(F.concat(*changes)))


def genre_performance(bridge: DataFrame, dim: DataFrame, fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Movies, money and return on investment per genre and release year.

    A movie counts in full in each of its genres; sums cover movies with both
    budget and revenue.
    """
    priced = F.col("budget").isNotNull() & F.col("revenue").isNotNull()
    movies = dim.select("movie_id", F.year("release_date").alias("release_year")).join(
        fact.select("movie_id", "budget", "revenue"), "movie_id", "left")
    budget, revenue = (F.sum(F.when(priced, F.col(c).cast("decimal(28,0)"))) for c in ("budget", "revenue"))
    sums = bridge.join(movies, "movie_id").groupBy("genre_id", "release_year").agg(
        F.count(F.lit(1)).alias("movies"), F.count_if(priced).alias("priced_movies"),
        budget.alias("budget"), revenue.alias("revenue"))
    names = genres.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))
    gain = (F.col("revenue") - F.col("budget")).cast("decimal(38,0)")
    roi = F.when(F.col("budget") > 0, (exact_mean_half_up(gain * 10000, "budget") / 100).cast("decimal(38,2)"))
    return sums.join(names, "genre_id", "left").select(
        "genre_id", "release_year", "genre_name", "movies", "priced_movies", "budget", "revenue",
        gain.alias("profit"), roi.alias("roi_percentage"))


def changes_between(history: DataFrame, start, end) -> DataFrame:
    """Movies that are new at ``end`` or whose versions at the two instants differ in a versioned column.

    One pass over the history: each movie's version at either instant is picked while grouping.
    """
    live = lambda t: (F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t)))
    version = F.struct("title", *SNAPSHOT_CHECKS)
    both = history.where(live(start) | live(end)).groupBy("movie_id").agg(
        F.any_value(F.when(live(start), version), ignoreNulls=True).alias("old"),
        F.any_value(F.when(live(end), version), ignoreNulls=True).alias("new"))
    checked = lambda v: F.struct(*[F.col(f"{v}.{c}") for c in SNAPSHOT_CHECKS])
    changed = F.col("old").isNull() | ~checked("old").eqNullSafe(checked("new"))
    return both.where(F.col("new").isNotNull() & changed).select(
        "movie_id", F.col("old").isNull().alias("is_new"), "new.title",
        *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in ("popularity", "release_status", "release_date") for v in ("old", "new")])
