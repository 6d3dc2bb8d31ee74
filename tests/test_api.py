"""API answers: requests on executors, landing, and parsing.  All answers here are made up for the test."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from quarry.plans import api_failures, movies_api, weather_jobs
from quarry.sinks import Workspace
from quarry.sources.listings import listing_source

# executors can't import test modules: send the functions below by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def movie_api(url, params):
    """Page 2 fails; movie 3 has no details; movie 4's credits are cut off."""
    if "page" in params:
        movies = {1: [1, 2], 3: [3, 4]}.get(int(params["page"]), [])
        body = {"results": [{"id": i, "title": f"M{i}", "genre_ids": [7], "release_date": None} for i in movies]}
        return (500, "") if int(params["page"]) == 2 else (200, json.dumps(body))
    movie, credits = int(url.split("/")[1]), url.endswith("credits")
    if credits:
        text = json.dumps({"cast": [{"id": 9, "name": "A", "character": None, "order": 0}]})
        return 200, text[:20] if movie == 4 else text
    return (404, "") if movie == 3 else (200, json.dumps({"title": f"M{movie}", "genres": [{"id": 7, "name": None}], "runtime": 90}))


def weather_api(url, params):
    """Two hours a day; the second station's request fails."""
    if float(params["latitude"]) > 50:
        return 503, ""
    hours = [f"2026-01-0{d}T0{h}:00" for d in range(1, 6) for h in (1, 2)]
    return 200, json.dumps({"hourly": {"time": hours, "temperature_2m": [1.5] * 10, "relative_humidity_2m": [50] * 10,
                                       "wind_speed_10m": [2.0] * 10}})


def test_failed_page_and_lookups_drop_only_their_rows(spark):
    extraction = movies_api.MovieExtraction(Workspace.fresh(spark, "test-movie-api"))
    listed = movies_api.fetch_listing_pages(extraction.ws, movie_api, "list", max_pages=4)
    assert sorted((r.id, r.page, r.genre_ids) for r in listed.collect()) == [(1, 1, "[7]"), (2, 1, "[7]"), (3, 3, "[7]"), (4, 3, "[7]")]
    api = movies_api.network(movie_api, "movie/%d", "movie/%d/credits")
    ends = {(r.id, r.endpoint): (r.tries, r.loaded) for r in extraction.finish_lookups(listed, api, max_tries=2).collect()}
    assert ends == {(i, e): (1, True) for i in range(1, 5) for e in ("details", "credits")} | {
        (3, "details"): (2, False), (4, "credits"): (2, False)}
    assert sorted((r.id, r.details_loaded, r.credits_loaded) for r in extraction.report().collect()) == [
        (1, True, True), (2, True, True), (3, False, True), (4, True, False)]


def test_data_source_gives_the_fetched_listings(spark):
    spark.dataSource.register(listing_source(movie_api, movies_api.M.LISTINGS_SCHEMA))
    fetched = movies_api.fetch_listing_pages(Workspace.fresh(spark, "test-source"), movie_api, "list", max_pages=4)
    for step in (1, 3):
        read = spark.read.format("movie_listings").options(url="list", pages=4, pages_per_task=step).load()
        assert read.schema == fetched.schema and read.rdd.getNumPartitions() == -(-4 // step)
        assert sorted(map(str, read.drop("loaded_at").collect())) == sorted(map(str, fetched.drop("loaded_at").collect()))


def test_later_runs_ask_only_for_what_failed(spark, tmp_path):
    """The API notes every call; movie 2's details work from the second attempt on."""
    calls = tmp_path / "calls"

    def api(url, params):
        with open(calls, "a") as log:
            log.write(url + "\n")
        tries = open(calls).read().split("\n").count(url)
        return (500, "") if url in ("d/3", "c/3") or url == "d/2" and tries < 2 else (200, '{"title": "M"}')

    extraction = movies_api.MovieExtraction(Workspace.fresh(spark, "test-resume"))
    ids, ask = spark.range(1, 4), movies_api.network(api, "d/%d", "c/%d")
    for most, seen in ((1, 6), (1, 6), (2, 9), (4, 13), (4, 13)):
        ends = {(r.id, r.endpoint): (r.tries, r.loaded) for r in extraction.finish_lookups(ids, ask, max_tries=most).collect()}
        assert len(open(calls).read().split()) == seen
    assert ends[2, "details"] == (2, True) and ends[3, "details"] == ends[3, "credits"] == (4, False) and ends[1, "credits"] == (1, True)


def at(hour):
    return dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)


def page(request_id, run, number, ids, status=200):
    body = json.dumps({"results": [{"id": i, "title": f"{i} on {request_id}", "popularity": 1.5} for i in ids]})
    return request_id, at(run), number, status, body


PAGES = [page(1, 1, 2, [7, 8]), page(2, 1, 1, [9, None, 7]), page(3, 2, 1, [7, 7]), page(4, 2, 2, [8], 500), page(5, 3, 1, []),
         (6, at(3), 2, 200, None)]
LOOKUPS = [(1, 7, "details", 200, at(5), '{"title": "T"}'), (2, 7, "credits", 200, at(5), '{"cast": []} x'),
           (3, 8, "details", 404, at(5), '{"title": "T"}'), (4, 8, "credits", 200, at(5), "{}"), (5, 8, "credits", 200, at(6), '{"id": 8}')]
PAGE_SCHEMA = "request_id long, run_at timestamp, page int, status_code int, body string"
LOOKUP_SCHEMA = "request_id long, movie_id long, endpoint string, status_code int, fetched_at timestamp, body string"


def test_extraction_loads_every_answer_once(spark):
    """The same answers in one load, in two halves, and again give the same rows."""
    pages, lookups = spark.createDataFrame(PAGES, PAGE_SCHEMA), spark.createDataFrame(LOOKUPS, LOOKUP_SCHEMA)
    expected = [(1, 7, "7 on 2", 1, True, False), (1, 8, "8 on 1", 2, False, True), (1, 9, "9 on 2", 1, False, False),
                (2, 7, "7 on 3", 1, True, False)]
    for steps in (["true"], ["request_id % 2 = 1", "true", "true"]):
        extraction = movies_api.MovieExtraction(Workspace.fresh(spark, "test-extraction"))
        for step in steps:
            extraction.load_pages(pages.where(step))
            extraction.load_lookups(lookups.where(step), at(9))
        got = [(r.run_at.astimezone(dt.timezone.utc).hour, r.id, r.title, r.page, r.details_loaded, r.credits_loaded)
               for r in extraction.report().collect()]
        assert sorted(got) == expected
        assert spark.read.parquet(extraction.ws.path(movies_api.RAW_MOVIES)).count() == 6
        assert spark.read.parquet(extraction.ws.path(movies_api.RAW_CREDITS)).count() == 1


def test_stopped_load_is_made_good(spark):
    extraction = movies_api.MovieExtraction(Workspace.fresh(spark, "test-stopped"))
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    # as after a stop before the commit: rows in the next batch of both tables
    batches = movies_api.Batches(extraction.ws, movies_api.PAGES)
    stored = batches.append(pages.where("request_id = 3"), movies_api.PAGES)
    batches.append(movies_api.listing_rows(stored.withColumnRenamed("run_at", "loaded_at"), ("request_id",)), movies_api.RAW_MOVIES)
    assert extraction.report().count() == 0
    extraction.load_pages(pages)
    assert extraction.report().count() == 4


def test_extraction_without_answers(spark):
    extraction = movies_api.MovieExtraction(Workspace.fresh(spark, "test-no-answers"))
    extraction.load_pages(spark.createDataFrame([], PAGE_SCHEMA))
    extraction.load_lookups(spark.createDataFrame([], LOOKUP_SCHEMA), at(9))
    assert extraction.report().count() == 0
    assert extraction.finish_lookups(extraction.listings(), movies_api.recorded(spark.createDataFrame([], LOOKUP_SCHEMA))).count() == 0


def parsed(text):
    """A body that is a whole JSON object, or None."""
    try:
        body = json.loads(text or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def test_extraction_of_the_recorded_answers(spark, small):
    """What each movie of each run got, worked out in plain Python."""
    loaded = {(r.movie_id, r.endpoint) for r in spark.read.parquet(f"{small}/movie_api_lookups.parquet").collect()
              if r.status_code == 200 and parsed(r.body)}
    expected = {}
    for r in spark.read.parquet(f"{small}/movie_api_pages.parquet").sort("run_at", "page", "request_id").collect():
        for m in (parsed(r.body) or {}).get("results") or [] if r.status_code == 200 else []:
            expected.setdefault((r.run_at, m["id"]), (m.get("title"), m.get("release_date"), m["popularity"], r.page,
                                                      (m["id"], "details") in loaded, (m["id"], "credits") in loaded))
    got = {(r.run_at, r.id): tuple(r)[2:] for r in movies_api.load_query(spark, small).collect()}
    assert got == expected and got


def test_recorded_lookups_are_tried_in_order(spark, small):
    """Tries and answers of the recorded tables, worked out in plain Python."""
    listed = {r.id for r in movies_api.listing_replay_query(spark, small).select("id").distinct().collect()} - {None}
    answers = {}
    for r in spark.read.parquet(f"{small}/movie_api_lookups.parquet").sort("fetched_at", "request_id").collect():
        answers.setdefault((r.movie_id, r.endpoint), []).append(r)

    expected = []
    for key in ((i, e) for i in listed for e in ("details", "credits")):
        good = next(((n, r.request_id) for n, r in enumerate(answers.get(key, [])[:3], 1) if r.status_code == 200 and parsed(r.body)), None)
        expected.append((*key, *((good[0], True, good[1]) if good else (3, False, None))))
    got = [(r.id, r.endpoint, r.tries, r.loaded, r.request_id) for r in movies_api.resume_query(spark, small).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_bodies_that_only_look_like_json(spark):
    bodies = ['{"a":1}', '{"a":1} x', "{'a':1}", "{}", None, "[1]", '{"a":1},{"b":2}', '{"a":1}] x [{"b":2}']
    lookups = spark.createDataFrame([(i, i, "details", 200, at(1), b) for i, b in enumerate(bodies)], LOOKUP_SCHEMA)
    weather = spark.createDataFrame([], weather_jobs.W.RESPONSES_SCHEMA)
    # two runs within a millisecond are two targets
    pages = spark.createDataFrame([(i, at(1) + dt.timedelta(microseconds=i), 1, 500 + i, "{}") for i in (1, 2)]
                                  + [(3, at(1) + dt.timedelta(microseconds=1), 1, 200, "{}")], PAGE_SCHEMA)
    found = {(r.source, r.request_id): (r.reason, r.recovered) for r in api_failures.failed_requests(weather, pages, lookups).collect()}
    assert found == {("movie_lookup", i): ("empty" if i in (3, 4) else "malformed", False) for i in range(1, 8)} | {
        ("movie_page", 1): ("status", True), ("movie_page", 2): ("status", False)}


def test_station_readings_keep_the_date_range(spark):
    stations = spark.createDataFrame([("A", 10.0, 1.0), ("B", 60.0, 1.0), ("C", None, None)], "station_id string, lat double, lon double")
    rows = weather_jobs.fetch_station_readings(Workspace.fresh(spark, "test-weather-api"), stations, weather_api, "w",
                                               dt.date(2026, 1, 2), dt.date(2026, 1, 3)).collect()
    assert sorted((r.station_id, str(r.time)) for r in rows) == [
        ("A", f"2026-01-0{d} 0{h}:00:00") for d in (2, 3) for h in (1, 2)]


def test_recorded_answers_give_listed_movies(spark, small):
    pages = movies_api.listing_replay_query(spark, small)
    assert pages.where("id IS NULL OR loaded_at IS NULL").isEmpty() and pages.count() > 0
    movies = movies_api.lookup_replay_query(spark, small)
    assert movies.groupBy("movie_id").count().where("count > 1").isEmpty()
    assert movies.where(F.col("cast").isNotNull()).count() > 0
