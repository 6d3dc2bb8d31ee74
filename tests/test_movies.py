import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans import movies as M, movies_jobs as J, movies_sql as S
from quarry.sinks import Workspace
from conftest import duck_rows, rows


@pytest.mark.parametrize("job,sql", [
    (J.stg_movies_query, S.STAGED_MOVIES_SQL),
    (J.stg_details_query, S.STAGED_DETAILS_SQL),
    (J.stg_credits_query, S.STAGED_CREDITS_SQL),
    (J.dim_movie_query, S.MOVIE_DIMENSION_SQL),
    (J.fact_query, S.FINANCIALS_SQL),
    (J.dim_genres_query, S.GENRES_SQL),
    (J.bridge_query, S.BRIDGE_SQL),
    (J.top_popular_query, S.TOP_POPULAR_SQL),
    (J.cast_changes_query, S.CAST_CHANGES_SQL),
    (J.name_conflicts_query, S.NAME_CONFLICTS_SQL),
    (J.high_water_marks_query, S.HIGH_WATER_MARKS_SQL),
])
def test_matches_reference_sql(spark, small, job, sql):
    assert rows(job(spark, small)) == duck_rows(small, sql)


def test_genres_quarantine_instead_of_failing(spark):
    # made-up lookups: one malformed (truncated) genres text, one object, one quoted id
    df = spark.createDataFrame([
        (1, "T", "2026-01-01", "Released", 90, 10, 20, '[{"id": 18, "name": "Drama"}]', None,
         dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
        (2, "T", "", "Released", 0, 0, 0, '[{"id": 18, "name": "Dra', None,
         dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
        (3, "T", None, "Rumored", 0, 0, 0, '{"id": 1}', None,
         dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
        (4, "T", None, "Rumored", 0, 0, 0, '[{"id": "18", "name": "Drama"}]', None,
         dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
    ], M.DETAILS_SCHEMA)
    assert sorted(r["id"] for r in M.genre_quarantine(df).collect()) == [2, 3]
    assert [tuple(r) for r in M.dim_genres(df).collect()] == [(18, "Drama")]
    assert sorted(tuple(r) for r in M.bridge_movie_genre(df).collect()) == [(1, 18), (4, 18)]


def test_malformed_cast_fails(spark):
    df = spark.createDataFrame([(1, '[{"id": 1, "name": "A"', dt.datetime(2026, 1, 1))],
                               "id bigint, cast string, loaded_at timestamp")
    with pytest.raises(Exception):
        M.stg_movie_credits(df).collect()


def test_incremental_runs_equal_full_rebuild(spark, small):
    listings, details = J._listings(spark, small), J._details(spark, small)
    t = J.MovieTargets(Workspace.fresh(spark, "test-movies-inc"), buckets=4)
    stamps = J.load_stamps(listings)
    for stamp in stamps[:3] + [stamps[1], stamps[-1]]:  # a replayed run, then catch up
        as_of = stamp + J.LOOKUP_DELAY
        m = t.run_movies(J._upto(listings, as_of))
        d = t.run_details(J._upto(details, as_of))
        t.run_dim(J._touched(m, d))
        t.run_fact(d)
    assert rows(t.movies.read()) == duck_rows(small, S.STAGED_MOVIES_SQL)
    assert rows(t.details.read()) == duck_rows(small, S.INCREMENTAL_DETAILS_SQL)
    assert rows(t.dim.read()) == duck_rows(small, S.INCREMENTAL_DIMENSION_SQL)
    assert rows(t.fact.read()) == duck_rows(small, S.INCREMENTAL_FINANCIALS_SQL)


def test_loads_close_together_are_seen_by_one_run(spark, small):
    """Two listing loads half an hour apart both lie before the first run after them."""
    first = J._listings(spark, small).where("id IS NOT NULL").orderBy("loaded_at", "id").limit(1)
    later = first.withColumn("loaded_at", F.expr("loaded_at + INTERVAL 30 MINUTES")).withColumn("popularity", F.col("popularity") + 1)
    details = J._details(spark, small).limit(0)
    history = J.movie_history(first.unionByName(later), details).collect()
    assert len(history) == 1 and history[0].popularity == later.first().popularity


def test_second_refresh_changes_nothing(spark, small):
    ws = Workspace.fresh(spark, "refresh-twice")
    tables = ["raw/raw_movies", "raw/raw_movie_details", "raw/raw_movie_credits", J.STG_MOVIES, J.STG_CREDITS, J.FACT, J.HISTORY,
              "marts/dim_genres", "checks/movies"]
    sources = J._listings(spark, small), J._details(spark, small), J._credits(spark, small)
    assert rows(J.refresh(ws, *sources)) == duck_rows(small, S.MOVIE_DIMENSION_SQL)
    before = [rows(ws.read(t)) for t in tables]
    J.refresh(ws, *sources)
    assert [rows(ws.read(t)) for t in tables] == before


def test_stored_snapshots_equal_replayed_history(spark, small):
    """One stored run after each of three loads; an older run is refused and a repeated one changes nothing."""
    history = J.stored_history(Workspace.fresh(spark, "movie-snapshots"))
    listings, details = J._listings(spark, small), J._details(spark, small)
    stamps = J.load_stamps(listings)[:3]
    listings = J._upto(listings, stamps[-1])
    runs = [stamp + J.LOOKUP_DELAY for stamp in stamps]
    for as_of in [*runs, runs[-1]]:
        current = M.dim_movie(M.stg_movies(J._upto(listings, as_of)), M.stg_movie_details(J._upto(details, as_of)))
        history.run(current, as_of.astimezone(dt.timezone.utc))
    assert rows(history.read()) == rows(J.movie_history(listings, details))
    with pytest.raises(ValueError, match="older"):
        history.run(current, runs[0].astimezone(dt.timezone.utc))


def test_a_cast_run_reads_only_days_since_the_last(spark, tmp_path, monkeypatch):
    """Three loads on three days; the second cast has lost an actor, whose row stays."""
    for table, schema in (("movie_listings", M.LISTINGS_SCHEMA), ("movie_credits", M.CREDITS_SCHEMA)):
        cast = """concat('[{"id": 1, "name": "A', id, '"}', if(id = 0, ', {"id": 2, "name": "B"}]', ']'))"""
        given = {"id": "7L", "cast": cast, "loaded_at": "timestamp '2026-01-01 23:30:00Z' + make_interval(0, 0, 0, int(id))"}
        spark.range(3).selectExpr(*[f"cast({given.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema]
                                  ).write.parquet(str(tmp_path / f"{table}.parquet"))
    read, run = [], J.MovieTargets.run_credits
    monkeypatch.setattr(J.MovieTargets, "run_credits", lambda t, rows: (read.append(rows), run(t, rows)))
    found = J.stg_credits_incremental_query(spark, str(tmp_path))
    assert sorted((r.movie_id, r.actor_id, r.actor_name) for r in found.collect()) == [(7, 1, "A2"), (7, 2, "B")]
    # a lookup may come an hour after its listing, so a run starts with the day of the newest row it has
    assert [rows.count() for rows in read] == [1, 2, 2]
