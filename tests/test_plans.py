from quarry.plans import movies_jobs, weather_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_per_load_is_limited_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan_of(movies_jobs.top_popular_query(spark, small))


def test_lookback_bounds_reach_the_scan(spark, small):
    p = plan_of(weather_jobs.lookback_query(spark, small))
    assert "GreaterThanOrEqual(time" in p and "LessThan(time" in p


def test_cast_changes_compare_loads_once(spark, small):
    assert plan_of(movies_jobs.cast_changes_query(spark, small)).count("Window ") == 1
