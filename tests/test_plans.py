"""Plan checks: no row-at-a-time Python, no Cartesian products, and
order-dependent operators that give the same answer under any partitioning."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import head_and_tail
from quarry.jobs import all_jobs
from quarry.plans import businesses, court, tickets
from quarry.sources.tables import read_table

_WRITES = {
    "court_star_load", "court_outcome_rollup", "show_episodes_flatten", "show_premiere_date", "business_reviews_flatten",
    "ticket_sales_load", "movie_recommendations", "movies_liked_together", "trader_ranks",
}


def _jobs():
    return [pytest.param(fn, id=name) for name, fn in sorted(all_jobs().items()) if name not in _WRITES]


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_stays_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_order_dependent_jobs_ignore_partitioning(spark, sf01):
    sales = read_table(spark, sf01, "ticket_sales")
    events = read_table(spark, sf01, "ticket_events")
    movies_df = read_table(spark, sf01, "movies")
    for n in (1, 13):
        _same(tickets.top_sellers(sales.repartition(n)), tickets.top_sellers(sales))
        _same(tickets.top_venues(events.repartition(n)), tickets.top_venues(events))
        _same(head_and_tail(movies_df.repartition(n), "movieId", 5), head_and_tail(movies_df, "movieId", 5))


def test_keys_and_latest_rows_ignore_partitioning(spark, sf01):
    cases = read_table(spark, sf01, "case_records")
    searches = read_table(spark, sf01, "search_payloads")
    for n in (1, 11):
        _same(court.judge_keys(cases.repartition(n, F.col("judge_name"))), court.judge_keys(cases))
        _same(
            businesses.latest_listings(businesses.search_listings(searches.repartition(n))),
            businesses.latest_listings(businesses.search_listings(searches)),
        )


def test_top_one_breaks_ties_by_smaller_key(spark):
    rows = [(i, v) for i, v in enumerate(["a"] * 3 + ["b"] * 3 + ["c"])]
    ids = {"a": 1, "b": 2, "c": 3}
    events = spark.createDataFrame([(i, ids[v]) for i, v in rows], "event_id long, venue_id long")
    for n in (1, 3, 7):
        top = tickets.top_venues(events.repartition(n), k=1).collect()
        assert [(r.venue_id, r.events_hosted) for r in top] == [(1, 3)]


def test_jobs_leave_session_settings_alone(spark, sf001):
    def settings():
        rows = spark.sql("SET").collect()
        return {r.key: r.value for r in rows}

    before = settings()
    jobs = all_jobs()
    for name in ("court_star_load", "movie_rating_profile", "votes_daily_share", "approx_most_rated_movies",
                 "judge_outcome_profile", "show_episodes_flatten"):
        jobs[name](spark, sf001).count()
    assert settings() == before
