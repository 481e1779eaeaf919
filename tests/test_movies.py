import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans import movies
from quarry.sources.tables import SCHEMAS, read_table
from tests.support import assert_same, duck

CASES = [
    ("movie_rating_profile", "MOVIE_RATING_PROFILE_SQL"),
    ("controversial_movies", "CONTROVERSIAL_MOVIES_SQL"),
    ("most_rated_movie_history", "MOST_RATED_MOVIE_HISTORY_SQL"),
    ("title_match_history", "TITLE_MATCH_HISTORY_SQL"),
    ("movie_table_profile", "MOVIE_TABLE_PROFILE_SQL"),
    ("movies_head_tail", "MOVIES_HEAD_TAIL_SQL"),
    ("rating_time_range", "RATING_TIME_RANGE_SQL"),
    ("genre_rating_summary", "GENRE_RATING_SUMMARY_SQL"),
    ("movie_monthly_ratings", "MOVIE_MONTHLY_RATINGS_SQL"),
    ("rating_orphans", "RATING_ORPHANS_SQL"),
    ("movie_rating_drift", "MOVIE_RATING_DRIFT_SQL"),
    ("rating_user_activity", "RATING_USER_ACTIVITY_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, sf01, odd, job, sql):
    for base in (sf01, odd):
        assert_same(getattr(movies, job)(spark, base), duck(base), getattr(movies, sql))


def test_nan_is_missing_in_stats(spark):
    rows = [(1, 7, 1.0, 10), (2, 7, float("nan"), 11), (3, 7, None, 12)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    r = movies.rating_stats(df).collect()[0]
    assert (r.rating_count, r.rating_mean, r.rating_std) == (1, 1.0, None)


def test_genre_summary_on_odd_rows(spark):
    nan = float("nan")
    listed = [
        (1, "A", "Drama|War|Drama"), (2, "B", "War"), (3, "C", "Noir"), (4, "D", None), (None, "E", "Drama"),
        (5, "F", "Short"), (5, "F", "Short"),  # a movie stored twice counts twice
    ]
    ratings = [
        (7, 1, 4.0, 10), (7, 1, 4.0, 10), (7, 1, 4.0, 11), (8, 1, 1.0, 10), (7, 2, 2.0, 10), (None, 2, 5.0, 10),
        (9, 1, nan, 10), (9, 2, None, 10), (7, 3, nan, 10), (7, 4, 3.0, 10), (7, 5, 3.0, 10), (7, 6, 3.0, 10), (7, None, 3.0, 10),
    ]

    def summary(listed, ratings):
        frames = spark.createDataFrame(listed, SCHEMAS["movies"]), spark.createDataFrame(ratings, SCHEMAS["ratings"])
        return [tuple(r) for r in movies.genre_summary(*frames).orderBy("genre").collect()]

    assert summary(listed, ratings) == [
        ("Drama", 2, 3, 3.0, 2), ("Noir", 1, 0, None, 0), ("Short", 2, 2, 3.0, 1), ("War", 2, 5, 3.2, 2),
    ]
    assert summary(listed[:1], []) == [("Drama", 1, 0, None, 0), ("War", 1, 0, None, 0)]
    assert summary([], ratings) == []


def test_genre_summary_shuffles_raters_without_sums(spark, sf001):
    plan = movies.genre_rating_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    per_rater = [found for keys, found in re.findall(r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*?)\]", plan) if "userId" in keys]
    assert per_rater and not any(per_rater)


def test_epoch_zero_is_midnight_whatever_the_zone(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0)], "userId long, movieId long, rating double, timestamp long")
    r = movies.review_time_range(df).collect()[0]
    assert str(r.min_review_dt) == "1970-01-01 00:00:00"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, which):
    base = request.getfixturevalue(which)
    est = {r.movieId: r for r in movies.approx_rating_quantiles(spark, base).collect()}
    known = movies.known_ratings(read_table(spark, base, "ratings")).groupBy("movieId").agg(
        F.sort_array(F.collect_list("rating")).alias("v")).collect()
    checked = 0
    for row in known:
        vals = row.v
        n = len(vals)
        if n < 10:
            assert row.movieId not in est
            continue
        got = est[row.movieId]
        assert got.rating_count == n
        for p, q in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(p * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(pos - target) <= 0.01 * n + 1e-9 for pos in ok), (row.movieId, p, q)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_most_rated_movies_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    ratings = read_table(spark, base, "ratings")
    n = ratings.count()
    exact = {r.movieId: r["count"] for r in ratings.groupBy("movieId").count().collect()}
    got = {r.movieId: r.count_estimate for r in movies.approx_most_rated_movies(spark, base).collect()}
    assert 0 < len(got) <= 10
    for m, c in exact.items():
        if c > n / 10:
            assert m in got
        if c < n / 20:
            assert m not in got
    for m, est in got.items():
        assert exact[m] - 0.001 * n <= est <= exact[m]


def test_bins_ignore_movies_below_the_minimum(spark):
    # made-up ratings: movies 1-3 have 10 ratings each, movie 4 only 9 with an extreme mean
    rows = []
    for movie, value in ((1, 1.0), (2, 3.0), (3, 5.0)):
        rows += [(u, movie, value if u % 2 else value - 0.5, u) for u in range(10)]
    rows += [(u, 4, 0.5, u) for u in range(9)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    movie_list = spark.createDataFrame([(m, f"M{m}", "Drama") for m in (1, 2, 3, 4)], "movieId long, title string, genres string")
    got = {r.movieId: r.rating_group for r in movies.rating_profile(movie_list, ratings).collect()}
    assert got == {1: "bad", 2: "fine", 3: "good"}


def test_recommendations_are_the_best_unseen_movies(spark):
    rng = np.random.default_rng(4)
    listed = spark.createDataFrame([(i, "t", "g") for i in range(14)], "movieId long, title string, genres string")
    rows = [(int(u), int(m), float(rng.integers(1, 6)), 0) for u in range(12) for m in rng.choice(16, u + 1, replace=False)]
    rows += [(0, 3, float("nan"), 0), (50, 2, float("nan"), 0), rows[5]]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    model = movies.learn_ratings(movies.known_ratings(ratings))
    effect = {r.movieId: r.movie_effect for r in model.movies.collect() if r.movieId < 14}
    got = {}
    for r in movies.recommend(listed, ratings, k=5).orderBy("userId", "rank").collect():
        got.setdefault(r.userId, []).append((r.rank, r.movieId))
    for user in range(12):
        seen = {m for u, m, _, _ in rows if u == user}
        best = sorted((m for m in effect if m not in seen), key=lambda m: (-effect[m], m))[:5]
        assert got.pop(user, []) == list(enumerate(best, 1))
    assert not got  # user 50 has no known rating
