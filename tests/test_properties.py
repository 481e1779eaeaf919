"""Property tests of the whole-column operators against pandas."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import percent

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 500)), min_size=1, max_size=30))
def test_percent_rounding_modes(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, t long")
    rows = df.select(
        "p", "t", percent("p", "t", "half_up").alias("up"), percent("p", "t", "half_even").alias("even")
    ).collect()
    for r in rows:
        if r.t == 0:
            assert r.up is None and r.even is None
            continue
        x = r.p / r.t * 100
        assert r.even == round(x)
        assert r.up == math.floor(x + 0.5)


def test_daily_share_is_sorted_within_partitions(spark, sf01):
    from quarry.plans import votes

    daily = votes.votes_daily_share(spark, sf01)
    parts = daily.withColumn("p", F.spark_partition_id()).collect()
    by_part = {}
    for r in parts:
        by_part.setdefault(r.p, []).append(r.state)
    for states in by_part.values():
        assert states == sorted(states)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.floats(0.5, 5.0), st.just(float("nan")))),
                min_size=1, max_size=40))
def test_rating_stats_match_pandas(spark, rows):
    from quarry.plans.movies import rating_stats

    data = [(i, m, r, i) for i, (m, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "userId long, movieId long, rating double, timestamp long")
    got = {r.movieId: r for r in rating_stats(df).collect()}
    pdf = pd.DataFrame(data, columns=["userId", "movieId", "rating", "timestamp"])
    expected = pdf.groupby("movieId")["rating"].agg(["mean", "std", "count"])
    for movie, e in expected.iterrows():
        if e["count"] == 0:
            assert movie not in got
            continue
        g = got[movie]
        assert g.rating_count == e["count"]
        assert math.isclose(g.rating_mean, e["mean"], rel_tol=1e-9)
        if pd.isna(e["std"]):
            assert g.rating_std is None
        else:
            assert math.isclose(g.rating_std, e["std"], rel_tol=1e-9, abs_tol=1e-12)
