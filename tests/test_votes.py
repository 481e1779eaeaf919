from pyspark.sql import functions as F

from quarry.plans import votes
from tests.support import assert_same, duck


def test_hourly_share_matches_reference(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same(votes.votes_hourly_share(spark, base), duck(base), votes.VOTES_HOURLY_SHARE_SQL)


def test_state_hourly_and_daily_share(spark, sf01, odd):
    for base in (sf01, odd):
        con = duck(base)
        assert_same(votes.votes_state_hourly(spark, base), con, votes.VOTES_STATE_HOURLY_SQL)
        assert_same(votes.votes_daily_share(spark, base), con, votes.VOTES_DAILY_SHARE_SQL)


def test_hourly_share_by_date_matches_reference(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same(votes.votes_hourly_share_by_date(spark, base), duck(base), votes.VOTES_HOURLY_SHARE_BY_DATE_SQL)


def test_state_timeline_matches_reference(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same(votes.state_vote_timeline(spark, base), duck(base), votes.STATE_VOTE_TIMELINE_SQL)


def test_state_totals_and_late_batches(spark, sf01, odd):
    for base in (sf01, odd):
        con = duck(base)
        assert_same(votes.votes_state_totals(spark, base), con, votes.VOTES_STATE_TOTALS_SQL)
        assert_same(votes.votes_late_batches(spark, base), con, votes.VOTES_LATE_BATCHES_SQL)


def test_day_of_month_merges_months_and_halves_round_up(spark):
    rows = [
        (1, "S", "2020-11-04 10:00:00", 8, 1, 7, "2020-11-04 10:00:00"),
        (2, "S", "2020-12-04 10:30:00", 0, 0, 0, "2020-12-04 10:30:00"),
        (2, "S", "2020-12-04 10:30:00", 0, 0, 0, "2020-12-04 10:30:00"),  # a copy counts once
        (3, "T", "2020-11-05 11:00:00", 0, 0, 0, "2020-11-05 11:00:00"),
        (4, "U", "2020-11-05 12:00:00", 40, 23, None, "2020-11-05 12:00:00"),
    ]
    df = spark.createDataFrame(rows, "batch_id long, state string, ts string, new_votes long, a long, b long, r string")
    df = df.select(
        "batch_id", "state", F.to_timestamp_ntz("ts").alias("timestamp"), "new_votes",
        F.col("a").alias("votes_cand_a"), F.col("b").alias("votes_cand_b"), F.to_timestamp_ntz("r").alias("received_at"),
    )
    out = {(r.day, r.hour, r.state): r for r in votes.hourly_share(df).collect()}
    s = out[(4, 10, "S")]
    assert (s.votes_sum, s.cand_a_sum, s.percent_cand_a, s.percent_cand_b) == (8, 1, 13.0, 88.0)
    assert out[(5, 11, "T")].percent_cand_a is None
    u = out[(5, 12, "U")]
    assert u.percent_cand_a == 57.0 and u.cand_b_sum is None and u.percent_cand_b is None
