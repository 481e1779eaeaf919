"""Jobs that match, merge and rank rows: against reference SQL, and on small rows.  All names are made up."""

import datetime as dt
import re

import pytest

from quarry.plans import businesses, court, movies, stocks, tickets, votes
from quarry.session import checkpointed
from tests.support import assert_same, duck

CASES = [
    (court.judge_name_variants, court.JUDGE_NAME_VARIANTS_SQL),
    (court.judges_in_casetype, court.JUDGES_IN_CASETYPE_SQL),
    (businesses.listing_history, businesses.LISTING_HISTORY_SQL),
    (businesses.review_word_ratings, businesses.REVIEW_WORD_RATINGS_SQL),
    (stocks.price_as_of, stocks.PRICE_AS_OF_SQL),
    (stocks.stock_market_beta, stocks.STOCK_MARKET_BETA_SQL),
    (votes.vote_count_jumps, votes.VOTE_COUNT_JUMPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, sf01, odd, job, sql):
    for base in (sf01, odd):
        assert_same(job(spark, base), duck(base), sql)


def test_spellings_of_one_judge_are_found(spark):
    names = [
        "José  Martínez", "jose martinez", "JOSE MARTINES ", "Jose Martins", "Jose Marti", "Ann Lee", "Ann Lea", "Anne Lee",
        "Rosa Brandt", "Rosa Brand", "Rosa Grand", "Rosa Brandt Rosa", "Brandt Rosa", " ", "",
    ]
    rows = [(i, name) for i, name in enumerate(names)] + [(99, "Rosa Grand"), (99, "Rosa Grand")]
    got = {r.judge_name: (r.shared_name, r.variants, r.cases) for r in
           court.name_variants(spark.createDataFrame(rows, "case_id long, judge_name string")).collect()}
    # Martinez - Martines - Martins; Marti is two letters off
    assert {name for name, row in got.items() if row[0] == "José  Martínez"} == set(names[:4])
    assert {name for name, row in got.items() if row == ("Rosa Grand", 3, 2 if name == "Rosa Grand" else 1)} == set(names[8:11])
    assert got[" "] == got[""] == (" ", 2, 1)
    assert all(got[name] == (name, 1, 1) for name in [names[4], *names[5:8], *names[11:13]])


def test_judges_of_a_type_with_two_names(spark):
    rows = [(1, 7, "fraud", "A"), (2, 7, "Fraud (old)", "B"), (3, 8, "other", "C"), (1, 7, "fraud", "A")]
    cases = spark.createDataFrame(rows, "case_id long, casetype_id long, casetype_name string, judge_name string")
    assert court.judges_of_casetype(cases, "fraud").first()[0] == 2
    assert court.judges_of_casetype(cases, "none").first()[0] == 0


def test_periods_end_where_details_change(spark):
    kind = ("search_id long, location string, term string, position int, fetched_at timestamp_ntz, id string,"
            " alias string, name string, review_count long, rating double")

    def listing(search, month, day, rating, reviews=1, position=1, name="N"):
        return (search, "L", "T", position, dt.datetime(2024, month, day), "b", None, name, reviews, rating)

    rows = [
        listing(1, 1, 1, 4.0), listing(2, 1, 20, 4.0, 2), listing(3, 2, 1, 4.0, 3), listing(4, 2, 2, None), listing(5, 3, 1, None),
        listing(6, 3, 1, 4.0, 9), listing(6, 3, 1, 5.0, 9, 2), listing(7, 5, 1, 4.0, 7),
        (8, "L", "T", 1, dt.datetime(2024, 1, 1), None, None, "gone", 1, 1.0),
    ]
    got = businesses.listing_periods(spark.createDataFrame(rows, kind)).orderBy("valid_from").collect()
    first, second, third = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 1)
    assert [tuple(row) for row in got] == [
        ("b", first, second, None, "N", 3, 4.0, 3), ("b", second, third, None, "N", 1, None, 1), ("b", third, None, None, "N", 7, 4.0, 2),
    ]


def test_prices_go_on_after_the_last_trade(spark):
    def day(symbol, date, close):
        return (symbol, date, 1.0, 1.0, 1.0, close, 1)

    rows = [day("A", "2024-01-05", 2.0), day("A", "2024-01-05", 2.0), day("A", "2024-01-08", float("nan")), day("B", "2024-01-09", 0.0)]
    prices = spark.createDataFrame(rows, "symbol string, Date string, Open double, High double, Low double, Close double, Volume long")
    got = [(row.day.day, row.close, row.price_date.day) for row in stocks.last_known_closes(prices).orderBy("day").collect()]
    assert got == [(n, 2.0, 5) for n in range(5, 10)]
    assert stocks.last_known_closes(prices.limit(0)).count() == 0


def test_movie_sets_of_every_size(spark, sf01):
    rows = [(user, movie, 4.0, 0) for user in range(12) for movie in (1, 2, 3, 4)] + [(user, 5, 3.5, 0) for user in range(12)]
    rows += [(user, 1, float("nan") if user < 20 else 1.0, 0) for user in range(12, 24)] + [(0, 1, 1.0, 5)]
    got = movies.liked_together(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")).collect()
    assert len(got) == 11 and {row.users for row in got} == {12}
    whole = next(row for row in got if row.movies == [1, 2, 3, 4])
    assert (whole.share, whole.lift) == (pytest.approx(0.75), pytest.approx(0.75 / 0.75**4))
    sets = movies.movies_liked_together(spark, sf01)
    assert_same(sets.where("size(movies) < 4"), duck(sf01), movies.MOVIES_LIKED_TOGETHER_SQL)


def plain_ranks(deals, passes=400, damping=0.85):
    """Scores after many passes over all deals ``(buyer, seller)``."""
    traders = sorted({trader for deal in deals for trader in deal})
    bought = {trader: [seller for buyer, seller in deals if buyer == trader] for trader in traders}
    score = dict.fromkeys(traders, 1 / len(traders))
    for _ in range(passes):
        idle = sum(score[trader] for trader in traders if not bought[trader])
        following = dict.fromkeys(traders, (1 - damping + damping * idle) / len(traders))
        for buyer, sellers in bought.items():
            for seller in sellers:
                following[seller] += damping * score[buyer] / len(sellers)
        score = following
    return score


def test_ranks_match_many_plain_passes(spark):
    deals = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (5, 6), (6, 5), (7, 8)]
    rows = [(i, *deal) for i, deal in enumerate(deals)] + [(0, 1, 2), (90, 9, 9), (91, None, 9)]
    got = tickets.rank_traders(spark.createDataFrame(rows, "sale_id long, buyer_id long, seller_id long")).collect()
    assert {row.user_id: row.score for row in got} == pytest.approx(plain_ranks(deals), rel=1e-3)
    assert {(row.user_id, row.purchases, row.sales) for row in got} >= {(1, 3, 1), (3, 1, 3), (8, 0, 1)}
    assert tickets.rank_traders(spark.createDataFrame([], "sale_id long, buyer_id long, seller_id long")).count() == 0


def test_ranking_deals_out_the_sales_once(spark, monkeypatch, capsys):
    shuffles = []

    def noted(frame):
        if "last" in frame.columns:
            frame.explain()
            plan = capsys.readouterr().out
            shuffles.append(len(re.findall(r"hashpartitioning\(buyer_id#\d+L?, \d+\), ENSURE", plan)))
        return checkpointed(frame)

    monkeypatch.setattr(tickets, "checkpointed", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = spark.createDataFrame([(1, 1, 2), (2, 2, 1)], "sale_id long, buyer_id long, seller_id long")
        assert [row.score for row in tickets.rank_traders(sales).collect()] == pytest.approx([0.5, 0.5])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert set(shuffles) == {1}  # the scores, but not the sales
