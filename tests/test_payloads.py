import datetime as dt

import pytest

from quarry.plans import businesses, shows
from tests.support import assert_same, duck

CASES = [
    (shows, "show_premiere_date", "SHOW_PREMIERE_DATE_SQL"),
    (shows, "episode_summary_lookup", "EPISODE_SUMMARY_LOOKUP_SQL"),
    (shows, "show_episodes_flatten", "SHOW_EPISODES_FLATTEN_SQL"),
    (shows, "show_episode_counts", "SHOW_EPISODE_COUNTS_SQL"),
    (shows, "show_fetch_changes", "SHOW_FETCH_CHANGES_SQL"),
    (businesses, "business_search_flatten", "BUSINESS_SEARCH_FLATTEN_SQL"),
    (businesses, "business_latest_listing", "BUSINESS_LATEST_LISTING_SQL"),
    (businesses, "business_reviews_flatten", "BUSINESS_REVIEWS_FLATTEN_SQL"),
    (businesses, "business_still_good", "BUSINESS_STILL_GOOD_SQL"),
    (businesses, "review_fetch_coverage", "REVIEW_FETCH_COVERAGE_SQL"),
    (businesses, "location_rating_gap", "LOCATION_RATING_GAP_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES)
def test_matches_reference(spark, sf01, odd, module, job, sql):
    for base in (sf01, odd):
        assert_same(getattr(module, job)(spark, base), duck(base), getattr(module, sql))


def _shows(spark, rows):
    return spark.createDataFrame(rows, "show_id long, fetched_at timestamp_ntz, payload string")


def test_latest_valid_document_and_first_match(spark):
    t0, t1, t2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    rows = [
        (1, t0, '{"_embedded": {"episodes": [{"season": 1, "number": 1, "airdate": "2001-01-01"}]}}'),
        (1, t1, '{"_embedded": {"episodes": [{"season": 1, "number": 1, "airdate": "2002-02-02"},'
                ' {"season": 1, "number": 1, "airdate": "2003-03-03"}]}}'),
        (1, t2, '{"_embedded": {"episodes": [{"season": 1, "num'),  # made-up truncated body
        (2, t0, '{"_embedded": {"episodes": []}}'),
    ]
    stored = _shows(spark, rows)
    got = {r.show_id: r.airdate for r in shows.episode_field(stored, 1, 1, "airdate").collect()}
    assert got == {1: "2002-02-02", 2: None}
    _, invalid = shows.parse_shows(stored)
    assert [(r.show_id, r.fetched_at) for r in invalid.collect()] == [(1, t2)]
    counts = {r.show_id: r for r in shows.episode_counts(stored).collect()}
    assert (counts[2].episodes, counts[2].seasons, counts[2].first_airdate) == (0, 0, None)
    assert counts[1].last_airdate == dt.date(2003, 3, 3)


def test_unexpected_value_types_do_not_spoil_a_document(spark):
    # made-up documents: numbers as text and with decimals, an unusable number, a truncated body
    episode = '{"_embedded": {"episodes": [{"season": "1", "number": 1.0, "runtime": %s, "airdate": "2001-01-01"}]}}'
    rows = [(i, dt.datetime(2024, 1, 1), episode % runtime) for i, runtime in enumerate(('"30"', "30.5", '"long"', "{"))]
    valid, invalid = shows.parse_shows(_shows(spark, rows))
    got = {r.show_id: r.episodes[0] for r in valid.collect()}
    assert {i: (e.season, e.number, e.runtime) for i, e in got.items()} == {0: (1, 1, 30), 1: (1, 1, 30), 2: (1, 1, None)}
    assert [r.show_id for r in invalid.collect()] == [3]


def test_rating_gap_counts_each_business_once(spark):
    listings = spark.createDataFrame(
        [("L", "taco", "a"), ("L", "taco", "a"), ("L", "taco", "b"), ("M", "taco", "c")], "location string, term string, id string"
    )
    latest = spark.createDataFrame([("a", 4.0), ("b", 2.0), ("c", None)], "id string, rating double")
    reviews = spark.createDataFrame([("a", 3, 2, 10), ("b", 1, 1, 2)], "location_id string, reviews long, rated long, total long")
    got = {r.location: (r.listed_rating, r.review_rating) for r in businesses.rating_gap(listings, latest, reviews).collect()}
    assert got == {"L": (3.0, 4.0), "M": (None, None)}


def test_error_responses_are_set_aside(spark):
    rows = [
        ("b1", dt.datetime(2024, 1, 1), '{"reviews": [{"id": "r1", "rating": 4, "text": ""}]}'),
        ("b1", dt.datetime(2024, 1, 2), '{"error": {"code": "LIMIT"}}'),  # made-up error body
        ("b2", dt.datetime(2024, 1, 1), '{"reviews": []}'),
    ]
    df = spark.createDataFrame(rows, "location_id string, fetched_at timestamp_ntz, payload string")
    got = [(r.id, r.text, r.location_id) for r in businesses.review_rows(df).collect()]
    assert got == [("r1", "", "b1")]
    _, aside = businesses.parse_reviews(df)
    assert aside.count() == 1
