"""Stored business searches and review responses: flatten them, pick the
latest listing and review set, and compare reviews with listed ratings.

Search rows hold one stored search response each; a business can be listed
by many searches.  Review rows hold the response fetched for one business
(``location_id``); a business may be fetched more than once, and some
responses are error objects without a ``reviews`` list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, new_run_folder
from quarry.sources.payloads import (
    REVIEWS_SCHEMA,
    SEARCH_SCHEMA,
    latest_per_key,
    parse_json,
    position_exploded,
    write_set_aside,
)
from quarry.sources.tables import read_table

_LISTING_FIELDS = ["id", "alias", "name", "review_count", "rating"]


def search_listings(searches: DataFrame) -> DataFrame:
    """One row per business listed in each stored search, with its 1-based
    ``position`` and the kept fields (null when absent).  Also carries the
    search's ``fetched_at``."""
    parsed = parse_json(searches, SEARCH_SCHEMA)
    rows = position_exploded(parsed, "doc.businesses", ["search_id", "location", "term", "fetched_at"], alias="b")
    return rows.select(
        "search_id", "location", "term", "position", "fetched_at", *[F.col(f"b.{f}").alias(f) for f in _LISTING_FIELDS]
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """One row per business id: its fields from the latest search listing it
    (ties to the larger search id, then the smaller position), and the
    number of distinct searches listing it."""
    order = F.struct(F.col("fetched_at"), F.col("search_id"), (-F.col("position")).alias("neg_position"))
    fields = F.struct(*[F.col(f) for f in _LISTING_FIELDS[1:]])
    agg = (
        listings.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(fields, order).alias("l"), F.count_distinct("search_id").alias("searches"))
    )
    return agg.select("id", *[F.col(f"l.{f}").alias(f) for f in _LISTING_FIELDS[1:]], "searches")


def listing_periods(listings: DataFrame) -> DataFrame:
    """Each business's listings as periods in which ``alias``, ``name`` and ``rating`` stayed the same.

    ``valid_to`` is the start of the next period, null for the last.  Of
    listings at one time the largest search id counts, then the smallest position.

    Listings are merged within each month first.  A business that most searches
    list is so spread over many tasks, and only its few periods per month meet in one.
    """
    first = F.max_by(F.struct("alias", "name", "review_count", "rating"), F.struct("search_id", -F.col("position")))
    own = listings.where(F.col("id").isNotNull()).groupBy("id", "fetched_at").agg(first.alias("listing"))
    stints = own.select(
        "id", F.date_trunc("month", "fetched_at").alias("month"),
        F.struct("listing.alias", "listing.name", "listing.rating").alias("details"),
        F.col("fetched_at").alias("valid_from"), F.col("fetched_at").alias("last_seen"), "listing.review_count", F.lit(1).cast("long").alias("listings"),
    )
    periods = _merged(_merged(stints, "id", "month"), "id")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select(
        "id", "valid_from", following.alias("valid_to"), "details.alias", "details.name", "review_count", "details.rating", "listings"
    )


def _merged(stints: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring ``stints`` of a key with equal details as one."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag(F.struct("details")).over(order)
    marked = stints.withColumn("begins", (~before.eqNullSafe(F.struct("details"))).cast("int"))
    numbered = marked.withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "number", "details").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("review_count", "last_seen").alias("review_count"),
        F.sum("listings").alias("listings"),
    ).drop("number")


def word_ratings(reviews: DataFrame, min_count: int = 10) -> DataFrame:
    """For every word in at least ``min_count`` rated reviews, their mean rating next to that of all other reviews.

    Words are runs of letters and combining marks in lower case and count once per review.
    """
    rated = checkpointed(reviews.where(F.col("rating").isNotNull()).select("text", "rating"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]++"), F.lit(0)))
    found = rated.select("rating", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total")
    )
    everything = rated.agg(F.struct(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total")).alias("r")).scalar()
    others = F.try_divide(everything["total"] - F.col("total"), everything["reviews"] - F.col("reviews"))
    return found.where(F.col("reviews") >= min_count).select(
        "word", "reviews", (F.col("total") / F.col("reviews")).alias("rating_with"), others.alias("rating_without")
    )


def parse_reviews(responses: DataFrame, schema: str = REVIEWS_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parse stored review responses with the declared schema, or a part of it.

    Returns ``(usable, set_aside)``: responses with a ``reviews`` list, and
    error responses (or invalid JSON) with their stored text.
    """
    parsed = parse_json(responses, schema)
    has_list = F.col("json_ok") & F.col("doc.reviews").isNotNull()
    usable = parsed.where(has_list).select("location_id", "fetched_at", F.col("doc.reviews").alias("reviews"))
    set_aside = parsed.where(~has_list).select("location_id", "fetched_at", "payload")
    return usable, set_aside


def review_rows(responses: DataFrame) -> DataFrame:
    """One row per review in each business's latest usable response, tagged
    with the business id; a latest response with no reviews gives no rows."""
    usable, _ = parse_reviews(responses, "reviews ARRAY<STRUCT<id: STRING, text: STRING, rating: BIGINT, time_created: STRING>>")
    latest = latest_per_key(usable, ["location_id"], ["fetched_at"])
    return latest.select("location_id", F.explode("reviews").alias("r")).select(
        F.col("r.id").alias("id"), F.col("r.text").alias("text"), F.col("r.rating").alias("rating"),
        F.col("r.time_created").alias("time_created"), "location_id",
    )


def review_totals(responses: DataFrame) -> DataFrame:
    """Per business, the number of ``reviews`` in its latest usable response, how
    many are ``rated`` and the sum of their ratings as ``total``.

    Responses are reduced to these figures before the latest is picked.
    """
    usable, _ = parse_reviews(responses, "reviews ARRAY<STRUCT<rating: BIGINT>>")
    ratings = F.filter("reviews.rating", lambda rating: rating.isNotNull())
    figures = usable.select(
        "location_id", "fetched_at",
        F.size("reviews").cast("long").alias("reviews"),
        F.size(ratings).cast("long").alias("rated"),
        F.aggregate(ratings, F.lit(0).cast("long"), lambda total, rating: total + rating).alias("total"),
    )
    return latest_per_key(figures, ["location_id"], ["fetched_at"]).drop("fetched_at")


def still_good(totals: DataFrame, listings: DataFrame) -> DataFrame:
    """Per business with reviews (see :func:`review_totals`): mean review rating, its latest listing's
    fields, and ``still_good`` ('yes' when the mean is at least the listed
    rating, otherwise 'no', also when the rating is unknown)."""
    means = totals.where("reviews > 0").select("location_id", F.try_divide("total", "rated").alias("mean_rating"))
    listed = listings.select(F.col("id").alias("location_id"), *_LISTING_FIELDS[1:])
    joined = means.join(listed, "location_id", "left")
    return joined.select(
        "location_id", "mean_rating", *_LISTING_FIELDS[1:],
        F.when(F.col("mean_rating") >= F.col("rating"), F.lit("yes")).otherwise(F.lit("no")).alias("still_good"),
    )


def rating_gap(listings: DataFrame, latest: DataFrame, totals: DataFrame) -> DataFrame:
    """Per search location and term: the mean rating of its businesses' latest
    listings next to the mean of all their latest fetched reviews.

    A business counts once however many searches list it; unknown ratings are
    left out, and a business without reviews still counts in the first mean.
    """
    listed = listings.where(F.col("id").isNotNull()).select("location", "term", "id").distinct()
    joined = listed.join(latest.select("id", "rating"), "id", "left").join(
        totals.select(F.col("location_id").alias("id"), "total", "rated"), "id", "left"
    )
    return joined.groupBy("location", "term").agg(
        F.avg("rating").alias("listed_rating"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("review_rating"),
    )


def fetch_coverage(listings: DataFrame, responses: DataFrame, totals: DataFrame) -> DataFrame:
    """Per search location and term: distinct businesses listed, how many
    have any stored review response (errors included), and how many reviews
    those businesses have in their latest usable response."""
    listed = listings.where(F.col("id").isNotNull()).select("location", "term", "id").distinct()
    fetched = responses.select(F.col("location_id").alias("id")).distinct().withColumn("fetched", F.lit(True))
    counts = totals.select(F.col("location_id").alias("id"), F.col("reviews").alias("n"))
    return (
        listed.join(fetched, "id", "left")
        .join(counts, "id", "left")
        .groupBy("location", "term")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.count_if(F.col("fetched").isNotNull()).alias("fetched"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        )
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables


def business_search_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per business listed in each stored search."""
    return search_listings(read_table(spark, base, "search_payloads")).drop("fetched_at")


def business_latest_listing(spark: SparkSession, base: str) -> DataFrame:
    """Each business's fields from its most recent listing."""
    return latest_listings(search_listings(read_table(spark, base, "search_payloads")))


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Every business's listings as periods with unchanged details."""
    return listing_periods(search_listings(read_table(spark, base, "search_payloads")))


def review_word_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of reviews with and without each word."""
    return word_ratings(review_rows(read_table(spark, base, "review_payloads")))


def business_reviews_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Reviews of each business's latest usable review response.

    Error responses (no ``reviews`` list) are written aside as Parquet in a
    fresh run folder.
    """
    responses = read_table(spark, base, "review_payloads")
    _, set_aside = parse_reviews(responses)
    write_set_aside(set_aside, f"{new_run_folder(spark, 'reviews')}/error_responses")
    return review_rows(responses)


def business_still_good(spark: SparkSession, base: str) -> DataFrame:
    """Whether each reviewed business's mean review rating reaches its listed rating."""
    totals = review_totals(read_table(spark, base, "review_payloads"))
    return still_good(totals, latest_listings(search_listings(read_table(spark, base, "search_payloads"))))


def location_rating_gap(spark: SparkSession, base: str) -> DataFrame:
    """Mean listed rating next to mean fetched review rating, per location and term."""
    listings = search_listings(read_table(spark, base, "search_payloads"))
    return rating_gap(listings, latest_listings(listings), review_totals(read_table(spark, base, "review_payloads")))


def review_fetch_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per location and term: businesses listed, fetched and their reviews."""
    responses = read_table(spark, base, "review_payloads")
    listings = search_listings(read_table(spark, base, "search_payloads"))
    return fetch_coverage(listings, responses, review_totals(responses))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LISTINGS_SQL = """
WITH p AS (SELECT search_id, location, term, fetched_at,
                  json_transform(payload, '{"businesses": [{"id": "VARCHAR", "alias": "VARCHAR", "name": "VARCHAR",
                     "review_count": "BIGINT", "rating": "DOUBLE"}]}').businesses AS bs
           FROM search_payloads WHERE json_valid(payload)),
x AS (SELECT search_id, location, term, fetched_at, unnest(range(1, len(bs) + 1)) AS position, unnest(bs) AS b FROM p)
SELECT search_id, location, term, CAST(position AS INTEGER) AS position, fetched_at, b.id AS id, b.alias AS alias,
       b.name AS name, b.review_count AS review_count, b.rating AS rating
FROM x
"""

BUSINESS_SEARCH_FLATTEN_SQL = f"""
SELECT search_id, location, term, position, id, alias, name, review_count, rating FROM ({_LISTINGS_SQL})
"""

_LATEST_LISTING_SQL = f"""
WITH l AS ({_LISTINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC, position ASC) AS rn
      FROM l WHERE id IS NOT NULL),
c AS (SELECT id, COUNT(DISTINCT search_id) AS searches FROM l WHERE id IS NOT NULL GROUP BY id)
SELECT r.id, r.alias, r.name, r.review_count, r.rating, c.searches FROM r JOIN c USING (id) WHERE rn = 1
"""

BUSINESS_LATEST_LISTING_SQL = _LATEST_LISTING_SQL

_REVIEWS_SQL = """
WITH p AS (SELECT location_id, fetched_at,
                  json_transform(payload, '{"reviews": [{"id": "VARCHAR", "text": "VARCHAR", "rating": "BIGINT",
                     "time_created": "VARCHAR"}]}').reviews AS rs
           FROM review_payloads WHERE json_valid(payload)),
u AS (SELECT * FROM p WHERE rs IS NOT NULL),
l AS (SELECT location_id, arg_max(rs, fetched_at) AS rs FROM u GROUP BY location_id),
x AS (SELECT location_id, unnest(rs) AS r FROM l)
SELECT r.id AS id, r.text AS text, r.rating AS rating, r.time_created AS time_created, location_id FROM x
"""

BUSINESS_REVIEWS_FLATTEN_SQL = _REVIEWS_SQL

BUSINESS_STILL_GOOD_SQL = f"""
WITH m AS (SELECT location_id, AVG(rating) AS mean_rating FROM ({_REVIEWS_SQL}) GROUP BY location_id)
SELECT m.location_id, m.mean_rating, l.alias, l.name, l.review_count, l.rating,
       CASE WHEN m.mean_rating >= l.rating THEN 'yes' ELSE 'no' END AS still_good
FROM m LEFT JOIN ({_LATEST_LISTING_SQL}) l ON l.id = m.location_id
"""

REVIEW_FETCH_COVERAGE_SQL = f"""
WITH b AS (SELECT DISTINCT location, term, id FROM ({_LISTINGS_SQL}) WHERE id IS NOT NULL),
f AS (SELECT DISTINCT location_id AS id FROM review_payloads),
n AS (SELECT location_id AS id, COUNT(*) AS n FROM ({_REVIEWS_SQL}) GROUP BY location_id)
SELECT location, term, COUNT(*) AS businesses, COUNT(f.id) AS fetched, CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS reviews
FROM b LEFT JOIN f USING (id) LEFT JOIN n USING (id) GROUP BY location, term
"""

LOCATION_RATING_GAP_SQL = f"""
WITH l AS (SELECT DISTINCT location, term, id FROM ({BUSINESS_SEARCH_FLATTEN_SQL}) WHERE id IS NOT NULL),
r AS (SELECT location_id AS id, SUM(rating) AS total, COUNT(rating) AS known FROM ({_REVIEWS_SQL}) GROUP BY 1)
SELECT l.location, l.term, AVG(b.rating) AS listed_rating, SUM(r.total) / SUM(r.known) AS review_rating
FROM l LEFT JOIN ({_LATEST_LISTING_SQL}) b USING (id) LEFT JOIN r USING (id) GROUP BY 1, 2
"""

LISTING_HISTORY_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY search_id DESC, position) AS rn
           FROM ({_LISTINGS_SQL}) WHERE id IS NOT NULL),
b AS (SELECT *, row_number() OVER w = 1 OR (alias, name, rating) IS DISTINCT FROM
             (lag(alias) OVER w, lag(name) OVER w, lag(rating) OVER w) AS begins
      FROM l WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
n AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY id ORDER BY fetched_at) AS number FROM b),
p AS (SELECT id, MIN(fetched_at) AS valid_from, first(alias) AS alias, first(name) AS name,
             last(review_count ORDER BY fetched_at) AS review_count, first(rating) AS rating, COUNT(*) AS listings
      FROM n GROUP BY id, number)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       alias, name, review_count, rating, listings
FROM p
"""

REVIEW_WORD_RATINGS_SQL = rf"""
WITH r AS (SELECT row_number() OVER () AS n, text, rating FROM ({_REVIEWS_SQL}) WHERE rating IS NOT NULL),
w AS (SELECT DISTINCT n, rating, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}]+')) AS word FROM r),
t AS (SELECT COUNT(*) AS n, SUM(rating) AS total FROM r)
SELECT word, COUNT(*) AS reviews, AVG(rating) AS rating_with,
       (ANY_VALUE(t.total) - SUM(rating)) / NULLIF(ANY_VALUE(t.n) - COUNT(*), 0) AS rating_without
FROM w, t GROUP BY word HAVING COUNT(*) >= 10
"""
