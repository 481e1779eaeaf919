"""Movie ratings: profiles, binned rating statistics and rating series.

Ratings may repeat exactly (a repeated row counts once) and may hold NaN,
which counts as a missing rating.  The most-rated movie can hold a large
share of all ratings: every per-movie aggregate reduces it on the map side
before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import epoch_seconds_to_timestamp, month_start, nan_to_null
from quarry.operators import (
    column_profile,
    dense_index,
    equal_width_labels,
    first_row,
    head_and_tail,
    stack_by_name,
    top_k,
)
from quarry.session import checkpointed, new_run_folder
from quarry.sources.tables import read_stored, read_table

DAMPING = 10.0  # average ratings that every movie and user starts with
MEAN_LABELS = ["bad", "fine", "good"]
SPREAD_LABELS = ["agreement", "average", "controversial"]


def known_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows with NaN turned into null and missing ratings dropped."""
    return (
        ratings.distinct()
        .withColumn("rating", nan_to_null("rating"))
        .where(F.col("rating").isNotNull())
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: mean, sample standard deviation and count of known ratings."""
    return known_ratings(ratings).groupBy("movieId").agg(
        F.avg("rating").alias("rating_mean"),
        F.stddev_samp("rating").alias("rating_std"),
        F.count("rating").alias("rating_count"),
    )


def rating_profile(movies: DataFrame, ratings: DataFrame, min_count: int = 10) -> DataFrame:
    """Movies with at least ``min_count`` known ratings, with their statistics
    and equal-width labels.

    Ratings are aggregated per movie before the join with the movie list;
    unknown movie ids drop out.  The bins are computed over the kept rows
    only: ``rating_group`` bins the mean as bad/fine/good and
    ``rating_agreement`` bins the deviation as agreement/average/controversial.
    """
    kept = (
        movies.select("movieId", "title", "genres")
        .join(rating_stats(ratings), "movieId", "inner")
        .where(F.col("rating_count") >= F.lit(min_count))
    )
    return equal_width_labels(
        kept, {"rating_mean": (MEAN_LABELS, "rating_group"), "rating_std": (SPREAD_LABELS, "rating_agreement")}
    )


def controversial(profile: DataFrame, min_count: int = 100) -> DataFrame:
    """Rows of a rating profile that are bad, controversial and have at least
    ``min_count`` ratings (the bins are not recomputed)."""
    return profile.where(
        (F.col("rating_group") == "bad")
        & (F.col("rating_agreement") == "controversial")
        & (F.col("rating_count") >= F.lit(min_count))
    )


def most_rated(profile: DataFrame) -> DataFrame:
    """The profiled movie id with the most ratings; ties to the smaller id."""
    return first_row(profile, [F.desc("rating_count"), F.asc("movieId")]).select("movieId")


def first_title_match(profile: DataFrame, pattern: str) -> DataFrame:
    """The profiled movie id with the smallest id whose title matches the
    case-sensitive regular expression ``pattern`` (Java syntax)."""
    return first_row(profile.where(F.col("title").rlike(pattern)), [F.asc("movieId")]).select("movieId")


def rating_series(ratings: DataFrame, chosen: DataFrame) -> DataFrame:
    """Mean known rating per review time (``review_dt``, zone-less UTC) for the
    movie ids in ``chosen``.

    The chosen ids reach the ratings through a semi join, so the id is never
    collected to the driver; the filter runs before de-duplication.
    """
    picked = ratings.join(chosen, "movieId", "left_semi")
    return (
        known_ratings(picked)
        .withColumn("review_dt", epoch_seconds_to_timestamp("timestamp"))
        .groupBy("movieId", "review_dt")
        .agg(F.avg("rating").alias("rating_mean"))
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: stored row count, column count and missing
    values (nulls, plus NaN in floating-point columns)."""
    parts = [
        column_profile(name, df, nan_is_missing=True).select(
            "table_name", "column_name", "row_count", "column_count", "missing"
        )
        for name, df in tables.items()
    ]
    return stack_by_name(parts)


def review_time_range(ratings: DataFrame) -> DataFrame:
    """Earliest and latest review time as zone-less UTC timestamps."""
    return ratings.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).select(
        epoch_seconds_to_timestamp("lo").alias("min_review_dt"),
        epoch_seconds_to_timestamp("hi").alias("max_review_dt"),
    )


def genre_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies listing it, their known ratings, mean rating and distinct raters.

    ``genres`` splits on ``|``; each rating counts once for each genre of its
    movie.  Genres whose movies have no ratings keep a row with zero
    ratings and a null mean.

    Ratings are summed per movie before they meet the genres.  Counting
    distinct raters needs shuffles of its own, which carry no sums; a copy of
    a rating adds no rater, so copies can stay in there.
    """
    movie_genres = movies.select("movieId", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    per_movie = known_ratings(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    rated = ratings.where(nan_to_null("rating").isNotNull()).select("userId", "movieId")
    parts = [
        movie_genres.select("genre", F.lit(1).alias("listed")),
        per_movie.join(movie_genres, "movieId").select("genre", "n", "total"),
        rated.join(movie_genres, "movieId").select("genre", "userId").distinct(),
    ]
    return stack_by_name(parts).groupBy("genre").agg(
        F.count("listed").alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("total") / F.sum("n")).alias("rating_mean"),
        F.count("userId").alias("raters"),
    )


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar month (as its first day): count and mean of known ratings."""
    return (
        known_ratings(ratings)
        .groupBy("movieId", month_start(epoch_seconds_to_timestamp("timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("rating_mean"))
    )


def rating_drift(ratings: DataFrame, min_count: int = 10) -> DataFrame:
    """Per movie with at least ``min_count`` known ratings and per UTC review
    year: the year's ratings and mean next to the movie's all-time mean, and
    ``drift`` (year mean minus all-time mean).

    Ratings are summed per movie and year first; the all-time figures come
    from those yearly rows (a few dozen per movie), so no window ever spans
    rating rows.
    """
    yearly = (
        known_ratings(ratings)
        .groupBy("movieId", F.year(epoch_seconds_to_timestamp("timestamp")).alias("year"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("__sum"))
    )
    per_movie = Window.partitionBy("movieId")
    total = F.sum("ratings").over(per_movie)
    all_time = F.sum("__sum").over(per_movie) / total
    return (
        yearly.withColumn("__total", total)
        .withColumn("all_time_mean", all_time)
        .where(F.col("__total") >= F.lit(min_count))
        .select(
            "movieId", "year", "ratings",
            (F.col("__sum") / F.col("ratings")).alias("year_mean"),
            "all_time_mean",
            (F.col("__sum") / F.col("ratings") - F.col("all_time_mean")).alias("drift"),
        )
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: known ratings given (copies once), distinct movies rated,
    first and last review time, and the seconds between them."""
    known = known_ratings(ratings)
    per_user = known.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movieId").alias("movies"),
        F.min("timestamp").alias("__first"),
        F.max("timestamp").alias("__last"),
    )
    return per_user.select(
        "userId", "ratings", "movies",
        epoch_seconds_to_timestamp("__first").alias("first_review_dt"),
        epoch_seconds_to_timestamp("__last").alias("last_review_dt"),
        (F.col("__last") - F.col("__first")).alias("span_seconds"),
    )


@dataclass
class RatingModel:
    """A known rating is the overall mean, plus the movie's effect, plus the user's."""

    mean: float
    movies: DataFrame  # movieId, movie_effect
    users: DataFrame  # userId, user_effect


def learn_ratings(known: DataFrame) -> RatingModel:
    """Fit to ``known`` ratings; effects based on few ratings are drawn towards 0."""
    mean = known.agg(F.avg("rating")).first()[0] or 0.0
    # rounded, so that adding a user's effect can neither make nor break a tie
    damped = F.round(F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + DAMPING), 6)
    by_movie = checkpointed(known.groupBy("movieId").agg(damped.alias("movie_effect")))
    rest = F.col("rating") - mean - F.col("movie_effect")
    by_user = known.join(by_movie, "movieId").groupBy("userId").agg(
        (F.sum(rest) / (F.count(F.lit(1)) + DAMPING)).alias("user_effect")
    )
    return RatingModel(mean, by_movie, by_user)


def prediction_error(known: DataFrame) -> DataFrame:
    """One row: root mean square error on a held-out tenth of ``known``, of the
    model learned from the rest (``model_rmse``) and of its mean (``mean_rmse``)."""
    apart = F.pmod(F.xxhash64("userId", "movieId"), F.lit(10)) == 0
    model = learn_ratings(known.where(~apart))
    tested = known.where(apart).join(model.movies, "movieId", "left").join(model.users, "userId", "left")
    off = F.col("rating") - model.mean
    left = off - F.coalesce("movie_effect", F.lit(0.0)) - F.coalesce("user_effect", F.lit(0.0))
    return tested.agg(
        F.count(F.lit(1)).alias("ratings"), F.sqrt(F.avg(left * left)).alias("model_rmse"), F.sqrt(F.avg(off * off)).alias("mean_rmse")
    )


def recommend(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every user with a known rating, the ``k`` movies with the highest
    predicted rating among those the user has no rating row for.

    Only movies of the list with a known rating are recommended; ties go to the
    smaller id.  The model ranks movies alike for all users, so movies are
    numbered once, best first, and a user's n-th unseen place is n plus the
    number of seen places before it.  Those are counted, and no user is ever
    paired with all movies.
    """
    model = learn_ratings(known_ratings(ratings))
    order = F.struct((-F.col("movie_effect")).alias("effect"), "movieId")
    listed = movies.select("movieId").join(model.movies, "movieId").withColumn("order", order)
    ranked = dense_index(listed, "order", "place").select("movieId", "movie_effect", (F.col("place") + 1).alias("place"))
    count = ranked.count()
    seen = ratings.select("userId", "movieId").distinct().join(ranked, "movieId").select("userId", "place")
    unseen_before = F.col("place") - F.row_number().over(Window.partitionBy("userId").orderBy("place"))
    seen_before = seen.withColumn("unseen", unseen_before).groupBy("userId").agg(
        F.array(*[F.count_if(F.col("unseen") < n) for n in range(1, k + 1)]).alias("seen")
    )
    users = model.users.join(seen_before, "userId", "left")
    places = users.select(
        "userId", "user_effect",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(k)),
            lambda n: F.struct(n.alias("rank"), (n + F.coalesce(F.col("seen")[n - 1], F.lit(0))).alias("place")),
        )).alias("pick"),
    ).select("userId", "user_effect", "pick.rank", "pick.place")
    return places.where(F.col("place") <= count).join(ranked, "place").select(
        "userId", "rank", "movieId", (F.col("movie_effect") + model.mean + F.col("user_effect")).alias("predicted_rating")
    )


def liked_together(ratings: DataFrame, like: float = 4.0, least_users: int = 10, least_share: float = 0.05) -> DataFrame:
    """Sets of two or more movies that at least ``least_users`` users, and that share of all, rate ``like`` or better.

    Users are those with a known rating.  ``lift`` compares the set's share of
    users with the one that chance would give if likes were independent.
    """
    known = known_ratings(ratings)
    users = known.agg(F.count_distinct("userId")).first()[0]
    likes = known.where(F.col("rating") >= like).groupBy("userId").agg(F.collect_set("movieId").alias("items"))
    likes = checkpointed(likes.select("items"))
    needed, baskets = max(least_users, math.ceil(round(users * least_share, 6))), likes.count()
    if baskets < needed:
        return likes.sparkSession.createDataFrame([], "movies array<bigint>, users bigint, share double, lift double")
    # half a user less, so that rounding cannot ask for one more
    found = checkpointed(FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / baskets).fit(likes).freqItemsets)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("movieId"), (F.col("freq") / users).alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("movies"), F.col("freq").alias("users"))
    by_chance = sets.select("movies", "users", F.explode("movies").alias("movieId")).join(single, "movieId")
    share = F.col("users") / users
    return by_chance.groupBy("movies", "users").agg(F.product("alone").alias("chance")).select(
        "movies", "users", share.alias("share"), (share / F.col("chance")).alias("lift")
    )


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie ids found in ratings but not in the movie list, with their stored
    rating rows (repeats included); counted before the anti join."""
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_rows"))
    return per_movie.join(movies.select("movieId"), "movieId", "left_anti")


def rating_quantiles(ratings: DataFrame, min_count: int = 10, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of each movie's known ratings,
    for movies with at least ``min_count`` of them.

    ``percentile_approx`` keeps a mergeable quantile summary per movie, so a
    movie with a large share of all ratings is summarised on the map side;
    the rank error is at most ``rating_count / accuracy``.
    """
    return (
        known_ratings(ratings)
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"),
        )
        .where(F.col("rating_count") >= F.lit(min_count))
        .select("movieId", "rating_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _read(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "movies"), read_table(spark, base, "ratings")


def movies_liked_together(spark: SparkSession, base: str) -> DataFrame:
    """Sets of movies that many users like together, with their lift over chance."""
    return liked_together(read_table(spark, base, "ratings"))


def movie_rating_profile(spark: SparkSession, base: str, min_count: int = 10) -> DataFrame:
    """Binned rating statistics of movies with at least ``min_count`` ratings."""
    movies, ratings = _read(spark, base)
    return rating_profile(movies, ratings, min_count)


def controversial_movies(spark: SparkSession, base: str, min_count: int = 100) -> DataFrame:
    """Bad, controversial movies with at least ``min_count`` ratings."""
    movies, ratings = _read(spark, base)
    return controversial(rating_profile(movies, ratings), min_count)


def most_rated_movie_history(spark: SparkSession, base: str) -> DataFrame:
    """Rating series of the most-rated profiled movie."""
    movies, ratings = _read(spark, base)
    return rating_series(ratings, most_rated(rating_profile(movies, ratings)))


def title_match_history(spark: SparkSession, base: str, pattern: str = "^Dredd") -> DataFrame:
    """Rating series of the first profiled movie whose title matches ``pattern``."""
    movies, ratings = _read(spark, base)
    return rating_series(ratings, first_title_match(rating_profile(movies, ratings), pattern))


def movie_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shape and missing values of the movies and ratings tables."""
    return table_shapes({name: read_stored(spark, base, name) for name in ("movies", "ratings")})


def movies_head_tail(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` movies by id."""
    return head_and_tail(read_table(spark, base, "movies"), "movieId", n)


def rating_time_range(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest review time."""
    return review_time_range(read_table(spark, base, "ratings"))


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-genre movies, ratings, mean rating and raters."""
    movies, ratings = _read(spark, base)
    return genre_summary(movies, ratings)


def movie_monthly_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie monthly rating counts and means."""
    return monthly_ratings(read_table(spark, base, "ratings"))


def rating_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per movie id missing from the movie list."""
    movies, ratings = _read(spark, base)
    return orphan_ratings(movies, ratings)


def movie_rating_drift(spark: SparkSession, base: str, min_count: int = 10) -> DataFrame:
    """Per movie and review year: mean rating against the movie's all-time mean."""
    return rating_drift(read_table(spark, base, "ratings"), min_count)


def rating_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per-user rating counts, movies and active span."""
    return user_activity(read_table(spark, base, "ratings"))


def movie_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten unrated movies per user; the model's error on held-out ratings is stored beside other runs' output."""
    movies, ratings = _read(spark, base)
    prediction_error(known_ratings(ratings)).write.parquet(f"{new_run_folder(spark, 'movie_recommendations')}/error")
    return recommend(movies, ratings, k)


def approx_rating_quantiles(spark: SparkSession, base: str, min_count: int = 10) -> DataFrame:
    """Estimated median and 90th percentile rating per movie."""
    return rating_quantiles(read_table(spark, base, "ratings"), min_count)


def approx_most_rated_movies(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Up to ``k`` movies that each hold at least one in ``2 * k`` of all stored rating rows.

    The counts are exact: one per movie leaves each task, which costs no more
    than an estimate would.
    """
    counts = read_table(spark, base, "ratings").groupBy("movieId").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg((F.sum("count_estimate") / (2 * k)).alias("least"))
    frequent = counts.join(F.broadcast(total), F.col("count_estimate") >= F.col("least")).drop("least")
    return top_k(frequent, k, [F.desc("count_estimate"), F.asc("movieId")])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# NaN is tested on the value's text: DuckDB folds isnan() to false from Parquet
# min/max statistics, which leave NaN out.

_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings),
k AS (SELECT movieId, rating FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE))),
s AS (SELECT movieId, AVG(rating) AS rating_mean, STDDEV_SAMP(rating) AS rating_std, COUNT(rating) AS rating_count
      FROM k GROUP BY movieId),
p AS (SELECT m.movieId, m.title, m.genres, s.rating_mean, s.rating_std, s.rating_count
      FROM movies m JOIN s USING (movieId) WHERE s.rating_count >= 10),
b AS (SELECT MIN(rating_mean) AS lo, MAX(rating_mean) AS hi, MIN(rating_std) AS slo, MAX(rating_std) AS shi FROM p)
SELECT p.*,
  CASE WHEN rating_mean IS NULL THEN NULL WHEN lo = hi THEN 'fine'
       WHEN rating_mean <= 1.0 * ((hi - lo) / 3.0) + lo THEN 'bad'
       WHEN rating_mean <= 2.0 * ((hi - lo) / 3.0) + lo THEN 'fine' ELSE 'good' END AS rating_group,
  CASE WHEN rating_std IS NULL THEN NULL WHEN slo = shi THEN 'average'
       WHEN rating_std <= 1.0 * ((shi - slo) / 3.0) + slo THEN 'agreement'
       WHEN rating_std <= 2.0 * ((shi - slo) / 3.0) + slo THEN 'average' ELSE 'controversial' END AS rating_agreement
FROM p, b
"""

MOVIE_RATING_PROFILE_SQL = _PROFILE_SQL

CONTROVERSIAL_MOVIES_SQL = f"""
SELECT * FROM ({_PROFILE_SQL})
WHERE rating_group = 'bad' AND rating_agreement = 'controversial' AND rating_count >= 100
"""


def _series_sql(chosen: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings WHERE movieId IN ({chosen}))
SELECT movieId, make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS review_dt, AVG(rating) AS rating_mean
FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE)) GROUP BY 1, 2
"""


MOST_RATED_MOVIE_HISTORY_SQL = _series_sql(
    f"SELECT movieId FROM ({_PROFILE_SQL}) ORDER BY rating_count DESC, movieId LIMIT 1"
)

TITLE_MATCH_HISTORY_SQL = _series_sql(
    f"SELECT movieId FROM ({_PROFILE_SQL}) WHERE regexp_matches(title, '^Dredd') ORDER BY movieId LIMIT 1"
)

MOVIE_TABLE_PROFILE_SQL = """
SELECT 'movies' AS table_name, 'movieId' AS column_name, COUNT(*) AS row_count, 3 AS column_count,
       COUNT(*) FILTER (WHERE movieId IS NULL) AS missing FROM movies
UNION ALL SELECT 'movies', 'title', COUNT(*), 3, COUNT(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'movies', 'genres', COUNT(*), 3, COUNT(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'ratings', 'userId', COUNT(*), 4, COUNT(*) FILTER (WHERE userId IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'movieId', COUNT(*), 4, COUNT(*) FILTER (WHERE movieId IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'rating', COUNT(*), 4, COUNT(*) FILTER (WHERE rating IS NULL OR isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE))) FROM ratings
UNION ALL SELECT 'ratings', 'timestamp', COUNT(*), 4, COUNT(*) FILTER (WHERE "timestamp" IS NULL) FROM ratings
"""

MOVIES_HEAD_TAIL_SQL = """
SELECT * FROM (SELECT 'head' AS side, movieId, title, genres FROM movies ORDER BY movieId LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'tail' AS side, movieId, title, genres FROM movies ORDER BY movieId DESC LIMIT 5)
"""

RATING_TIME_RANGE_SQL = """
SELECT make_timestamp(CAST(MIN("timestamp") AS BIGINT) * 1000000) AS min_review_dt,
       make_timestamp(CAST(MAX("timestamp") AS BIGINT) * 1000000) AS max_review_dt FROM ratings
"""

GENRE_RATING_SUMMARY_SQL = """
WITH mg AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies),
r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings),
k AS (SELECT * FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE))),
g AS (SELECT genre, COUNT(*) AS ratings, AVG(rating) AS rating_mean, COUNT(DISTINCT userId) AS raters
      FROM k JOIN mg USING (movieId) GROUP BY genre),
gm AS (SELECT genre, COUNT(*) AS movies FROM mg GROUP BY genre)
SELECT gm.genre, gm.movies, CAST(COALESCE(g.ratings, 0) AS BIGINT) AS ratings, g.rating_mean,
       CAST(COALESCE(g.raters, 0) AS BIGINT) AS raters
FROM gm LEFT JOIN g USING (genre)
"""

MOVIE_MONTHLY_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings)
SELECT movieId, CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month,
       COUNT(*) AS ratings, AVG(rating) AS rating_mean
FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE)) GROUP BY 1, 2
"""

RATING_ORPHANS_SQL = """
SELECT movieId, COUNT(*) AS rating_rows FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
"""

MOVIE_RATING_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings),
k AS (SELECT * FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE))),
y AS (SELECT movieId, CAST(year(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS INTEGER) AS year,
             COUNT(*) AS ratings, SUM(rating) AS s FROM k GROUP BY 1, 2),
m AS (SELECT movieId, SUM(ratings) AS n, SUM(s) / SUM(ratings) AS all_time_mean FROM y GROUP BY movieId)
SELECT y.movieId, y.year, y.ratings, y.s / y.ratings AS year_mean, m.all_time_mean,
       y.s / y.ratings - m.all_time_mean AS drift
FROM y JOIN m USING (movieId) WHERE m.n >= 10
"""

RATING_USER_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings),
k AS (SELECT * FROM r WHERE NOT isnan(CAST(CAST(rating AS VARCHAR) AS DOUBLE)))
SELECT userId, COUNT(*) AS ratings, COUNT(DISTINCT movieId) AS movies,
       make_timestamp(CAST(MIN("timestamp") AS BIGINT) * 1000000) AS first_review_dt,
       make_timestamp(CAST(MAX("timestamp") AS BIGINT) * 1000000) AS last_review_dt,
       MAX("timestamp") - MIN("timestamp") AS span_seconds
FROM k GROUP BY userId
"""

# sets of two and three; larger ones follow from them
MOVIES_LIKED_TOGETHER_SQL = """
WITH k AS (SELECT DISTINCT userId, movieId, rating FROM ratings WHERE CAST(rating AS VARCHAR) <> 'nan'),
u AS (SELECT COUNT(DISTINCT userId) AS n FROM k),
l AS (SELECT DISTINCT userId, movieId FROM k WHERE rating >= 4),
s AS (SELECT movieId, COUNT(*) / ANY_VALUE(u.n) AS share FROM l, u GROUP BY movieId
      HAVING COUNT(*) >= 10 AND COUNT(*) * 20 >= ANY_VALUE(u.n)),
f AS (SELECT l.*, s.share FROM l JOIN s USING (movieId)),
two AS (SELECT [a.movieId, b.movieId] AS movies, COUNT(*) AS users, ANY_VALUE(a.share * b.share) AS chance
        FROM f a JOIN f b ON a.userId = b.userId AND a.movieId < b.movieId GROUP BY 1),
three AS (SELECT [a.movieId, b.movieId, c.movieId] AS movies, COUNT(*) AS users, ANY_VALUE(a.share * b.share * c.share) AS chance
          FROM f a JOIN f b ON a.userId = b.userId AND a.movieId < b.movieId
                   JOIN f c ON a.userId = c.userId AND b.movieId < c.movieId GROUP BY 1)
SELECT movies, users, users / u.n AS share, users / u.n / chance AS lift
FROM (SELECT * FROM two UNION ALL SELECT * FROM three), u WHERE users >= 10 AND users * 20 >= u.n
"""
