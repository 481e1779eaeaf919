"""Vote counts: hourly and daily candidate shares per state.

Input is a feed of reported vote batches: each row is one batch of newly
counted votes for a state, with the two main candidates' parts.  Copies of a
batch (same ``batch_id``) count once; corrections are negative batches and
count with their sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import percent, ratio
from quarry.operators import drop_copies
from quarry.sources.catalog import quote_name
from quarry.sources.delimited import read_delimited
from quarry.sources.tables import SCHEMAS, read_table

HOURLY_VIEW = "votes_hourly"

_BATCH_COLUMNS = ["batch_id", "state", "timestamp", "new_votes", "votes_cand_a", "votes_cand_b"]


def hourly_share(votes: DataFrame) -> DataFrame:
    """Vote totals per day of month, hour and state, with whole-number shares.

    ``day`` is the day of the month, so the same day number in different
    months shares a row (add year and month to the grouping to keep them
    apart).  Sums ignore nulls; each percentage is ``part / votes_sum * 100``
    rounded half away from zero, null when ``votes_sum`` is 0 or null.
    """
    return hourly_share_of_batches(drop_copies(votes, ["batch_id"], _BATCH_COLUMNS))


def hourly_share_of_batches(batches: DataFrame) -> DataFrame:
    """:func:`hourly_share` over batches that are already distinct.

    Works on batch and streaming DataFrames alike.
    """
    return _hourly_shares(batches, F.dayofmonth("timestamp").alias("day"))


def hourly_share_by_date(votes: DataFrame) -> DataFrame:
    """Like :func:`hourly_share`, but keyed by calendar ``date`` and hour, so
    the same day number in different months stays apart."""
    return _hourly_shares(drop_copies(votes, ["batch_id"], _BATCH_COLUMNS), F.to_date("timestamp").alias("date"))


def _hourly_shares(batches: DataFrame, day: Column) -> DataFrame:
    totals = batches.groupBy(day, F.hour("timestamp").alias("hour"), "state").agg(
        F.sum("new_votes").alias("votes_sum"),
        F.sum("votes_cand_a").alias("cand_a_sum"),
        F.sum("votes_cand_b").alias("cand_b_sum"),
    )
    return totals.withColumns(
        {
            "percent_cand_a": percent("cand_a_sum", "votes_sum", "half_up"),
            "percent_cand_b": percent("cand_b_sum", "votes_sum", "half_up"),
        }
    )


def state_timeline(votes: DataFrame) -> DataFrame:
    """Per state and report hour (calendar date and hour) in time order: the
    hour's votes and the running totals and candidate shares so far.

    The running sums are windows over the hourly totals -- at most one row
    per hour and state -- never over batch rows.
    """
    hourly = hourly_share_by_date(votes)
    so_far = Window.partitionBy("state").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, 0)
    running = {
        "running_votes": F.sum("votes_sum").over(so_far),
        "running_cand_a": F.sum("cand_a_sum").over(so_far),
        "running_cand_b": F.sum("cand_b_sum").over(so_far),
    }
    return hourly.select("state", "date", "hour", "votes_sum", *[c.alias(n) for n, c in running.items()]).withColumns(
        {
            "running_share_a": ratio("running_cand_a", "running_votes"),
            "running_share_b": ratio("running_cand_b", "running_votes"),
        }
    )


def publish_view(df: DataFrame, name: str = HOURLY_VIEW) -> str:
    """Publish ``df`` as a session-wide (global temporary) view; return its qualified name."""
    df.createOrReplaceGlobalTempView(name)
    database = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return quote_name(f"{database}.{name}")


def state_rows(spark: SparkSession, view: str, state: str) -> DataFrame:
    """Rows of the published hourly view for one state label, matched exactly.

    The label is passed as a bound parameter, never pasted into the SQL.
    """
    return spark.sql(f"SELECT * FROM {view} WHERE state = :state", args={"state": state})


def daily_share(spark: SparkSession, view: str) -> DataFrame:
    """Per day and state, the second candidate's unrounded share of the day's votes.

    A ratio of sums over the day's hours (not a mean of hourly shares), null
    when the day's total is 0 or null.  Rows are sorted by state within each
    output partition only (``SORT BY``); there is no total order.
    """
    return spark.sql(
        f"""
        SELECT day, state,
               try_divide(CAST(SUM(cand_b_sum) AS DOUBLE), CAST(SUM(votes_sum) AS DOUBLE)) * 100
                   AS daily_percent_cand_b
        FROM {view}
        GROUP BY day, state
        SORT BY state
        """
    )


def state_totals(votes: DataFrame) -> DataFrame:
    """Per state: batches, vote totals, each candidate's share and the last report time."""
    batches = drop_copies(votes, ["batch_id"], _BATCH_COLUMNS)
    totals = batches.groupBy("state").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("new_votes").alias("votes"),
        F.sum("votes_cand_a").alias("cand_a"),
        F.sum("votes_cand_b").alias("cand_b"),
        F.max("timestamp").alias("last_report"),
    )
    return totals.select(
        "state", "batches", "votes", "cand_a", "cand_b",
        ratio("cand_a", "votes").alias("share_a"),
        ratio("cand_b", "votes").alias("share_b"),
        "last_report",
    )


def late_batches(votes: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per state, batches received more than ``lateness_seconds`` after their report time.

    Columns: ``late_batches``, ``late_votes`` (their ``new_votes``) and
    ``max_delay_seconds`` (whole seconds, rounded down).  States with no late
    batch give no row.
    """
    batches = drop_copies(votes, ["batch_id"], ["batch_id", "state", "timestamp", "received_at", "new_votes"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    late = batches.where(delay_us > F.lit(lateness_seconds * 1_000_000))
    return late.groupBy("state").agg(
        F.count(F.lit(1)).alias("late_batches"),
        F.sum("new_votes").alias("late_votes"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def read_vote_export(spark: SparkSession, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS") -> DataFrame:
    """Read vote batches exported as headed CSV with the declared schema.

    Timestamps in ``timestamp_format`` read as exact zone-less times,
    whatever the session time zone; empty fields read as null.
    """
    return read_delimited(spark, path, SCHEMAS["vote_batches"], timestamp_format=timestamp_format)


def count_jumps(votes: DataFrame, window: int = 24, limit: float = 3.0) -> DataFrame:
    """Hours whose votes lie more than ``limit`` sample deviations from the mean of the state's ``window`` hours before.

    Hours without a batch are skipped, and an hour needs ``window`` others before it.
    """
    batches = drop_copies(votes, ["batch_id"], ["batch_id", "state", "timestamp", "new_votes"])
    hours = batches.groupBy("state", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.coalesce(F.sum("new_votes"), F.lit(0)).alias("votes")
    )
    state = Window.partitionBy("state").orderBy("hour")
    before = state.rowsBetween(-window, -1)
    paced = hours.select(
        "state", "hour", "votes",
        F.avg("votes").over(before).alias("pace"),
        F.stddev_samp("votes").over(before).alias("spread"),
        F.row_number().over(state).alias("place"),
    )
    jumped = F.abs(F.col("votes") - F.col("pace")) > limit * F.col("spread")
    return paced.where((F.col("place") > window) & jumped).drop("place")


# ---------------------------------------------------------------- jobs over a folder of raw tables


def votes_hourly_share(spark: SparkSession, base: str) -> DataFrame:
    """Hourly totals and shares per state; also published as view ``global_temp.votes_hourly``."""
    hourly = hourly_share(read_table(spark, base, "vote_batches"))
    publish_view(hourly)
    return hourly


def votes_state_hourly(spark: SparkSession, base: str, state: str = "Arizona (EV: 11)") -> DataFrame:
    """The hourly rows of one state, queried by name through the published view."""
    view = publish_view(hourly_share(read_table(spark, base, "vote_batches")))
    return state_rows(spark, view, state)


def votes_daily_share(spark: SparkSession, base: str) -> DataFrame:
    """Daily second-candidate share per state, computed through the published hourly view."""
    view = publish_view(hourly_share(read_table(spark, base, "vote_batches")))
    return daily_share(spark, view)


def votes_hourly_share_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Hourly totals and shares per state keyed by calendar date."""
    return hourly_share_by_date(read_table(spark, base, "vote_batches"))


def state_vote_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Running vote totals and shares per state, hour by hour."""
    return state_timeline(read_table(spark, base, "vote_batches"))


def votes_state_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-state batch counts, totals, shares and last report time."""
    return state_totals(read_table(spark, base, "vote_batches"))


def vote_count_jumps(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a state's count left its usual pace."""
    return count_jumps(read_table(spark, base, "vote_batches"))


def votes_late_batches(spark: SparkSession, base: str) -> DataFrame:
    """Per-state count and votes of batches that arrived over an hour late."""
    return late_batches(read_table(spark, base, "vote_batches"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VOTES_HOURLY_SHARE_SQL = """
WITH b AS (SELECT DISTINCT batch_id, state, "timestamp", new_votes, votes_cand_a, votes_cand_b FROM vote_batches),
h AS (
  SELECT CAST(day("timestamp") AS INTEGER) AS day, CAST(hour("timestamp") AS INTEGER) AS hour, state,
         CAST(SUM(new_votes) AS BIGINT) AS votes_sum, CAST(SUM(votes_cand_a) AS BIGINT) AS cand_a_sum,
         CAST(SUM(votes_cand_b) AS BIGINT) AS cand_b_sum
  FROM b GROUP BY 1, 2, 3)
SELECT *, round(CAST(cand_a_sum AS DOUBLE) / NULLIF(votes_sum, 0) * 100) AS percent_cand_a,
          round(CAST(cand_b_sum AS DOUBLE) / NULLIF(votes_sum, 0) * 100) AS percent_cand_b
FROM h
"""

VOTES_STATE_HOURLY_SQL = f"SELECT * FROM ({VOTES_HOURLY_SHARE_SQL}) WHERE state = 'Arizona (EV: 11)'"

VOTES_DAILY_SHARE_SQL = f"""
SELECT day, state, CAST(SUM(cand_b_sum) AS DOUBLE) / NULLIF(SUM(votes_sum), 0) * 100 AS daily_percent_cand_b
FROM ({VOTES_HOURLY_SHARE_SQL}) GROUP BY day, state
"""

VOTES_STATE_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT batch_id, state, "timestamp", new_votes, votes_cand_a, votes_cand_b FROM vote_batches)
SELECT state, COUNT(*) AS batches, CAST(SUM(new_votes) AS BIGINT) AS votes,
       CAST(SUM(votes_cand_a) AS BIGINT) AS cand_a, CAST(SUM(votes_cand_b) AS BIGINT) AS cand_b,
       CAST(SUM(votes_cand_a) AS DOUBLE) / NULLIF(SUM(new_votes), 0) AS share_a,
       CAST(SUM(votes_cand_b) AS DOUBLE) / NULLIF(SUM(new_votes), 0) AS share_b,
       MAX("timestamp") AS last_report
FROM b GROUP BY state
"""

VOTES_LATE_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT batch_id, state, "timestamp", received_at, new_votes FROM vote_batches)
SELECT state, COUNT(*) AS late_batches, CAST(SUM(new_votes) AS BIGINT) AS late_votes,
       CAST(MAX(floor(date_diff('microsecond', "timestamp", received_at) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM b WHERE received_at > "timestamp" + INTERVAL 1 HOUR GROUP BY state
"""

VOTES_HOURLY_SHARE_BY_DATE_SQL = """
WITH b AS (SELECT DISTINCT batch_id, state, "timestamp", new_votes, votes_cand_a, votes_cand_b FROM vote_batches),
h AS (
  SELECT CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour, state,
         CAST(SUM(new_votes) AS BIGINT) AS votes_sum, CAST(SUM(votes_cand_a) AS BIGINT) AS cand_a_sum,
         CAST(SUM(votes_cand_b) AS BIGINT) AS cand_b_sum
  FROM b GROUP BY 1, 2, 3)
SELECT *, round(CAST(cand_a_sum AS DOUBLE) / NULLIF(votes_sum, 0) * 100) AS percent_cand_a,
          round(CAST(cand_b_sum AS DOUBLE) / NULLIF(votes_sum, 0) * 100) AS percent_cand_b
FROM h
"""

STATE_VOTE_TIMELINE_SQL = f"""
WITH h AS ({VOTES_HOURLY_SHARE_BY_DATE_SQL}),
r AS (
  SELECT state, date, hour, votes_sum,
         CAST(SUM(votes_sum) OVER w AS BIGINT) AS running_votes,
         CAST(SUM(cand_a_sum) OVER w AS BIGINT) AS running_cand_a,
         CAST(SUM(cand_b_sum) OVER w AS BIGINT) AS running_cand_b
  FROM h WINDOW w AS (PARTITION BY state ORDER BY date, hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, CAST(running_cand_a AS DOUBLE) / NULLIF(running_votes, 0) AS running_share_a,
          CAST(running_cand_b AS DOUBLE) / NULLIF(running_votes, 0) AS running_share_b
FROM r
"""

VOTE_COUNT_JUMPS_SQL = """
WITH h AS (SELECT state, date_trunc('hour', "timestamp") AS hour, CAST(COALESCE(SUM(new_votes), 0) AS BIGINT) AS votes
           FROM (SELECT DISTINCT batch_id, state, "timestamp", new_votes FROM vote_batches) GROUP BY 1, 2),
p AS (SELECT *, AVG(votes) OVER w AS pace, STDDEV_SAMP(votes) OVER w AS spread, COUNT(*) OVER w AS hours FROM h
      WINDOW w AS (PARTITION BY state ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT state, hour, votes, pace, spread FROM p WHERE hours = 24 AND abs(votes - pace) > 3 * spread
"""
