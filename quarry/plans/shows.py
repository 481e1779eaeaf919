"""Stored show documents: premiere dates, episode lookups and episode lists.

Each stored row is one fetched show document (JSON text) with its embedded
episode list.  A show may be fetched several times; jobs use the latest
fetch whose body is valid JSON and set the invalid bodies aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import first_matching
from quarry.session import checkpointed, new_run_folder
from quarry.sources.payloads import (
    EPISODE_FIELDS,
    latest_per_key,
    parse_json,
    position_exploded,
    show_schema,
    write_set_aside,
)
from quarry.sources.tables import read_table


def parse_shows(payloads: DataFrame, *fields: str) -> tuple[DataFrame, DataFrame]:
    """Parse stored show documents, with all ``fields`` of their episodes or the given ones.

    Returns ``(valid, invalid)``: ``valid`` has ``show_id, fetched_at,
    episodes``; ``invalid`` keeps ``show_id, fetched_at, payload`` of bodies that
    are not valid JSON.
    """
    parsed = parse_json(payloads, show_schema(*(fields or EPISODE_FIELDS)))
    valid = parsed.where("json_ok").select("show_id", "fetched_at", F.col("doc._embedded.episodes").alias("episodes"))
    invalid = parsed.where("NOT json_ok").select("show_id", "fetched_at", "payload")
    return valid, invalid


def latest_valid(payloads: DataFrame, fields: list[str], *columns: Column) -> DataFrame:
    """``show_id`` and ``columns`` of each show's latest valid document.

    The columns are worked out from the ``fields`` of each document's
    ``episodes`` before the latest one is picked, so whole documents are neither
    sorted nor shuffled.
    """
    valid, _ = parse_shows(payloads, *fields)
    return latest_per_key(valid.select("show_id", "fetched_at", *columns), ["show_id"], ["fetched_at"]).drop("fetched_at")


def latest_episode_lists(payloads: DataFrame) -> DataFrame:
    """``show_id, episodes``: the episode list of each show's latest valid document."""
    return latest_valid(payloads, [*EPISODE_FIELDS], F.col("episodes"))


def episode_field(payloads: DataFrame, season: int, number: int, field: str) -> DataFrame:
    """Per show, ``field`` of the first episode with that season and number in its
    latest valid document; null when none matches or the list is empty."""
    match = first_matching(
        "episodes", lambda e: (e["season"] == F.lit(season)) & (e["number"] == F.lit(number))
    )
    return latest_valid(payloads, ["season", "number", field], match[field].alias(field))


def episode_rows(lists: DataFrame) -> DataFrame:
    """One row per listed episode with its 1-based list position; duplicate
    (season, number) listings are all kept and empty lists give no rows."""
    rows = position_exploded(lists, "episodes", ["show_id"], alias="e")
    return rows.select(
        "show_id", "position",
        F.col("e.id").alias("episode_id"), F.col("e.name").alias("name"), F.col("e.season").alias("season"),
        F.col("e.number").alias("number"), F.col("e.airdate").alias("airdate"), F.col("e.runtime").alias("runtime"),
        F.col("e.summary").alias("summary"),
    )


def episode_counts(payloads: DataFrame) -> DataFrame:
    """Per show, from its latest valid document: episodes listed, distinct
    seasons, and the first and last non-empty air dates as dates.  Computed
    inside each document with array functions, so no episode rows are shuffled."""
    eps = F.col("episodes")
    seasons = F.array_distinct(F.filter(F.transform(eps, lambda e: e["season"]), lambda s: s.isNotNull()))
    dates = F.filter(
        F.transform(
            F.filter(eps, lambda e: e["airdate"].isNotNull() & (e["airdate"] != F.lit(""))),
            lambda e: F.try_to_date(e["airdate"], "yyyy-MM-dd"),
        ),
        lambda d: d.isNotNull(),
    )
    return latest_valid(
        payloads,
        ["season", "airdate"],
        F.when(eps.isNull(), F.lit(0)).otherwise(F.size(eps)).cast("bigint").alias("episodes"),
        F.when(eps.isNull(), F.lit(0)).otherwise(F.size(seasons)).cast("bigint").alias("seasons"),
        F.array_min(dates).alias("first_airdate"),
        F.array_max(dates).alias("last_airdate"),
    )


def fetch_changes(payloads: DataFrame) -> DataFrame:
    """Per show with two or more distinct valid fetches: the latest and the
    previous fetch time, their episode counts, and whether the listed
    episode ids (in list order) changed.

    Each valid fetch is first reduced to a small summary row (time, episode
    count, a hash of the episode ids); the latest and previous summaries
    per show are picked with ``max_by`` aggregates, so a show fetched very
    often is reduced map-side rather than gathered into one task.
    """
    valid, _ = parse_shows(payloads, "id")
    eps = F.col("episodes")
    fetches = valid.select(
        "show_id",
        "fetched_at",
        F.when(eps.isNull(), F.lit(0)).otherwise(F.size(eps)).cast("bigint").alias("episodes"),
        F.xxhash64(F.transform(eps, lambda e: e["id"])).alias("signature"),
    ).distinct()
    # One small row per fetch feeds two branches; store it once so the
    # payloads are parsed in a single pass.
    fetches = checkpointed(fetches)
    summary = F.struct("fetched_at", "episodes", "signature")
    latest = fetches.groupBy("show_id").agg(
        F.max_by(summary, F.col("fetched_at")).alias("latest"), F.count(F.lit(1)).alias("fetches")
    ).where(F.col("fetches") >= 2)
    earlier = fetches.join(latest.select("show_id", F.col("latest.fetched_at").alias("__last")), "show_id").where(
        F.col("fetched_at") < F.col("__last")
    )
    previous = earlier.groupBy("show_id").agg(F.max_by(summary, F.col("fetched_at")).alias("previous"))
    return latest.join(previous, "show_id").select(
        "show_id",
        "fetches",
        F.col("latest.fetched_at").alias("latest_fetched_at"),
        F.col("latest.episodes").alias("latest_episodes"),
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        F.col("previous.episodes").alias("previous_episodes"),
        (F.col("latest.signature") != F.col("previous.signature")).alias("episodes_changed"),
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "show_payloads")


def _set_aside_invalid(spark: SparkSession, payloads: DataFrame) -> None:
    _, invalid = parse_shows(payloads, "id")
    write_set_aside(invalid, f"{new_run_folder(spark, 'shows')}/invalid_payloads")


def show_premiere_date(spark: SparkSession, base: str) -> DataFrame:
    """Air date of season 1, episode 1 of each show's latest valid document.

    Bodies that are not valid JSON are written aside (with ``show_id`` and
    ``fetched_at``) as Parquet in a fresh run folder.
    """
    payloads = _payloads(spark, base)
    _set_aside_invalid(spark, payloads)
    return episode_field(payloads, 1, 1, "airdate")


def episode_summary_lookup(spark: SparkSession, base: str, season: int = 2, number: int = 5) -> DataFrame:
    """Summary of one episode (default season 2, episode 5) per show."""
    return episode_field(_payloads(spark, base), season, number, "summary")


def show_episodes_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed episode of each show's latest valid document.

    Bodies that are not valid JSON are written aside (with ``show_id`` and
    ``fetched_at``) as Parquet in a fresh run folder.
    """
    payloads = _payloads(spark, base)
    _set_aside_invalid(spark, payloads)
    return episode_rows(latest_episode_lists(payloads))


def show_fetch_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per show fetched more than once: how the latest valid fetch differs from the previous one."""
    return fetch_changes(_payloads(spark, base))


def show_episode_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-show episode and season counts with first and last air dates."""
    return episode_counts(_payloads(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LISTS_SQL = """
WITH v AS (SELECT show_id, fetched_at, payload FROM show_payloads WHERE json_valid(payload)),
l AS (SELECT show_id, arg_max(payload, fetched_at) AS payload FROM v GROUP BY show_id)
SELECT show_id, json_transform(payload, '{"_embedded": {"episodes": [{"id": "BIGINT", "name": "VARCHAR",
  "season": "BIGINT", "number": "BIGINT", "airdate": "VARCHAR", "runtime": "BIGINT", "summary": "VARCHAR"}]}}')
  ._embedded.episodes AS eps
FROM l
"""

SHOW_PREMIERE_DATE_SQL = f"""
SELECT show_id, list_filter(eps, lambda e: e.season = 1 AND e.number = 1)[1].airdate AS airdate FROM ({_LISTS_SQL})
"""

EPISODE_SUMMARY_LOOKUP_SQL = f"""
SELECT show_id, list_filter(eps, lambda e: e.season = 2 AND e.number = 5)[1].summary AS summary FROM ({_LISTS_SQL})
"""

SHOW_EPISODES_FLATTEN_SQL = f"""
WITH x AS (SELECT show_id, unnest(range(1, len(eps) + 1)) AS position, unnest(eps) AS e FROM ({_LISTS_SQL}))
SELECT show_id, CAST(position AS INTEGER) AS position, e.id AS episode_id, e.name AS name, e.season AS season,
       e.number AS number, e.airdate AS airdate, e.runtime AS runtime, e.summary AS summary
FROM x
"""

SHOW_EPISODE_COUNTS_SQL = f"""
SELECT show_id, CAST(COALESCE(len(eps), 0) AS BIGINT) AS episodes,
       CAST(COALESCE(len(list_distinct(list_filter(list_transform(eps, lambda e: e.season), lambda s: s IS NOT NULL))), 0)
            AS BIGINT) AS seasons,
       list_min(list_transform(list_filter(eps, lambda e: e.airdate IS NOT NULL AND e.airdate <> ''),
                lambda e: TRY_CAST(e.airdate AS DATE))) AS first_airdate,
       list_max(list_transform(list_filter(eps, lambda e: e.airdate IS NOT NULL AND e.airdate <> ''),
                lambda e: TRY_CAST(e.airdate AS DATE))) AS last_airdate
FROM ({_LISTS_SQL})
"""

SHOW_FETCH_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT show_id, fetched_at,
             json_transform(payload, '{"_embedded": {"episodes": [{"id": "BIGINT"}]}}')._embedded.episodes AS eps
           FROM show_payloads WHERE json_valid(payload)),
f AS (SELECT show_id, fetched_at, CAST(COALESCE(len(eps), 0) AS BIGINT) AS episodes,
             list_transform(eps, lambda e: e.id) AS ids,
             row_number() OVER (PARTITION BY show_id ORDER BY fetched_at DESC) AS rn,
             COUNT(*) OVER (PARTITION BY show_id) AS fetches
      FROM v)
SELECT a.show_id, a.fetches, a.fetched_at AS latest_fetched_at, a.episodes AS latest_episodes,
       b.fetched_at AS previous_fetched_at, b.episodes AS previous_episodes,
       a.ids IS DISTINCT FROM b.ids AS episodes_changed
FROM f a JOIN f b ON a.show_id = b.show_id AND a.rn = 1 AND b.rn = 2
"""
