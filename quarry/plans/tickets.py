"""Ticket sales: venues, events, users and sales.

Sales arrive with exact repeated rows (same ``sale_id``); every job that sums
or counts sales counts each ``sale_id`` once.  Aggregations run before joins
wherever the result allows it, so joins see one row per key, and a heavily
sold event or a busy seller reaches the shuffle already reduced by the
map-side partial aggregate.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import month_start
from quarry.operators import column_profile, drop_copies, stack_by_name, table_profile, top_k
from quarry.session import checkpointed, new_database
from quarry.sources.catalog import create_table, merge_new_keys, overwrite_table
from quarry.sources.tables import SCHEMAS, read_stored, read_table

MONEY = "decimal(22,2)"


def _zero_money() -> Column:
    return F.lit(decimal.Decimal("0.00")).cast(MONEY)


def _money(threshold: float | int | str | decimal.Decimal) -> Column:
    return F.lit(decimal.Decimal(str(threshold)))


def distinct_sales(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sales with each ``sale_id`` once, projected to ``columns``."""
    return drop_copies(sales, ["sale_id"], columns)


# ---------------------------------------------------------------- filters


def venues_over_seats(venues: DataFrame, min_seats: int = 10000) -> DataFrame:
    """Venues with strictly more than ``min_seats`` seats; null seats never qualify."""
    return venues.where(F.col("venue_seats") > F.lit(min_seats))


def venues_in(venues: DataFrame, state: str = "AZ") -> DataFrame:
    """Venues whose state equals ``state`` exactly (case and white space count)."""
    return venues.where(F.col("venue_state") == F.lit(state))


def users_with_name_prefix(users: DataFrame, prefix: str = "H") -> DataFrame:
    """Users whose first name starts with ``prefix``, compared exactly as stored."""
    return users.where(F.col("first_name").startswith(prefix))


def emails_with_suffix(users: DataFrame, suffix: str = ".edu") -> DataFrame:
    """The email of every user whose address ends with ``suffix`` exactly as stored."""
    return users.where(F.col("email").endswith(suffix)).select("email")


# ---------------------------------------------------------------- aggregates and top-k


def events_per_venue(events: DataFrame) -> DataFrame:
    """``venue_id, events_hosted`` for every venue id that has events; null ids are no venue."""
    return (
        events.where(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.count("event_id").alias("events_hosted"))
    )


def top_venues(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` venues with the most events; ties to the smaller venue id."""
    return top_k(events_per_venue(events), k, [F.desc("events_hosted"), F.asc("venue_id")])


def busy_venues(events: DataFrame, threshold: int = 60) -> DataFrame:
    """Ids of venues with strictly more than ``threshold`` events."""
    return events_per_venue(events).where(F.col("events_hosted") > F.lit(threshold)).select("venue_id")


def events_by_month(events: DataFrame) -> DataFrame:
    """Events per calendar month number (years pooled); null start times form one row."""
    return events.groupBy(F.month("start_time").alias("month")).agg(F.count("event_id").alias("events_hosted"))


def seller_commission(sales: DataFrame) -> DataFrame:
    """Per seller: ``total_com`` (sum of known commission, null if none) and
    ``avg_com`` (its mean as a double)."""
    s = distinct_sales(sales, ["sale_id", "seller_id", "commission"])
    return s.groupBy("seller_id").agg(
        F.sum("commission").alias("total_com"),
        F.try_divide(F.sum("commission").cast("double"), F.count("commission").cast("double")).alias("avg_com"),
    )


def top_sellers(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers with the largest commission; null totals rank first, ties go to the smaller id."""
    return top_k(seller_commission(sales), k, [F.desc_nulls_first("total_com"), F.asc("seller_id")])


def sellers_over(sales: DataFrame, threshold: float = 4000) -> DataFrame:
    """Sellers whose total commission is strictly greater than ``threshold``."""
    return seller_commission(sales).where(F.col("total_com") > _money(threshold))


def seller_months(sales: DataFrame) -> DataFrame:
    """Per seller and calendar month of the sale (as its first day): distinct
    sales, tickets and total known commission."""
    s = distinct_sales(sales, ["sale_id", "seller_id", "qty_sold", "commission", "sale_time"])
    return s.groupBy("seller_id", month_start("sale_time").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("qty_sold").cast("bigint").alias("tickets"),
        F.sum("commission").alias("total_com"),
    )


def event_gross(sales: DataFrame) -> DataFrame:
    """``event_id, gross``: the sum of known ``price_paid`` over each event's distinct sales."""
    return distinct_sales(sales, ["sale_id", "event_id", "price_paid"]).groupBy("event_id").agg(
        F.sum("price_paid").alias("gross")
    )


def high_grossing(events: DataFrame, sales: DataFrame, threshold: float = 50000) -> DataFrame:
    """Events (stored columns) whose gross is strictly greater than ``threshold``."""
    big = event_gross(sales).where(F.col("gross") > _money(threshold)).select("event_id")
    return events.join(big, "event_id", "left_semi")


def event_summary(events: DataFrame, sales: DataFrame, venues: DataFrame) -> DataFrame:
    """Per event (all events, with or without sales): sales, tickets, gross,
    commission and distinct buyers, with the venue's name and state.

    Counting distinct buyers needs a shuffle of its own.  It carries pairs of
    event and buyer only: the sums are reduced per event without them.
    """
    # buyer_id is not read below, but rows that differ in it are no copies
    s = distinct_sales(sales, ["sale_id", "event_id", "qty_sold", "price_paid", "commission", "buyer_id"])
    sold = s.select("event_id", "qty_sold", "price_paid", "commission", F.lit(1).alias("sold"))
    bought = sales.select("event_id", "buyer_id").distinct()
    per_event = stack_by_name([sold, bought]).groupBy("event_id").agg(
        F.count("sold").alias("sales"),
        F.sum("qty_sold").alias("tickets"),
        F.sum("price_paid").alias("gross"),
        F.sum("commission").alias("commission"),
        F.count("buyer_id").alias("buyers"),
    )
    joined = (
        events.select("event_id", "event_name", "venue_id")
        .join(per_event, "event_id", "left")
        .join(venues.select("venue_id", "venue_name", "venue_state"), "venue_id", "left")
    )
    return joined.select(
        "event_id", "event_name", "venue_name", "venue_state",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.col("gross").cast(MONEY), _zero_money()).alias("gross"),
        F.coalesce(F.col("commission").cast(MONEY), _zero_money()).alias("commission"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )


def fill_rates(events: DataFrame, sales: DataFrame, venues: DataFrame) -> DataFrame:
    """Per event at a venue with a known, positive seat count: tickets sold
    (0 if none) and ``fill_rate``, tickets as a share of the venue's seats."""
    s = distinct_sales(sales, ["sale_id", "event_id", "qty_sold"])
    tickets = s.groupBy("event_id").agg(F.sum("qty_sold").alias("tickets"))
    seated = venues.where(F.col("venue_seats") > 0).select("venue_id", "venue_seats")
    joined = events.select("event_id", "venue_id").join(seated, "venue_id", "inner").join(tickets, "event_id", "left")
    sold = F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint")
    return joined.select(
        "event_id", "venue_id", "venue_seats", sold.alias("tickets"), (sold / F.col("venue_seats")).alias("fill_rate")
    )


def _clean_state(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def spend_by_buyer_state(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Sales, tickets, gross and distinct buyers per buyer home state.

    States are upper-cased and trimmed, so ``' az'`` counts as ``AZ``.  Sales
    with a null or unknown buyer, or a buyer without a state, form the row
    whose state is null.  Sales are first summed per buyer, so the join with
    users sees one row per buyer.
    """
    s = distinct_sales(sales, ["sale_id", "buyer_id", "qty_sold", "price_paid"])
    per_buyer = s.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qty_sold").alias("tickets"), F.sum("price_paid").alias("gross")
    )
    homes = users.select(F.col("user_id").alias("buyer_id"), _clean_state(F.col("state")).alias("state"))
    return (
        per_buyer.join(homes, "buyer_id", "left")
        .groupBy("state")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.sum("gross").cast(MONEY).alias("gross"),
            F.count("buyer_id").alias("buyers"),
        )
    )


def purchase_profile(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Per user, as buyer: purchases, tickets, spend (0 for non-buyers) and
    first and last purchase time (null for non-buyers)."""
    s = distinct_sales(sales, ["sale_id", "buyer_id", "qty_sold", "price_paid", "sale_time"])
    per_buyer = (
        s.where(F.col("buyer_id").isNotNull())
        .groupBy(F.col("buyer_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("qty_sold").alias("tickets"),
            F.sum("price_paid").alias("spend"),
            F.min("sale_time").alias("first_purchase"),
            F.max("sale_time").alias("last_purchase"),
        )
    )
    return users.select("user_id").join(per_buyer, "user_id", "left").select(
        "user_id",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.col("spend").cast(MONEY), _zero_money()).alias("spend"),
        "first_purchase",
        "last_purchase",
    )


def venue_months(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Events and gross per venue, year and month of the event's start.

    Events without a venue or start time are left out; gross is 0.00 for
    months whose events sold nothing.
    """
    ev = events.where(F.col("venue_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "event_id", "venue_id", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )
    return (
        ev.join(event_gross(sales), "event_id", "left")
        .groupBy("venue_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("gross").cast(MONEY), _zero_money()).alias("gross"),
        )
    )


# ---------------------------------------------------------------- joins and semi joins

_USER_COLUMNS = ["user_id", "first_name", "last_name", "email", "state"]
_SALE_COLUMNS = ["sale_id", "event_id", "seller_id", "qty_sold", "price_paid", "commission", "sale_time"]


def users_joined_to_sales(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Each user with every sale they bought; users with no purchase appear
    once with null sale columns.

    Written as an inner join plus the users with no sale, rather than one
    left outer join: both sides of an inner join can be split by adaptive
    execution when one buyer holds a large share of the sales, while the
    outer side of a left join cannot.
    """
    u = users.select(*_USER_COLUMNS)
    s = distinct_sales(sales, ["sale_id", "buyer_id", *_SALE_COLUMNS[1:]])
    matched = u.join(s.withColumnRenamed("buyer_id", "user_id"), "user_id", "inner")
    buyers = s.where(F.col("buyer_id").isNotNull()).select(F.col("buyer_id").alias("user_id")).distinct()
    types = dict((f.name, f.dataType) for f in s.schema.fields)
    unmatched = u.join(buyers, "user_id", "left_anti").select(
        *_USER_COLUMNS, *[F.lit(None).cast(types[c]).alias(c) for c in _SALE_COLUMNS]
    )
    cols = _USER_COLUMNS + _SALE_COLUMNS
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def events_joined_to_venues(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Every event with its venue's columns; null when the venue is unknown.
    ``venue_id`` appears once, as stored on the event."""
    joined = events.join(venues, "venue_id", "left")
    return joined.select(*events.columns, *[c for c in venues.columns if c != "venue_id"])


def sales_of_buyers_in(sales: DataFrame, users: DataFrame, state: str = "AZ") -> DataFrame:
    """Distinct sales whose buyer's state equals ``state`` exactly."""
    buyers = users.where(F.col("state") == F.lit(state)).select(F.col("user_id").alias("buyer_id"))
    return distinct_sales(sales.join(buyers, "buyer_id", "left_semi").select(*sales.columns))


def events_at_venues_named(events: DataFrame, venues: DataFrame, suffix: str = "Stadium") -> DataFrame:
    """Events at a venue whose name ends with ``suffix`` exactly."""
    named = venues.where(F.col("venue_name").endswith(suffix)).select("venue_id")
    return events.join(named, "venue_id", "left_semi").select(*events.columns)


# ---------------------------------------------------------------- data quality and catalog reports


def _unknown_ref(sales: DataFrame, fk: str, dim: DataFrame, dim_key: str, rule: str, skip_null: bool) -> DataFrame:
    per_key = sales.groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(F.col(dim_key).alias(fk)).distinct().withColumn("__known", F.lit(True))
    flagged = per_key.join(keys, fk, "left")
    unknown = F.col("__known").isNull()
    if skip_null:
        unknown = unknown & F.col(fk).isNotNull()
    return flagged.agg(
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("violations"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
    )


def sales_quality_report(sales: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Stored sales rows breaking each rule, with the stored row count.

    Rules: ``repeated_sale_id`` (rows beyond the first per sale id),
    ``null_buyer``, ``null_price``, ``null_commission``, ``unknown_event``,
    ``unknown_seller`` and ``unknown_buyer`` (non-null ids missing from
    users).  Reference checks count rows per key first and join the small
    per-key counts, so no sale row is shuffled for a lookup.
    """
    row_rules = sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.count_distinct("sale_id")).alias("repeated_sale_id"),
        F.count_if(F.col("buyer_id").isNull()).alias("null_buyer"),
        F.count_if(F.col("price_paid").isNull()).alias("null_price"),
        F.count_if(F.col("commission").isNull()).alias("null_commission"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"), F.col("total_rows").alias("total_rows"))
                    for r in ["repeated_sale_id", "null_buyer", "null_price", "null_commission"]
                ]
            )
        )
    )
    refs = [
        _unknown_ref(sales, "event_id", events, "event_id", "unknown_event", skip_null=False),
        _unknown_ref(sales, "seller_id", users, "user_id", "unknown_seller", skip_null=True),
        _unknown_ref(sales, "buyer_id", users, "user_id", "unknown_buyer", skip_null=True),
    ]
    return stack_by_name([row_rules, *refs]).select("rule", F.col("violations").cast("bigint"), F.col("total_rows").cast("bigint"))


TICKET_TABLES = ["ticket_users", "venues", "ticket_events", "ticket_sales"]


def catalog_table_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_count`` for each table."""
    return table_profile(tables)


def catalog_column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, ordinal, data_type, null_count`` for every column."""
    parts = [
        column_profile(name, df).select(
            "table_name", "column_name", "ordinal", "data_type", F.col("missing").alias("null_count")
        )
        for name, df in tables.items()
    ]
    return stack_by_name(parts)


def buyers_per_event_estimate(sales: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated distinct non-null buyers per event; 0 when an event has no known buyer.

    One HyperLogLog sketch per event and task, merged across tasks; a sketch
    holds the few buyers of a small event as a short list and only grows to
    ``2 ** log_size`` registers (about 1.6% standard error) for large ones.
    """
    sketch = F.hll_sketch_agg("buyer_id", F.lit(log_size))
    return sales.groupBy("event_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("buyers_estimate"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of those buyers
    bought in it, their share of the cohort, and what they spent.

    Sales without a buyer or a time are left out, and unknown prices count as 0.
    Sales shrink to one row per buyer and month before anything else, so a
    buyer's window holds one row per calendar month at most.
    """
    s = distinct_sales(sales, ["sale_id", "buyer_id", "price_paid", "sale_time"])
    s = s.where("buyer_id IS NOT NULL AND sale_time IS NOT NULL")
    months = s.groupBy("buyer_id", month_start("sale_time").alias("month")).agg(F.sum("price_paid").alias("spend"))
    first = F.min("month").over(Window.partitionBy("buyer_id"))
    cells = months.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("spend").cast(MONEY).alias("spend")
    )
    # everyone in a cohort bought in its first month
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return cells.withColumn("cohort_buyers", size).select(
        "cohort", later.cast("int").alias("months_since"), "cohort_buyers", "buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"),
        F.coalesce("spend", _zero_money()).alias("spend"),
    )


CLEAN_SALES_DDL = (
    "sale_id BIGINT NOT NULL, sale_time TIMESTAMP_NTZ, event_id BIGINT NOT NULL, event_name STRING, category STRING, "
    "start_time TIMESTAMP_NTZ, venue_id BIGINT, venue_name STRING, venue_state STRING, seller_id BIGINT NOT NULL, "
    "buyer_id BIGINT NOT NULL, buyer_state STRING, qty_sold INT, price_paid DECIMAL(12,2) NOT NULL, "
    "commission DECIMAL(12,2) NOT NULL"
)
REJECTED_SALES_DDL = SCHEMAS["ticket_sales"] + ", broken_rules ARRAY<STRING>"


def checked_sales(sales: DataFrame, events: DataFrame, venues: DataFrame, users: DataFrame) -> DataFrame:
    """Each sale once, with its event, venue and buyer's state, and ``broken_rules``.

    Rules: ``null_buyer``, ``null_price``, ``null_commission``,
    ``unknown_event``, ``unknown_seller`` and ``unknown_buyer``.  An event
    without a known venue breaks none.
    """
    places = venues.select("venue_id", "venue_name", "venue_state")
    known_events = events.join(places, "venue_id", "left").withColumn("known_event", F.lit(True))
    sellers = users.select(F.col("user_id").alias("seller_id"), F.lit(True).alias("known_seller"))
    buyers = users.select(F.col("user_id").alias("buyer_id"), F.col("state").alias("buyer_state"), F.lit(True).alias("known_buyer"))
    joined = distinct_sales(sales).join(known_events, "event_id", "left").join(sellers, "seller_id", "left")
    joined = joined.join(buyers, "buyer_id", "left")
    rules = {
        "null_buyer": F.col("buyer_id").isNull(),
        "null_price": F.col("price_paid").isNull(),
        "null_commission": F.col("commission").isNull(),
        "unknown_event": F.col("known_event").isNull(),
        "unknown_seller": F.col("known_seller").isNull(),
        "unknown_buyer": F.col("buyer_id").isNotNull() & F.col("known_buyer").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    return joined.withColumn("broken_rules", broken).drop("known_event", "known_seller", "known_buyer")


def load_sales(checked: DataFrame, database: str) -> tuple[str, str]:
    """Write :func:`checked_sales` to tables ``clean_sales`` and ``rejected_sales``; return their names.

    Each table is replaced as a whole, so a rerun after a stop leaves both as
    one complete run does.
    """
    spark, checked = checked.sparkSession, checkpointed(checked)
    clean, rejected = f"{database}.clean_sales", f"{database}.rejected_sales"
    create_table(spark, clean, CLEAN_SALES_DDL)
    create_table(spark, rejected, REJECTED_SALES_DDL)
    overwrite_table(checked.where(F.size("broken_rules") == 0), clean)
    overwrite_table(checked.where(F.size("broken_rules") > 0), rejected)
    return clean, rejected


SALES_TABLE_DDL = (
    "sale_id BIGINT NOT NULL, list_id BIGINT, seller_id BIGINT, buyer_id BIGINT, event_id BIGINT, qty_sold INT, "
    "price_paid DECIMAL(12,2), commission DECIMAL(12,2), sale_time TIMESTAMP_NTZ"
)


def merge_sales(spark: SparkSession, table: str, loads: list[DataFrame]) -> DataFrame:
    """Merge each load of sales into table ``table`` keyed on ``sale_id``.

    Creates the table with declared column types when absent.  Each load
    inserts the sale ids not yet in the table and leaves existing ones
    unchanged, so reloads and repeated rows never duplicate a sale.
    Returns the table.
    """
    create_table(spark, table, SALES_TABLE_DDL)
    for load in loads:
        merge_new_keys(load, table, ["sale_id"])
    return spark.table(table)


def rank_traders(sales: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Score every trader by who buys from them: a buyer passes ``damping`` of their own score on to
    their sellers, in proportion to the purchases made from each.

    What is not passed on, and the scores of those who buy nothing, is shared
    equally by all.  Scores add up to 1.  Passes repeat until none changes a
    score by more than a part of it that bounds the remaining error by ``tolerance``.
    """
    distinct = drop_copies(sales, ["sale_id"], ["sale_id", "buyer_id", "seller_id"]).where("buyer_id != seller_id")
    deals = checkpointed(distinct.groupBy("buyer_id", "seller_id").agg(F.count(F.lit(1)).alias("n")))
    parts = int(deals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # dealt and sorted by buyer once, so that a pass moves scores only
    by_buyer = deals.repartition(parts, "buyer_id").sortWithinPartitions("buyer_id").persist()
    by_buyer.count()  # passes can rely on the order only once it is stored
    sides = deals.select("n", F.inline(F.array(
        F.struct(F.col("buyer_id").alias("user_id"), F.lit(1).alias("bought"), F.lit(0).alias("sold")),
        F.struct(F.col("seller_id").alias("user_id"), F.lit(0).alias("bought"), F.lit(1).alias("sold")),
    )))
    traders = checkpointed(sides.groupBy("user_id").agg(
        F.sum(F.col("n") * F.col("bought")).alias("purchases"), F.sum(F.col("n") * F.col("sold")).alias("sales")
    ))
    count = traders.count()
    scores = traders.withColumn("score", F.lit(1.0 / max(count, 1)))
    change = 1.0 if count else 0.0
    while change > tolerance * (1 - damping):
        given = by_buyer.join(
            scores.where("purchases > 0").select(F.col("user_id").alias("buyer_id"), (F.col("score") / F.col("purchases")).alias("each")),
            "buyer_id",
        )
        gained = given.groupBy(F.col("seller_id").alias("user_id")).agg(F.sum(F.col("each") * F.col("n")).alias("gained"))
        idle = scores.where("purchases = 0").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        equal = (1 - damping) / count + damping * idle / count
        score = F.lit(equal) + damping * F.coalesce("gained", F.lit(0.0))
        following = checkpointed(
            scores.join(gained, "user_id", "left").select("user_id", "purchases", "sales", score.alias("score"), F.col("score").alias("last"))
        )
        change = following.agg(F.max(F.abs(F.col("score") - F.col("last")) / F.col("score"))).first()[0]
        scores = following.drop("last")
    by_buyer.unpersist()
    return scores.select("user_id", "score", "purchases", "sales")


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def big_venues(spark: SparkSession, base: str, min_seats: int = 10000) -> DataFrame:
    """All venues with more than ``min_seats`` seats."""
    return venues_over_seats(_t(spark, base, "venues"), min_seats)


def venues_in_state(spark: SparkSession, base: str, state: str = "AZ") -> DataFrame:
    """All venues in ``state``."""
    return venues_in(_t(spark, base, "venues"), state)


def users_name_prefix(spark: SparkSession, base: str, prefix: str = "H") -> DataFrame:
    """All users whose first name starts with ``prefix``."""
    return users_with_name_prefix(_t(spark, base, "ticket_users"), prefix)


def edu_emails(spark: SparkSession, base: str, suffix: str = ".edu") -> DataFrame:
    """Every email address ending in ``suffix``."""
    return emails_with_suffix(_t(spark, base, "ticket_users"), suffix)


def trader_ranks(spark: SparkSession, base: str) -> DataFrame:
    """How central every ticket trader is in the market."""
    return rank_traders(read_table(spark, base, "ticket_sales"))


def top_venues_by_events(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` venues hosting the most events."""
    return top_venues(_t(spark, base, "ticket_events"), k)


def events_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Events per calendar month, years pooled."""
    return events_by_month(_t(spark, base, "ticket_events"))


def top_sellers_by_commission(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` sellers earning the most commission."""
    return top_sellers(_t(spark, base, "ticket_sales"), k)


def sellers_over_commission(spark: SparkSession, base: str, threshold: float = 4000) -> DataFrame:
    """Every seller whose total commission exceeds ``threshold``."""
    return sellers_over(_t(spark, base, "ticket_sales"), threshold)


def seller_monthly_commission(spark: SparkSession, base: str) -> DataFrame:
    """Per seller and month: sales, tickets and commission."""
    return seller_months(_t(spark, base, "ticket_sales"))


def venue_fill_rate(spark: SparkSession, base: str) -> DataFrame:
    """Tickets sold per event against its venue's seats."""
    return fill_rates(_t(spark, base, "ticket_events"), _t(spark, base, "ticket_sales"), _t(spark, base, "venues"))


def busy_venue_ids(spark: SparkSession, base: str, threshold: int = 60) -> DataFrame:
    """Ids of venues that hosted more than ``threshold`` events."""
    return busy_venues(_t(spark, base, "ticket_events"), threshold)


def high_grossing_events(spark: SparkSession, base: str, threshold: float = 50000) -> DataFrame:
    """Events whose ticket sales total more than ``threshold``."""
    return high_grossing(_t(spark, base, "ticket_events"), _t(spark, base, "ticket_sales"), threshold)


def event_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-event sales totals with venue name and state."""
    return event_summary(_t(spark, base, "ticket_events"), _t(spark, base, "ticket_sales"), _t(spark, base, "venues"))


def buyer_state_spend(spark: SparkSession, base: str) -> DataFrame:
    """Ticket spending by the buyer's home state."""
    return spend_by_buyer_state(_t(spark, base, "ticket_sales"), _t(spark, base, "ticket_users"))


def user_purchase_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-user purchase counts, tickets, spend and purchase times."""
    return purchase_profile(_t(spark, base, "ticket_users"), _t(spark, base, "ticket_sales"))


def venue_monthly_events(spark: SparkSession, base: str) -> DataFrame:
    """Events and gross per venue and calendar month."""
    return venue_months(_t(spark, base, "ticket_events"), _t(spark, base, "ticket_sales"))


def users_with_sales(spark: SparkSession, base: str) -> DataFrame:
    """Users joined to the sales they bought; non-buyers once with empty sale columns."""
    return users_joined_to_sales(_t(spark, base, "ticket_users"), _t(spark, base, "ticket_sales"))


def events_with_venue(spark: SparkSession, base: str) -> DataFrame:
    """Every event with its venue's details."""
    return events_joined_to_venues(_t(spark, base, "ticket_events"), _t(spark, base, "venues"))


def sales_of_state_buyers(spark: SparkSession, base: str, state: str = "AZ") -> DataFrame:
    """All sales bought by users living in ``state``."""
    return sales_of_buyers_in(_t(spark, base, "ticket_sales"), _t(spark, base, "ticket_users"), state)


def stadium_events(spark: SparkSession, base: str, suffix: str = "Stadium") -> DataFrame:
    """All events at venues whose name ends in ``suffix``."""
    return events_at_venues_named(_t(spark, base, "ticket_events"), _t(spark, base, "venues"), suffix)


def buyer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Buyers of each first-purchase month who came back in later months, and their spending."""
    return cohort_retention(_t(spark, base, "ticket_sales"))


def ticket_sales_load(spark: SparkSession, base: str) -> DataFrame:
    """Load sales with event, venue and buyer details into a fresh database; the table of clean ones."""
    names = ("ticket_sales", "ticket_events", "venues", "ticket_users")
    checked = checked_sales(*[_t(spark, base, name) for name in names])
    clean, _ = load_sales(checked, new_database(spark, "ticket_sales"))
    return spark.table(clean)


def ticket_sales_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of raw sales rows breaking each data rule."""
    return sales_quality_report(_t(spark, base, "ticket_sales"), _t(spark, base, "ticket_events"),
                                _t(spark, base, "ticket_users"))


def ticket_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the four ticket tables."""
    return catalog_table_report({t: read_stored(spark, base, t) for t in TICKET_TABLES})


def ticket_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Position, type and null count of every ticket-table column."""
    return catalog_column_report({t: read_stored(spark, base, t) for t in TICKET_TABLES})


def approx_buyers_per_event(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per event."""
    return buyers_per_event_estimate(_t(spark, base, "ticket_sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUYER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT sale_id, buyer_id, price_paid, CAST(date_trunc('month', sale_time) AS DATE) AS month
           FROM ticket_sales WHERE buyer_id IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY buyer_id) AS cohort FROM s),
n AS (SELECT cohort, COUNT(DISTINCT buyer_id) AS cohort_buyers FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, ANY_VALUE(cohort_buyers) AS cohort_buyers,
       COUNT(DISTINCT buyer_id) AS buyers, COUNT(DISTINCT buyer_id) / ANY_VALUE(cohort_buyers) AS retention,
       CAST(COALESCE(SUM(price_paid), 0) AS DECIMAL(22,2)) AS spend
FROM c JOIN n USING (cohort) GROUP BY cohort, month
"""

TICKET_SALES_LOAD_SQL = """
SELECT DISTINCT sale_id, sale_time, s.event_id, event_name, category, start_time, e.venue_id, venue_name, venue_state,
       seller_id, buyer_id, b.state AS buyer_state, qty_sold, price_paid, commission
FROM ticket_sales s JOIN ticket_events e ON e.event_id = s.event_id LEFT JOIN venues v ON v.venue_id = e.venue_id
JOIN ticket_users b ON b.user_id = s.buyer_id JOIN ticket_users x ON x.user_id = s.seller_id
WHERE price_paid IS NOT NULL AND commission IS NOT NULL
"""

BIG_VENUES_SQL = "SELECT * FROM venues WHERE venue_seats > 10000"

VENUES_IN_STATE_SQL = "SELECT * FROM venues WHERE venue_state = 'AZ'"

USERS_NAME_PREFIX_SQL = "SELECT * FROM ticket_users WHERE first_name LIKE 'H%'"

EDU_EMAILS_SQL = "SELECT email FROM ticket_users WHERE email LIKE '%.edu'"

TOP_VENUES_BY_EVENTS_SQL = """
SELECT venue_id, COUNT(event_id) AS events_hosted FROM ticket_events WHERE venue_id IS NOT NULL
GROUP BY venue_id ORDER BY events_hosted DESC, venue_id LIMIT 5
"""

EVENTS_PER_MONTH_SQL = """
SELECT CAST(month(start_time) AS INTEGER) AS month, COUNT(event_id) AS events_hosted FROM ticket_events GROUP BY 1
"""

_SELLER_COMMISSION_SQL = """
SELECT seller_id, CAST(SUM(commission) AS DECIMAL(22,2)) AS total_com,
       CAST(SUM(commission) AS DOUBLE) / NULLIF(COUNT(commission), 0) AS avg_com
FROM (SELECT DISTINCT sale_id, seller_id, commission FROM ticket_sales) GROUP BY seller_id
"""

TOP_SELLERS_BY_COMMISSION_SQL = (
    f"SELECT * FROM ({_SELLER_COMMISSION_SQL}) ORDER BY total_com DESC NULLS FIRST, seller_id LIMIT 5"
)

SELLERS_OVER_COMMISSION_SQL = f"SELECT * FROM ({_SELLER_COMMISSION_SQL}) WHERE total_com > 4000"

SELLER_MONTHLY_COMMISSION_SQL = """
SELECT seller_id, CAST(date_trunc('month', sale_time) AS DATE) AS month, COUNT(*) AS sales,
       CAST(SUM(qty_sold) AS BIGINT) AS tickets, CAST(SUM(commission) AS DECIMAL(22,2)) AS total_com
FROM (SELECT DISTINCT sale_id, seller_id, qty_sold, commission, sale_time FROM ticket_sales) GROUP BY 1, 2
"""

VENUE_FILL_RATE_SQL = """
WITH s AS (SELECT event_id, SUM(qty_sold) AS t FROM (SELECT DISTINCT sale_id, event_id, qty_sold FROM ticket_sales)
           GROUP BY event_id)
SELECT e.event_id, e.venue_id, v.venue_seats, CAST(COALESCE(s.t, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(s.t, 0) AS DOUBLE) / v.venue_seats AS fill_rate
FROM ticket_events e JOIN venues v ON v.venue_id = e.venue_id LEFT JOIN s ON s.event_id = e.event_id
WHERE v.venue_seats > 0
"""

BUSY_VENUE_IDS_SQL = """
SELECT venue_id FROM ticket_events WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING COUNT(event_id) > 60
"""

HIGH_GROSSING_EVENTS_SQL = """
SELECT * FROM ticket_events WHERE event_id IN (
  SELECT event_id FROM (SELECT DISTINCT sale_id, event_id, price_paid FROM ticket_sales)
  GROUP BY event_id HAVING SUM(price_paid) > 50000)
"""

EVENT_SALES_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_sales),
a AS (SELECT event_id, COUNT(*) AS sales, SUM(qty_sold) AS tickets, SUM(price_paid) AS gross,
             SUM(commission) AS commission, COUNT(DISTINCT buyer_id) AS buyers FROM s GROUP BY event_id)
SELECT e.event_id, e.event_name, v.venue_name, v.venue_state,
       CAST(COALESCE(a.sales, 0) AS BIGINT) AS sales, CAST(COALESCE(a.tickets, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(a.gross, 0) AS DECIMAL(22,2)) AS gross,
       CAST(COALESCE(a.commission, 0) AS DECIMAL(22,2)) AS commission,
       CAST(COALESCE(a.buyers, 0) AS BIGINT) AS buyers
FROM ticket_events e LEFT JOIN a ON a.event_id = e.event_id LEFT JOIN venues v ON v.venue_id = e.venue_id
"""

BUYER_STATE_SPEND_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM ticket_sales)
SELECT upper(regexp_replace(u.state, '^\s+|\s+$', '', 'g')) AS state, COUNT(*) AS sales,
       CAST(SUM(s.qty_sold) AS BIGINT) AS tickets, CAST(SUM(s.price_paid) AS DECIMAL(22,2)) AS gross,
       COUNT(DISTINCT s.buyer_id) AS buyers
FROM s LEFT JOIN ticket_users u ON u.user_id = s.buyer_id GROUP BY 1
"""

USER_PURCHASE_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_sales)
SELECT u.user_id, COUNT(s.sale_id) AS purchases, CAST(COALESCE(SUM(s.qty_sold), 0) AS BIGINT) AS tickets,
       CAST(COALESCE(SUM(s.price_paid), 0) AS DECIMAL(22,2)) AS spend,
       MIN(s.sale_time) AS first_purchase, MAX(s.sale_time) AS last_purchase
FROM ticket_users u LEFT JOIN s ON s.buyer_id = u.user_id GROUP BY u.user_id
"""

VENUE_MONTHLY_EVENTS_SQL = """
WITH g AS (SELECT event_id, SUM(price_paid) AS gross
           FROM (SELECT DISTINCT sale_id, event_id, price_paid FROM ticket_sales) GROUP BY event_id)
SELECT e.venue_id, CAST(year(e.start_time) AS INTEGER) AS year, CAST(month(e.start_time) AS INTEGER) AS month,
       COUNT(*) AS events, CAST(COALESCE(SUM(g.gross), 0) AS DECIMAL(22,2)) AS gross
FROM ticket_events e LEFT JOIN g ON g.event_id = e.event_id
WHERE e.venue_id IS NOT NULL AND e.start_time IS NOT NULL GROUP BY 1, 2, 3
"""

USERS_WITH_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_sales)
SELECT u.user_id, u.first_name, u.last_name, u.email, u.state, s.sale_id, s.event_id, s.seller_id,
       s.qty_sold, s.price_paid, s.commission, s.sale_time
FROM ticket_users u LEFT JOIN s ON s.buyer_id = u.user_id
"""

EVENTS_WITH_VENUE_SQL = """
SELECT e.event_id, e.venue_id, e.event_name, e.category, e.start_time, v.venue_name, v.venue_city,
       v.venue_state, v.venue_seats
FROM ticket_events e LEFT JOIN venues v ON v.venue_id = e.venue_id
"""

SALES_OF_STATE_BUYERS_SQL = """
SELECT DISTINCT * FROM ticket_sales WHERE buyer_id IN (SELECT user_id FROM ticket_users WHERE state = 'AZ')
"""

STADIUM_EVENTS_SQL = """
SELECT * FROM ticket_events WHERE venue_id IN (SELECT venue_id FROM venues WHERE venue_name LIKE '%Stadium')
"""

TICKET_SALES_QUALITY_REPORT_SQL = """
WITH t AS (SELECT COUNT(*) AS n FROM ticket_sales)
SELECT 'repeated_sale_id' AS rule, (SELECT COUNT(*) - COUNT(DISTINCT sale_id) FROM ticket_sales) AS violations,
       n AS total_rows FROM t
UNION ALL SELECT 'null_buyer', (SELECT COUNT(*) FROM ticket_sales WHERE buyer_id IS NULL), n FROM t
UNION ALL SELECT 'null_price', (SELECT COUNT(*) FROM ticket_sales WHERE price_paid IS NULL), n FROM t
UNION ALL SELECT 'null_commission', (SELECT COUNT(*) FROM ticket_sales WHERE commission IS NULL), n FROM t
UNION ALL SELECT 'unknown_event', (SELECT COUNT(*) FROM ticket_sales s
    WHERE NOT EXISTS (SELECT 1 FROM ticket_events e WHERE e.event_id = s.event_id)), n FROM t
UNION ALL SELECT 'unknown_seller', (SELECT COUNT(*) FROM ticket_sales s WHERE s.seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ticket_users u WHERE u.user_id = s.seller_id)), n FROM t
UNION ALL SELECT 'unknown_buyer', (SELECT COUNT(*) FROM ticket_sales s WHERE s.buyer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ticket_users u WHERE u.user_id = s.buyer_id)), n FROM t
"""

TICKET_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, {len(SCHEMAS[t].split(', '))} AS column_count FROM {t}"
    for t in TICKET_TABLES
)


def _column_profile_sql() -> str:
    parts = []
    for t in TICKET_TABLES:
        for i, decl in enumerate(SCHEMAS[t].split(", ")):
            name, dtype = decl.split(" ", 1)
            parts.append(
                f"SELECT '{t}' AS table_name, '{name}' AS column_name, {i + 1} AS ordinal, "
                f"'{dtype.lower()}' AS data_type, COUNT(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count FROM {t}"
            )
    return " UNION ALL ".join(parts)


TICKET_COLUMN_PROFILE_SQL = _column_profile_sql()
