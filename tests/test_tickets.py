import pytest
from pyspark.sql import functions as F

from quarry.plans import tickets
from tests.support import assert_same, duck

CASES = [
    ("big_venues", "BIG_VENUES_SQL"),
    ("venues_in_state", "VENUES_IN_STATE_SQL"),
    ("users_name_prefix", "USERS_NAME_PREFIX_SQL"),
    ("edu_emails", "EDU_EMAILS_SQL"),
    ("top_venues_by_events", "TOP_VENUES_BY_EVENTS_SQL"),
    ("events_per_month", "EVENTS_PER_MONTH_SQL"),
    ("top_sellers_by_commission", "TOP_SELLERS_BY_COMMISSION_SQL"),
    ("sellers_over_commission", "SELLERS_OVER_COMMISSION_SQL"),
    ("busy_venue_ids", "BUSY_VENUE_IDS_SQL"),
    ("high_grossing_events", "HIGH_GROSSING_EVENTS_SQL"),
    ("event_sales_summary", "EVENT_SALES_SUMMARY_SQL"),
    ("buyer_state_spend", "BUYER_STATE_SPEND_SQL"),
    ("user_purchase_profile", "USER_PURCHASE_PROFILE_SQL"),
    ("venue_monthly_events", "VENUE_MONTHLY_EVENTS_SQL"),
    ("users_with_sales", "USERS_WITH_SALES_SQL"),
    ("events_with_venue", "EVENTS_WITH_VENUE_SQL"),
    ("sales_of_state_buyers", "SALES_OF_STATE_BUYERS_SQL"),
    ("stadium_events", "STADIUM_EVENTS_SQL"),
    ("ticket_sales_quality_report", "TICKET_SALES_QUALITY_REPORT_SQL"),
    ("ticket_table_profile", "TICKET_TABLE_PROFILE_SQL"),
    ("ticket_column_profile", "TICKET_COLUMN_PROFILE_SQL"),
    ("seller_monthly_commission", "SELLER_MONTHLY_COMMISSION_SQL"),
    ("venue_fill_rate", "VENUE_FILL_RATE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, sf01, odd, job, sql):
    for base in (sf01, odd):
        assert_same(getattr(tickets, job)(spark, base), duck(base), getattr(tickets, sql))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_buyer_estimates_within_tolerance(spark, request, which):
    base = request.getfixturevalue(which)
    est = tickets.approx_buyers_per_event(spark, base)
    exact = tickets.read_table(spark, base, "ticket_sales").groupBy("event_id").agg(
        F.count_distinct("buyer_id").alias("exact"))
    rows = est.join(exact, "event_id", "full").collect()
    assert rows and all(r.buyers_estimate is not None and r.exact is not None for r in rows)
    errs = [abs(r.buyers_estimate - r.exact) / r.exact if r.exact else float(r.buyers_estimate) for r in rows]
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)
    assert sum(errs) / len(errs) <= 0.05


def test_top_sellers_put_null_totals_first(spark):
    rows = [(1, 10, 5.0), (2, 11, None), (3, 12, 9.0), (4, 12, 9.0)]
    sales = spark.createDataFrame(rows, "sale_id long, seller_id long, c double").select(
        "sale_id", "seller_id", F.col("c").cast("decimal(12,2)").alias("commission"))
    top = tickets.top_sellers(sales, 3).collect()
    assert [r.seller_id for r in top] == [11, 12, 10]
    assert top[0].total_com is None and top[0].avg_com is None


def test_merge_sales_inserts_new_keys_only(spark):
    import datetime as dt
    import decimal

    from quarry.session import new_database

    def sale(i, price, day):
        return (i, 1, 10, 20, 30, 2, decimal.Decimal(price), decimal.Decimal("1.50"), dt.datetime(2023, 12, day))

    schema = tickets.SCHEMAS["ticket_sales"]
    first = spark.createDataFrame([sale(1, "10.00", 1), sale(2, "20.00", 2), sale(2, "20.00", 2)], schema)
    second = spark.createDataFrame([sale(2, "99.99", 2), sale(3, "30.00", 3)], schema)  # key 2 arrives changed
    table = f"{new_database(spark, 'merge_test')}.sales"
    tickets.merge_sales(spark, table, [first, second])
    before = sorted((r.sale_id, str(r.price_paid)) for r in spark.table(table).collect())
    assert before == [(1, "10.00"), (2, "20.00"), (3, "30.00")]
    tickets.merge_sales(spark, table, [first, second])
    assert sorted((r.sale_id, str(r.price_paid)) for r in spark.table(table).collect()) == before
