"""Ticket reports on a few made-up rows, with results worked out by hand.

Sale 1 is stored twice, sale 4 has no buyer, and sale 5 has no price and names
an event, seller and buyer that do not exist.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest

from quarry.plans import tickets
from quarry.session import new_database
from quarry.sources.tables import SCHEMAS


def _noon(month, day):
    return dt.datetime(2024, month, day, 12)


_SALE_1 = (1, 1, 3, 1, 1, 2, Decimal("10.00"), Decimal("1.50"), _noon(1, 5))
ROWS = {
    "ticket_users": [
        (1, "a", "Ann", "A", None, "X", "AZ", _noon(1, 1)),
        (2, "b", "Bob", "B", None, "X", " az", _noon(1, 1)),
        (3, "c", "Cy", "C", None, "X", None, _noon(1, 1)),
    ],
    "venues": [(1, "Hall", "X", "AZ", 10), (2, "Park", "X", None, 0)],
    "ticket_events": [
        (1, 1, "Gig", "music", _noon(1, 20)), (2, 9, "Play", "stage", _noon(2, 20)), (3, None, "Talk", "stage", None),
    ],
    "ticket_sales": [
        _SALE_1,
        _SALE_1,
        (2, 2, 3, 1, 1, 1, Decimal("6.00"), Decimal("0.90"), _noon(3, 5)),
        (3, 3, 1, 2, 2, 1, Decimal("4.00"), Decimal("0.60"), _noon(1, 9)),
        (4, 4, 1, None, 1, 1, Decimal("5.00"), Decimal("0.75"), _noon(1, 9)),
        (5, 5, 8, 9, 7, 3, None, None, _noon(2, 9)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tickets"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def _month(month):
    return dt.date(2024, month, 1)


EXPECTED = {
    "event_sales_summary": [
        (1, "Gig", "Hall", "AZ", 3, 4, 21.0, 3.15, 1),
        (2, "Play", None, None, 1, 1, 4.0, 0.6, 1),
        (3, "Talk", None, None, 0, 0, 0.0, 0.0, 0),
    ],
    "buyer_state_spend": [(None, 2, 4, 5.0, 1), ("AZ", 3, 4, 20.0, 2)],
    "user_purchase_profile": [
        (1, 2, 3, 16.0, _noon(1, 5), _noon(3, 5)), (2, 1, 1, 4.0, _noon(1, 9), _noon(1, 9)), (3, 0, 0, 0.0, None, None),
    ],
    "venue_monthly_events": [(1, 2024, 1, 1, 21.0), (9, 2024, 2, 1, 4.0)],
    "users_with_sales": [
        (1, "Ann", "A", None, "AZ", 1, 1, 3, 2, 10.0, 1.5, _noon(1, 5)),
        (1, "Ann", "A", None, "AZ", 2, 1, 3, 1, 6.0, 0.9, _noon(3, 5)),
        (2, "Bob", "B", None, " az", 3, 2, 1, 1, 4.0, 0.6, _noon(1, 9)),
        (3, "Cy", "C", None, None, *[None] * 7),
    ],
    "ticket_sales_quality_report": [
        (rule, 1, 6)
        for rule in (
            "null_buyer", "null_commission", "null_price", "repeated_sale_id", "unknown_buyer", "unknown_event", "unknown_seller",
        )
    ],
    "seller_monthly_commission": [
        (1, _month(1), 2, 2, 1.35), (3, _month(1), 1, 2, 1.5), (3, _month(3), 1, 1, 0.9), (8, _month(2), 1, 3, None),
    ],
    "venue_fill_rate": [(1, 1, 10, 4, 0.4)],
    "buyer_cohort_retention": [
        (_month(1), 0, 2, 2, 1.0, 14.0), (_month(1), 2, 2, 1, 0.5, 6.0), (_month(2), 0, 1, 1, 1.0, 0.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_on_small_rows(spark, folder, job):
    result = getattr(tickets, job)(spark, folder)
    rows = [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in result.orderBy(*result.columns).collect()]
    assert rows == EXPECTED[job]


def test_event_summary_on_odd_rows(spark):
    def sale(sale_id, buyer, event, qty, price):
        return (sale_id, 1, 1, buyer, event, qty, price and Decimal(price), None, None)

    sales = [
        sale(1, 5, 1, 2, "10.00"), sale(1, 5, 1, 2, "10.00"), sale(2, 5, 1, 1, None), sale(3, 6, 1, None, "1.00"),
        sale(4, None, 2, 1, None), sale(5, None, 2, 1, None), sale(None, 7, 3, 1, "2.00"), sale(6, 8, None, 1, "3.00"),
    ]
    events = [(i, 1, "Gig", "music", None) for i in (1, 2, 3, 3, 4, None)]  # event 3 is stored twice

    def summary(sales):
        frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
            ("ticket_events", events), ("ticket_sales", sales), ("venues", []))]
        return [(r.event_id, r.sales, r.tickets, float(r.gross), float(r.commission), r.buyers)
                for r in tickets.event_summary(*frames).orderBy("event_id").collect()]

    assert summary(sales) == [
        (None, 0, 0, 0, 0, 0), (1, 3, 3, 11, 0, 2), (2, 2, 2, 0, 0, 0), (3, 1, 1, 2, 0, 1), (3, 1, 1, 2, 0, 1), (4, 0, 0, 0, 0, 0),
    ]
    assert {r[1:] for r in summary([])} == {(0, 0, 0, 0, 0)}


def test_event_summary_shuffles_buyers_without_sums(spark, folder):
    plan = tickets.event_sales_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    per_buyer = [found for keys, found in re.findall(r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*?)\]", plan) if "buyer_id" in keys]
    assert per_buyer and not any(per_buyer)


def test_load_splits_sales_into_clean_and_rejected(spark, folder):
    checked = tickets.checked_sales(*[spark.read.parquet(f"{folder}/{n}.parquet") for n in ("ticket_sales", "ticket_events", "venues", "ticket_users")])
    database = new_database(spark, "split_sales")
    for _ in range(2):  # loading again changes nothing
        clean, rejected = map(spark.table, tickets.load_sales(checked, database))
        assert [tuple(r) for r in clean.select("sale_id", "event_name", "venue_name", "buyer_state").orderBy("sale_id").collect()] == [
            (1, "Gig", "Hall", "AZ"), (2, "Gig", "Hall", "AZ"), (3, "Play", None, " az"),
        ]
        assert {r.sale_id: r.broken_rules for r in rejected.collect()} == {
            4: ["null_buyer"],
            5: ["null_price", "null_commission", "unknown_event", "unknown_seller", "unknown_buyer"],
        }
