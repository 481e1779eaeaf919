import datetime as dt

import pytest

from quarry.plans import stocks
from tests.support import assert_same, duck

CASES = [
    ("stock_min_volume_since", "STOCK_MIN_VOLUME_SINCE_SQL"),
    ("stock_up_days", "STOCK_UP_DAYS_SQL"),
    ("stock_up_flags", "STOCK_UP_FLAGS_SQL"),
    ("stock_close_series", "STOCK_CLOSE_SERIES_SQL"),
    ("stock_yearly_summary", "STOCK_YEARLY_SUMMARY_SQL"),
    ("stock_holding_value", "STOCK_HOLDING_VALUE_SQL"),
    ("holding_value_trades", "HOLDING_VALUE_TRADES_SQL"),
    ("stock_max_drawdown", "STOCK_MAX_DRAWDOWN_SQL"),
    ("stock_trend_backtest", "STOCK_TREND_BACKTEST_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, sf01, odd, job, sql):
    for base in (sf01, odd):
        assert_same(getattr(stocks, job)(spark, base), duck(base), getattr(stocks, sql))


def _prices(spark, rows):
    return spark.createDataFrame(rows, "symbol string, Date string, Open double, High double, Low double, "
                                       "Close double, Volume long")


def test_up_days_count_flat_days_and_skip_missing(spark):
    nan = float("nan")
    rows = [("A", "2020-01-0%d" % (i + 1), o, 1.0, 1.0, c, 1) for i, (o, c) in
            enumerate([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (1.0, nan), (None, 5.0)])]
    r = stocks.up_days(_prices(spark, rows + rows[:1])).collect()[0]
    assert (r.up_days, r.days) == (2, 5)


def test_missing_trade_dates_give_null_not_errors(spark):
    rows = [("A", "2000-01-03", 10.0, 1.0, 1.0, 11.0, 1), ("A", "2000-01-04", 0.0, 1.0, 1.0, 12.0, 1)]
    prices = _prices(spark, rows)
    trades = spark.createDataFrame(
        [("A", dt.date(2000, 1, 3), dt.date(2000, 1, 4), 1000.0), ("A", dt.date(1990, 1, 2), dt.date(2000, 1, 4), 1000.0),
         ("A", dt.date(2000, 1, 4), dt.date(2000, 1, 4), 1000.0)],
        "symbol string, buy_date date, sell_date date, amount double")
    got = {r.buy_date: r for r in stocks.value_of_trades(prices, trades).collect()}
    assert got[dt.date(2000, 1, 3)].final_value == pytest.approx(1000 / 10 * 12)
    assert got[dt.date(1990, 1, 2)].final_value is None
    assert got[dt.date(2000, 1, 4)].shares is None


def test_drawdown_takes_the_earliest_of_ties_and_skips_bad_closes(spark):
    def day(symbol, date, close):
        return (symbol, date, 1.0, 1.0, 1.0, close, 1)

    rows = [
        day("A", "2020-01-01", 10.0), day("A", "2020-01-02", 10.0), day("A", "2020-01-03", 5.0),
        day("A", "2020-01-03", 5.0),  # a copy
        day("A", "2020-01-06", float("nan")), day("A", "2020-01-07", 0.0), day("A", "2020-01-08", 5.0),
        day("B", "2020-01-01", 1.0), day("B", "2020-01-02", 2.0),
        day("C", "2020-01-01", float("nan")),
    ]
    got = {r.symbol: tuple(r)[1:] for r in stocks.max_drawdown(_prices(spark, rows)).collect()}
    fall = (0.5, dt.date(2020, 1, 1), 10.0, dt.date(2020, 1, 3), 5.0)
    assert got == {"A": fall, "B": (0.0, None, None, None, None)}
