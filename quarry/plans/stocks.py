"""Daily stock prices: volumes, up days, closing series, yearly summaries and
the value of buy-and-hold trades.

One row per symbol and trading day, with ``Date`` as ``yyyy-MM-dd`` text.
Exact repeated rows (same symbol and date) count once and NaN prices count
as missing.  Every job handles all symbols at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null, on_or_after, text_to_date
from quarry.operators import drop_copies
from quarry.sources.tables import read_table

_PRICE_COLUMNS = ["Open", "High", "Low", "Close"]


def daily_prices(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per symbol and date: ``Date`` parsed to a date, NaN prices as null."""
    cols = columns or ["symbol", "Date", *_PRICE_COLUMNS, "Volume"]
    d = drop_copies(prices, ["symbol", "Date"], cols)
    fixes = {c: nan_to_null(c) for c in _PRICE_COLUMNS if c in cols}
    fixes["Date"] = text_to_date("Date")
    return d.withColumns(fixes)


def _up(close: Column, open_: Column) -> Column:
    return (close - open_) >= F.lit(0.0)


def min_volume_since(prices: DataFrame, start: str = "2010-01-01") -> DataFrame:
    """Per symbol, the smallest known Volume on or after ``start`` (inclusive).

    Repeated rows cannot change a minimum, so no de-duplication is needed;
    the date filter reaches the Parquet scan.
    """
    return (
        prices.where(on_or_after("Date", start) & F.col("Volume").isNotNull())
        .groupBy("symbol")
        .agg(F.min("Volume").alias("min_volume"))
    )


def up_days(prices: DataFrame) -> DataFrame:
    """Per symbol: days closing at or above the open (flat days count; a null
    open or NaN close is not up) and all distinct days."""
    d = daily_prices(prices, ["symbol", "Date", "Open", "Close"])
    return d.groupBy("symbol").agg(
        F.count_if(_up(F.col("Close"), F.col("Open"))).alias("up_days"),
        F.count(F.lit(1)).alias("days"),
    )


def up_flags(prices: DataFrame) -> DataFrame:
    """Per symbol and day: ``change = Close - Open`` (null when either is
    missing) and ``up_binom`` 1 when the change is at least 0, else 0."""
    d = daily_prices(prices, ["symbol", "Date", "Open", "Close"])
    change = F.col("Close") - F.col("Open")
    return d.select(
        "symbol", "Date", change.alias("change"), F.when(change >= 0, 1).otherwise(0).cast("int").alias("up_binom")
    )


def close_series(prices: DataFrame, start: str = "2020-01-02") -> DataFrame:
    """Closing prices of every symbol on or after ``start``, ordered by symbol and date."""
    recent = prices.where(on_or_after("Date", start))
    return daily_prices(recent, ["symbol", "Date", "Close"]).select("symbol", "Date", "Close").orderBy("symbol", "Date")


def yearly_summary(prices: DataFrame) -> DataFrame:
    """Per symbol and calendar year: days, first open, last close, high, low,
    total volume and up days."""
    d = daily_prices(prices).withColumn("year", F.year("Date"))
    return d.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("Open", "Date").alias("first_open"),
        F.max_by("Close", "Date").alias("last_close"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.sum("Volume").alias("volume"),
        F.count_if(_up(F.col("Close"), F.col("Open"))).alias("up_days"),
    )


def value_of_trades(prices: DataFrame, trades: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Value trades bought at one day's open and sold at another day's close.

    ``trades`` has ``symbol``, ``buy_date``, ``sell_date`` (dates) and an
    amount column.  Adds ``buy_open`` and ``sell_close`` (null when that day
    is absent or its price missing -- there is no fallback to a nearby day),
    ``shares = amount / buy_open`` (null when ``buy_open`` is null or 0) and
    ``final_value = shares * sell_close``: the value held, not the profit.
    No fees; fractional shares.

    Each trade becomes two legs (buy day, sell day), the legs look up their
    day's prices in one equi-join on symbol and date, and the legs are
    folded back per trade, so the price table is read once.
    """
    d = daily_prices(prices, ["symbol", "Date", "Open", "Close"]).select(
        "symbol", F.col("Date").alias("__day"), "Open", "Close"
    )
    trade_cols = trades.columns
    legs = trades.withColumn("__trade", F.monotonically_increasing_id()).withColumn(
        "__leg",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("buy"), F.col("buy_date").alias("day")),
                F.struct(F.lit(False).alias("buy"), F.col("sell_date").alias("day")),
            )
        ),
    ).select("__trade", *trade_cols, F.col("__leg.buy").alias("__buy"), F.col("__leg.day").alias("__day"))
    looked_up = legs.join(d, ["symbol", "__day"], "left")
    valued = looked_up.groupBy("__trade", *trade_cols).agg(
        F.max(F.when(F.col("__buy"), F.col("Open"))).alias("buy_open"),
        F.max(F.when(~F.col("__buy"), F.col("Close"))).alias("sell_close"),
    )
    shares = F.try_divide(F.col(amount_col).cast("double"), F.col("buy_open"))
    return (
        valued.drop("__trade")
        .withColumn("shares", shares)
        .withColumn("final_value", F.col("shares") * F.col("sell_close"))
    )


def fixed_date_trades(prices: DataFrame, buy: str, sell: str, amount: float) -> DataFrame:
    """One trade per symbol in ``prices``: buy on ``buy``, sell on ``sell``."""
    return prices.select("symbol").distinct().select(
        "symbol",
        F.lit(dt.date.fromisoformat(buy)).alias("buy_date"),
        F.lit(dt.date.fromisoformat(sell)).alias("sell_date"),
        F.lit(float(amount)).alias("amount"),
    )


def yearly_holdings(prices: DataFrame, first_year: int, last_year: int, hold_years: int, amount: float) -> DataFrame:
    """Value of ``amount`` per symbol and year Y in ``[first_year, last_year]``
    that has rows in Y and Y + ``hold_years``: bought at the open of the first
    day of Y, sold at the close of the last day of Y + ``hold_years``.

    One aggregate per symbol and year gives both days with their prices; the
    small result is joined to itself.
    """
    years = daily_prices(prices, ["symbol", "Date", "Open", "Close"]).groupBy("symbol", F.year("Date").alias("year")).agg(
        F.min("Date").alias("buy_date"),
        F.min_by("Open", "Date").alias("buy_open"),
        F.max("Date").alias("sell_date"),
        F.max_by("Close", "Date").alias("sell_close"),
    )
    buys = years.where(F.col("year").between(first_year, last_year)).select("symbol", "year", "buy_date", "buy_open")
    sells = years.select("symbol", (F.col("year") - hold_years).alias("year"), "sell_date", "sell_close")
    value = F.try_divide(F.lit(float(amount)), F.col("buy_open")) * F.col("sell_close")
    return buys.join(sells, ["symbol", "year"]).select(
        "symbol", "buy_date", "sell_date", "buy_open", "sell_close", value.alias("final_value")
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Per symbol, the largest fall from a running peak close to a later close,
    as a fraction of the peak, with the days and closes of both.

    Closes that are missing or not above 0 are left out.  Of equal falls the
    earliest counts, and of equal peaks too; without any fall the fraction is 0
    and the rest null.
    """
    closes = daily_prices(prices, ["symbol", "Date", "Close"]).where("Close > 0 AND Close < double('Infinity')")
    so_far = Window.partitionBy("symbol").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    # the largest close so far, of equal ones the earliest
    peak = F.max(F.struct("Close", (-F.unix_date("Date")).alias("age"))).over(so_far)
    falls = closes.withColumn("peak", peak).withColumn("fall", (F.col("peak.Close") - F.col("Close")) / F.col("peak.Close"))
    day = F.struct(
        F.date_from_unix_date((-F.col("peak.age")).cast("int")).alias("peak_date"),
        F.col("peak.Close").alias("peak_close"),
        F.col("Date").alias("trough_date"),
        F.col("Close").alias("trough_close"),
    )
    worst = falls.groupBy("symbol").agg(
        F.max("fall").alias("max_drawdown"),
        F.max_by(day, F.struct("fall", -F.unix_date("Date"))).alias("day"),
    )
    fell = F.col("max_drawdown") > 0
    parts = [F.when(fell, F.col(f"day.{c}")).alias(c) for c in ("peak_date", "peak_close", "trough_date", "trough_close")]
    return worst.select("symbol", "max_drawdown", *parts)


def trend_backtest(prices: DataFrame, amount: float = 1000, short: int = 50, long: int = 200) -> DataFrame:
    """Per symbol, the final value of ``amount`` that is invested only while the
    mean of the last ``short`` closes is above that of the last ``long``, next to
    holding from the first day to the last.

    A day is a row with a finite close above 0.  A signal holds from its day's
    close to the next one; it needs ``long`` days, and means that agree to one part
    in a billion count as equal.  No fees; fractional shares.
    """
    closes = daily_prices(prices, ["symbol", "Date", "Close"]).where("Close > 0 AND Close < double('Infinity')")
    days = Window.partitionBy("symbol").orderBy("Date")

    def mean_of_last(n: int) -> Column:
        return F.avg("Close").over(days.rowsBetween(1 - n, 0))

    above = mean_of_last(short) > mean_of_last(long) * (1 + 1e-9)
    signals = closes.select(
        "symbol", "Date", "Close",
        ((F.row_number().over(days) >= long) & above).alias("buy"),
        (F.lead("Close").over(days) / F.col("Close")).alias("growth"),
    )
    invested = F.col("buy") & F.col("growth").isNotNull()
    return signals.groupBy("symbol").agg(
        (F.lit(float(amount)) * F.coalesce(F.product(F.when(invested, F.col("growth"))), F.lit(1.0))).alias("trend_value"),
        (F.lit(float(amount)) / F.min_by("Close", "Date") * F.max_by("Close", "Date")).alias("hold_value"),
        F.count_if(invested).alias("days_invested"),
    )


def known_closes(prices: DataFrame) -> DataFrame:
    """``symbol, Date, Close`` of each day with a finite close above 0."""
    return daily_prices(prices, ["symbol", "Date", "Close"]).where("Close > 0 AND Close < double('Infinity')")


def last_known_closes(prices: DataFrame) -> DataFrame:
    """Per symbol and calendar day the last known close on or before it, and the day it comes from.

    Days run from the symbol's first known close to the latest date of all
    prices, whoever traded then.  Every close is spread over the days until the
    symbol's next one, so no day has to look for its price.
    """
    closes = known_closes(prices)
    latest = prices.agg(F.max(text_to_date("Date")).alias("latest"))
    following = F.lead("Date").over(Window.partitionBy("symbol").orderBy("Date"))
    valid = closes.withColumn("following", following).join(F.broadcast(latest))
    last_day = F.coalesce(F.date_sub("following", 1), F.col("latest"))
    return valid.select(
        "symbol", F.explode(F.sequence("Date", last_day)).alias("day"), F.col("Close").alias("close"), F.col("Date").alias("price_date")
    )


def market_beta(prices: DataFrame) -> DataFrame:
    """Per symbol, how its daily returns move with the market's, the mean return of all symbols that have one.

    A return is the change since the symbol's previous known close.  ``beta`` is
    the covariance with the market over its variance, over the symbol's own days.
    Both figures are null with fewer than two days or a market that never moves,
    and the correlation also if the symbol never does.
    """
    before = F.lag("Close").over(Window.partitionBy("symbol").orderBy("Date"))
    returns = known_closes(prices).select("symbol", "Date", (F.col("Close") / before - 1).alias("own")).where("own IS NOT NULL")
    market = returns.groupBy("Date").agg(F.avg("own").alias("market"))
    both = returns.join(market, "Date").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop("own", "market").alias("together"),
        F.var_pop("market").alias("spread"),
        F.corr("own", "market").alias("correlation"),
        *[(F.min(c) < F.max(c)).alias(f"{c}_moves") for c in ("own", "market")],
    )
    moves = (F.col("days") > 1) & F.col("market_moves")
    return both.select(
        "symbol", "days",
        F.when(moves, F.col("together") / F.col("spread")).alias("beta"),
        F.when(moves & F.col("own_moves"), F.col("correlation")).alias("correlation"),
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_prices")


def stock_min_volume_since(spark: SparkSession, base: str, start: str = "2010-01-01") -> DataFrame:
    """Lowest daily volume per symbol on or after ``start``."""
    return min_volume_since(_prices(spark, base), start)


def price_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The last known close of every symbol on every calendar day."""
    return last_known_closes(_prices(spark, base))


def stock_market_beta(spark: SparkSession, base: str) -> DataFrame:
    """Beta and correlation of every symbol against the mean return of all."""
    return market_beta(_prices(spark, base))


def stock_up_days(spark: SparkSession, base: str) -> DataFrame:
    """Up days and all days per symbol."""
    return up_days(_prices(spark, base))


def stock_up_flags(spark: SparkSession, base: str) -> DataFrame:
    """Daily open-to-close change and up flag per symbol."""
    return up_flags(_prices(spark, base))


def stock_close_series(spark: SparkSession, base: str, start: str = "2020-01-02") -> DataFrame:
    """Daily closes of every symbol from ``start`` onward."""
    return close_series(_prices(spark, base), start)


def stock_yearly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and year: days, first open, last close, high, low, volume, up days."""
    return yearly_summary(_prices(spark, base))


def stock_holding_value(spark: SparkSession, base: str, amount: float = 1000, buy: str = "1999-12-31",
                        sell: str = "2019-12-31") -> DataFrame:
    """Per symbol, the final value of ``amount`` bought at ``buy``'s open and sold at ``sell``'s close."""
    prices = _prices(spark, base)
    traded = prices.where(F.col("Date").isin(buy, sell))
    valued = value_of_trades(traded, fixed_date_trades(prices, buy, sell, amount))
    return valued.select("symbol", "buy_open", "sell_close", "shares", "final_value")


def holding_value_trades(spark: SparkSession, base: str, amount: float = 1000, first_year: int = 1998,
                         last_year: int = 2016, hold_years: int = 5) -> DataFrame:
    """Final value of ``amount`` held ``hold_years`` years from each symbol's yearly first trading day."""
    return yearly_holdings(_prices(spark, base), first_year, last_year, hold_years, amount)


def stock_max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Largest fall from a running peak close per symbol."""
    return max_drawdown(_prices(spark, base))


def stock_trend_backtest(spark: SparkSession, base: str, amount: float = 1000) -> DataFrame:
    """Value of following the 50-day against the 200-day mean close, next to holding, per symbol."""
    return trend_backtest(_prices(spark, base), amount)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# NaN is tested on the value's text: DuckDB folds isnan() to false from Parquet
# min/max statistics, which leave NaN out.


def _clean(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {c} END"


_DAILY_SQL = f"""
SELECT DISTINCT symbol, CAST(Date AS DATE) AS d, {_clean('Open')} AS Open, {_clean('High')} AS High,
       {_clean('Low')} AS Low, {_clean('Close')} AS Close, Volume
FROM stock_prices
"""

STOCK_MIN_VOLUME_SINCE_SQL = """
SELECT symbol, MIN(Volume) AS min_volume FROM stock_prices
WHERE CAST(Date AS DATE) >= DATE '2010-01-01' AND Volume IS NOT NULL GROUP BY symbol
"""

STOCK_UP_DAYS_SQL = f"""
SELECT symbol, COUNT(*) FILTER (WHERE Close - Open >= 0) AS up_days, COUNT(*) AS days
FROM ({_DAILY_SQL}) GROUP BY symbol
"""

STOCK_UP_FLAGS_SQL = f"""
SELECT symbol, d AS Date, Close - Open AS change, CAST(CASE WHEN Close - Open >= 0 THEN 1 ELSE 0 END AS INTEGER) AS up_binom
FROM ({_DAILY_SQL})
"""

STOCK_CLOSE_SERIES_SQL = f"SELECT symbol, d AS Date, Close FROM ({_DAILY_SQL}) WHERE d >= DATE '2020-01-02'"

STOCK_YEARLY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT *, year(d) AS y,
         first_value(Open) OVER w AS first_open, last_value(Close) OVER w AS last_close
  FROM ({_DAILY_SQL})
  WINDOW w AS (PARTITION BY symbol, year(d) ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT symbol, CAST(y AS INTEGER) AS year, COUNT(*) AS days, MIN(first_open) AS first_open,
       MIN(last_close) AS last_close, MAX(High) AS high, MIN(Low) AS low, CAST(SUM(Volume) AS BIGINT) AS volume,
       COUNT(*) FILTER (WHERE Close >= Open) AS up_days
FROM f GROUP BY symbol, y
"""

STOCK_HOLDING_VALUE_SQL = f"""
WITH p AS ({_DAILY_SQL}),
s AS (SELECT DISTINCT symbol FROM stock_prices),
v AS (SELECT s.symbol, b.Open AS buy_open, e.Close AS sell_close
      FROM s LEFT JOIN p b ON b.symbol = s.symbol AND b.d = DATE '1999-12-31'
             LEFT JOIN p e ON e.symbol = s.symbol AND e.d = DATE '2019-12-31')
SELECT symbol, buy_open, sell_close, 1000.0 / NULLIF(buy_open, 0) AS shares,
       1000.0 / NULLIF(buy_open, 0) * sell_close AS final_value
FROM v
"""

HOLDING_VALUE_TRADES_SQL = f"""
WITH p AS ({_DAILY_SQL}),
y AS (SELECT symbol, year(d) AS y, MIN(d) AS first_day, MAX(d) AS last_day FROM p GROUP BY 1, 2),
t AS (SELECT a.symbol, a.first_day AS buy_date, b.last_day AS sell_date
      FROM y a JOIN y b ON a.symbol = b.symbol AND b.y = a.y + 5 WHERE a.y BETWEEN 1998 AND 2016)
SELECT t.symbol, t.buy_date, t.sell_date, b.Open AS buy_open, e.Close AS sell_close,
       1000.0 / NULLIF(b.Open, 0) * e.Close AS final_value
FROM t LEFT JOIN p b ON b.symbol = t.symbol AND b.d = t.buy_date
       LEFT JOIN p e ON e.symbol = t.symbol AND e.d = t.sell_date
"""

STOCK_MAX_DRAWDOWN_SQL = f"""
WITH d AS (SELECT symbol, d, Close FROM ({_DAILY_SQL}) WHERE Close > 0 AND Close < CAST('inf' AS DOUBLE)),
p AS (SELECT *, MAX(Close) OVER (PARTITION BY symbol ORDER BY d) AS peak FROM d),
w AS (SELECT *, (peak - Close) / peak AS fall,
             ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY (peak - Close) / peak DESC, d) AS n FROM p)
SELECT symbol, fall AS max_drawdown,
       CASE WHEN fall > 0 THEN (SELECT MIN(d) FROM d WHERE d.symbol = w.symbol AND d.Close = w.peak) END AS peak_date,
       CASE WHEN fall > 0 THEN peak END AS peak_close, CASE WHEN fall > 0 THEN d END AS trough_date,
       CASE WHEN fall > 0 THEN Close END AS trough_close
FROM w WHERE n = 1
"""

STOCK_TREND_BACKTEST_SQL = f"""
WITH d AS (SELECT symbol, d, Close FROM ({_DAILY_SQL}) WHERE Close > 0 AND Close < CAST('inf' AS DOUBLE)),
m AS (SELECT *, ROW_NUMBER() OVER w AS n, LEAD(Close) OVER w AS following,
             AVG(Close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS short_mean,
             AVG(Close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS long_mean
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY d)),
b AS (SELECT *, n >= 200 AND short_mean > long_mean * (1 + 1e-9) AND following IS NOT NULL AS invested FROM m)
SELECT symbol, 1000.0 * COALESCE(PRODUCT(following / Close) FILTER (WHERE invested), 1) AS trend_value,
       1000.0 / arg_min(Close, d) * arg_max(Close, d) AS hold_value, COUNT(*) FILTER (WHERE invested) AS days_invested
FROM b GROUP BY symbol
"""

_KNOWN_CLOSES_SQL = """
SELECT DISTINCT symbol, CAST(Date AS DATE) AS Date, Close FROM stock_prices
WHERE Close > 0 AND CAST(Close AS VARCHAR) NOT IN ('nan', 'inf')
"""

PRICE_AS_OF_SQL = f"""
WITH c AS ({_KNOWN_CLOSES_SQL}),
d AS (SELECT symbol, unnest(generate_series(MIN(Date), (SELECT MAX(CAST(Date AS DATE)) FROM stock_prices), INTERVAL 1 DAY)) AS day
      FROM c GROUP BY symbol)
SELECT d.symbol, CAST(d.day AS DATE) AS day, c.Close AS close, c.Date AS price_date
FROM d ASOF JOIN c ON d.symbol = c.symbol AND d.day >= c.Date
"""

STOCK_MARKET_BETA_SQL = f"""
WITH c AS ({_KNOWN_CLOSES_SQL}),
r AS (SELECT symbol, Date, Close / LAG(Close) OVER (PARTITION BY symbol ORDER BY Date) - 1 AS own FROM c),
k AS (SELECT *, AVG(own) OVER (PARTITION BY Date) AS market FROM r WHERE own IS NOT NULL)
SELECT symbol, COUNT(*) AS days,
       CASE WHEN MIN(market) < MAX(market) THEN COVAR_POP(own, market) / VAR_POP(market) END AS beta,
       CASE WHEN MIN(market) < MAX(market) AND MIN(own) < MAX(own) THEN CORR(own, market) END AS correlation
FROM k GROUP BY symbol
"""
