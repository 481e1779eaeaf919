import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.functions import first_matching, month_start, nan_to_null, on_or_after, ratio, text_to_date


def test_nan_becomes_null_and_numbers_stay(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r.y for r in df.select(nan_to_null("x").alias("y")).collect()] == [1.5, None, None]


def test_ratio_is_null_for_zero_or_null_divisors(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None)], "p long, t long")
    assert [r.r for r in df.select(ratio("p", "t").alias("r")).collect()] == [0.25, None, None, None]


def test_date_text_strict_and_lenient(spark):
    df = spark.createDataFrame([("2020-01-02",), ("not a date",)], "d string")
    lenient = [r.x for r in df.select(text_to_date("d", lenient=True).alias("x")).collect()]
    assert lenient == [dt.date(2020, 1, 2), None]
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(PySparkException):
            df.select(text_to_date("d").alias("x")).collect()


def test_on_or_after_keeps_the_start_day(spark):
    df = spark.createDataFrame([("2019-12-31",), ("2020-01-01",), ("2020-06-30",)], "Date string")
    assert [r.Date for r in df.where(on_or_after("Date", "2020-01-01")).collect()] == ["2020-01-01", "2020-06-30"]
    assert df.where(on_or_after("Date", dt.date(2020, 6, 30))).count() == 1


def test_month_start_of_a_zone_less_time(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 31, 23, 59, 59),)], "t timestamp_ntz")
    assert df.select(month_start("t").alias("m")).collect()[0].m == dt.date(2021, 3, 1)


def test_first_matching_element_or_null(spark):
    df = spark.createDataFrame([([1, 5, 7],), ([],), (None,)], "a array<int>")
    got = [r.m for r in df.select(first_matching("a", lambda x: x > F.lit(4)).alias("m")).collect()]
    assert got == [5, None, None]
