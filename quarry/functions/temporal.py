"""Time expressions: epoch seconds, date text and date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock time (``TIMESTAMP_NTZ``).

    Adds the seconds to a zone-less 1970-01-01 00:00:00, so the result does
    not depend on the session time zone (``timestamp_seconds`` would).
    """
    return F.timestamp_add("SECOND", _col(c), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def text_to_date(c: Column | str, fmt: str = "yyyy-MM-dd", *, lenient: bool = False) -> Column:
    """Date text in pattern ``fmt`` as a date.

    Malformed text raises unless ``lenient``, in which case it reads as null.
    """
    c = _col(c)
    return F.try_to_date(c, fmt) if lenient else F.to_date(c, fmt)


def month_start(ts: Column | str) -> Column:
    """The first day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def on_or_after(date_text: str, start: str | dt.date) -> Column:
    """Rows whose ``yyyy-MM-dd`` text column ``date_text`` is on or after ``start``.

    The parsed-date test is the rule.  The equivalent text comparison is
    added because zero-padded ISO dates sort as text, and a text predicate
    reaches the Parquet scan, where it skips row groups by their min/max
    statistics.
    """
    start_text = start.isoformat() if isinstance(start, dt.date) else str(start)
    return (F.col(date_text) >= F.lit(start_text)) & (
        F.to_date(F.col(date_text), "yyyy-MM-dd") >= F.to_date(F.lit(start_text))
    )
