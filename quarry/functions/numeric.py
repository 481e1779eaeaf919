"""Numeric expressions: NaN as missing, guarded ratios and whole percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN as null.

    Spark compares NaN as larger than every number, counts it, and lets it
    take over ``avg`` and ``max``; treating it as missing gives the usual
    data-analysis meaning.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def ratio(part: Column | str, total: Column | str) -> Column:
    """``part / total`` in double precision; null when ``total`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))


def percent(part: Column | str, total: Column | str, rounding: str | None = "half_up") -> Column:
    """``part / total * 100``, divided first, then rounded to a whole number.

    ``rounding`` is ``"half_up"`` (halves away from zero: 12.5 gives 13),
    ``"half_even"`` (ties to even: 12.5 gives 12) or ``None`` (unrounded).
    Null when ``total`` is 0 or null.
    """
    value = ratio(part, total) * F.lit(100.0)
    if rounding is None:
        return value
    if rounding == "half_up":
        return F.round(value, 0)
    if rounding == "half_even":
        return F.bround(value, 0)
    raise ValueError(f"unknown rounding: {rounding!r}")
