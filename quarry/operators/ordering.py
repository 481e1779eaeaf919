"""Order-dependent operators: top-k, head and tail, first row.

Spark rows have no inherent order, so each operator takes an explicit order
that should be unique (add a key as the last tie-breaker).  ``orderBy`` plus
``limit`` plans as a per-partition top-k followed by a merge
(``TakeOrderedAndProject``); no full sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def first_row(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of ``df`` in ``order`` (empty when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)


def head_and_tail(df: DataFrame, order_col: str, n: int, side: str = "side") -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest ``order_col``.

    Column ``side`` is ``'head'`` or ``'tail'``; a table of fewer than
    ``2 * n`` rows gives some rows once per side.
    """
    head = df.orderBy(F.col(order_col).asc()).limit(n).withColumn(side, F.lit("head"))
    tail = df.orderBy(F.col(order_col).desc()).limit(n).withColumn(side, F.lit("tail"))
    cols = [side, *df.columns]
    return head.select(*cols).unionByName(tail.select(*cols))
