"""Table and column profiles: row counts, column counts, missing values.

Each table is scanned once: all per-column counts come from one aggregate,
then ``stack`` turns the single wide row into one row per column.  Column
names, positions and types come from the schema, not from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.dedup import stack_by_name


def _missing(df: DataFrame, name: str, nan_is_missing: bool) -> Column:
    c = F.col(f"`{name}`")
    cond = c.isNull()
    if nan_is_missing and isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    return F.count_if(cond)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (repeats included), ``column_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return stack_by_name(parts)


def column_profile(name: str, df: DataFrame, *, nan_is_missing: bool = False) -> DataFrame:
    """One row per column of ``df``.

    Columns: ``table_name``, ``column_name``, ``ordinal`` (1-based position),
    ``data_type`` (Spark simple-string form), ``row_count``, ``column_count``
    and ``missing`` (nulls, plus NaN in floating-point columns when
    ``nan_is_missing``).  Empty strings are values, not missing.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_missing(df, c, nan_is_missing).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    entries = ", ".join(
        f"{_sql_text(c)}, {i + 1}, {_sql_text(df.schema[c].dataType.simpleString())}, __m{i}"
        for i, c in enumerate(cols)
    )
    return wide.selectExpr(
        f"{_sql_text(name)} AS table_name",
        f"stack({len(cols)}, {entries}) AS (column_name, ordinal, data_type, missing)",
        "__rows AS row_count",
    ).select(
        "table_name",
        "column_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        "data_type",
        "row_count",
        F.lit(len(cols)).alias("column_count"),
        F.col("missing").cast("bigint").alias("missing"),
    )
