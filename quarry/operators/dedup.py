"""Removing repeated copies of a row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` where rows equal in ``key`` are exact copies.

    Projects to ``columns`` and the key first, so the shuffle carries only
    what later steps read.  Copies agree in every column, so this is a plain
    ``distinct``: a hash aggregate with a map-side partial step, through which
    later filters on any column reach the scan.
    """
    if columns is not None:
        missing = [k for k in key if k not in columns]
        df = df.select(*columns, *missing)
    return df.distinct()


def stack_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, keeping every row (``UNION ALL``).

    Columns missing from a frame are filled with nulls; the result has the
    union of all columns, in first-seen order.  One plan for all frames,
    never one union per row.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
