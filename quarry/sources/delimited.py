"""Delimited text: write and read headed CSV without losing values.

Spark's CSV defaults differ from what exports expect: fields holding doubled
quotes and commas split, ``NA`` stays text, and the writer trims white space.
These helpers set the options that make a write/read round trip exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    null_token: str | None = None,
    quote_all: bool = False,
    timestamp_format: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as headed CSV with doubled inner quotes and untrimmed text.

    ``null_token`` is written for nulls (an empty field when ``None``);
    ``timestamp_format`` sets the pattern of zone-less and zoned timestamps.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_token is not None:
        writer = writer.option("nullValue", null_token)
    if timestamp_format is not None:
        writer = writer.option("timestampNTZFormat", timestamp_format).option(
            "timestampFormat", timestamp_format
        )
    writer.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    null_token: str | Sequence[str] | None = None,
    timestamp_format: str | None = None,
    multi_line: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read headed CSV, with a declared schema or (when ``schema`` is None)
    with types inferred by an extra pass over the data.

    Doubled quotes inside a quoted field are one quote, so commas and quotes
    in text survive.  ``null_token`` (for example ``"NA"``, or several tokens
    such as ``["NA", "N/A", "null"]``) reads as null in every column; with
    several tokens the fields are read as text, the tokens nulled, and the
    declared types applied afterwards.  ``timestamp_format`` applies to both
    zone-less and zoned timestamp columns; without it a non-ISO pattern would
    read as nulls.  ``multi_line`` allows quoted line breaks but stops a file
    from being split across tasks, so it is off by default.  ``FAILFAST``
    raises on a malformed line instead of silently nulling it.
    """
    tokens = [null_token] if isinstance(null_token, str) else list(null_token or [])
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", mode)
    )
    if timestamp_format is not None:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if len(tokens) <= 1:
        if tokens:
            reader = reader.option("nullValue", tokens[0])
        if schema is None:
            return reader.option("inferSchema", True).csv(path)
        return reader.schema(schema).csv(path)
    if schema is None:
        typed = reader.option("inferSchema", True).option("nullValue", tokens[0]).csv(path).schema
    else:
        typed = T.StructType.fromDDL(schema)
    text = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in typed.fields])).csv(path)
    cleaned = [
        F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name) for f in typed.fields
    ]
    return text.select(*cleaned).select(*[_cast(f, timestamp_format) for f in typed.fields])


def _cast(field: T.StructField, timestamp_format: str | None) -> Column:
    c = F.col(field.name)
    if timestamp_format and isinstance(field.dataType, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(timestamp_format)).alias(field.name)
    if timestamp_format and isinstance(field.dataType, T.TimestampType):
        return F.to_timestamp(c, timestamp_format).alias(field.name)
    return c.cast(field.dataType).alias(field.name)
