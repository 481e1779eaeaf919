"""Stored JSON responses: declared nested schemas, parsing, and picking the
latest usable response per key.

Each stored row holds one HTTP response body as text.  Parsing applies a
declared schema with ``from_json`` (absent fields read as null); text that is
not valid JSON is captured in a corrupt-record field so it can be set aside
instead of silently turning into an all-null document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# What a show document's embedded episode list holds per episode.
EPISODE_FIELDS = {
    "id": "BIGINT", "name": "STRING", "season": "BIGINT", "number": "BIGINT", "airdate": "STRING", "runtime": "BIGINT",
    "summary": "STRING",
}

# A business search response.
SEARCH_SCHEMA = (
    "businesses ARRAY<STRUCT<id: STRING, alias: STRING, name: STRING, review_count: BIGINT, "
    "rating: DOUBLE, is_closed: BOOLEAN, location: STRUCT<city: STRING, state: STRING>>>, "
    "total BIGINT"
)

# A business reviews response; error responses carry no ``reviews`` list.
REVIEWS_SCHEMA = (
    "reviews ARRAY<STRUCT<id: STRING, url: STRING, text: STRING, rating: BIGINT, "
    "time_created: STRING, user: STRUCT<name: STRING>>>, total BIGINT, "
    "possible_languages ARRAY<STRING>"
)


def show_schema(*fields: str) -> str:
    """A show document with these fields of its episodes; other ones are not converted."""
    own = ", ".join(f"{name}: {EPISODE_FIELDS[name]}" for name in fields)
    return f"_embedded STRUCT<episodes: ARRAY<STRUCT<{own}>>>"


def parse_json(df: DataFrame, schema_ddl: str, *, payload: str = "payload", out: str = "doc") -> DataFrame:
    """Parse the JSON text column ``payload`` into struct column ``out``.

    Adds boolean column ``json_ok``: false when the text is not valid JSON
    (truncated bodies and the like).  A single value of another type than
    declared does not spoil its document: values are read as text and then
    converted, whole numbers also from ``"30"`` or ``4.0``, and what cannot be
    converted is null.  The payload text column is kept so rejected rows can be
    stored as they arrived.
    """
    declared = T.StructType.fromDDL(schema_ddl)
    as_text = T.StructType([*_retyped(declared, lambda _: T.StringType()).fields, T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(
        F.col(payload),
        as_text,
        {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"},
    )
    tmp = "__parsed"
    df = df.withColumn(tmp, parsed)
    struct_type = df.schema[tmp].dataType
    fields = [f.name for f in struct_type.fields if f.name != CORRUPT]
    ok = F.col(tmp).isNotNull() & F.col(f"{tmp}.{CORRUPT}").isNull()
    texts = F.struct(*[F.col(f"{tmp}.{name}").alias(name) for name in fields])
    # whole numbers by way of decimals, which take "4.0" and keep every digit of an id
    numbers = _retyped(declared, lambda kind: T.DecimalType(38, 6) if isinstance(kind, T.LongType) else kind)
    return df.withColumn(out, texts.try_cast(numbers).try_cast(declared)).withColumn("json_ok", ok).drop(tmp)


def _retyped(kind: T.DataType, change: Callable[[T.DataType], T.DataType]) -> T.DataType:
    """``kind`` with ``change`` applied to every type that is no struct or array."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _retyped(f.dataType, change)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_retyped(kind.elementType, change))
    return change(kind)


def write_set_aside(rows: DataFrame, folder: str) -> str:
    """Store rows that were set aside (unusable responses) as Parquet in
    ``folder``, a new folder, and return its path."""
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the one with the largest ``order`` values.

    Written as a ``max_by`` aggregate so the choice is made with partial
    aggregation before the shuffle: a key holding a large share of all rows
    reaches the reducers as one row per map task, never as one huge group.
    Rows equal in ``keys`` and ``order`` must be copies of one another.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__row")).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])


def position_exploded(df: DataFrame, array_col: Column | str, keep: list[str], *, alias: str = "item") -> DataFrame:
    """One row per array element with its 1-based ``position`` in the list.

    Rows whose array is null or empty give no rows.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.posexplode(arr).alias("__pos", alias)).withColumn(
        "position", (F.col("__pos") + 1).cast("int")
    ).drop("__pos")
