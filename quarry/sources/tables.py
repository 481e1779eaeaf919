"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of each raw input, as delivered.
SCHEMAS: dict[str, str] = {
    "ticket_users": (
        "user_id BIGINT, username STRING, first_name STRING, last_name STRING, email STRING, "
        "city STRING, state STRING, joined_at TIMESTAMP_NTZ"
    ),
    "venues": (
        "venue_id BIGINT, venue_name STRING, venue_city STRING, venue_state STRING, venue_seats INT"
    ),
    "ticket_events": (
        "event_id BIGINT, venue_id BIGINT, event_name STRING, category STRING, start_time TIMESTAMP_NTZ"
    ),
    "ticket_sales": (
        "sale_id BIGINT, list_id BIGINT, seller_id BIGINT, buyer_id BIGINT, event_id BIGINT, "
        "qty_sold INT, price_paid DECIMAL(12,2), commission DECIMAL(12,2), sale_time TIMESTAMP_NTZ"
    ),
    "case_records": (
        "case_id BIGINT, case_year BIGINT, judge_name STRING, party_name STRING, gender_name STRING, "
        "race_name STRING, casetype_id BIGINT, casetype_name STRING, category_id BIGINT, "
        "category_name STRING, libcon_id INT"
    ),
    "movies": "movieId BIGINT, title STRING, genres STRING",
    "ratings": "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT",
    "stock_prices": (
        "symbol STRING, Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume BIGINT"
    ),
    "vote_batches": (
        "batch_id BIGINT, state STRING, timestamp TIMESTAMP_NTZ, new_votes BIGINT, "
        "votes_cand_a BIGINT, votes_cand_b BIGINT, received_at TIMESTAMP_NTZ"
    ),
    "show_payloads": "show_id BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING",
    "search_payloads": (
        "search_id BIGINT, location STRING, term STRING, fetched_at TIMESTAMP_NTZ, payload STRING"
    ),
    "review_payloads": "location_id STRING, fetched_at TIMESTAMP_NTZ, payload STRING",
}

# Columns whose equal values mark exact copies of one row.
COPY_KEYS: dict[str, list[str]] = {
    "ticket_sales": ["sale_id"],
    "case_records": ["case_id"],
    "stock_prices": ["symbol", "Date"],
    "vote_batches": ["batch_id"],
    "show_payloads": ["show_id", "fetched_at"],
    "review_payloads": ["location_id", "fetched_at"],
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` as it is stored, with whatever columns and types its files have."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Read several raw tables; see :func:`read_table`."""
    return [read_table(spark, base, n) for n in names]


def schema_report(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Compare the stored schema of each raw table in ``base`` with its
    declared schema, one row per table and column.

    Columns: ``table_name``, ``column_name``, ``declared_type``,
    ``stored_type`` and ``status`` (``ok``, ``type_differs``, ``missing``
    -- declared but not stored -- or ``extra`` -- stored but not declared).
    Only Parquet footers are read, not the data.
    """
    rows = []
    for name in names or list(SCHEMAS):
        declared = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(SCHEMAS[name]).fields}
        stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(table_path(base, name)).schema.fields}
        for column in [*declared, *[c for c in stored if c not in declared]]:
            want, have = declared.get(column), stored.get(column)
            if want is None:
                status = "extra"
            elif have is None:
                status = "missing"
            else:
                status = "ok" if want == have else "type_differs"
            rows.append((name, column, want, have, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, stored_type string, status string"
    )
