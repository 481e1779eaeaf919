"""Relational databases through Spark's JDBC source.

Writes go out in per-partition batches with declared column types; reads run
one SQL query split into parallel range reads over a numeric column, so no
single task (and not the driver) pulls the whole result.

A JDBC write commits per partition: if a job fails half way, some
partitions may already be in the database.  Check the rows first (see
:mod:`quarry.operators.constraints`) and load into an empty staging table
when a failed load must leave nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_options(url: str, table: str, column_types: str | None = None, batch_size: int = 10_000) -> dict[str, str]:
    """Options for ``df.write.format('jdbc')`` into ``table``.

    ``column_types`` (for example ``"name VARCHAR(255), price DECIMAL(12,2)"``)
    sets the database types Spark uses when it creates the table.
    """
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    return opts


def write_table(df: DataFrame, url: str, table: str, *, column_types: str | None = None,
                mode: str = "errorifexists", properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to database table ``table`` in per-partition batches."""
    opts = write_options(url, table, column_types)
    opts.update(properties or {})
    df.write.format("jdbc").options(**opts).mode(mode).save()


def read_options(url: str, query: str, partition_column: str, lower: int, upper: int,
                 partitions: int) -> dict[str, str]:
    """Options for a parallel read of ``query``.

    Spark wraps the query as a derived table and issues ``partitions`` range
    queries on ``partition_column`` between ``lower`` and ``upper`` (the
    bounds only set the stride; rows outside them are still read).
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return {
        "url": url,
        "dbtable": f"({query}) q",
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(partitions),
    }


def read_query(spark: SparkSession, url: str, query: str, *, partition_column: str, lower: int,
               upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` on the database as ``partitions`` parallel range reads."""
    opts = read_options(url, query, partition_column, lower, upper, partitions)
    opts.update(properties or {})
    return spark.read.format("jdbc").options(**opts).load()
