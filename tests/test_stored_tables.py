"""Reports and filters work on the tables as they are stored."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import tickets, votes
from quarry.sources.tables import SCHEMAS


def test_profiles_show_an_extra_column_and_a_changed_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in tickets.TICKET_TABLES:
        table = spark.createDataFrame([], SCHEMAS[name])
        if name == "venues":
            table = table.withColumn("venue_seats", F.col("venue_seats").cast("string")).withColumn("added", F.lit(1))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    columns = tickets.ticket_column_profile(spark, folder).where("table_name = 'venues'").collect()
    kinds = {r.column_name: r.data_type for r in columns}
    assert kinds["venue_seats"] == "string" and "added" in kinds
    counts = {r.table_name: r.column_count for r in tickets.ticket_table_profile(spark, folder).collect()}
    assert counts["venues"] == 6


def test_state_filter_reaches_the_scan(spark, sf001):
    plan = votes.votes_state_hourly(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(state," in plan
