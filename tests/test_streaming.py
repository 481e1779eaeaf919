import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from quarry.sources.tables import SCHEMAS
from quarry.streaming import (
    read_review_store,
    start_review_upsert,
)
from quarry.streaming.upsert import compact_review_store, store_rows, write_batch


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _folders():
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return os.path.join(run, "landing"), os.path.join(run, "checkpoint"), run


def _votes_schema(spark):
    return spark.createDataFrame([], SCHEMAS["vote_batches"]).schema


def test_review_upsert_keeps_the_newest_response(spark):
    landing, checkpoint, run = _folders()
    store = os.path.join(run, "store")
    schema = SCHEMAS["review_payloads"]
    t = dt.datetime
    # made-up review responses
    newer = '{"reviews": [{"id": "a1", "text": "new", "rating": 5, "time_created": "2024-01-02 00:00:00"}]}'
    older = '{"reviews": [{"id": "a0", "text": "old", "rating": 1, "time_created": "2023-01-01 00:00:00"}]}'
    other = '{"reviews": [{"id": "b1", "text": "", "rating": 3, "time_created": "2024-01-01 00:00:00"}]}'
    error = '{"error": {"code": "TOO_MANY_REQUESTS"}}'
    _land(spark, [("A", t(2024, 1, 2), newer)], schema, landing)
    start_review_upsert(spark, landing, store, checkpoint).awaitTermination()
    _land(spark, [("A", t(2024, 1, 1), older), ("B", t(2024, 1, 1), other), ("B", t(2024, 1, 3), error)], schema,
          landing)
    start_review_upsert(spark, landing, store, checkpoint).awaitTermination()
    rows = sorted((r.location_id, r.id, r.text) for r in store_rows(read_review_store(spark, store)).collect())
    assert rows == [("A", "a1", "new"), ("B", "b1", "")]
    # a replayed batch and a compacted store show the same reviews
    for _ in range(2):
        write_batch(spark.createDataFrame([("A", t(2024, 1, 1), older)], schema), store, "replayed")
    compact_review_store(spark, store, f"{store}-compact")
    for folder in (store, f"{store}-compact"):
        assert sorted((r.location_id, r.id, r.text) for r in store_rows(read_review_store(spark, folder)).collect()) == rows
    assert read_review_store(spark, store).groupBy("location_id").count().where(F.col("count") > 1).count() == 0
