"""Keep each business's current reviews as review responses arrive, in any order.

The store is a Parquet table of responses: ``location_id``, the ``fetched_at`` of
a response and its ``reviews``.  Each micro-batch writes the newest usable
response per business to a partition of its own, named after the stream and the
micro-batch, and reads nothing that is stored.  A replayed micro-batch replaces
its own partition only, so no stop can lose stored reviews.  Readers take the
newest response of each business; an older one arriving late changes nothing.
:func:`compact_review_store` copies what readers see to a new store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.businesses import parse_reviews
from quarry.sources.payloads import latest_per_key
from quarry.streaming.aggregates import FILES_PER_TRIGGER, landing_stream

STORE_SCHEMA = (
    "location_id STRING, fetched_at TIMESTAMP_NTZ, "
    "reviews ARRAY<STRUCT<id: STRING, url: STRING, text: STRING, rating: BIGINT, time_created: STRING, "
    "user: STRUCT<name: STRING>>>, batch STRING"
)


def read_review_store(spark: SparkSession, store: str) -> DataFrame:
    """The current response of each business: ``location_id, fetched_at, reviews``."""
    responses = spark.read.schema(STORE_SCHEMA).parquet(store).drop("batch")
    return latest_per_key(responses, ["location_id"], ["fetched_at"])


def compact_review_store(spark: SparkSession, store: str, new_store: str) -> None:
    """Write the current responses in ``store`` to ``new_store``, a new folder, as one batch.

    The old store stays as it is; point readers and the stream to the new one.
    """
    current = read_review_store(spark, store).withColumn("batch", F.lit("compacted"))
    current.write.mode("errorifexists").partitionBy("batch").parquet(new_store)


def store_rows(store: DataFrame) -> DataFrame:
    """One row per stored review: ``id, text, rating, time_created, location_id``."""
    return store.select("location_id", F.explode("reviews").alias("r")).select(
        F.col("r.id").alias("id"), F.col("r.text").alias("text"), F.col("r.rating").alias("rating"),
        F.col("r.time_created").alias("time_created"), "location_id",
    )


def write_batch(responses: DataFrame, store: str, name: str) -> None:
    """Store the newest usable response per business of one batch under the batch's ``name``."""
    usable, _ = parse_reviews(responses)
    latest = latest_per_key(usable, ["location_id"], ["fetched_at"]).withColumn("batch", F.lit(name))
    (
        latest.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(store)
    )


def start_review_upsert(spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Add every review response landed so far to the store at ``store``."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").partitionBy("batch").parquet(store)
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_batch(batch, store, f"{stream}-{epoch_id}")

    writer = (
        landing_stream(spark, landing, "review_payloads", files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
