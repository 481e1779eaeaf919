"""Structured Streaming jobs: running totals kept current as rows arrive.

Each job reads Parquet files dropped into a landing folder, keeps its state
in a checkpoint folder, and writes what has changed after every
micro-batch.  Restarting with the same checkpoint resumes where the last run
stopped: no input file is read twice and no row is counted twice.
"""
from quarry.streaming.upsert import read_review_store, start_review_upsert

__all__ = [
    "read_review_store",
    "start_review_upsert",
]
