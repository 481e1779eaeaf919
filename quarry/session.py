"""Where jobs keep the tables and checkpoints they write.

Jobs that write (star-schema loads, merges, streams) put their output under
the folder named by the session's ``spark.checkpoint.dir``: on a cluster that
setting points at shared storage every executor can reach.  Each call takes
its own sub-folder, so reruns never collide; files are replaced only
inside the tables a run created.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing to a machine-local folder
    would lose data when executors come and go.  On a classic session whose
    context has no checkpoint folder yet, the configured one is applied.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can reach"
        )
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None  # Spark Connect sessions have no local SparkContext


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    Materialises ``df`` once (one job) and cuts its lineage, so later reads
    neither recompute it nor depend on lost executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def new_database(spark: SparkSession, job: str) -> str:
    """Create a fresh catalog database for one run of ``job`` and return its name.

    The database lives in its own run folder, so its managed tables are
    written to shared storage.
    """
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    location = new_run_folder(spark, job)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
