"""Session-level helpers: the shared checkpoint folder, settled copies and size-checked broadcast."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side that may be shipped to every task, as the length of its rows in text form.
BROADCAST_MAX_BYTES = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def settled(df: DataFrame) -> DataFrame:
    """A reliable copy of rows that a job reads more than once.

    It lies in the shared checkpoint folder (below the warehouse when none is
    set), so a lost executor costs nothing, no executor memory stays taken
    after the job, and a later job over the same folders sees what has landed
    since. Spark removes the files once the copy is out of use if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"))
    return df.checkpoint()


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when its size is proven small.

    The side is settled and measured; beyond ``max_bytes`` it is returned
    unmarked so the planner falls back to a shuffle join.
    """
    kept = settled(df)
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("n")).first()["n"] or 0
    if size <= max_bytes:
        return F.broadcast(kept)
    return kept
