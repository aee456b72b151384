"""Small helpers the corpus operators share: settled tables and group counts."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for settled tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")


def settled(df: DataFrame) -> DataFrame:
    """A reliable copy of a small table, so that later steps neither recompute nor re-plan it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


#: Fewer keys than this have more than one in HUBS of all rows; what is known of them goes to every task.
HUBS = 10_000


def join_each(rows: DataFrame, each: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows``, at most ``total``, to the one row that ``each`` has for a key.

    ``each.n`` counts the key's rows. The rows of very frequent keys stay where
    they are, so no task gets all rows of one key.
    """
    hub = F.col("n") * HUBS > total
    near = F.broadcast(each.where(hub).drop("n"))
    return rows.join(near, key).unionByName(rows.join(near, key, "left_anti").join(each.where(~hub).drop("n"), key))


def groups_for(df: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` bytes the whole text column makes."""
    total = df.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    return max(1, math.ceil(total / group_bytes))


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
