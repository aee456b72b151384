"""Shared inputs of the queries: current usable deliveries and parsed lines.

All functions are lazy DataFrame plans over the tables in ``folder``; filters
and projections reach the Parquet scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.functions.parse import with_parsed_observations, with_parsed_points
from slopekit.functions.split import hash_bucket, is_test
from slopekit.functions.validity import observation_usable, point_usable
from slopekit.operators.current import current_observations, current_points
from slopekit.session import checkpoint_dir
from slopekit.sources.tables import read_table

SEED = 42
TEST_FRACTION = 0.1
WIDTH = 10


# Columns the fits and scorers read; the rest is left out before the shuffle
# that picks each point's current delivery.
POINT_COLUMNS = ["record_id", "point_id", "scheme_id", "label", "features", "as_of", "updated_at"]


def usable_current_points(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery of every point_id, kept only when usable."""
    cur = current_points(read_table(spark, folder, "risk_points").select(*POINT_COLUMNS))
    return cur.filter(point_usable(F.col("label"), F.col("features"), WIDTH))


def usable_current_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery of every obs_id, kept only when it can enter a fit."""
    cur = current_observations(read_table(spark, folder, "risk_observations"))
    return cur.filter(observation_usable(F.col("label"), F.col("feature"), F.col("weight")))


def split_points(points: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``is_test`` keyed on point_id."""
    b = hash_bucket("point_id", seed=SEED)
    return points.withColumn("bucket", b).withColumn("is_test", is_test(F.col("bucket"), TEST_FRACTION))


def parsed_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """point_lines with label, features and reason (null when valid)."""
    return with_parsed_points(read_table(spark, folder, "point_lines"), width=WIDTH)


def parsed_observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """observation_lines with label, feature, weight and reason."""
    return with_parsed_observations(read_table(spark, folder, "observation_lines"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_test`` keyed on (file_path, line_no)."""
    return lines.withColumn("is_test", is_test(hash_bucket("file_path", "line_no", seed=SEED), TEST_FRACTION))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job that writes files.

    It lies under the cluster's shared checkpoint folder when one is set, or
    else under the session's warehouse folder.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "slopekit-runs", f"{name}-{uuid.uuid4().hex[:12]}")
