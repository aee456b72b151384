"""Release of landed files whose lines have all arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.plans.inputs import run_folder
from slopekit.plans.text_jobs import write_new_table
from slopekit.session import settled, small_side
from slopekit.sources.models import refuse_existing
from slopekit.sources.tables import read_table


def release_complete_landings(lines: DataFrame, manifests: DataFrame, released_path: str, quarantine_path: str) -> DataFrame:
    """Let only files through that landed with as many lines as their sender announced.

    A landing is complete when its line numbers are exactly 1 to the announced
    ``line_count``; lines listed twice do no harm. Each file's newest complete
    landing is written to ``released_path``, every line once, so a truncated
    landing never replaces an earlier complete one. All lines of files without a
    complete landing go to ``quarantine_path``. Returns one row for each file that
    landed or was announced, with its ``status``.
    """
    for path in (released_path, quarantine_path):
        refuse_existing(lines.sparkSession, path)
    # One row for each line number first: a file may hold any share of all lines.
    numbers = lines.groupBy("file_path", "landed_at", "line_no").agg(F.count("*").alias("copies"))
    landings = numbers.groupBy("file_path", "landed_at").agg(F.count("line_no").alias("n"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    announced = manifests.select("file_path", "line_count", F.lit(True).alias("announced"))
    complete = (F.col("first") == 1) & (F.col("n") == F.col("line_count")) & (F.col("last") == F.col("line_count"))
    files = settled(landings.join(announced, "file_path", "full").groupBy("file_path", "line_count", "announced").agg(
        F.count("landed_at").alias("landings"), F.max(F.when(complete, F.col("landed_at"))).alias("released_at")))

    let_through = small_side(files.where("released_at IS NOT NULL").select("file_path", F.col("released_at").alias("landed_at")))
    held_back = small_side(files.where("released_at IS NULL AND landings > 0").select("file_path"))
    released = lines.join(let_through, ["file_path", "landed_at"]).dropDuplicates(["file_path", "line_no"])
    write_new_table(released.select("file_path", "line_no", "value", "landed_at"), released_path)
    write_new_table(lines.join(held_back, "file_path").select("file_path", "line_no", "value", "landed_at"), quarantine_path)
    status = (
        F.when(F.col("released_at").isNotNull(), "complete").when(F.col("landings") == 0, "missing")
        .when(F.col("announced").isNull(), "unannounced").otherwise("mismatch"))
    return files.select("file_path", "line_count", "landings", "released_at", status.alias("status"))


def complete_landings_release(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both line tables with what their senders announced, and release the complete files."""
    columns = ["file_path", "line_no", "value", "landed_at"]
    lines = read_table(spark, folder, "point_lines").select(*columns).unionByName(read_table(spark, folder, "observation_lines").select(*columns))
    run = run_folder(spark, "landings-release")
    return release_complete_landings(lines, read_table(spark, folder, "landing_manifests"), f"{run}/released", f"{run}/quarantine")
