"""Landed text files as a line table: file path, line number, line.

Large files are read by several tasks, each from a block of its own. Lines are
numbered within their block; the blocks' line counts, one row for each block, then
give every block the number of lines before it. The folder tree is read with
recursive lookup, so ``key=value`` folder names stay part of the path and are
not turned into partition columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopekit.session import small_side


def _root_uri(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def read_landed_text(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` (relative to ``root``), ``line_no`` (1-based), ``value``.

    A line is the text before a newline character; the text after the last
    newline counts as a line only when it is not empty. Values are returned
    byte for byte (no trimming, no carriage-return handling).
    """
    base = _root_uri(spark, root)
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    # A block's lines follow each other in one partition, and so do their ids.
    lines = text.select(
        F.col("_metadata.file_path").alias("_uri"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), "value")
    blocks = lines.groupBy("_uri", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_uri").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    numbered = lines.join(small_side(blocks.select("_uri", "_start", (before - F.col("_first") + 1).alias("_shift"))), ["_uri", "_start"])
    # Drop the scheme and authority, then the root folder itself.
    decoded = F.url_decode(F.replace(F.col("_uri"), F.lit("+"), F.lit("%2B")))
    path_only = F.regexp_replace(decoded, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    rel = F.regexp_replace(path_only, "^\\Q" + base + "/\\E", "")
    return numbered.select(rel.alias("file_path"), (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "value")


def write_line_table(lines: DataFrame, path: str) -> None:
    """Persist a line table as Parquet, partitioned by nothing; new path only."""
    lines.write.mode("errorifexists").parquet(path)
