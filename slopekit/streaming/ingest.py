"""Structured Streaming ingest of landed text lines and point deliveries.

Each micro-batch is written with ``foreachBatch`` into its own numbered
folder of the target table, through a staging folder that is renamed into
place when complete. A batch folder that already exists is complete and is
skipped, so a batch replayed after a stop (Spark re-runs the last batch whose
commit was not recorded in the checkpoint) is written exactly once. Readers
see only renamed folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopekit.functions.parse import rejected_rows, valid_rows, with_parsed_observations, with_parsed_points
from slopekit.operators.current import merge_latest
from slopekit.sources.models import _publish, _staging, list_paths, path_exists

LINE_COLS = ["file_path", "line_no", "landed_at"]


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id:09d}"


def publish_batch(df: DataFrame, table: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write ``df``, in a folder for each value of ``by``, as batch ``batch_id`` of ``table`` unless already there."""
    dest = batch_folder(table, batch_id)
    spark = df.sparkSession
    if path_exists(spark, dest):
        return
    stage = _staging(dest)
    df.write.partitionBy(*by).parquet(stage)
    _publish(spark, stage, dest)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All published batches of a table (empty when none yet)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema + ", batch int").parquet(table).select(*cols)


def _spread(batch: DataFrame) -> DataFrame:
    """Deal a batch of few files to all cores, since parsing its lines takes much longer than moving them."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch if batch.rdd.getNumPartitions() >= cores else batch.repartition(cores)


POINT_SCHEMA = "file_path string, line_no int, landed_at timestamp, label double, features array<double>"
POINT_REJECT_SCHEMA = "file_path string, line_no int, landed_at timestamp, value string, reason string"
OBS_SCHEMA = "file_path string, line_no int, landed_at timestamp, label double, feature double, weight double"


def point_ingest_batch(typed: str, quarantine: str, width: int = 10) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: parse lines, publish valid and invalid rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_points(_spread(batch), width=width).persist()
        publish_batch(valid_rows(parsed).select(*LINE_COLS, "label", "features"), typed, batch_id)
        publish_batch(rejected_rows(parsed).select(*LINE_COLS, "value", "reason"),
                      quarantine, batch_id)
        parsed.unpersist()

    return run


def observation_ingest_batch(typed: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_observations(_spread(batch)).persist()
        publish_batch(valid_rows(parsed).select(*LINE_COLS, "label", "feature", "weight"),
                      typed, batch_id)
        publish_batch(rejected_rows(parsed).select(*LINE_COLS, "value", "reason"),
                      quarantine, batch_id)
        parsed.unpersist()

    return run


def start_ingest(lines: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start a line-ingest stream; progress is kept in ``checkpoint``."""
    w = lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def upsert_batch(target: str, key: str, order: list[str], buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging each batch into a table of the newest row per key.

    Keys are dealt to ``buckets``, whose number must stay the same for a table.
    A batch rewrites only the buckets it has rows for; all of them appear at
    once in the batch's own folder, and readers take each bucket from the
    newest batch that has it. A replayed batch changes nothing, and arrival
    order does not matter.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, batch_folder(target, batch_id)):
            return
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket")
        held = _bucket_folders(spark, target)
        touched = [held[r["_bucket"]] for r in batch.select(bucket).distinct().collect() if r["_bucket"] in held]
        current = spark.read.schema(batch.schema).parquet(*touched) if touched else None
        merged = merge_latest(current, batch, key, order).select("*", bucket)
        publish_batch(merged.repartition("_bucket"), target, batch_id, by=["_bucket"])

    return run


def _bucket_folders(spark: SparkSession, target: str) -> dict[int, str]:
    """The newest folder of each bucket of an upserted table."""
    paths = sorted(list_paths(spark, f"{target.rstrip('/')}/batch=*/_bucket=*"))
    return {int(p.rpartition("=")[2]): p for p in paths}


def read_upserted(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The table that ``upsert_batch`` keeps at ``target``."""
    folders = list(_bucket_folders(spark, target).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
