"""Streaming scoring with saved models, and windowed error with a watermark.

Deliveries stream in; the models in force are a static table (one row per
scheme, size-checked broadcast), so each micro-batch is a stream-static join
plus a projection, appended to a file sink whose commit log gives
exactly-once output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopekit.functions.validity import observation_usable, point_usable
from slopekit.operators.catalog import latest_isotonic_curves, latest_linear_models, score_linear_catalog
from slopekit.operators.curve import score_on_segments
from slopekit.session import small_side
from slopekit.streaming.ingest import publish_batch, read_batches


def score_point_stream(points: DataFrame, model_catalog: DataFrame, isotonic_knots: DataFrame,
                       width: int = 10) -> DataFrame:
    """Usable deliveries (every version) with their scheme model's prediction."""
    usable = points.filter(point_usable(F.col("label"), F.col("features"), width))
    models = latest_linear_models(model_catalog, isotonic_knots, width)
    return score_linear_catalog(usable, models, width)


def score_observation_stream(observations: DataFrame, model_catalog: DataFrame,
                             isotonic_knots: DataFrame) -> DataFrame:
    usable = observations.filter(observation_usable(F.col("label"), F.col("feature"), F.col("weight")))
    models, segs = latest_isotonic_curves(model_catalog, isotonic_knots)
    with_model = usable.join(small_side(models.select("scheme_id", "model_id")), "scheme_id")
    return score_on_segments(with_model, segs, ["model_id"], "feature")


def append_to_table(scored: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = scored.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def windowed_error(scored: DataFrame, event_time: str = "as_of", window: str = "1 hour",
                   lateness: str = "2 days") -> DataFrame:
    """Per scheme and event-time window: n, mse, mean residual.

    Rows whose event time is older than the watermark (the latest event time
    seen minus ``lateness``) are dropped; a window is emitted once the
    watermark passes its end.
    """
    r = F.col("prediction") - F.col("label")
    return (scored.withWatermark(event_time, lateness)
            .groupBy("scheme_id", F.window(event_time, window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(r).alias("mean_residual"))
            .select("scheme_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "mse", "mean_residual"))


_WINDOW_PART = "window_start timestamp, n bigint, squares double"


def hourly_error_batch(table: str, lateness: str = "24 hours") -> Callable[[DataFrame, int], None]:
    """foreachBatch function: add each batch's share of the hourly errors to ``table``.

    A delivery is late when its hour of ``observed_at`` ended ``lateness`` or
    more before its own ``ingested_at``, so no delivery makes another one late.
    Windows are kept as sums in the table, none as state of the stream.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("observed_at", "1 hour")
        timely = batch.withColumn("w", hour).where(F.col("w.end") > F.col("ingested_at") - F.expr(f"INTERVAL {lateness}"))
        r = F.col("prediction") - F.col("label")
        parts = timely.groupBy(F.col("w.start").alias("window_start")).agg(F.count("*").alias("n"), F.sum(r * r).alias("squares"))
        publish_batch(parts, table, batch_id)

    return run


def read_hourly_errors(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, n, mse`` of all deliveries that ``hourly_error_batch`` has counted so far."""
    parts = read_batches(spark, table, _WINDOW_PART).groupBy("window_start").agg(F.sum("n").alias("n"), F.sum("squares").alias("s"))
    return parts.select("window_start", "n", (F.col("s") / F.col("n")).alias("mse"))
