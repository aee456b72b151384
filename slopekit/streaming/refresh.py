"""Linear models kept up to date while point deliveries stream in.

The current points lie in buckets of their keys, of which a batch rewrites those
it has rows for. For each bucket and scheme only the sums that a fit needs are
kept beside it. A batch renews the sums of the buckets it touched and fits all
schemes from the sums of all buckets, so a correction, or a point that is no
longer usable, takes its old values out again without any rounding left behind,
and no batch reads more points than it rewrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.functions.validity import point_usable
from slopekit.operators.linear import fit_from_moments, moments
from slopekit.sources.models import list_paths
from slopekit.streaming.ingest import batch_folder, publish_batch, read_upserted, upsert_batch

SUMS = "scheme_id bigint, n bigint, sxx array<double>, sxy array<double>, syy double"
MODELS = "scheme_id bigint, n bigint, weights array<double>, iterations int"


def refresh_models_batch(target: str, width: int = 10, buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that merges a batch into the current points and refits the schemes' models.

    Of each ``point_id`` the delivery with the greatest ``updated_at`` counts, then
    the greatest ``record_id``, in whatever order they arrive. Points, sums and
    models are published in this order, each once for a batch, so a batch that runs
    again after a stop goes on where it stopped.
    """
    merge = upsert_batch(f"{target}/points", "point_id", ["updated_at", "record_id"], buckets)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge(batch, batch_id)
        if batch.isEmpty():
            return
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
        points = spark.read.schema(f"{fields}, _bucket int").parquet(batch_folder(f"{target}/points", batch_id))
        usable = points.where(point_usable(F.col("label"), F.col("features"), width))
        sums = moments(usable, width=width, groups=["_bucket", "scheme_id"])
        # A bucket whose last usable point is gone still replaces its earlier sums.
        touched = points.select("_bucket", F.lit(0).cast("bigint").alias("n")).distinct()
        publish_batch(sums.unionByName(touched, allowMissingColumns=True).repartition("_bucket"), f"{target}/sums", batch_id, by=["_bucket"])
        publish_batch(_fit(read_upserted(spark, f"{target}/sums", SUMS), width), f"{target}/models", batch_id)

    return run


def _fit(sums: DataFrame, width: int) -> DataFrame:
    """One model for each scheme that has a point in any bucket."""

    def added(column: str, size: int) -> F.Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(size)]).alias(column)

    whole = sums.where("n > 0").groupBy("scheme_id").agg(
        F.sum("n").alias("n"), added("sxx", width * (width + 1) // 2), added("sxy", width), F.sum("syy").alias("syy"))
    return fit_from_moments(whole, width).select("scheme_id", "n", "weights", "iterations")


def read_models(spark: SparkSession, target: str) -> DataFrame:
    """The models as of the latest batch."""
    published = sorted(list_paths(spark, f"{target}/models/batch=*"))
    return spark.read.schema(MODELS).parquet(published[-1]) if published else spark.createDataFrame([], MODELS)
