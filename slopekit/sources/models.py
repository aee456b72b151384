"""Model folders in the standard two-folder layout, and text reports.

A saved model is a folder with

- ``metadata/``: one JSON line (``class``, ``version`` and ``numFeatures`` or
  ``isotonic``), written as text;
- ``data/``: Parquet, one row ``(weights vector, intercept)`` for a linear
  model or one row per knot ``(boundary, prediction)`` for a monotone model.

Spark's own ``pyspark.mllib`` loaders read these folders.

Writes are all-or-nothing: everything goes to a fresh staging folder next to
the target, which is renamed onto the target only when complete. A stopped
run therefore never leaves a half-written model or report under the target
name, and an existing target is never overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.operators.catalog import FORMAT_VERSION, ISOTONIC_CLASS, LINEAR_CLASS
from slopekit.sources.model_folders import save_model_folders


class PathExistsError(FileExistsError):
    """The target of a save already exists."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern; none if its folder does not exist."""
    fs, p = _fs(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(p) or []]


def _is_written(spark: SparkSession, folder: str) -> bool:
    """True when a folder holds part files and the mark of a finished write."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return False
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return "_SUCCESS" in names and any(n.startswith("part-") for n in names)


def is_complete_model(spark: SparkSession, path: str) -> bool:
    """True when both halves of a model folder are completely written."""
    return _is_written(spark, f"{path}/metadata") and _is_written(spark, f"{path}/data")


def move_aside(spark: SparkSession, path: str) -> str:
    """Rename an incomplete folder so that a complete one can take its place."""
    aside = _staging(path).replace("/_staging-", "/_incomplete-")
    _publish(spark, path, aside)
    return aside


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail before any work when ``path`` is already taken."""
    if path_exists(spark, path):
        raise PathExistsError(f"path already exists: {path}")


def _staging(path: str) -> str:
    # Readers of the surrounding folder skip names that start with "_".
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{uuid.uuid4().hex}-{name.replace('=', '-')}"


def _publish(spark: SparkSession, staging: str, path: str) -> None:
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if fs.exists(dst):
        raise PathExistsError(f"path already exists: {path}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {path}")


def _write_metadata(spark: SparkSession, folder: str, meta: dict) -> None:
    line = json.dumps(meta, separators=(",", ":"))
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{folder}/metadata")


def linear_metadata(num_features: int) -> dict:
    return {"class": LINEAR_CLASS, "version": FORMAT_VERSION, "numFeatures": int(num_features)}


def isotonic_metadata(isotonic: bool) -> dict:
    return {"class": ISOTONIC_CLASS, "version": FORMAT_VERSION, "isotonic": bool(isotonic)}


def save_linear_model(spark: SparkSession, path: str, weights, intercept: float = 0.0) -> str:
    """Save weights and intercept; fails if ``path`` exists."""
    refuse_existing(spark, path)
    stage = _staging(path)
    _write_metadata(spark, stage, linear_metadata(len(weights)))
    row = spark.createDataFrame([([float(v) for v in weights], float(intercept))],
                                "weights array<double>, intercept double")
    data = MLUtils.convertVectorColumnsFromML(row.select(array_to_vector("weights").alias("weights"), "intercept"),
                                              "weights")
    data.coalesce(1).write.parquet(f"{stage}/data")
    _publish(spark, stage, path)
    return path


def save_isotonic_model(spark: SparkSession, path: str, knots: DataFrame, isotonic: bool) -> str:
    """Save a knot table ``(boundary, prediction)``; fails if ``path`` exists.

    The knots are written by the executors straight from the DataFrame.
    """
    refuse_existing(spark, path)
    stage = _staging(path)
    _write_metadata(spark, stage, isotonic_metadata(isotonic))
    knots.select(F.col("boundary").cast("double"), F.col("prediction").cast("double")).write.parquet(
        f"{stage}/data")
    _publish(spark, stage, path)
    return path


def save_models(spark: SparkSession, models: DataFrame, root: str, path_col: str, data_cols: list[str],
                metadata: dict[str, dict]) -> list[str]:
    """Save many models at once, each in the standard two-folder layout.

    ``models`` holds the data rows of every model (one row per linear model,
    one row per knot for monotone models) with the target folder in
    ``path_col``; ``metadata`` maps each target folder to its metadata.
    Existing targets are refused before anything is written.
    """
    lines = [(path, json.dumps(meta, separators=(",", ":"))) for path, meta in metadata.items()]
    targets = spark.createDataFrame(lines, "model_path string, metadata string")
    save_model_folders(models.select(F.col(path_col).alias("model_path"), *data_cols), targets, root)
    return sorted(metadata)


def linear_models_frame(rows: DataFrame, path_col: str = "model_path") -> DataFrame:
    """Rows (path, weights array, intercept) as saved-model data rows."""
    v = rows.select(path_col, array_to_vector("weights").alias("weights"), F.col("intercept").cast("double"))
    return MLUtils.convertVectorColumnsFromML(v, "weights")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(f"{path}/metadata").select(
        F.get_json_object("value", "$.class").alias("class"),
        F.get_json_object("value", "$.version").alias("version"),
        F.get_json_object("value", "$.numFeatures").cast("int").alias("num_features"),
        F.get_json_object("value", "$.isotonic").cast("boolean").alias("isotonic"),
    )


def load_linear_model(spark: SparkSession, path: str) -> DataFrame:
    """One row: class, version, num_features, weights, intercept."""
    meta = read_metadata(spark, path).select("class", "version", "num_features")
    data = MLUtils.convertVectorColumnsToML(spark.read.parquet(f"{path}/data"), "weights").select(
        vector_to_array("weights").alias("weights"), "intercept")
    return _pair_one_row(data, meta).select("class", "version", "num_features", "weights", "intercept")


def _pair_one_row(rows: DataFrame, one: DataFrame) -> DataFrame:
    # ``one`` holds exactly one row (a metadata line); a constant key attaches it.
    return rows.withColumn("_k", F.lit(1)).join(F.broadcast(one.withColumn("_k", F.lit(1))), "_k").drop("_k")


def load_isotonic_model(spark: SparkSession, path: str) -> DataFrame:
    """One row per knot: boundary, prediction, isotonic."""
    meta = read_metadata(spark, path).select("isotonic")
    return _pair_one_row(spark.read.parquet(f"{path}/data"), meta)


def write_text_report(spark: SparkSession, df: DataFrame, path: str, line: F.Column) -> str:
    """Write one text line per row of ``df`` to a new folder ``path``."""
    refuse_existing(spark, path)
    stage = _staging(path)
    df.select(line.alias("value")).write.text(stage)
    _publish(spark, stage, path)
    return path


def report_line(prediction: str = "prediction", label: str = "label") -> F.Column:
    """``prediction``, two tabs, ``label``; doubles in round-trip form."""
    return F.concat_ws("\t\t", F.col(prediction).cast("string"), F.col(label).cast("string"))
