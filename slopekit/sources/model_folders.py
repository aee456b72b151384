"""Saving very many models at once, each in a standard folder of its own.

All models are written by two partitioned jobs into a hidden staging folder.
Tasks then put each model's two halves together and rename the whole onto its
target, so that thousands of models need no loop on the driver. A target appears
only when its model is complete; a run that stops leaves complete models or none,
and can be run again for those that are missing. A run that ends lists what it
saved in a manifest below the folder's ``_saved``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.session import settled, small_side

HALVES = ("metadata", "data")


class Files(Protocol):
    """What putting a model in place needs of a file system."""

    def exists(self, path: str) -> bool: ...
    def make(self, path: str) -> None: ...
    def move(self, source: str, target: str) -> None: ...
    def mark(self, path: str) -> None: ...


class TaskFiles:
    """Files as tasks see them, without the JVM."""

    def __init__(self, root: str) -> None:
        self.fs = arrow_fs.LocalFileSystem() if root.startswith("/") else arrow_fs.FileSystem.from_uri(root)[0]

    def _path(self, path: str) -> str:
        return path if path.startswith("/") else self.fs.normalize_path(arrow_fs.FileSystem.from_uri(path)[1])

    def exists(self, path: str) -> bool:
        return self.fs.get_file_info(self._path(path)).type != arrow_fs.FileType.NotFound

    def make(self, path: str) -> None:
        self.fs.create_dir(self._path(path), recursive=True)

    def move(self, source: str, target: str) -> None:
        self.fs.move(self._path(source), self._path(target))

    def mark(self, path: str) -> None:
        self.fs.open_output_stream(self._path(path)).close()


class DriverFiles:
    """Files as Spark's driver sees them, for file systems that only Hadoop knows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path(path)))

    def make(self, path: str) -> None:
        self.fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if self.exists(target) or not self.fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def mark(self, path: str) -> None:
        self.fs.create(self._path(path)).close()


def _state(files: Files, path: str) -> str:
    if not files.exists(path):
        return "missing"
    return "complete" if all(files.exists(f"{path}/{half}/_SUCCESS") for half in HALVES) else "incomplete"


def _place(files: Files, stage: str, name: str, path: str) -> str:
    """Put a model together and rename it onto its target; a task that runs again goes on where it stopped."""
    whole = f"{stage}/m-{name}"
    if _state(files, path) == "complete" and not files.exists(f"{stage}/metadata/_model={name}") and not files.exists(whole):
        return "saved"
    files.make(whole)
    for half in HALVES:
        if files.exists(part := f"{stage}/{half}/_model={name}"):
            files.move(part, f"{whole}/{half}")
        files.make(f"{whole}/{half}")  # a curve without knots has no data
        files.mark(f"{whole}/{half}/_SUCCESS")
    files.make(os.path.dirname(path))
    files.move(whole, path)
    return "saved"


def _qualified(spark: SparkSession, path: str) -> str:
    """An absolute address; plain for local paths."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else uri.toString()


def _for_each(targets: DataFrame, root: str, stage: str | None) -> DataFrame:
    """State of each target, or with a stage: put each target's model in place."""
    act = (lambda files, name, path: _state(files, path)) if stage is None else (lambda files, name, path: _place(files, stage, name, path))
    try:
        TaskFiles(root)
    except (OSError, ValueError, pa.ArrowInvalid):
        files = DriverFiles(targets.sparkSession, root)
        done = [(r["model_path"], r["_model"], act(files, r["_model"], r["model_path"])) for r in targets.toLocalIterator()]
        return targets.sparkSession.createDataFrame(done, "model_path string, _model string, state string")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(root)
        for batch in batches:
            states = [act(files, r["_model"], r["model_path"]) for r in batch.to_pylist()]
            yield batch.append_column("state", pa.array(states, pa.string()))

    return settled(targets.mapInArrow(each, "model_path string, _model string, state string"))


def save_model_folders(models: DataFrame, targets: DataFrame, root: str, skip_existing: bool = False) -> DataFrame:
    """Save each model at its ``model_path`` below ``root``.

    ``targets`` has one row for each model, ``model_path`` and the JSON line
    ``metadata``; ``models`` has the rows of all models' data with their
    ``model_path``. Existing targets are refused before anything is written; with
    ``skip_existing`` complete ones are left as they are, and only incomplete ones
    are refused. Returns the manifest of what was saved: ``model_path``.
    """
    from slopekit.sources.models import PathExistsError

    spark = targets.sparkSession
    root = _qualified(spark, root)
    local = F.regexp_replace("model_path", r"^file:(//)?(?=/)", "")
    named = settled(targets.select(local.alias("model_path"), F.sha1("model_path").alias("_model"), F.col("metadata").alias("value"), F.col("model_path").alias("_given")))
    spread = named.select("model_path", "_model").repartition("_model")
    states = _for_each(spread, root, None)
    refused = states.where("state != 'missing'" if not skip_existing else "state = 'incomplete'").first()
    if refused:
        raise PathExistsError(f"path already exists: {refused['model_path']}")
    fresh = settled(named.join(states.where("state = 'missing'").select("_model"), "_model"))
    stage = f"{root}/_staging-{uuid.uuid4().hex}"
    # Nobody reads the staging folder, so tasks may put their files there without the driver's final moves.
    direct = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    data = models.join(small_side(fresh.select(F.col("_given").alias("model_path"), "_model")), "model_path").drop("model_path")
    data.write.options(**direct).partitionBy("_model").parquet(f"{stage}/data")
    fresh.select("_model", "value").write.options(**direct).partitionBy("_model").text(f"{stage}/metadata")
    placed = _for_each(fresh.select("model_path", "_model").repartition("_model"), root, stage).select("model_path")
    manifest = f"{root}/_saved/{uuid.uuid4().hex}"
    placed.write.parquet(manifest)
    return spark.read.parquet(manifest)
