"""Readers for the Parquet tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


# A versioned table is a folder of complete snapshots ``v000001``, ``v000002``,
# ...; each is written to a staging folder and renamed into place, so readers
# only ever see whole versions and a stopped writer leaves no partial one.
_VERSION_WIDTH = 6


def _versions(spark: SparkSession, target: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(target)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def read_current_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete snapshot of a versioned table, or None."""
    v = _versions(spark, target)
    if not v:
        return None
    return spark.read.parquet(f"{target}/v{v[-1]:0{_VERSION_WIDTH}d}")


def write_next_version(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the next snapshot of ``target`` and return it."""
    from slopekit.sources.models import _publish, _staging

    v = _versions(spark, target)
    dest = f"{target}/v{(v[-1] + 1 if v else 1):0{_VERSION_WIDTH}d}"
    stage = _staging(dest)
    df.write.parquet(stage)
    _publish(spark, stage, dest)
    return spark.read.parquet(dest)
