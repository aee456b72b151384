"""Small JSON progress records on the cluster file system.

A record is written under a temporary name and renamed into place, so a
reader sees either the previous complete record or the new one. Records are
numbered; the newest one wins.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _records(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    _, fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("state-") and name.endswith(".json") and name[6:-5].isdigit():
            out.append((int(name[6:-5]), st.getPath().toString()))
    return sorted(out)


def save_progress(spark: SparkSession, folder: str, state: dict) -> None:
    jvm, fs, p = _fs(spark, folder)
    recs = _records(spark, folder)
    seq = recs[-1][0] + 1 if recs else 1
    tmp = jvm.org.apache.hadoop.fs.Path(p, f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(state).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(p, f"state-{seq:08d}.json")):
        raise OSError(f"could not record progress in {folder}")


def load_progress(spark: SparkSession, folder: str) -> dict | None:
    recs = _records(spark, folder)
    if not recs:
        return None
    jvm, fs, _ = _fs(spark, folder)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(recs[-1][1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = []
    line = reader.readLine()
    while line is not None:
        text.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(text))
