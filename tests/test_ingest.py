"""Micro-batches of landed lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slopekit.streaming.ingest import OBS_SCHEMA, POINT_SCHEMA, observation_ingest_batch, point_ingest_batch, read_batches


@pytest.mark.parametrize("ingest, schema, line", [
    (point_ingest_batch, POINT_SCHEMA, "concat(id, ',1 2 3 4 5 6 7 8 9 10')"), (observation_ingest_batch, OBS_SCHEMA, "concat(id, ',0.5')")])
def test_a_batch_of_one_file_is_parsed_by_all_cores(spark, scratch_dir, ingest, schema, line):
    value = F.when(F.col("id") % 10 == 0, "no numbers").otherwise(F.expr(line)).alias("value")
    lines = spark.range(0, 1000, 1, 1).select(
        F.lit("a.txt").alias("file_path"), F.col("id").cast("int").alias("line_no"), F.current_timestamp().alias("landed_at"), value)
    typed, bad = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    ingest(typed, bad)(lines, 0)
    rows = read_batches(spark, typed, schema)
    assert sorted((r["line_no"], r["label"]) for r in rows.collect()) == [(i, float(i)) for i in range(1000) if i % 10]
    assert spark.read.parquet(bad).count() == 100
    assert rows.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism > 1
