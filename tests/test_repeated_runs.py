"""Jobs that run again: over folders that have grown, and after a stop."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from slopekit.operators.catalog import validate_models
from slopekit.plans.linear_queries import publish_scheme_models
from slopekit.plans.monotone_queries import isotonic_fit
from slopekit.sources.tables import read_current_version, read_table


def _land(folder: str, name: str, rows: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, name))


def test_rows_landed_between_two_runs_count(spark, sf0001, scratch_dir):
    rows = pq.read_table(os.path.join(sf0001, "risk_observations.parquet"))
    table = os.path.join(scratch_dir, "risk_observations.parquet")
    _land(table, "a.parquet", rows.slice(0, 100))
    first = isotonic_fit(spark, scratch_dir).selectExpr("sum(total_weight)").first()[0]
    _land(table, "b.parquet", rows.slice(100))
    second = isotonic_fit(spark, scratch_dir).selectExpr("sum(total_weight)").first()[0]
    whole = isotonic_fit(spark, sf0001).selectExpr("sum(total_weight)").first()[0]
    assert first < second
    assert abs(second - whole) < 1e-6 * whole


def test_publishing_again_adds_nothing(spark, sf0001, scratch_dir):
    root, catalog = os.path.join(scratch_dir, "models"), os.path.join(scratch_dir, "catalog")
    published = publish_scheme_models(spark, sf0001, root, catalog, run_id="night-1").count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        publish_scheme_models(spark, sf0001, root, catalog, run_id="night-1")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    listed = read_current_version(spark, catalog)
    assert listed.count() == published > 0
    assert listed.columns == read_table(spark, sf0001, "model_catalog").columns
    checked = validate_models(listed, read_table(spark, sf0001, "isotonic_knots"), 10)
    assert checked.where("valid").count() == published
    publish_scheme_models(spark, sf0001, root, catalog, run_id="night-2")
    assert read_current_version(spark, catalog).count() == 2 * published
