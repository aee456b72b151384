"""Resumable text jobs: finished outputs are kept, partial ones replaced."""

from __future__ import annotations

import os

import pytest

from slopekit.plans.text_jobs import linear_job_from_text_folder, run_linear_text_job, run_monotone_text_job
from slopekit.sources.models import PathExistsError, _staging, is_complete_model
from slopekit.streaming.ingest import batch_folder, publish_batch, read_batches


def _lines(spark):
    rows = [("f.txt", i, "2025-01-01 00:00:00", "(%s,[%s])" % (i % 7 * 0.5, ",".join(str((i * k) % 5 / 10) for k in range(10))))
            for i in range(1, 200)]
    return spark.createDataFrame(rows, "file_path string, line_no int, landed_at string, value string").selectExpr(
        "file_path", "line_no", "cast(landed_at as timestamp) as landed_at", "value")


def test_rerun_keeps_finished_model_and_matches(spark, scratch_dir):
    model = os.path.join(scratch_dir, "model")
    first = run_linear_text_job(spark, _lines(spark), model, os.path.join(scratch_dir, "report")).first()
    again = run_linear_text_job(spark, _lines(spark), model, os.path.join(scratch_dir, "report"), resume=True).first()
    assert (first["n"], first["mse"]) == (again["n"], again["mse"])
    assert is_complete_model(spark, model)
    with pytest.raises(PathExistsError):
        run_linear_text_job(spark, _lines(spark), model)


def test_partial_model_is_moved_aside_and_replaced(spark, scratch_dir):
    model = os.path.join(scratch_dir, "model")
    os.makedirs(os.path.join(model, "metadata"))
    with pytest.raises(PathExistsError):
        run_linear_text_job(spark, _lines(spark), model)
    resumed = run_linear_text_job(spark, _lines(spark), model, resume=True).first()
    fresh = run_linear_text_job(spark, _lines(spark), os.path.join(scratch_dir, "fresh")).first()
    assert is_complete_model(spark, model)
    assert resumed == fresh
    assert any(name.startswith("_incomplete-") for name in os.listdir(scratch_dir))


def test_folder_job_trains_reports_and_saves(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed", "day=1")
    os.makedirs(landed)
    lines = [r["value"] for r in _lines(spark).collect()]
    with open(os.path.join(landed, "a.txt"), "w", newline="") as file:
        file.write("\n".join([*lines, "not a point", lines[0] + "\r"]))
    paths = [os.path.join(scratch_dir, n) for n in ("model", "report", "quarantine")]
    row = linear_job_from_text_folder(spark, os.path.join(scratch_dir, "landed"), *paths).first()
    assert (row["n_invalid"], row["n_train"] + row["n_test"]) == (2, len(lines))
    assert is_complete_model(spark, paths[0])
    assert spark.read.text(paths[1]).count() == row["n_test"]
    assert spark.read.parquet(paths[2]).where("file_path like '%day=1/a.txt'").count() == 2
    with pytest.raises(PathExistsError):
        linear_job_from_text_folder(spark, os.path.join(scratch_dir, "landed"), paths[0])


def test_batch_stopped_before_its_rename_stays_unseen(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    publish_batch(spark.createDataFrame([(1,)], "x int"), table, 0)
    spark.createDataFrame([(2,)], "x int").write.parquet(_staging(batch_folder(table, 1)))
    assert [r["x"] for r in read_batches(spark, table, "x int").collect()] == [1]


def test_empty_training_set_is_a_clear_error(spark, scratch_dir):
    rows = spark.createDataFrame([("f.txt", 1, "not a point")], "file_path string, line_no int, value string")
    lines = rows.selectExpr("file_path", "line_no", "current_timestamp() as landed_at", "value")
    with pytest.raises(ValueError, match="empty training set"):
        run_linear_text_job(spark, lines, os.path.join(scratch_dir, "model"))


def test_empty_monotone_training_set_is_a_clear_error(spark, scratch_dir):
    rows = spark.createDataFrame([("f.txt", 1, "label,feature")], "file_path string, line_no int, value string")
    lines = rows.selectExpr("file_path", "line_no", "current_timestamp() as landed_at", "value")
    with pytest.raises(ValueError, match="empty training set"):
        run_monotone_text_job(spark, lines, os.path.join(scratch_dir, "model"))
