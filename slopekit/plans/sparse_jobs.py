"""The linear entry point on text of wide, sparse labeled points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.functions.parse import rejected_rows, valid_rows
from slopekit.functions.sparse import with_sparse_points
from slopekit.operators.linear import DEFAULT_ITERATIONS, DEFAULT_STEP, mse
from slopekit.operators.sparse import fit_sparse_weights, predict_sparse
from slopekit.plans.inputs import run_folder, split_lines
from slopekit.plans.text_jobs import LINE_COLS, write_new_table
from slopekit.session import settled
from slopekit.sources.models import refuse_existing, report_line, save_linear_model, write_text_report
from slopekit.sources.tables import read_table

HOLDING_WIDTH = 1_000_000


def run_sparse_linear_job(
    spark: SparkSession, lines: DataFrame, width: int, model_path: str, report_path: str, quarantine_path: str,
    iterations: int = DEFAULT_ITERATIONS, step: float = DEFAULT_STEP,
) -> DataFrame:
    """Fit a model over ``width`` features to a line table of sparse points, and save it.

    A seeded tenth of the valid lines is held out. The report has the prediction
    and label of each of them, the quarantine the invalid lines with a reason. An
    output path that is taken is refused before any work. Returns one row: how many
    lines were invalid, trained on and held out, how many features had a value in
    training, the last iteration, the length of the weight vector, and the held-out
    error.
    """
    for path in (model_path, report_path, quarantine_path):
        refuse_existing(spark, path)
    parsed = settled(with_sparse_points(lines, width))
    rejected = write_new_table(rejected_rows(parsed).select(*LINE_COLS, "value", "reason"), quarantine_path)
    valid = split_lines(valid_rows(parsed)).select("label", "indices", "values", "is_test")
    train = valid.where(~F.col("is_test"))
    weights, last = fit_sparse_weights(train, width, iterations, step)
    scored = settled(predict_sparse(valid.where("is_test"), weights))
    write_text_report(spark, scored, report_path, report_line())
    save_linear_model(spark, model_path, weights.tolist())
    listed = train.select(F.explode(F.arrays_zip("indices", "values")).alias("p")).where("p.values != 0")
    error = mse(scored).first()
    counts = rejected.count(), train.count(), error["n"], listed.select("p.indices").distinct().count()
    return spark.createDataFrame(
        [(*counts, last, float(np.linalg.norm(weights)), error["mse"])],
        "n_invalid bigint, n_train bigint, n_test bigint, n_features bigint, iterations int, weight_norm double, mse double",
    )


def sparse_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit funds' labels on which of a million instruments they hold (holding_lines)."""
    run = run_folder(spark, "sparse-linear-job")
    return run_sparse_linear_job(
        spark, read_table(spark, folder, "holding_lines"), HOLDING_WIDTH, f"{run}/model", f"{run}/report", f"{run}/quarantine"
    )
