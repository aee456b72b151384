"""Sparse labeled points: parsing, fitting without a matrix, and the whole job."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopekit.functions.sparse import sparse_of_dense, with_sparse_points
from slopekit.operators.linear import fit_weights
from slopekit.operators.sparse import fit_sparse_weights, predict_sparse
from slopekit.plans.sparse_jobs import run_sparse_linear_job
from slopekit.plans.text_jobs import run_linear_text_job
from slopekit.sources.models import PathExistsError, load_linear_model

LINES = {
    "(1.5,(1000000,[999999,0,7],[4,-5e0,.5]))": (1.5, [999999, 0, 7], [4.0, -5.0, 0.5]),
    "(-2, (1000000, [3, 4], [1, 0]))": (-2.0, [3, 4], [1.0, 0.0]),
    "(0,(1000000,[],[]))": (0.0, [], []),
    "(1,(1000000,[1000000],[1]))": "sparse index out of range",
    "(1,(1000000,[5,5],[1,2]))": "repeated sparse index",
    "(1,(1000000,[5,6],[1]))": "sparse index and value counts differ",
    "(1,(1000000,[],[1]))": "sparse index and value counts differ",
    "(1,(10,[5],[1]))": "sparse size is not 1000000",
    "(1,(99999999999,[5],[1]))": "sparse size is not 1000000",
    "(1,(1000000,[5],[NaN]))": "a token is not a number",
    "(1,(1000000,[5,6],[1,]))": "a token is not a number",
    "(1,(1000000,[5,6],[1,  2]))": "a token is not a number",
    "(1,(1000000,[5],[1e999]))": "non-finite number",
    "(1,(1000000,[1.0],[1]))": "sparse size or index is not an integer",
    "(1,(1000000,[-1],[1]))": "sparse size or index is not an integer",
    "(1,(1000000,[5 ,6],[1,2]))": "sparse size or index is not an integer",
    "(1,(1000000,[99999999999],[1]))": "sparse size or index is not an integer",
    "(1,[2,3])": "not a sparse labeled point",
    "1 5:2 7:3": "not a sparse labeled point",
    "(1,(1000000,[5],[1])": "not a sparse labeled point",
    "": "blank line",
}


def test_lines(spark):
    df = spark.createDataFrame([(v,) for v in [*LINES, None]], "value string")
    got = {r["value"]: r for r in with_sparse_points(df, 1_000_000).collect()}
    assert got[None]["reason"] == "not a sparse labeled point"
    for line, wanted in LINES.items():
        row = got[line]
        if isinstance(wanted, str):
            assert (row["reason"], row["label"], row["indices"], row["values"]) == (wanted, None, None, None)
        else:
            assert (row["reason"], row["label"], row["indices"], row["values"]) == (None, *wanted)


def test_fit_equals_the_narrow_one(spark):
    rng = np.random.default_rng(2)
    x = rng.random((300, 8)) * (rng.random((300, 8)) < 0.4)
    rows = [(float(v @ np.arange(8) + 0.1 * rng.random()), v.tolist()) for v in x]
    df = spark.createDataFrame(rows, "label double, features array<double>").repartition(5)
    narrow, narrow_last = fit_weights(df, width=8)
    indices, values = sparse_of_dense(F.col("features"))
    sparse = df.select("label", indices.alias("indices"), values.alias("values"))
    weights, last = fit_sparse_weights(sparse, 8)
    assert last == narrow_last
    assert np.allclose(weights, narrow, atol=1e-12)
    scored = predict_sparse(sparse, weights).agg(F.sum("prediction")).first()[0]
    assert scored == pytest.approx(float((x @ weights).sum()))
    # The same points spread over a hundred thousand features have the same weights in other places.
    wide, _ = fit_sparse_weights(sparse.withColumn("indices", F.transform("indices", lambda i: 99_999 - 1000 * i)), 100_000)
    assert np.allclose(wide[99_999 - 1000 * np.arange(8)], narrow, atol=1e-12)
    assert np.count_nonzero(wide) == np.count_nonzero(weights)


def _table(spark, lines):
    rows = [("f", i, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, value string").withColumn("landed_at", F.current_timestamp())


def test_job_saves_model_report_and_invalid_lines(spark, scratch_dir):
    lines = _table(spark, [f"({i % 5},(50,[{i % 5},{10 + i % 7}],[1,0.5]))" for i in range(200)] + ["broken", "(1,(50,[],[]))"])
    paths = [os.path.join(scratch_dir, name) for name in ("model", "report", "quarantine")]
    row = run_sparse_linear_job(spark, lines, 50, *paths).first()
    assert row["n_invalid"] == 1 and row["n_train"] + row["n_test"] == 201 and row["n_features"] == 12
    model = load_linear_model(spark, paths[0]).first()
    assert model["num_features"] == 50 and np.linalg.norm(model["weights"]) == pytest.approx(row["weight_norm"])
    assert spark.read.text(paths[1]).count() == row["n_test"]
    assert spark.read.parquet(paths[2]).first()["value"] == "broken"
    with pytest.raises(PathExistsError):
        run_sparse_linear_job(spark, lines, 50, *paths)


def test_weights_that_are_no_numbers_are_not_saved(spark, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    sparse = _table(spark, ["(1,(10,[1],[1e200]))"] * 40)
    with pytest.raises(ArithmeticError):
        run_sparse_linear_job(spark, sparse, 10, path, path + "-report", path + "-quarantine")
    dense = _table(spark, ["(1,[1e200,1,1,1,1,1,1,1,1,1])"] * 40)
    with pytest.raises(ArithmeticError):
        run_linear_text_job(spark, dense, path)
    assert not os.path.exists(path)
