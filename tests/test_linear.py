"""Gradient descent on moments: fixed schedule, stopping rule, wide path, scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopekit.operators.linear import descend, dot, fit_by_group, fit_weights, mse


def _df(spark, rows):
    return spark.createDataFrame([(float(y), [float(v) for v in x]) for y, x in rows], "label double, features array<double>")


F3 = [(1, [1, 0]), (2, [0, 1]), (3, [1, 1]), (4, [2, 1])]


@pytest.mark.parametrize("iters,expected", [
    (1, [1.5, 1.125]),
    (2, [1.4668543696318805, 1.2244368911043582]),
    (30, [1.1499371253371355, 1.7573948861596775]),
])
def test_fixture_weights(spark, iters, expected):
    w, t = fit_weights(_df(spark, F3), width=2, iterations=iters, step=0.5)
    assert t == iters
    assert np.allclose(w, expected, rtol=1e-12, atol=0)


def test_not_the_least_squares_optimum(spark):
    w, _ = fit_weights(_df(spark, F3), width=2, iterations=30, step=0.5)
    assert not np.allclose(w, [1.0, 2.0], atol=1e-3)


def test_divergence_is_returned_as_computed(spark):
    w, t = fit_weights(_df(spark, [(100, [100]), (200, [200])]), width=1, iterations=30, step=0.85)
    assert t == 30 and w[0] < -1e113 and math.isfinite(w[0])


def test_stops_early_once_steps_are_small():
    # Made-up moments of a well-conditioned problem that converges quickly.
    w, t, hist = descend([1.0], [0.5], 1.0, 1, 1, iterations=30, step=0.85)
    assert t < 30
    assert hist[-1][2] < 0.001 * max(abs(w[0]), 1.0)


def test_matches_recursion_by_hand(spark):
    rng = np.random.default_rng(7)
    X = rng.random((200, 4))
    y = X @ np.array([0.5, -1.0, 2.0, 0.1]) + rng.normal(0, 0.1, 200)
    w, _ = fit_weights(_df(spark, list(zip(y, X.tolist()))), width=4)
    G, b, ref = X.T @ X / 200, X.T @ y / 200, np.zeros(4)
    for t in range(1, 31):
        nxt = ref - (0.85 / math.sqrt(t)) * (G @ ref - b)
        moved = np.linalg.norm(nxt - ref)
        ref = nxt
        if t >= 2 and moved < 0.001 * max(np.linalg.norm(ref), 1.0):
            break
    assert np.allclose(w, ref, rtol=1e-10)


def test_wide_moments_equal_narrow(spark):
    rng = np.random.default_rng(3)
    rows = [(float(rng.random()), rng.random(20).tolist()) for _ in range(300)]
    df = _df(spark, rows).repartition(5)
    from slopekit.operators import linear

    narrow = linear._sql_moments(df, "features", "label", 20, ()).first()
    wide = linear._wide_moments(df, "features", "label", 20, ()).first()
    assert narrow["n"] == wide["n"] == 300
    assert np.allclose(narrow["sxx"], wide["sxx"], rtol=1e-12)
    assert np.allclose(narrow["sxy"], wide["sxy"], rtol=1e-12)


def test_groups_fit_independently(spark):
    a = [(y, x) for y, x in F3]
    b = [(2 * y, x) for y, x in F3]
    df = spark.createDataFrame([(0, float(y), [float(v) for v in x]) for y, x in a] +
                               [(1, float(y), [float(v) for v in x]) for y, x in b],
                               "g int, label double, features array<double>")
    fits = {r["g"]: r["weights"] for r in fit_by_group(df, ["g"], width=2, step=0.5).collect()}
    alone, _ = fit_weights(_df(spark, a), width=2, step=0.5)
    assert np.allclose(fits[0], alone, rtol=1e-12)
    assert np.allclose(fits[1], 2 * np.asarray(alone), rtol=1e-12)


def test_result_ignores_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [(float(rng.random()), rng.random(3).tolist()) for _ in range(500)]
    one, _ = fit_weights(_df(spark, rows).coalesce(1), width=3)
    many, _ = fit_weights(_df(spark, rows).repartition(7), width=3)
    assert np.allclose(one, many, rtol=1e-12)


def test_dot_and_mse(spark):
    df = _df(spark, [(1.0, [1.0, 2.0]), (0.0, [0.0, 1.0])])
    scored = df.withColumn("prediction", dot([0.5, 0.25], F.col("features"), 2))
    r = mse(scored).first()
    assert r["n"] == 2 and r["mse"] == pytest.approx(((1.0 - 1.0) ** 2 + 0.25 ** 2) / 2)
    empty = mse(scored.filter("false")).first()
    assert empty["n"] == 0 and empty["mse"] is None


def test_matches_spark_rdd_trainer(spark):
    """Differential check against Spark's own RDD-based trainer, when present."""
    try:
        from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
    except ImportError:
        pytest.skip("RDD-based trainer not available")
    rng = np.random.default_rng(5)
    X = rng.random((100, 3))
    y = X @ np.array([1.0, 0.5, -0.5])
    pts = spark.sparkContext.parallelize([LabeledPoint(float(t), list(x)) for t, x in zip(y, X)], 2)
    try:
        model = LinearRegressionWithSGD.train(pts, iterations=30, step=0.85)
    except Exception as e:  # the trainer is deprecated and may refuse to run
        pytest.skip(f"RDD-based trainer unavailable: {e}")
    w, _ = fit_weights(_df(spark, list(zip(y, X.tolist()))), width=3)
    assert np.allclose(w, model.weights.toArray(), rtol=1e-9)
