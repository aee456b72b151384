"""The sum of monotone curves against backfitting in numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from slopekit.operators.isotonic import pav_blocks
from slopekit.plans import additive_jobs
from slopekit.plans.additive_jobs import run_monotone_additive_job
from slopekit.plans.text_jobs import write_new_table
from slopekit.sources.models import PathExistsError


def test_rounds_match_numpy(spark, scratch_dir):
    rng = np.random.default_rng(6)
    x = np.round(rng.random((400, 3)), 2)
    y = x @ [1.0, 0.5, -0.3] + 0.2 * rng.normal(size=400)
    held = rng.random(400) < 0.2
    x[held, 0] += 0.005  # between the training values
    x[np.flatnonzero(held)[:2], 1] = [-1.0, 2.0]  # outside them
    rows = [(float(a), b.tolist(), bool(c)) for a, b, c in zip(y, x, held, strict=True)]
    points = spark.createDataFrame(rows, "label double, features array<double>, is_test boolean").repartition(4)
    path = os.path.join(scratch_dir, "curves")
    got = run_monotone_additive_job(points, path, width=3, rounds=2).orderBy("round").collect()

    f, curves = np.zeros((int((~held).sum()), 3)), {}
    for number in range(2):
        for k in range(3):
            values, at = np.unique(x[~held, k], return_inverse=True)
            element, w, s = pav_blocks(np.bincount(at).astype(float), np.bincount(at, y[~held] - f.sum(axis=1) + f[:, k]))
            curves[k] = values, (s / w)[element]
            f[:, k] = curves[k][1][at]
        predicted = sum(np.interp(x[held, k], *curves[k]) for k in range(3))
        wanted = number + 1, len(f), held.sum(), ((f.sum(axis=1) - y[~held]) ** 2).mean(), ((predicted - y[held]) ** 2).mean()
        assert tuple(got[number]) == pytest.approx(wanted, rel=1e-9)

    saved = spark.read.parquet(path).orderBy("feature_index", "boundary").collect()
    for k in range(3):
        at, value = zip(*[(r["boundary"], r["prediction"]) for r in saved if r["feature_index"] == k], strict=True)
        assert np.allclose(np.interp(curves[k][0], at, value), curves[k][1])
    with pytest.raises(PathExistsError):
        run_monotone_additive_job(points, path, width=3, rounds=2)


def _job(spark, path, x, y, **limits):
    rows = [(float(a), b.tolist(), i % 5 == 0) for i, (a, b) in enumerate(zip(y, x, strict=True))]
    points = spark.createDataFrame(rows, "label double, features array<double>, is_test boolean").repartition(4)
    report = run_monotone_additive_job(points, path, width=x.shape[1], rounds=2, **limits).orderBy("round").collect()
    return report, spark.read.parquet(path).orderBy("feature_index", "boundary").collect()


@pytest.mark.parametrize("limits", [{"rows_per_chunk": 50}, {"rows_per_chunk": 50, "longest": 12}, {"longest": 0}])
def test_chunks_and_joined_curves_change_nothing(spark, scratch_dir, limits):
    rng = np.random.default_rng(8)
    x = np.round(rng.random((300, 2)), 2)
    y = x @ [1.0, 0.4] + 0.2 * rng.normal(size=300)
    wanted, curves = _job(spark, os.path.join(scratch_dir, "whole"), x, y)
    got, parts = _job(spark, os.path.join(scratch_dir, "parts"), x, y, **limits)
    assert np.allclose(got, wanted, rtol=1e-9)
    assert [r[:2] for r in parts] == [r[:2] for r in curves]
    assert np.allclose([r[2] for r in parts], [r[2] for r in curves])


def test_points_are_not_copied_for_each_fit(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(additive_jobs, "write_new_table", lambda df, path: written.append(path) or write_new_table(df, path))
    x = np.random.default_rng(9).random((200, 2))
    path = os.path.join(scratch_dir, "curves")
    _job(spark, path, x, x.sum(axis=1) + np.sin(99 * x[:, 0]))
    assert written == [path]
