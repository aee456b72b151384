"""Monotone fits: fixtures, exactness against a brute-force PAV, laws, scoring."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopekit.operators.curve import score_on_segments, segments_from_knots
from slopekit.operators.isotonic import knots, monotone_fit, pav_blocks, segments_from_fit


def _obs(spark, rows):
    rows = [(float(r[0]), float(r[1]), float(r[2]) if len(r) > 2 else 1.0) for r in rows]
    return spark.createDataFrame(rows, "label double, feature double, weight double")


BASE = [(1, 1), (4, 2), (3, 3), (2, 4), (6, 5)]


@pytest.mark.parametrize("rows,increasing,boundaries,predictions", [
    (BASE, True, [1, 2, 4, 5], [1, 3, 3, 6]),
    (BASE, False, [1, 5], [3.2, 3.2]),
    ([(1, 1), (3, 1), (5, 2)], True, [1, 2], [2, 5]),
    ([(2, 1), (2, 2), (2, 3)], True, [1, 3], [2, 2]),
    ([(4, 1, 3), (0, 2, 1), (5, 3, 1)], True, [1, 2, 3], [3, 3, 5]),
    ([(1, 1, 1), (9, 2, 0), (3, 3, 1)], True, [1, 3], [1, 3]),
])
def test_fixture_knots(spark, rows, increasing, boundaries, predictions):
    got = sorted((r["boundary"], r["prediction"]) for r in knots(monotone_fit(_obs(spark, rows), increasing=increasing)).collect())
    assert [g[0] for g in got] == boundaries
    assert np.allclose([g[1] for g in got], predictions)


def test_scoring_clamps_and_interpolates(spark):
    fit = monotone_fit(_obs(spark, BASE)).withColumn("g", F.lit(1))
    q = spark.createDataFrame([(x, 1) for x in [0.0, 1.5, 3.0, 4.5, 9.0]], "x double, g int")
    got = sorted((r["x"], r["prediction"]) for r in score_on_segments(q, segments_from_fit(fit, ["g"]), ["g"], "x").collect())
    assert [p for _, p in got] == [1.0, 2.0, 3.0, 4.5, 6.0]


def test_long_curves_are_merged_with_the_rows(spark):
    rng = np.random.default_rng(8)
    knots_of = {g: np.unique(np.round(rng.random(n) ** 9, 6)) for g, n in (("a", 200), ("b", 3), ("c", 1))}
    values = {g: np.sort(rng.random(len(k))) for g, k in knots_of.items()}
    kn = spark.createDataFrame([(g, float(b), float(p)) for g in knots_of for b, p in zip(knots_of[g], values[g])], "g string, boundary double, prediction double")
    rows = [(g, float(x), i) for i, (g, x) in enumerate((g, x) for g in "abcd" for x in [-1.0, 2.0, *rng.random(60) ** 9, *knots_of.get(g, [])])]
    df = spark.createDataFrame(rows, "g string, x double, i int").repartition(4)
    segments = segments_from_knots(kn, ["g"])
    want = {i: np.interp(x, knots_of[g], values[g]) for g, x, i in rows if g != "d"}
    for longest in (1, 1000):
        scored = score_on_segments(df, segments, ["g"], "x", longest=longest)
        assert scored.columns == ["g", "x", "i", "prediction"]
        got = {r["i"]: r["prediction"] for r in scored.collect()}
        assert got == pytest.approx(want, abs=1e-12)


def test_single_knot_curve_scores_constant(spark):
    kn = spark.createDataFrame([(7, 2.0, 5.0)], "model_id int, boundary double, prediction double")
    q = spark.createDataFrame([(7, x) for x in [-1.0, 2.0, 10.0]], "model_id int, x double")
    got = [r["prediction"] for r in score_on_segments(q, segments_from_knots(kn, ["model_id"]), ["model_id"], "x").collect()]
    assert got == [5.0, 5.0, 5.0]


def _brute(xs, ys, ws):
    acc = {}
    for x, y, w in zip(xs, ys, ws):
        a = acc.setdefault(x, [0.0, 0.0])
        a[0] += w
        a[1] += w * y
    keys = sorted(k for k in acc if acc[k][0] > 0)
    blk, bw, bs = pav_blocks(np.array([acc[k][0] for k in keys]), np.array([acc[k][1] for k in keys]))
    return dict(zip(keys, (bs / bw)[blk]))


def _min_max(xs, ys, ws):
    """Reference by the max-min formula over distinct features."""
    acc = {}
    for x, y, w in zip(xs, ys, ws):
        a = acc.setdefault(x, [0.0, 0.0])
        a[0] += w
        a[1] += w * y
    keys = sorted(k for k in acc if acc[k][0] > 0)
    W = np.array([acc[k][0] for k in keys])
    S = np.array([acc[k][1] for k in keys])
    n = len(keys)
    out = {}
    for i in range(n):
        best = -np.inf
        for j in range(i + 1):
            best = max(best, min(S[j:k + 1].sum() / W[j:k + 1].sum() for k in range(i, n)))
        out[keys[i]] = best
    return out


def test_pav_equals_min_max_formula():
    rng = np.random.default_rng(0)
    xs = rng.integers(0, 25, 80).astype(float)
    ys = rng.normal(xs / 10, 1.0)
    ws = rng.choice([0.5, 1.0, 2.0], 80)
    a, b = _brute(xs, ys, ws), _min_max(xs, ys, ws)
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


@pytest.mark.parametrize("seed,chunk", [(1, 3), (2, 7), (3, 20), (4, 1000)])
def test_chunked_fit_is_exact(spark, seed, chunk):
    random.seed(seed)
    rows = []
    for _ in range(300):
        g = random.randint(0, 2)
        x = round(random.random() * random.choice([1, 3]), 2)
        rows.append((g, x, x * random.choice([1, -1, 0.2]) + random.gauss(0, 0.3), random.choice([1.0, 0.0, 2.5])))
    df = spark.createDataFrame(rows, "g long, feature double, label double, weight double")
    for inc in (True, False):
        fit = monotone_fit(df, groups=["g"], increasing=inc, rows_per_chunk=chunk)
        got = {(r["g"], r["feature"]): (r["fitted"], r["next_feature"]) for r in fit.collect()}
        for g in range(3):
            sub = [r for r in rows if r[0] == g]
            sign = 1 if inc else -1
            ref = _brute([r[1] for r in sub], [sign * r[2] for r in sub], [r[3] for r in sub])
            ks = sorted(ref)
            for i, k in enumerate(ks):
                fv, nxt = got.pop((g, k))
                assert abs(fv - sign * ref[k]) < 1e-9
                assert nxt == (ks[i + 1] if i + 1 < len(ks) else None)
        assert not got


def test_laws(spark):
    rng = np.random.default_rng(9)
    xs = np.round(rng.random(400), 2)
    ys = rng.normal(xs, 0.2)
    ws = rng.choice([0.0, 1.0, 3.0], 400)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(ys, xs, ws)],
                               "label double, feature double, weight double")
    up = sorted((r["feature"], r["fitted"], r["total_weight"]) for r in monotone_fit(df).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(up, up[1:]))
    assert sum(f * w for _, f, w in up) == pytest.approx(float((ws * ys).sum()), rel=1e-9)
    neg = df.withColumn("label", -F.col("label"))
    down = {r["feature"]: r["fitted"] for r in monotone_fit(neg, increasing=False).collect()}
    assert all(abs(down[x] + f) < 1e-9 for x, f, _ in up)


def test_matches_spark_ml_estimator(spark):
    from pyspark.ml.regression import IsotonicRegression

    rng = np.random.default_rng(4)
    xs = np.round(rng.random(300), 2)
    ys = rng.normal(xs, 0.3)
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(ys, xs)], "label double, feature double, weight double")
    model = IsotonicRegression(featuresCol="feature", labelCol="label", isotonic=True).fit(df)
    ref = dict(zip(model.boundaries.toArray(), model.predictions.toArray()))
    ours = {r["boundary"]: r["prediction"] for r in knots(monotone_fit(df)).collect()}
    assert set(ours) == set(ref)
    assert all(abs(ours[b] - ref[b]) < 1e-9 for b in ref)


def test_curves_have_segments_for_runs_and_not_for_features(spark):
    rows = [(g, float(x), float(x // 100)) for g in ("a", "b") for x in range(1000)] + [("one", 3.0, 5.0)]
    fit = monotone_fit(spark.createDataFrame(rows, "g string, feature double, label double"), weight=None, groups=["g"])
    got = sorted(tuple(r) for r in segments_from_fit(fit, ["g"]).collect())
    level = [(100.0 * i, 100.0 * i + 99, float(i), float(i)) for i in range(10)]
    slopes = [(100.0 * i + 99, 100.0 * i + 100, float(i), i + 1.0) for i in range(9)]
    assert got == sorted([(g, *s) for g in ("a", "b") for s in level + slopes] + [("one", 3.0, 3.0, 5.0, 5.0)])
