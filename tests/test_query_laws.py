"""Queries whose output is bounded rather than fixed: check their laws."""

from __future__ import annotations

import math

import numpy as np

from slopekit.operators.catalog import validate_models
from slopekit.plans import linear_queries as lq
from slopekit.plans import monotone_queries as mq
from slopekit.plans import text_jobs as tj
from slopekit.plans.inputs import usable_current_observations, usable_current_points
from slopekit.sources.tables import read_table


def test_binned_fit_within_one_percent(spark, sf001):
    obs = usable_current_observations(spark, sf001).filter("weight > 0").select("feature", "label", "weight")
    exact = {r["feature"]: r["fitted"] for r in mq.isotonic_fit(spark, sf001).collect()}
    for bins in (1024, 32):
        approx = {r["feature"]: r["fitted"] for r in mq.binned_isotonic_fit(spark, sf001, bins=bins).collect()}
        assert set(approx) == set(exact)
        xs = sorted(approx)
        assert all(approx[a] <= approx[b] + 1e-12 for a, b in zip(xs, xs[1:]))
        rows = obs.collect()
        w = np.array([r["weight"] for r in rows])
        y = np.array([r["label"] for r in rows])

        def sse(f):
            return float((w * (y - np.array([f[r["feature"]] for r in rows])) ** 2).sum())

        total = float((w * (y - (w * y).sum() / w.sum()) ** 2).sum())
        assert sse(approx) - sse(exact) <= 0.01 * total


def test_validation_catches_each_defect(spark):
    # Made-up catalog rows, each broken in one way.
    lin = '{"class":"org.apache.spark.mllib.regression.LinearRegressionModel","version":"1.0","numFeatures":2}'
    iso_up = '{"class":"org.apache.spark.mllib.regression.IsotonicRegressionModel","version":"1.0","isotonic":true}'
    cat = spark.createDataFrame([
        (1, 1, "linear", "p1", lin, [1.0, 2.0], 0.0),
        (2, 1, "linear", "p2", lin, [1.0], 0.0),
        (3, 1, "linear", "p3", lin, [1.0, float("nan")], 0.0),
        (4, 1, "linear", "p4", lin.replace('"1.0"', '"2.0"'), [1.0, 2.0], 0.0),
        (5, 1, "linear", "p5", lin[:40], [1.0, 2.0], 0.0),
        (6, 1, "isotonic", "p6", iso_up, None, None),
        (7, 1, "isotonic", "p7", iso_up, None, None),
        (8, 1, "isotonic", "p8", iso_up, None, None),
        (9, 1, "isotonic", "p9", iso_up.replace("IsotonicRegressionModel", "IsotonicModel"), None, None),
        (10, 1, "forest", "p10", lin, [1.0, 2.0], 0.0),
        (11, 1, "isotonic", "p11", iso_up, None, None),
    ], "model_id bigint, scheme_id bigint, kind string, model_path string, metadata string, "
       "weights array<double>, intercept double")
    knots = spark.createDataFrame([
        (6, 1.0, 1.0), (6, 2.0, 3.0),
        (7, 1.0, 3.0), (7, 2.0, 1.0),
        (8, 1.0, 1.0), (8, 1.0, 2.0),
        (9, 1.0, 1.0),
    ], "model_id bigint, boundary double, prediction double")
    got = {r["model_id"]: r["valid"] for r in validate_models(cat, knots).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False, 8: False, 9: False,
                   10: False, 11: False}


def test_quarantine_and_usable_cover_every_delivery(spark, sf001):
    rp = read_table(spark, sf001, "risk_points")
    good = {r["record_id"] for r in lq.select_features_label(spark, sf001).collect()}
    bad = {r["record_id"] for r in lq.invalid_point_records(spark, sf001).collect()}
    assert not good & bad and len(good | bad) == rp.count()


def test_rejected_and_parsed_lines_cover_every_line(spark, sf001):
    n = read_table(spark, sf001, "observation_lines").count()
    assert tj.parse_observation_lines(spark, sf001).count() + tj.reject_invalid_observation_lines(spark, sf001).count() == n
    m = read_table(spark, sf001, "point_lines").count()
    assert tj.parse_labeled_points(spark, sf001).count() + tj.reject_invalid_point_lines(spark, sf001).count() == m


def test_divergence_flag_matches_losses(spark, sf001):
    for r in lq.linear_gd_divergence_check(spark, sf001).collect():
        expected = not math.isfinite(r["final_loss"]) or r["final_loss"] > r["initial_loss"]
        assert r["diverged"] == expected


def test_feature_profile_matches_numpy(spark, sf0001):
    points = usable_current_points(spark, sf0001).select("scheme_id", "features").toPandas()
    groups = {scheme: np.array(part["features"].tolist()) for scheme, part in points.groupby("scheme_id")}
    profile = lq.scheme_feature_profile(spark, sf0001).collect()
    assert len(profile) == 10 * len(groups)
    for row in profile:
        values = groups[row["scheme_id"]][:, row["feature_index"]]
        want = [len(values), values.mean(), values.min(), values.max(), np.abs(values).max(), (values == 0).mean()]
        got = [row[c] for c in ("n", "mean", "min_value", "max_value", "max_abs", "zero_share")]
        assert np.allclose(got, want)


def test_unseeded_split_scores_about_a_tenth(spark, sf0001):
    row = tj.linear_job_unseeded_split(spark, sf0001).first()
    valid = tj.parse_labeled_points(spark, sf0001).count()
    assert 0.03 * valid < row["n"] < 0.2 * valid
    assert 0 <= row["mse"] < 1
