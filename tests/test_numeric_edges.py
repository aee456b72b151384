"""Edges of the numeric operators: rounding, overflow, outliers and time zones."""

from __future__ import annotations

import math

import numpy as np

from slopekit.functions.parse import with_parsed_observations, with_parsed_points
from slopekit.operators.curve import score_on_segments
from slopekit.operators.isotonic import knots, monotone_fit
from slopekit.operators.linear import fit_by_group


def test_line_ends_inside_a_value_are_rejected(spark):
    points = spark.createDataFrame([("(1.0,[2.0])\r",), ("(1.0,[2.0])\n",), ("1.0,2.0\n",), ("(1.0,[2.0])",)], "value string")
    assert [r["reason"] is None for r in with_parsed_points(points, width=1).collect()] == [False, False, False, True]
    lines = spark.createDataFrame([("0.4,0.7,\r",), ("0.4,0.7,",)], "value string")
    assert [r["reason"] is None for r in with_parsed_observations(lines).collect()] == [False, True]


def test_constant_curve_has_two_knots(spark):
    rows = spark.createDataFrame([(0.1, float(i), float(i % 3 + 1) / 7) for i in range(50)], "label double, feature double, weight double")
    assert knots(monotone_fit(rows)).count() == 2


def test_diverged_fit_keeps_values_that_are_not_finite(spark):
    rows = spark.createDataFrame([("a", 1e200, [1e150]), ("a", 2e200, [2e150])], "g string, label double, features array<double>")
    fit = fit_by_group(rows, ["g"], width=1).first()
    assert fit["final_loss"] is not None and not math.isfinite(fit["final_loss"])
    assert fit["weights"][0] is not None


def test_outlier_does_not_change_lookups(spark):
    x = np.r_[np.arange(2000) / 2000, 1e9]
    segments = spark.createDataFrame(
        [("g", float(a), float(b), float(i), float(i + 1)) for i, (a, b) in enumerate(zip(x, x[1:], strict=False))],
        "g string, lo double, hi double, p_lo double, p_hi double")
    asked = np.r_[np.random.default_rng(1).random(500), -1.0, 5e8, 2e9, x[7]]
    rows = spark.createDataFrame([("g", float(v)) for v in asked], "g string, x double")
    got = {r["x"]: r["prediction"] for r in score_on_segments(rows, segments, ["g"], "x").collect()}
    assert len(got) == len(asked)
    want = np.interp(asked, x, np.arange(len(x)))
    assert np.allclose([got[v] for v in asked.tolist()], want)
