"""Backtests and driver selection against plain numpy versions over the small tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from slopekit.plans.inputs import split_points, usable_current_points
from slopekit.plans.retraining_queries import (
    driver_errors, monotone_driver_selection_by_scheme, prediction_intervals_by_scheme, saved_model_reproduction_audit, score_new_landings_with_saved_model, walk_forward_backtest_by_scheme,
)
from slopekit.plans.text_jobs import dedupe_relanded_lines, parse_labeled_points


@pytest.fixture(scope="module")
def points(spark, sf0001):
    schemes = defaultdict(list)
    for r in split_points(usable_current_points(spark, sf0001)).selectExpr("*", "date_format(as_of, 'yyyy-MM') AS month").collect():
        schemes[r["scheme_id"]].append(r)
    return schemes


def _descend(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for t in range(1, 31):
        step = 0.85 / np.sqrt(t) * (x.T @ (x @ w - y)) / len(y)
        w = w - step
        if t > 1 and np.linalg.norm(step) < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


def test_backtest_never_sees_later_months(spark, sf0001, points):
    want = {}
    for scheme, rows in points.items():
        x, y, month = (np.array([r[c] for r in rows]) for c in ("features", "label", "month"))
        for m in sorted(set(month))[1:]:
            before, now = month < m, month == m
            error = x[now] @ _descend(x[before], y[before]) - y[now]
            want[scheme, m] = (before.sum(), now.sum(), (error**2).mean())
    got = {(r["scheme_id"], f"{r['month']:%Y-%m}"): r for r in walk_forward_backtest_by_scheme(spark, sf0001).collect()}
    assert got.keys() == want.keys() and got
    for key, (n_train, n_test, error) in want.items():
        assert (got[key]["n_train"], got[key]["n_test"]) == (n_train, n_test)
        assert got[key]["mse"] == pytest.approx(error, rel=1e-8, abs=1e-12)


def test_intervals_cover_what_they_should(spark, sf0001, points):
    got = {r["scheme_id"]: r for r in prediction_intervals_by_scheme(spark, sf0001).collect()}
    for scheme, rows in points.items():
        x, y, u = (np.array([r[c] for r in rows]) for c in ("features", "label", "bucket"))
        train, test = u >= 0.2, u < 0.1
        error = np.abs(x @ _descend(x[train], y[train]) - y)
        ranked = np.sort(error[~train & ~test])
        rank = -(-9 * (len(ranked) + 1) // 10)
        width = ranked[rank - 1] if rank <= len(ranked) else None
        row = got.pop(scheme)
        assert (row["n_train"], row["n_calibration"], row["n_test"]) == (train.sum(), len(ranked), test.sum())
        assert row["half_width"] == (None if width is None else pytest.approx(width, rel=1e-9))
        assert row["n_covered"] == (None if width is None else (error[test] <= width * (1 + 1e-12)).sum())
    assert not got


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """The non-decreasing fit: at each value, the greatest over starts of the least mean over ends."""
    values, at = np.unique(x, return_inverse=True)
    n, total = np.bincount(at), np.bincount(at, weights=y)
    sums, sizes = np.r_[0, np.cumsum(total)], np.r_[0, np.cumsum(n)]
    mean = np.array([[(sums[b + 1] - sums[a]) / (sizes[b + 1] - sizes[a]) if b >= a else np.inf for b in range(len(n))] for a in range(len(n))])
    return values, [mean[: i + 1, i:].min(axis=1).max() for i in range(len(n))]


def test_best_driver_and_direction(spark, sf0001, points):
    got = {(r["scheme_id"], r["feature_index"], r["isotonic"]): r for r in monotone_driver_selection_by_scheme(spark, sf0001).collect()}
    complete = {s: rows for s, rows in points.items() if len({r["is_test"] for r in rows}) == 2}
    assert len(got) == 20 * len(complete) > 0
    smallest = sorted(complete, key=lambda s: len(complete[s]))[:3]  # the plain version takes quadratic time
    for scheme in smallest:
        x, y, test = (np.array([r[c] for r in complete[scheme]]) for c in ("features", "label", "is_test"))
        errors = {}
        for feature in range(10):
            for sign in (1, -1):
                values, fitted = _curve(x[~test, feature], sign * y[~test])
                errors[feature, sign == 1] = ((sign * np.interp(x[test, feature], values, fitted) - y[test]) ** 2).mean()
        for (feature, isotonic), error in errors.items():
            row = got[scheme, feature, isotonic]
            assert row["mse"] == pytest.approx(error, rel=1e-9)
            assert row["selected"] == (error <= min(errors.values()) * (1 + 1e-9))
            assert (row["n_train"], row["n_test"]) == ((~test).sum(), test.sum())


def test_curves_are_fitted_in_one_task_where_they_fit(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(int(s), bool(t), float(y), np.round(x, 2).tolist()) for s, t, y, x in zip(
        rng.integers(0, 4, 900) ** 2, rng.random(900) < 0.2, rng.normal(size=900), rng.normal(size=(900, 3)), strict=True)]
    rows += [(50, True, 1.0, [0.0] * 3), (51, False, 1.0, [0.0] * 3), (None, False, 1.0, [0.0] * 3), (None, True, 1.0, [0.0] * 3)]
    points = spark.createDataFrame(rows, "scheme_id bigint, is_test boolean, label double, features array<double>")
    spread = {tuple(r)[:5]: tuple(r)[5:] for r in driver_errors(points, most=0).collect()}
    monkeypatch.setattr("slopekit.plans.retraining_queries.monotone_fit", None)  # spreads one curve over many tasks
    got = {tuple(r)[:5]: tuple(r)[5:] for r in driver_errors(points).collect()}
    assert len(got) == 4 * 3 * 2 and got.keys() == spread.keys()
    assert all(got[k] == (pytest.approx(spread[k][0], rel=1e-9), spread[k][1]) for k in got)


def test_new_landings_are_scored_with_the_saved_model(spark, sf0001):
    latest = dedupe_relanded_lines(spark, sf0001).select("file_path", "line_no", "landed_at")
    rows = parse_labeled_points(spark, sf0001).join(latest, ["file_path", "line_no", "landed_at"]).dropDuplicates(["file_path", "line_no"]).collect()
    new = np.array([r["file_path"].partition("dt=")[2][:10] >= "2026-01-01" for r in rows])
    x, y = (np.array([r[c] for r in rows]) for c in ("features", "label"))
    want = {(r["file_path"], r["line_no"]): p for r, p, n in zip(rows, x @ _descend(x[~new], y[~new]), new, strict=True) if n}
    scored = score_new_landings_with_saved_model(spark, sf0001).collect()
    assert len(scored) == len(want) > 0
    assert {(r["file_path"], r["line_no"]): r["prediction"] for r in scored} == pytest.approx(want, rel=1e-8)
