"""Errors from triangular factors against scoring every row."""

from __future__ import annotations

import numpy as np
import pytest

from slopekit.operators.factors import error_factors, factor_errors, factor_moments


def _rows(sizes: dict, noise: float):
    rng = np.random.default_rng(11)
    true = rng.normal(size=4)
    return true, {g: (x := rng.random((n, 4)), x @ true + noise * rng.normal(size=n)) for g, n in sizes.items()}


@pytest.mark.parametrize("noise", [1.0, 1e-5, 1e-9])
def test_errors_are_right_even_where_the_fit_is_nearly_exact(spark, noise):
    true, groups = _rows({("a", 1): 3000, ("a", None): 3, (None, 2): 1, ("b", 1): 40}, noise)
    rows = [(*g, v.tolist(), float(y)) for g, (x, labels) in groups.items() for v, y in zip(x, labels, strict=True)]
    df = spark.createDataFrame(rows, "kind string, factor int, features array<double>, label double").repartition(7)
    got = {(r[0], r[1]): (r[2], np.reshape(r[3], (5, 5))) for r in error_factors(df, ["kind", "factor"], width=4).collect()}
    assert got.keys() == groups.keys()
    tried = np.array([true, true + 1e-8, np.zeros(4)])
    for group, (x, labels) in groups.items():
        n, factor = got[group]
        assert n == len(labels)
        wanted = ((x @ tried.T - labels[:, None]) ** 2).mean(axis=0)
        assert factor_errors(factor, tried, n) == pytest.approx(wanted, rel=1e-6)
        sxx, sxy, syy = factor_moments(factor)
        assert np.allclose(sxx, (x.T @ x)[np.triu_indices(4)]) and np.allclose(sxy, x.T @ labels) and syy == pytest.approx(labels @ labels)
