"""Pooling of long runs in parts, against one pool over the whole run."""

from __future__ import annotations

import numpy as np
import pytest

from slopekit.operators.hull import pool_long_runs
from slopekit.operators.isotonic import monotone_fit, pav_blocks


def _teeth(kind: str, chunks: int, size: int) -> list[np.ndarray]:
    """Labels of each chunk; nothing pools inside a chunk, everything does across chunks."""
    rng = np.random.default_rng(len(kind))
    rise = np.linspace(0, 1, size)
    if kind == "level teeth":
        return [rise] * chunks
    if kind == "falling teeth":
        return [rise - 0.3 * i for i in range(chunks)]
    if kind == "rising teeth":
        return [rise + 0.05 * i + 0.2 * rng.random() for i in range(chunks)]
    return [np.sort(rng.integers(0, 7, size) / 2.0) for _ in range(chunks)]


@pytest.mark.parametrize("kind", ["level teeth", "falling teeth", "rising teeth", "few values"])
def test_long_runs_are_pooled_in_bounded_tasks(spark, kind):
    chunks, most = 20, 60
    rows, weights, sums = [], [], []
    for c, labels in enumerate(_teeth(kind, chunks, 100)):
        block, w, s = pav_blocks(np.ones(100) * (1 + c % 3), labels * (1 + c % 3))
        rows += [("r", c, b, float(w[b]), float(s[b]), float(s[b] / w[b])) for b in range(len(w))]
        weights.append(w)
        sums.append(s)
    element, w, s = pav_blocks(np.concatenate(weights), np.concatenate(sums))
    wanted = dict(zip([(r[1], r[2]) for r in rows], (s / w)[element]))

    def bounded(w, s):
        if len(w) > most + 3 * chunks:
            raise ValueError(f"{len(w)} blocks in one task")
        return pav_blocks(w, s)

    blocks = spark.createDataFrame(rows, "_run string, _chunk int, _blk long, _bw double, _bs double, _mean double").repartition(5)
    got = {(r["_chunk"], r["_blk"]): r["_value"] for r in pool_long_runs(blocks, bounded, most).collect()}
    assert got.keys() == wanted.keys()
    assert all(abs(got[k] - wanted[k]) < 1e-9 for k in got)


def test_sawtooth_fit_with_small_chunks(spark):
    labels = np.concatenate([np.linspace(0, 1, 50) + 0.02 * i for i in range(12)])
    rows = [(g, float(i), float(y) * s) for g, s in (("a", 1), ("b", -1)) for i, y in enumerate(labels)]
    df = spark.createDataFrame(rows, "g string, feature double, label double")
    got = monotone_fit(df, weight=None, groups=["g"], rows_per_chunk=40).collect()
    for g, sign in (("a", 1), ("b", -1)):
        element, w, s = pav_blocks(np.ones(len(labels)), labels * sign)
        fitted = [r["fitted"] for r in sorted(got, key=lambda r: r["feature"]) if r["g"] == g]
        assert np.allclose(fitted, (s / w)[element], atol=1e-9)
