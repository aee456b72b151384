"""No-intercept least-squares fits by full-batch gradient descent.

The trainer is the classic fixed-step schedule on the mean squared loss
``||Xw - y||^2 / 2n`` with zero start and no regularisation:

    w_0 = 0
    w_t = w_{t-1} - (step / sqrt(t)) * (G w_{t-1} - b),   G = X'X / n,  b = X'y / n
    stop at the first t >= 2 with ||w_t - w_{t-1}|| < 0.001 * max(||w_t||, 1)

The result is the last iterate, not the least-squares optimum.

Every iteration needs only ``G`` and ``b``, so the data is read once: a
distributed aggregate computes the moments ``n, X'X, X'y, y'y`` per group
(partial sums map-side, one small row per group after the shuffle), and the
iterations run on those moments. For narrow vectors the moments are plain
``sum`` columns inside whole-stage code generation; for wide vectors each task
accumulates ``X'X`` with numpy over Arrow batches and the per-task partials are
summed per group.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopekit.session import settled, small_side

log = logging.getLogger(__name__)

DEFAULT_ITERATIONS = 30
DEFAULT_STEP = 0.85
TOLERANCE = 0.001
# Widest vector whose moments are computed as individual SQL sums.
SQL_MOMENTS_MAX_WIDTH = 16


def _pairs(width: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(width) for j in range(i, width)]


def _sql_moments(df: DataFrame, features: str, label: str, width: int, groups: Sequence[str]) -> DataFrame:
    x = F.col(features)
    y = F.col(label)
    xx = [F.sum(x[i] * x[j]) for i, j in _pairs(width)]
    xy = [F.sum(x[i] * y) for i in range(width)]
    aggs = [F.count(F.lit(1)).alias("n"), F.array(*xx).alias("sxx"), F.array(*xy).alias("sxy"),
            F.sum(y * y).alias("syy")]
    if groups:
        return df.groupBy(*groups).agg(*aggs)
    return df.agg(*aggs)


def _wide_moments(df: DataFrame, features: str, label: str, width: int, groups: Sequence[str]) -> DataFrame:
    group_fields = [f for f in df.schema.fields if f.name in groups]
    iu = np.triu_indices(width)
    schema = T.StructType(
        group_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("sxx", T.ArrayType(T.DoubleType())),
            T.StructField("sxy", T.ArrayType(T.DoubleType())),
            T.StructField("syy", T.DoubleType()),
        ]
    )
    gnames = list(groups)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keyed = pdf.groupby(gnames, sort=False, dropna=False) if gnames else [((), pdf)]
            for key, part in keyed:
                key = key if isinstance(key, tuple) else (key,)
                X = np.stack(part[features].to_numpy()).astype(np.float64)
                yv = part[label].to_numpy(dtype=np.float64)
                cur = acc.get(key)
                if cur is None:
                    acc[key] = cur = [0, np.zeros((width, width)), np.zeros(width), 0.0]
                cur[0] += len(yv)
                cur[1] += X.T @ X
                cur[2] += X.T @ yv
                cur[3] += float(yv @ yv)
        rows = [list(k) + [c[0], c[1][iu].tolist(), c[2].tolist(), c[3]] for k, c in acc.items()]
        yield pd.DataFrame(rows, columns=gnames + ["n", "sxx", "sxy", "syy"])

    # One row of partial sums per task and group; small, and read three times.
    parts = settled(df.select(*gnames, features, label).mapInPandas(partial, schema))
    # Partials are summed per matrix position, so the reduction is spread over
    # width^2 keys instead of landing in one task; each group is reassembled
    # from one row per position.
    cells = parts.select(*gnames, F.posexplode("sxx").alias("pos", "v"))
    cell_sums = cells.groupBy(*gnames, "pos").agg(F.sum("v").alias("v"))
    xy = parts.select(*gnames, F.posexplode("sxy").alias("pos", "v")).groupBy(*gnames, "pos").agg(F.sum("v").alias("v"))
    totals = parts.groupBy(*gnames).agg(F.sum("n").alias("n"), F.sum("syy").alias("syy")) if gnames else \
        parts.agg(F.sum("n").alias("n"), F.sum("syy").alias("syy"))

    def assemble(t: DataFrame, name: str) -> DataFrame:
        arr = F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda c: c["v"]).alias(name)
        return t.groupBy(*gnames).agg(arr) if gnames else t.agg(arr)

    sxx, sxy = assemble(cell_sums, "sxx"), assemble(xy, "sxy")
    if gnames:
        out = totals.join(sxx, gnames).join(sxy, gnames)
    else:
        out = _one_row_join(totals, sxx, sxy)
    return out.select(*gnames, F.col("n").cast("long").alias("n"), "sxx", "sxy", "syy")


def _one_row_join(*frames: DataFrame) -> DataFrame:
    # Each frame is a global aggregate with exactly one row.
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def moments(df: DataFrame, features: str = "features", label: str = "label", width: int = 10,
            groups: Sequence[str] = ()) -> DataFrame:
    """Per-group ``n, sxx (upper triangle of X'X, row-major), sxy, syy``."""
    if width <= SQL_MOMENTS_MAX_WIDTH:
        return _sql_moments(df, features, label, width, groups)
    return _wide_moments(df, features, label, width, groups)


def _full_gram(sxx: Sequence[float], width: int) -> np.ndarray:
    g = np.zeros((width, width))
    g[np.triu_indices(width)] = np.asarray(sxx, dtype=np.float64)
    return g + np.triu(g, 1).T


def descend(sxx, sxy, syy, n, width, iterations=DEFAULT_ITERATIONS, step=DEFAULT_STEP,
            start=None, start_t=0):
    """Run the schedule on moments; return (w, last_t, history).

    ``history`` lists ``(t, loss_t, step_norm_t)`` from ``start_t`` on, where
    ``loss = (w'Gw - 2 w'b + y'y/n) / 2`` equals ``sum((w.x - y)^2) / 2n``.
    """
    G = _full_gram(sxx, width) / n
    b = np.asarray(sxy, dtype=np.float64) / n
    c = float(syy) / n
    w = np.zeros(width) if start is None else np.asarray(start, dtype=np.float64)

    def loss(v):
        return float((v @ G @ v - 2.0 * (v @ b) + c) / 2.0)

    history = [(start_t, loss(w), None)]
    t = start_t
    with np.errstate(all="ignore"):
        while t < iterations:
            t += 1
            nxt = w - (step / math.sqrt(t)) * (G @ w - b)
            moved = float(np.linalg.norm(nxt - w))
            w = nxt
            history.append((t, loss(w), moved))
            if t >= 2 and moved < TOLERANCE * max(float(np.linalg.norm(w)), 1.0):
                break
    return w, t, history


FIT_FIELDS = [
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("initial_loss", T.DoubleType()),
    T.StructField("final_loss", T.DoubleType()),
    T.StructField("loss_curve", T.ArrayType(T.DoubleType())),
    T.StructField("step_norms", T.ArrayType(T.DoubleType())),
]


def fit_from_moments(mom: DataFrame, width: int, iterations: int = DEFAULT_ITERATIONS,
                     step: float | str = DEFAULT_STEP) -> DataFrame:
    """Gradient descent for every moments row (one row per group).

    ``step`` is a number, or the name of a column holding each row's step.
    The rows are independent, so Spark spreads groups over tasks; each task
    iterates on ``width x width`` matrices only.
    """
    keep = [f for f in mom.schema.fields if f.name not in ("sxx", "sxy", "syy")]
    schema = T.StructType(keep + FIT_FIELDS)
    names = [f.name for f in keep]

    number, numbers = pa.float64(), pa.list_(pa.float64())
    kinds = [numbers, pa.int32(), number, number, numbers, numbers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow keeps NaN apart from null, so a diverged fit arrives as computed.
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                if not rec["n"]:
                    # A global aggregate over no rows: there is nothing to fit.
                    out.append((None, 0, None, None, None, None))
                    continue
                s = rec[step] if isinstance(step, str) else step
                w, t, hist = descend(rec["sxx"], rec["sxy"], rec["syy"], rec["n"], width, iterations, s)
                out.append((w.tolist(), int(t), hist[0][1], hist[-1][1], [h[1] for h in hist], [h[2] for h in hist]))
            fits = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *fits], names=schema.fieldNames())

    return mom.mapInArrow(run, schema)


def fit_with_progress(df: DataFrame, state_path: str, features: str = "features", label: str = "label",
                      width: int = 10, iterations: int = DEFAULT_ITERATIONS, step: float = DEFAULT_STEP,
                      max_new_iterations: int | None = None):
    """Gradient descent that saves its iterate after every iteration.

    The moments are computed once and saved with the first state; a later
    call with the same ``state_path`` continues from the last saved iterate
    and its ``t`` (the step schedule continues, it does not restart), so a
    stopped fit ends with exactly the weights of an uninterrupted one.
    ``max_new_iterations`` bounds the work of one call. Returns
    ``(weights, t, finished)``.
    """
    from slopekit.sources.progress import load_progress, save_progress

    state = load_progress(df.sparkSession, state_path)
    if state is None:
        row = moments(df, features, label, width).first()
        if row is None or row["n"] == 0:
            raise ValueError("cannot fit a linear model on an empty training set")
        state = {"sxx": list(row["sxx"]), "sxy": list(row["sxy"]), "syy": row["syy"], "n": row["n"],
                 "t": 0, "w": [0.0] * width, "finished": False}
        save_progress(df.sparkSession, state_path, state)
    done = 0
    while not state["finished"] and (max_new_iterations is None or done < max_new_iterations):
        w, t, hist = descend(state["sxx"], state["sxy"], state["syy"], state["n"], width,
                             iterations=min(iterations, state["t"] + 1), step=step,
                             start=state["w"], start_t=state["t"])
        moved = hist[-1][2]
        finished = t >= iterations or (
            t >= 2 and moved is not None and moved < TOLERANCE * max(float(np.linalg.norm(w)), 1.0))
        state = {**state, "t": int(t), "w": w.tolist(), "finished": bool(finished)}
        save_progress(df.sparkSession, state_path, state)
        done += 1
    return state["w"], state["t"], state["finished"]


def dot(weights: Sequence[float] | Column, features: Column, width: int) -> Column:
    """``weights . features`` unrolled, so it stays inside code generation."""
    if isinstance(weights, Column):
        terms = [weights[i] * features[i] for i in range(width)]
    else:
        terms = [F.lit(float(weights[i])) * features[i] for i in range(width)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def require_finite(weights: Sequence[float]) -> None:
    """Fail when a fit has diverged so far that its weights are no numbers."""
    if not np.isfinite(weights).all():
        raise ArithmeticError("gradient descent ended in weights that are not finite; scale the features or lower the step")


def fit_weights(df: DataFrame, features: str = "features", label: str = "label", width: int = 10,
                iterations: int = DEFAULT_ITERATIONS, step: float = DEFAULT_STEP):
    """Fit one model over all of ``df``; return ``(weights, iterations)``.

    Only the fitted weights (``width`` doubles) come back to the driver. Weights
    that are not finite are an error; a loss above its start is logged.
    """
    fit = fit_from_moments(moments(df, features, label, width), width, iterations, step)
    row = fit.select("weights", "iterations", "n", "initial_loss", "final_loss").first()
    if row is None or row["n"] == 0:
        raise ValueError("cannot fit a linear model on an empty training set")
    require_finite(row["weights"])
    if row["final_loss"] > row["initial_loss"]:
        log.warning("gradient descent diverged: loss %s after %s", row["final_loss"], row["initial_loss"])
    return list(row["weights"]), int(row["iterations"])


def fit_by_group(df: DataFrame, groups: Sequence[str], features: str = "features", label: str = "label",
                 width: int = 10, iterations: int = DEFAULT_ITERATIONS, step: float = DEFAULT_STEP) -> DataFrame:
    """One model per group: group keys, n, weights, iterations, losses."""
    return fit_from_moments(moments(df, features, label, width, groups), width, iterations, step)


def score_by_group(rows: DataFrame, models: DataFrame, groups: Sequence[str], features: str = "features",
                   width: int = 10, intercept: str | None = None, out: str = "prediction") -> DataFrame:
    """Join rows to their group's model and add ``weights . features``.

    The models table has one row per group; it is broadcast after its row
    count is checked, otherwise joined by shuffle.
    """
    m = models.select(*groups, F.col("weights").alias("_w"),
                      *([F.col(intercept).alias("_b")] if intercept else []))
    joined = rows.join(small_side(m), list(groups))
    pred = dot(F.col("_w"), F.col(features), width)
    if intercept:
        pred = pred + F.col("_b")
    return joined.withColumn(out, pred).drop("_w", *(["_b"] if intercept else []))


def mse(scored: DataFrame, prediction: str = "prediction", label: str = "label",
        groups: Sequence[str] = ()) -> DataFrame:
    """``n`` and mean squared error; ``mse`` is null when ``n`` is 0."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg((F.col(prediction) - F.col(label)) * (F.col(prediction) - F.col(label))).alias("mse")]
    if groups:
        return scored.groupBy(*groups).agg(*aggs)
    return scored.agg(*aggs)
