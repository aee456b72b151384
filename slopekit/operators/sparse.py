"""Least-squares fits by gradient descent on wide, sparse points.

The schedule is that of ``linear``, but no matrix of the features is formed: each
iteration reads the points once and adds up their gradients, at a cost that is
linear in the values listed. A task holds the weights and one gradient, and sends
the gradient in blocks of positions, which are summed in parallel. Only the new
gradient, one number for each feature, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopekit.operators.linear import DEFAULT_ITERATIONS, DEFAULT_STEP, TOLERANCE, require_finite
from slopekit.session import settled

#: Widest vector: its weights take 512 MB. The saved model has them in one vector too.
MAX_WIDTH = 1 << 26
# Positions summed by one task hold at most this many numbers over all partial gradients.
SUMMED = 1 << 25


def _flat(points: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and value of everything the points list."""
    sizes = pc.list_value_length(points["indices"]).to_numpy(zero_copy_only=False)
    indices, values = points["indices"].flatten(), points["values"].flatten()
    return np.repeat(np.arange(len(points)), sizes), indices.to_numpy(), values.to_numpy()


def _predicted(points: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    row, at, value = _flat(points)
    return np.bincount(row, weights=value * weights[at], minlength=len(points))


def _gradient(points: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum over the points of (weights . x - label) x."""
    width, shared = len(weights), points.sparkSession.sparkContext.broadcast(weights)
    size = min(width, max(1024, SUMMED // points.rdd.getNumPartitions()))
    count = math.ceil(width / size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count * size)
        for batch in batches:
            row, at, value = _flat(batch)
            off = _predicted(batch, shared.value) - batch["label"].to_numpy()
            np.add.at(total, at, value * off[row])
        blocks = total.reshape(count, size)
        used = np.flatnonzero((blocks != 0).any(axis=1))
        yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()), "total": pa.array([blocks[b].tobytes() for b in used], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for part in parts["total"]:
            total += np.frombuffer(part.as_buffer())
        return pa.table({"block": parts["block"][:1], "total": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, total binary"
    found = points.mapInArrow(partial, schema).groupBy("block").applyInArrow(add, schema).collect()
    shared.unpersist()
    gradient = np.zeros((count, size))
    for block, total in found:
        gradient[block] = np.frombuffer(total)
    return gradient.ravel()[:width]


def fit_sparse_weights(
    df: DataFrame, width: int, iterations: int = DEFAULT_ITERATIONS, step: float = DEFAULT_STEP
) -> tuple[np.ndarray, int]:
    """Fit ``label`` on the positions ``indices`` with ``values``; return the weights and the last iteration.

    Points must have distinct indices below ``width``. No points, and weights that
    are not finite, are errors.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"{width} features exceed the {MAX_WIDTH} whose weights fit in a task")
    points = settled(df.select(F.col("label").cast("double"), F.col("indices").cast("array<int>"), F.col("values").cast("array<double>")))
    count = points.count()
    if not count:
        raise ValueError("cannot fit a linear model on an empty training set")
    weights = np.zeros(width)
    t = 0
    with np.errstate(all="ignore"):
        while t < iterations:
            t += 1
            change = (step / math.sqrt(t)) * _gradient(points, weights) / count
            weights = weights - change
            if t >= 2 and np.linalg.norm(change) < TOLERANCE * max(float(np.linalg.norm(weights)), 1.0):
                break
    require_finite(weights)
    return weights, t


def predict_sparse(df: DataFrame, weights: np.ndarray, out: str = "prediction") -> DataFrame:
    """Add ``weights . x`` to points with ``indices`` and ``values``."""
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(out, pa.array(_predicted(batch, shared.value)))

    return df.mapInArrow(score, T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())]))
