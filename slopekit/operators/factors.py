"""Squared errors of linear models from triangular factors instead of rows.

A group's rows ``[x, label]`` are reduced to the factor R of their QR
decomposition, at most one row more than there are features. Then
``|R [w, -1]|^2`` is the sum of squared errors of any weights w, right also where
a fit is nearly exact: sums of squares and products would cancel there. Factors
of parts merge by decomposing them stacked on each other, so every task reduces
its own rows and a group of any size sends one factor for each task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a group that a task gathers before it reduces them.
GATHERED = 256


def _reduced(parts: list[np.ndarray]) -> np.ndarray:
    """The square triangular factor of some stacked rows."""
    rows = np.concatenate(parts)
    factor = np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows
    return np.pad(factor, ((0, rows.shape[1] - len(factor)), (0, 0)))


def _listed(factors: list[np.ndarray]) -> pa.Array:
    return pa.array([f.ravel() for f in factors], pa.list_(pa.float64()))


def error_factors(df: DataFrame, groups: Sequence[str], features: str = "features", label: str = "label", width: int = 10) -> DataFrame:
    """One row for each group: its columns, ``n`` rows, and their ``factor``, row by row.

    Features must have ``width`` values; they and the labels must be finite.
    """
    side = width + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, list[np.ndarray]] = {}
        counts: dict[int, int] = {}
        names = []
        for batch in batches:
            rows = np.column_stack([batch["features"].flatten().to_numpy().reshape(-1, width), batch["label"].to_numpy()])
            keys = batch["key"].to_numpy()
            order = np.argsort(keys, kind="stable")
            known, first = np.unique(keys[order], return_index=True)
            names.append(batch["group"].take(pa.array([order[i] for k, i in zip(known.tolist(), first, strict=True) if k not in counts], pa.int64())))
            for key, part in zip(known.tolist(), np.split(rows[order], first[1:]), strict=True):
                held = gathered.setdefault(key, [])
                held.append(part)
                counts[key] = counts.get(key, 0) + len(part)
                if sum(map(len, held)) > GATHERED:
                    gathered[key] = [_reduced(held)]
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.int64()), pa.concat_arrays(names), pa.array(counts.values(), pa.int64()),
                 _listed([_reduced(gathered[k]) for k in counts])],
                names=["key", "group", "n", "factor"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [_reduced([np.reshape(f, (side, side)) for f in parts]) for parts in batch["factors"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["group"], batch["n"], _listed(merged)], names=["group", "n", "factor"])

    group = F.struct(*groups, F.lit(None).cast("int").alias("_"))
    rows = df.select(group.alias("group"), F.xxhash64(*groups).alias("key"), F.col(features).alias("features"), F.col(label).alias("label"))
    kind = rows.schema["group"]
    numbers = T.StructType([kind, T.StructField("n", T.LongType()), T.StructField("factor", T.ArrayType(T.DoubleType()))])
    parts = rows.mapInArrow(partial, T.StructType([T.StructField("key", T.LongType()), *numbers.fields]))
    whole = parts.groupBy("key").agg(F.first("group").alias("group"), F.sum("n").alias("n"), F.collect_list("factor").alias("factors"))
    found = whole.drop("key").mapInArrow(merge, numbers)
    return found.select(*[F.col("group")[g].alias(g) for g in groups], "n", "factor")


def factor_moments(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The sums that gradient descent needs: the upper triangle of X'X, X'y and y'y."""
    x, y = factor[:, :-1], factor[:, -1]
    return (x.T @ x)[np.triu_indices(x.shape[1])], x.T @ y, float(y @ y)


def factor_errors(factor: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Mean squared error of each row of weights on the rows behind a factor."""
    with np.errstate(all="ignore"):
        off = np.column_stack([weights, np.full(len(weights), -1.0)]) @ factor.T
        return (off * off).sum(axis=1) / n
