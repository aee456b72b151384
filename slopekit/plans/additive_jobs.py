"""The monotone job for several drivers: a sum of non-decreasing curves, one for each feature."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.operators.curve import score_on_segments
from slopekit.operators.isotonic import ROWS_PER_CHUNK, knots, monotone_fit, pav_blocks, segments_from_fit
from slopekit.plans.inputs import WIDTH, run_folder, split_points, usable_current_points
from slopekit.plans.text_jobs import write_new_table
from slopekit.session import settled
from slopekit.sources.models import refuse_existing, remove_folder

ROUNDS = 5
# Curves of more blocks than this are joined to the points instead of being sent to every task.
LONGEST_SENT = 1 << 18

# Boundaries and fitted values of each curve's knots; a curve that was joined to the points is not among them.
Curves = dict[int, tuple[np.ndarray, np.ndarray]]


def _left(batch: pa.RecordBatch, curves: Curves, width: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The features of some points, and what the curves, all or all but one, leave of their labels."""
    x = batch["features"].flatten().to_numpy().reshape(-1, width)
    total = np.zeros(len(x))
    for k in range(width):
        if k != but and k in curves:
            total += np.interp(x[:, k], *curves[k])
        elif k != but and f"f{k}" in batch.schema.names:
            total += batch[f"f{k}"].to_numpy()
    return x, batch["label"].to_numpy() - total


def _pooled(curves: Curves, width: int, k: int, cuts: np.ndarray) -> Callable:
    """What the other curves leave, pooled by equal feature ``k`` and dealt to chunks of that feature."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, left = _left(batch, curves, width, k)
            feature, at = np.unique(x[:, k], return_inverse=True)
            chunk, first = np.unique(np.searchsorted(cuts, feature, side="right"), return_index=True)
            bounds = pa.array(np.r_[first, len(feature)], pa.int32())
            columns = feature, np.bincount(at).astype(np.int32), np.bincount(at, left)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(chunk, pa.int32()), *lists], names=["chunk", "x", "w", "wy"])

    return pool


def _blocks(chunk: pa.Table) -> pa.Table:
    """The blocks of one chunk: first and last feature, weight and weighted sum."""
    x, w, wy = (np.concatenate([part.flatten().to_numpy() for part in chunk[c].chunks]) for c in ("x", "w", "wy"))
    feature, at = np.unique(x, return_inverse=True)
    block, bw, bs = pav_blocks(np.bincount(at, w), np.bincount(at, wy))
    first = np.flatnonzero(np.diff(block, prepend=-1))
    last = np.r_[first[1:], len(block)] - 1
    return pa.table({"lo": feature[first], "hi": feature[last], "bw": bw, "bs": bs})


def _merged(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The knots of the curve that the blocks of all chunks make."""
    lo, hi, bw, bs = (blocks.sort_by("lo")[c].to_numpy() for c in ("lo", "hi", "bw", "bs"))
    block, w, s = pav_blocks(bw, bs)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    last = np.r_[first[1:], len(block)] - 1
    ends, values = np.c_[lo[first], hi[last]].ravel(), np.repeat(s / w, 2)
    several = np.diff(ends, prepend=-np.inf) > 0  # a block of one feature has one knot
    return ends[several], values[several]


def _errors(curves: Curves, width: int) -> Callable:
    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["is_test"], pa.array(_left(batch, curves, width)[1])], names=["is_test", "off"])

    return errors


def run_monotone_additive_job(points: DataFrame, model_path: str, width: int = WIDTH, rounds: int = ROUNDS,
                              rows_per_chunk: int = ROWS_PER_CHUNK, longest: int = LONGEST_SENT) -> DataFrame:
    """Fit a sum of one non-decreasing curve for each feature by backfitting, and save it.

    ``points`` has ``label``, ``features`` and ``is_test``. In every round each
    curve in turn is fitted to what the others leave of the training labels. The
    saved table has ``feature_index, boundary, prediction`` for each knot. Returns
    one row for each round: ``round, n_train, n_test, mse_train, mse_test``.

    A fitted curve is level on long runs of features, so it has few knots however
    many points there are: tasks get the knots of all curves and read them at each
    point, and a fit moves one feature and one number of every training point. A
    curve of more than ``longest`` blocks is joined to the points instead, which are
    copied for that; only the latest copy is kept, and none in the end.
    """
    spark = points.sparkSession
    refuse_existing(spark, model_path)
    features = F.transform("features", lambda x: x + 0.0).alias("features")  # makes -0.0 the same as 0.0
    state = settled(points.select("label", features, "is_test"))
    train = state.where("NOT is_test")
    chunks = max(1, math.ceil(train.count() / rows_per_chunk))
    shares = [i / chunks for i in range(1, chunks)]
    values = train.select(*[F.col("features")[k].alias(f"x{k}") for k in range(width)])
    cuts = values.approxQuantile(values.columns, shares, 1 / (4 * chunks)) if shares else [[]] * width

    curves: Curves = {}
    joined: dict[int, DataFrame] = {}
    report = []
    work, copy = run_folder(spark, "additive-fit"), None
    for number in range(1, rounds + 1):
        for k in range(width):
            pool = _pooled(curves, width, k, np.unique(cuts[k]))
            pooled = state.where("NOT is_test").drop("is_test").mapInArrow(pool, "chunk int, x array<double>, w array<int>, wy array<double>")
            blocks = pooled.groupBy("chunk").applyInArrow(_blocks, "lo double, hi double, bw double, bs double").limit(longest + 1).toArrow()
            if not len(blocks):
                raise ValueError("cannot fit a monotone curve on an empty training set")
            if len(blocks) <= longest:
                curves[k] = _merged(blocks)
                joined.pop(k, None)
                state = state.drop(f"f{k}")
                continue
            rows = pooled.select(F.explode(F.arrays_zip("x", "w", "wy")).alias("at")).select(
                F.col("at.x").alias("feature"), (F.col("at.wy") / F.col("at.w")).alias("label"), F.col("at.w").alias("weight"))
            fit = settled(monotone_fit(rows))
            joined[k] = knots(fit)
            curves.pop(k, None)
            one = F.lit(0).alias("curve")
            scored = score_on_segments(state.drop(f"f{k}").select("*", one), segments_from_fit(fit).select("*", one), ["curve"],
                                       F.col("features")[k], out=f"f{k}")
            path = f"{work}/{number}-{k}"
            # A plain table and no checkpoint: those carry what the planner knew about their rows, which doubles with each join.
            state = write_new_table(scored.drop("curve"), path)
            if copy:
                remove_folder(spark, copy)
            copy = path
        off = state.mapInArrow(_errors(curves, width), "is_test boolean, off double")
        errors = {r["is_test"]: r for r in off.groupBy("is_test").agg(F.count("*").alias("n"), F.avg(F.col("off") * F.col("off")).alias("mse")).collect()}
        trained, tested = errors[False], errors.get(True, {"n": 0, "mse": None})
        report.append((number, trained["n"], tested["n"], trained["mse"], tested["mse"]))
    if copy:
        remove_folder(spark, copy)
    sent = [pa.table({"boundary": at, "prediction": value}).append_column("feature_index", pa.array([k] * len(at), pa.int32()))
            for k, (at, value) in curves.items()]
    saved = [spark.createDataFrame(pa.concat_tables(sent))] if sent else []
    saved += [curve.withColumn("feature_index", F.lit(k)) for k, curve in joined.items()]
    write_new_table(reduce(DataFrame.unionByName, saved).select("feature_index", "boundary", "prediction"), model_path)
    return spark.createDataFrame(report, "round int, n_train bigint, n_test bigint, mse_train double, mse_test double")


def monotone_additive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten curves together to the usable current points of all schemes, and report each round's error."""
    points = split_points(usable_current_points(spark, folder))
    return run_monotone_additive_job(points, f"{run_folder(spark, 'monotone-additive')}/curves")
