"""Weighted least-squares monotone fits (isotonic and antitonic) on Spark.

The fit minimises ``sum w_i (y_i - f(x_i))^2`` over non-decreasing ``f``
(non-increasing for ``increasing=False``, computed as minus the increasing
fit of the negated labels). It is exact and fully distributed:

1. Rows with the same (group, feature) are pooled to their total weight and
   weighted label sum. Pooling equal features first is exact, and it is a
   partial-plus-final hash aggregate, so a hot group is combined map-side.
   Features with no positive total weight drop out.
2. The distinct features are cut into contiguous chunks of bounded size along
   the feature axis (approximate quantile cut points, looked up by binary
   search in the JVM). Each (group, chunk) runs pool-adjacent-violators (PAV)
   in one task and yields blocks of increasing mean.
3. A block is *settled* when its mean is at least every block mean to its
   left and at most every block mean to its right; such a block is final and
   no pool ever crosses it. Only per-chunk first/last means are needed to
   decide this (a table of chunks, not of rows).
4. The unsettled blocks around each chunk boundary form independent runs; each
   run is pooled by PAV again. Runs of more than ``rows_per_chunk`` blocks are
   first split where their convex minorant takes on certain slopes (see
   ``hull``), so no task pools more than about that many.
5. Fitted values are joined back to the features by (group, chunk, block).

The output has one row per distinct feature with positive weight:
group columns, ``feature``, ``total_weight``, ``fitted`` and
``next_feature`` (the following fitted feature of the group, or null), which
lets callers form interpolation segments without a window over a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopekit.operators.hull import pool_long_runs
from slopekit.session import settled, small_side

ROWS_PER_CHUNK = 200_000
# Means closer than this share of their size differ by rounding only.
ROUNDING = 1e-12
# Pooling all neighbours at once pays while it removes at least this share of the blocks.
LEAST_POOLED = 0.05
_ALL = "_group"


def pav_blocks(w: np.ndarray, wy: np.ndarray):
    """PAV over elements in feature order.

    Returns ``(block_of_element, block_weight, block_wsum)``; block means
    ``wsum / weight`` increase by more than rounding.
    """
    first = np.arange(len(w))
    bw, bs = w.astype(np.float64), wy.astype(np.float64)
    # Neighbours that do not increase end up in one block, so whole runs of them are pooled at once.
    while len(bw) > 1:
        right = bs[1:] * bw[:-1]
        pooled = bs[:-1] * bw[1:] >= right - ROUNDING * np.abs(right)
        if not pooled.any():
            break
        if pooled.sum() < len(bw) * LEAST_POOLED:
            heads, bw, bs = _pool_in_order(bw, bs)
            first = first[heads]
            break
        heads = np.flatnonzero(np.r_[True, ~pooled])
        first, bw, bs = first[heads], np.add.reduceat(bw, heads), np.add.reduceat(bs, heads)
    block_of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(w)]))
    return block_of, bw, bs


def _pool_in_order(w: np.ndarray, wy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pool one element after the other, in linear time; returns each block's first element, weight and sum."""
    heads: list[int] = []
    bw: list[float] = []
    bs: list[float] = []
    for head, (cw, cs) in enumerate(zip(w.tolist(), wy.tolist(), strict=True)):
        while bw and bs[-1] * cw >= cs * bw[-1] - ROUNDING * abs(cs * bw[-1]):
            cw += bw.pop()
            cs += bs.pop()
            head = heads.pop()
        heads.append(head)
        bw.append(cw)
        bs.append(cs)
    return np.array(heads), np.array(bw), np.array(bs)


def _chunk_column(stats: DataFrame, feature: str, n: int, rows_per_chunk: int) -> tuple[DataFrame, bool]:
    """Add ``_chunk``; the flag says whether there is more than one chunk."""
    chunks = max(1, math.ceil(n / rows_per_chunk))
    if chunks == 1:
        return stats.withColumn("_chunk", F.lit(0).cast("int")), False
    probs = [i / chunks for i in range(1, chunks)]
    cuts = sorted(set(stats.approxQuantile(feature, probs, 1.0 / (4 * chunks))))
    splits = [-math.inf] + cuts + [math.inf]
    splits = [s for i, s in enumerate(splits) if i == 0 or s > splits[i - 1]]
    if len(splits) < 3:
        return stats.withColumn("_chunk", F.lit(0).cast("int")), False
    # Bucket i holds [splits[i], splits[i+1]); the lookup is a binary search.
    b = Bucketizer(splits=splits, inputCol=feature, outputCol="_chunkd")
    return b.transform(stats).withColumn("_chunk", F.col("_chunkd").cast("int")).drop("_chunkd"), True


def monotone_fit(df: DataFrame, feature: str = "feature", label: str = "label", weight: str | None = "weight",
                 groups: Sequence[str] = (), increasing: bool = True,
                 rows_per_chunk: int = ROWS_PER_CHUNK, require_rows: bool = False) -> DataFrame:
    """Fit per group; see the module docstring for the output columns.

    With ``require_rows`` an input without any positive weight is an error
    (a job that must score held-out rows needs a curve); otherwise the result
    is simply empty.
    """
    gcols = list(groups) if groups else [_ALL]
    src = df if groups else df.withColumn(_ALL, F.lit(0))
    sign = 1.0 if increasing else -1.0
    w = F.col(weight) if weight else F.lit(1.0)
    stats = (
        src.groupBy(*gcols, F.col(feature).alias("feature"))
        .agg(F.sum(w).alias("tw"), F.sum(w * F.col(label) * F.lit(sign)).alias("twy"))
        .filter(F.col("tw") > 0)
    )
    stats = settled(stats)
    # Chunks bound what a task gets of one group, so their number follows the largest group.
    n = stats.groupBy(*gcols).count().agg(F.max("count")).first()[0] or 0
    if require_rows and n == 0:
        raise ValueError("cannot fit a monotone curve on an empty training set")
    stats, several = _chunk_column(stats, "feature", n, rows_per_chunk)

    gfields = [f for f in stats.schema.fields if f.name in gcols]
    local_schema = T.StructType(
        gfields
        + [
            T.StructField("_chunk", T.IntegerType()),
            T.StructField("feature", T.DoubleType()),
            T.StructField("tw", T.DoubleType()),
            T.StructField("_blk", T.LongType()),
            T.StructField("_bw", T.DoubleType()),
            T.StructField("_bs", T.DoubleType()),
            T.StructField("_head", T.BooleanType()),
            T.StructField("_next", T.DoubleType()),
        ]
    )

    def local_pav(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("feature", kind="mergesort").reset_index(drop=True)
        blk, bw, bs = pav_blocks(pdf["tw"].to_numpy(), pdf["twy"].to_numpy())
        head = np.ones(len(pdf), dtype=bool)
        head[1:] = blk[1:] != blk[:-1]
        out = pdf[gcols + ["_chunk", "feature", "tw"]].copy()
        out["_blk"] = blk
        out["_bw"] = bw[blk]
        out["_bs"] = bs[blk]
        out["_head"] = head
        out["_next"] = pdf["feature"].shift(-1)
        return out

    local = (
        stats.select(*gcols, "_chunk", "feature", "tw", "twy")
        .groupBy(*gcols, "_chunk")
        .applyInPandas(local_pav, local_schema)
        # One row per distinct feature: small next to the input, and read
        # several times below (segments, summaries, joins).
        .transform(settled)
    )
    if not several:
        # One chunk per group: the local pools are already the final ones.
        fitted = local.select(*gcols, "feature", F.col("tw").alias("total_weight"),
                              (F.col("_bs") / F.col("_bw") * F.lit(sign)).alias("fitted"),
                              F.col("_next").alias("next_feature"))
        return fitted.drop(_ALL) if not groups else fitted

    blocks = local.filter("_head").select(
        *gcols, "_chunk", "_blk", "_bw", "_bs", F.col("feature").alias("_lo"),
        (F.col("_bs") / F.col("_bw")).alias("_mean"),
    )
    chunk_w = Window.partitionBy(*gcols).orderBy("_chunk")
    chunks = (
        blocks.groupBy(*gcols, "_chunk")
        .agg(F.min("_mean").alias("_first"), F.max("_mean").alias("_last"), F.min("_lo").alias("_x0"))
        .withColumn("_L", F.max("_last").over(chunk_w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_R", F.min("_first").over(chunk_w.rowsBetween(1, Window.unboundedFollowing)))
        .withColumn("_next_chunk_x", F.lead("_x0").over(chunk_w))
        .select(*gcols, "_chunk", "_L", "_R", "_next_chunk_x")
    )
    chunks = small_side(chunks)
    flagged = blocks.join(chunks, [*gcols, "_chunk"]).withColumn(
        "_settled",
        (F.col("_L").isNull() | (F.col("_mean") >= F.col("_L")))
        & (F.col("_R").isNull() | (F.col("_mean") <= F.col("_R"))),
    ).withColumn("_prefix", F.col("_L").isNotNull() & (F.col("_mean") < F.col("_L")))

    runs = (
        flagged.groupBy(*gcols, "_chunk")
        .agg(F.max(F.col("_settled").cast("int")).alias("_has"))
        .withColumn("_before", F.coalesce(
            F.sum("_has").over(chunk_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_upto", F.col("_before") + F.col("_has"))
        .select(*gcols, "_chunk", "_before", "_upto")
    )
    keyed = flagged.join(small_side(runs), [*gcols, "_chunk"]).withColumn(
        "_run", F.when(F.col("_prefix"), F.col("_before")).otherwise(F.col("_upto"))
    )

    merge_schema = T.StructType(gfields + [
        T.StructField("_chunk", T.IntegerType()),
        T.StructField("_blk", T.LongType()),
        T.StructField("_value", T.DoubleType()),
    ])

    def merge_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_chunk", "_blk"], kind="mergesort").reset_index(drop=True)
        blk, bw, bs = pav_blocks(pdf["_bw"].to_numpy(), pdf["_bs"].to_numpy())
        out = pdf[gcols + ["_chunk", "_blk"]].copy()
        out["_value"] = (bs / bw)[blk]
        return out

    unsettled = keyed.filter(~F.col("_settled")).select(*gcols, "_chunk", "_blk", "_bw", "_bs", "_mean", "_run")
    sizes = unsettled.groupBy(*gcols, "_run").agg(F.count("*").alias("_n"))
    long_runs = settled(sizes.filter(F.col("_n") > rows_per_chunk).drop("_n").withColumn("_name", F.monotonically_increasing_id()))
    values = keyed.filter("_settled").select(*gcols, "_chunk", "_blk", F.col("_mean").alias("_value"))
    short = unsettled
    if not long_runs.isEmpty():
        run = [*gcols, "_run"]
        short = unsettled.join(long_runs, run, "left_anti")
        long = unsettled.join(long_runs, run).withColumn("_run", F.col("_name").cast("string"))
        pooled = pool_long_runs(long.select("_run", "_chunk", "_blk", "_bw", "_bs", "_mean"), pav_blocks, rows_per_chunk)
        names = long_runs.select(*gcols, F.col("_name").cast("string").alias("_run"))
        values = values.unionByName(pooled.join(names, "_run").select(*gcols, "_chunk", "_blk", "_value"))
    values = values.unionByName(short.groupBy(*gcols, "_run").applyInPandas(merge_run, merge_schema))

    fitted = (
        local.join(values, [*gcols, "_chunk", "_blk"])
        .join(chunks.select(*gcols, "_chunk", "_next_chunk_x"), [*gcols, "_chunk"])
        .select(
            *gcols,
            "feature",
            F.col("tw").alias("total_weight"),
            (F.col("_value") * F.lit(sign)).alias("fitted"),
            F.coalesce(F.col("_next"), F.col("_next_chunk_x")).alias("next_feature"),
        )
    )
    if not groups:
        fitted = fitted.drop(_ALL)
    return fitted


def knots(fitted: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compact knot list: both ends of every maximal run of equal fitted value.

    In a monotone fit equal values form one contiguous run, so grouping by
    the fitted value finds the runs without ordering a whole group.
    """
    runs = fitted.groupBy(*groups, "fitted").agg(F.min("feature").alias("_lo"), F.max("feature").alias("_hi"))
    return runs.select(
        *groups,
        F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("boundary"),
        F.col("fitted").alias("prediction"),
    )


def segments_from_fit(fitted: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Interpolation segments of a fitted curve, few however many features were fitted.

    Every maximal run of equal fitted values is one level segment, and a sloped
    one leads from its last feature to the first of the next run (an equi-join
    on the group and that feature). A curve of one feature is a one-point segment.
    """
    g = list(groups)
    last = F.max_by(F.struct("next_feature"), "feature")["next_feature"]
    runs = settled(fitted.groupBy(*g, F.col("fitted").alias("p_lo")).agg(
        F.min("feature").alias("_lo"), F.max("feature").alias("_hi"), last.alias("_next")))
    right = runs.select(*g, F.col("_lo").alias("_next"), F.col("p_lo").alias("p_hi"))
    slopes = runs.join(right, [*g, "_next"]).select(*g, F.col("_hi").alias("lo"), F.col("_next").alias("hi"), "p_lo", "p_hi")
    level = runs.where((F.col("_lo") < F.col("_hi")) | F.col("_next").isNull())
    return slopes.unionByName(level.select(*g, F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), "p_lo", F.col("p_lo").alias("p_hi")))
