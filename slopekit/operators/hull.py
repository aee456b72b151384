"""Pooling of violators for runs of blocks that are too long for one task.

Blocks come in chunks; within a chunk their means increase. The final values are
the slopes of the greatest convex minorant of the cumulative sums. For any slope
t, the minorant touches the sums where ``sum - t * weight`` is least, and every
chunk finds its own least value by itself, so one row for each chunk and slope
tells where that point lies. It splits the run: what is left of it ends up below
t, what is right of it above. Between two such points, a chunk's blocks below the
lower slope end up in one pool, as do those above the upper one, so they count as
one block each. Splitting at quantiles of the means therefore leaves parts with
few blocks, each pooled by one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.session import settled

#: How many parts a run is split into at a time.
PARTS = 32
# Slopes lie at this share of the way between two quantiles, where no pool's mean is likely to be.
_BETWEEN = 0.3819660112501051
_INF = float("inf")


def pool_long_runs(blocks: DataFrame, pool: Callable, most: int) -> DataFrame:
    """Final mean of each block of some runs.

    ``blocks`` has ``_run`` (string), ``_chunk``, ``_blk``, ``_bw``, ``_bs`` and
    ``_mean``: a block's run, its place, weight, weighted sum and mean. ``pool``
    pools arrays of weights and sums and returns each element's pool and the
    pools' weights and sums. A task gets at most about ``most`` blocks, and two
    more for each chunk of the run. Returns ``_run, _chunk, _blk, _value``, with
    the runs' names as they were.
    """
    parts = settled(blocks.select("*", F.col("_run").alias("_part"), F.lit(-_INF).alias("_lo"), F.lit(_INF).alias("_hi")))
    inside = F.col("_mean").between(F.col("_lo"), F.col("_hi"))
    unsplit = None
    while True:
        shares = [i / PARTS for i in range(PARTS + 1)]
        quantiles = F.percentile_approx("_mean", shares, 100 * PARTS).alias("_q")
        slopes = settled(parts.where(inside).groupBy("_part").agg(quantiles, F.count("*").alias("n")).where(F.col("n") > most))
        left = slopes.agg(F.sum("n")).first()[0]
        if left is None or left == unsplit:  # only blocks of equal mean are left together, at most one for each chunk
            break
        unsplit = left
        parts = settled(_split(parts, slopes.select("_part", "_q")))
    place = F.when(F.col("_mean") < F.col("_lo"), F.lit(-1)).when(F.col("_mean") > F.col("_hi"), F.lit(np.iinfo(np.int64).max))
    parts = parts.withColumn("_place", place.otherwise(F.col("_blk")).cast("long"))
    elements = parts.groupBy("_part", "_chunk", "_place").agg(
        F.sum("_bw").alias("_bw"), F.sum("_bs").alias("_bs"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )

    def pooled(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_chunk", "_place"])
        element, weight, total = pool(part["_bw"].to_numpy(), part["_bs"].to_numpy())
        value = (total / weight)[element].clip(part["_lo"].iloc[0], part["_hi"].iloc[0])
        return part[["_part", "_chunk", "_place"]].assign(_value=value)

    values = elements.groupBy("_part").applyInPandas(pooled, "_part string, _chunk int, _place long, _value double")
    return parts.join(values, ["_part", "_chunk", "_place"]).select("_run", "_chunk", "_blk", "_value")


def _slopes(quantiles: np.ndarray) -> np.ndarray:
    known = np.unique(quantiles)
    return known[:-1] + np.diff(known) * _BETWEEN


def _split(parts: DataFrame, slopes: DataFrame) -> DataFrame:
    """Split the parts that have quantiles where the minorant touches their slopes."""

    def least(chunk: pd.DataFrame, quantiles: pd.DataFrame) -> pd.DataFrame:
        """The chunk's least value of sum - t * weight for each slope t, and its value at the chunk's end."""
        chunk = chunk.sort_values("_blk")
        t = _slopes(quantiles["_q"].iloc[0])
        weights, sums = (np.r_[0.0, chunk[c].to_numpy().cumsum()] for c in ("_bw", "_bs"))
        at = np.searchsorted(chunk["_mean"].to_numpy(), t)
        return pd.DataFrame({
            "_part": chunk["_part"].iloc[:1].array, "_chunk": chunk["_chunk"].iloc[:1].array, "_t": [t],
            "_least": [sums[at] - t * weights[at]], "_end": [sums[-1] - t * weights[-1]],
        })

    def touching(part: pd.DataFrame) -> pd.DataFrame:
        """For each slope, the chunk in which the minorant touches it."""
        part = part.sort_values("_chunk")
        ends, lows = np.stack(part["_end"].tolist()), np.stack(part["_least"].tolist())
        chunk = part["_chunk"].to_numpy()[(ends.cumsum(axis=0) - ends + lows).argmin(axis=0)]
        return pd.DataFrame({"_part": part["_part"].iloc[:1].array, "_t": part["_t"].iloc[:1].array, "_c": [np.maximum.accumulate(chunk)]})

    place = ["_part", "_chunk"]
    asked = parts.select(place).distinct().join(slopes, "_part").select(F.col("_part").alias("_p"), F.col("_chunk").alias("_c"), "_q")
    blocks = parts.join(slopes.select("_part"), "_part", "left_semi").select(*place, "_blk", "_bw", "_bs", "_mean")
    ends = blocks.groupBy(place).cogroup(asked.groupBy("_p", "_c")).applyInPandas(
        least, "_part string, _chunk int, _t array<double>, _least array<double>, _end array<double>"
    )
    cuts = ends.groupBy("_part").applyInPandas(touching, "_part string, _t array<double>, _c array<int>")
    points = F.arrays_zip("_t", "_c")
    passed = F.size(F.filter(points, lambda p: (F.col("_chunk") > p["_c"]) | ((F.col("_chunk") == p["_c"]) & (F.col("_mean") >= p["_t"]))))
    placed = parts.join(cuts, "_part", "left").withColumn("_k", F.when(F.size("_t") > 0, passed))
    before, after = F.get("_t", F.col("_k") - 1), F.get("_t", F.col("_k"))
    return placed.select(
        "_run", "_chunk", "_blk", "_bw", "_bs", "_mean", F.concat_ws("/", "_part", "_k").alias("_part"),
        F.coalesce(before, "_lo").alias("_lo"), F.coalesce(after, "_hi").alias("_hi"),
    )
