"""Scoring rows on piecewise-linear monotone curves (interval lookup join).

A curve is a table of segments ``(groups..., lo, hi, p_lo, p_hi)`` between
consecutive knots. A point ``x`` is clamped into ``[first knot, last knot]``;
on a knot it gets the knot's value, between two knots

    p_lo + (p_hi - p_lo) * (x - lo) / (hi - lo)

and outside the knots the nearest end value.

Finding the segment of each row is an equi-join, not a range join. Quantiles
of the knots cut every curve into cells with about equally many segments; each
cell's span is cut into as many equal-width buckets as it has segments. A
segment is listed under the buckets it overlaps, and a row looks up the bucket
of its clamped ``x``. However unevenly the knots lie, a bucket holds at most
one cell's segments. Both sides are keyed by (group, cell, bucket), so the
join is a broadcast hash join when the segment table is small and a shuffle
join (split by adaptive execution if a bucket is hot) when it is not. A row
meets only the few segments of its own bucket.

The number of cells is fixed, so beyond ``LONGEST_IN_CELLS`` segments a curve is
not looked up but merged: rows and segments are sorted together by ``x``, and every
row takes the last segment that starts before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopekit.operators.running import running_max
from slopekit.session import small_side

# Cells of a curve; a power of two.
CELLS = 256
LONGEST_IN_CELLS = 1 << 20


def _bucket(v: Column) -> Column:
    raw = F.floor((v - F.col("_b0")) / F.col("_width"))
    return F.when(F.col("_width") > 0, F.least(F.greatest(raw, F.lit(0)), F.col("_nseg") - 1)).otherwise(
        F.lit(0)
    ).cast("long")


def _cell(v: Column) -> Column:
    """How many of the curve's cuts lie at or below ``v``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(CELLS.bit_length() - 1))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= v, at + step).otherwise(at))


def _between(x: str, lo: str, hi: str, p_lo: str, p_hi: str) -> Column:
    """The value at ``x`` on a segment."""
    x, lo, hi, p_lo, p_hi = map(F.col, (x, lo, hi, p_lo, p_hi))
    return F.when(x == lo, p_lo).when(x == hi, p_hi).otherwise(p_lo + (p_hi - p_lo) * (x - lo) / (hi - lo))


def _score_merged(rows: DataFrame, segments: DataFrame, groups: Sequence[str], clamped: Column, out: str) -> DataFrame:
    """Score rows, whose ``clamped`` x lies on their curve, on the last segment that starts at or before it."""
    segment = F.struct("lo", "hi", "p_lo", "p_hi")
    placed = rows.select(*groups, clamped.alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = placed.unionByName(segments.select(*groups, F.col("lo").alias("_at"), segment.alias("_starts")), allowMissingColumns=True)
    last = running_max(both, list(groups), ["_at"], {"_on": F.col("_starts")}).where("_row IS NOT NULL")
    value = _between("_at", "_on.lo", "_on.hi", "_on.p_lo", "_on.p_hi")
    return last.select("_row.*", value.alias(out))


def score_on_segments(rows: DataFrame, segments: DataFrame, groups: Sequence[str], x: str | Column,
                      out: str = "prediction", longest: int = LONGEST_IN_CELLS) -> DataFrame:
    """Add ``out`` to every row whose group has a curve (inner join)."""
    g = list(groups)
    xcol = F.col(x) if isinstance(x, str) else x
    shares = [i / CELLS for i in range(1, CELLS)]
    curves = small_side(segments.groupBy(*g).agg(
        F.min("lo").alias("_c0"), F.max("hi").alias("_c1"), F.percentile_approx("lo", shares, 4 * CELLS).alias("_cuts"),
        F.count("*").alias("_n")))
    if (curves.agg(F.max("_n")).first()[0] or 0) > longest:
        on_curve = rows.join(curves.select(*g, "_c0", "_c1"), g)
        clamped = F.least(F.greatest(xcol, F.col("_c0")), F.col("_c1"))
        return _score_merged(on_curve, segments, g, clamped, out).drop("_c0", "_c1")
    curves = curves.drop("_n")

    listed = (
        segments.join(curves, g)
        .filter((F.col("lo") < F.col("hi")) | (F.col("_c0") == F.col("_c1")))
        .withColumn("_cell", F.explode(F.sequence(_cell(F.col("lo")), _cell(F.col("hi")))))
        .select(*g, "_cell", "lo", "hi", "p_lo", "p_hi")
    )
    cells = small_side(listed.groupBy(*g, "_cell").agg(
        F.min("lo").alias("_b0"), F.max("hi").alias("_b1"), F.count(F.lit(1)).alias("_nseg"),
    ).withColumn("_width", (F.col("_b1") - F.col("_b0")) / F.col("_nseg")))
    seg = small_side(
        listed.join(cells, [*g, "_cell"])
        .withColumn("_bk", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi")))))
        .select(*g, "_cell", "_bk", "lo", "hi", "p_lo", "p_hi")
    )

    placed = (
        rows.join(curves, g)
        .withColumn("_xc", F.least(F.greatest(xcol, F.col("_c0")), F.col("_c1")))
        .withColumn("_cell", _cell(F.col("_xc")))
        .drop("_cuts")
        .join(cells, [*g, "_cell"])
        .withColumn("_bk", _bucket(F.col("_xc")))
    )
    hit = (F.col("_xc") >= F.col("lo")) & ((F.col("_xc") < F.col("hi")) | (F.col("hi") == F.col("_c1")))
    pred = _between("_xc", "lo", "hi", "p_lo", "p_hi")
    drop = ["_c0", "_c1", "_cell", "_b0", "_b1", "_nseg", "_width", "_xc", "_bk", "lo", "hi", "p_lo", "p_hi"]
    return placed.join(seg, [*g, "_cell", "_bk"]).filter(hit).withColumn(out, pred).drop(*drop)


def segments_from_knots(knots: DataFrame, groups: Sequence[str], boundary: str = "boundary",
                        prediction: str = "prediction") -> DataFrame:
    """Segments of stored knot lists (a few dozen knots per model).

    Orders knots with a window per model; meant for catalog tables whose knot
    count per model is small and fixed, not for fitted curves (use
    ``isotonic.segments_from_fit`` there).
    """
    w = Window.partitionBy(*groups).orderBy(boundary)
    return knots.select(
        *groups,
        F.col(boundary).alias("lo"),
        F.coalesce(F.lead(boundary).over(w), F.col(boundary)).alias("hi"),
        F.col(prediction).alias("p_lo"),
        F.coalesce(F.lead(prediction).over(w), F.col(prediction)).alias("p_hi"),
    )
