"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a target number of words and a schedule that says how its
share changes over the training run. The integral of the schedule tells how
many of the source's words are due by each moment; its inverse gives each
document, by the words of its source that come before it, its moment in the run.
What is due by the end is taken, and sorting by moment makes the training order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cells of a source's shuffled order whose sizes are summed before documents are placed.
CELLS = 1024

Schedule = Sequence[tuple[float, float]]
#: Heavily weighted sources fade towards the end, lightly weighted ones come in.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 1.2), (0.7, 1.0), (1.0, 0.6)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.6), (0.5, 1.0), (1.0, 1.6)),
)


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, limit: float
) -> dict[str | None, float]:
    """Words each source gives: ``share`` times all words by weight, at most ``limit`` times its own.

    Sources take the weights in turn, in code point order, null last. What a
    source can't give is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    open_, left = set(names), share * sum(sizes.values())
    while open_:
        whole = sum(weight[s] for s in open_)
        fair = {s: left * weight[s] / whole for s in names if s in open_}
        full = [s for s in fair if fair[s] > limit * sizes[s]]
        if not full:
            return target | fair
        for s in full:
            target[s] = limit * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def moment(done: Column, schedule: Schedule) -> Column:
    """The time between 0 and 1 by which the share ``done`` of a source's words is due; null if it never is.

    The schedule's rates are joined by straight lines; the words due by a
    moment are their integral, and this is its inverse.
    """
    areas = _areas(schedule)
    whole, before, found = sum(areas), 0.0, None
    for (t0, r0), (t1, r1), area in zip(schedule, schedule[1:], areas, strict=False):
        due = F.greatest(done * whole - before, F.lit(0.0))
        slope = (r1 - r0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(r0 * r0) + 2 * slope * due, F.lit(0.0)))
        step = F.when(due > 0, 2 * due / (r0 + root)).otherwise(0.0)
        at = F.least(t0 + step, F.lit(t1))
        before += area
        found = F.when(done * whole <= before, at) if found is None else found.when(done * whole <= before, at)
    return F.when(done < 1, found.otherwise(schedule[-1][0]))


def due_share(time: Column, schedule: Schedule) -> Column:
    """The share of a source's words that its schedule makes due by ``time``."""
    areas = _areas(schedule)
    parts = []
    for (t0, r0), (t1, r1) in zip(schedule, schedule[1:], strict=False):
        into = F.least(F.greatest(time - t0, F.lit(0.0)), F.lit(t1 - t0))
        parts.append(into * (r0 + into * ((r1 - r0) / (t1 - t0) / 2)))
    return sum(parts[1:], parts[0]) / sum(areas)


def _areas(schedule: Schedule) -> list[float]:
    return [(t1 - t0) * (r0 + r1) / 2 for (t0, r0), (t1, r1) in zip(schedule, schedule[1:], strict=False)]


def _middle_due(schedule: Schedule) -> Callable[[Column], Column]:
    """When the middle of a document is due that ``at`` words of its source come before."""

    return lambda at: moment(F.try_divide(at + F.col("size") / 2, F.col("target")), schedule)


def mix_sources(
    df: DataFrame,
    key: str,
    source: str,
    size: str,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    schedules: Sequence[Schedule] = SCHEDULES,
) -> DataFrame:
    """Plan how often and when each document is trained on.

    A source's documents are passed over in the order of a hash of ``key``, up to
    ``ceil(limit)`` times, and reruns agree. The source's schedule gives each pass
    over a document the moment when its middle word is due; the document is taken,
    whole, for each such moment within the run. Only one row per source reaches
    the driver; running sums are taken over cells of the shuffled order, so a
    source may hold any share of the rows. Null sizes count as 0, a null
    source is a source of its own, and documents without words are taken never.

    Returns ``key, size, source_size, target, taken, positions``. ``positions`` has
    one number between 0 and 1 for each time the document is taken: the share of
    the whole run's words that the schedules of all sources make due before it.
    """
    rows = df.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    ).withColumn("h", F.xxhash64("key", "size"))
    rows = rows.withColumn("cell", F.pmod("h", F.lit(CELLS)))
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes, weights, share, limit)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan = df.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s]), i % len(weights)) for i, s in enumerate(names)],
        T.StructType([
            T.StructField("source", df.schema[source].dataType),
            T.StructField("source_size", T.LongType()),
            T.StructField("target", T.DoubleType()),
            T.StructField("kind", T.IntegerType()),
        ]),
    )
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("n"))
    cells = cells.select(
        F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inner = Window.partitionBy("source", "cell").orderBy("h", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("upto", F.sum("size").over(inner))
        .join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
        .drop("s", "c")
        .join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    )
    passes = F.transform(F.sequence(F.lit(0), F.lit(int(-(-limit // 1)) - 1)), lambda p: F.col("start") + p * F.col("source_size"))
    times = None
    for kind in range(len(weights)):
        due = F.transform(passes, _middle_due(schedules[kind % len(schedules)]))
        times = F.when(F.col("kind") == kind, due) if times is None else times.when(F.col("kind") == kind, due)
    placed = placed.withColumn("times", F.when(F.col("size") > 0, F.filter(times, lambda t: t.isNotNull())).otherwise(F.array().cast("array<double>")))
    shares = [sum(targets[s] for s in names[i :: len(weights)]) / (sum(targets.values()) or 1) for i in range(len(weights))]

    def progress(time: Column) -> Column:
        parts = [share * due_share(time, schedules[i % len(schedules)]) for i, share in enumerate(shares)]
        return F.least(sum(parts[1:], parts[0]), F.lit(1.0))

    return placed.select(
        F.col("key").alias(key), "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"),
        F.transform("times", progress).alias("positions"),
    )
