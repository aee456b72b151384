"""Running totals and maxima over groups of any size.

A window function sorts a whole group in one task. Here the rows are dealt to
ranges of (group, order), so a large group spans many tasks; each task runs
over its own rows, and only one row for each group and range is carried on to
the ranges after it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopekit.session import settled


def running_sum(df: DataFrame, groups: list[str], order: list[str], columns: dict[str, Column]) -> DataFrame:
    """Add to each row, by name, the sums of ``columns`` over its group's rows up to it in ``order``.

    Rows that tie in ``order`` all count. Null groups are groups of their own,
    nulls come first in the order, and null values count as 0.
    """
    values = {name: F.coalesce(value, F.lit(0)) for name, value in columns.items()}
    return _running(df, groups, order, values, F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)


def running_max(df: DataFrame, groups: list[str], order: list[str], columns: dict[str, Column]) -> DataFrame:
    """Like ``running_sum`` with the greatest value; it is null while there are only nulls."""
    return _running(df, groups, order, columns, F.max, F.greatest)


def _running(
    df: DataFrame, groups: list[str], order: list[str], columns: dict[str, Column], fold: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    valued = df.select("*", *[value.alias(f"_{name}") for name, value in columns.items()])
    dealt = settled(valued.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range", *groups).orderBy(*order)
    own = dealt.select(*df.columns, "_range", *[fold(F.col(f"_{name}")).over(inside).alias(f"_{name}") for name in columns])

    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.groupBy("_range", *groups).agg(*[fold(F.col(f"_{name}")).alias(f"_{name}") for name in columns])
    carried = ends.select(
        F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        *[fold(F.col(f"_{name}")).over(earlier).alias(f"_before_{name}") for name in columns],
    ).where(reduce(Column.__or__, [F.col(f"_before_{name}").isNotNull() for name in columns]))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    joined = own.join(carried, reduce(Column.__and__, same, F.col("_range") == F.col("_r")), "left")
    return joined.select(*df.columns, *[combine(F.col(f"_before_{name}"), F.col(f"_{name}")).alias(name) for name in columns])
