"""Running totals and maxima against plain loops, with one group in many ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from slopekit.operators.running import running_max, running_sum


def test_running_totals_of_a_hot_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), rng.randrange(60), i, rng.choice([None, 1, 2, 5])) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, row int, v int")
    sums = {r["row"]: r["total"] for r in running_sum(df, ["g"], ["o"], {"total": F.col("v")}).collect()}
    tops = {r["row"]: r["top"] for r in running_max(df, ["g"], ["o"], {"top": F.struct("o", "row")}).collect()}
    for g, o, row, _ in rows:
        upto = [r for r in rows if r[0] == g and r[1] <= o]
        assert sums[row] == sum(r[3] or 0 for r in upto)
        assert tuple(tops[row]) == max((r[1], r[2]) for r in upto)
    assert running_sum(df.limit(0), ["g"], ["o"], {"total": F.col("v")}).count() == 0
