"""Text parsers: every accepted form, every rejection, and full coverage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slopekit.functions.parse import with_parsed_observations, with_parsed_points


def _points(spark, lines, width):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return {r["value"]: (r["label"], r["features"], r["reason"]) for r in with_parsed_points(df, width=width).collect()}


def test_point_forms(spark):
    got = _points(spark, ["(1.0,[2.0,3.0])", "(1.0, [2.0, 3.0])", "1.0,2.0 3.0"], 2)
    for label, feats, reason in got.values():
        assert reason is None and label == 1.0 and feats == [2.0, 3.0]


def test_sparse_expands_zero_based(spark):
    got = _points(spark, ["(1.0,(3,[0,2],[4.0,5.0]))", "(2,(3,[],[]))", "(1.0, (3, [2, 0], [5.0, 4.0]))"], 3)
    assert got["(1.0,(3,[0,2],[4.0,5.0]))"][1] == [4.0, 0.0, 5.0]
    assert got["(2,(3,[],[]))"][1] == [0.0, 0.0, 0.0]
    assert got["(1.0, (3, [2, 0], [5.0, 4.0]))"][1] == [4.0, 0.0, 5.0]


def test_point_rejections(spark):
    bad = ["1 1:2.0", "(1.0,[a])", "", "   ", "(1.0,(2,[5],[4.0]))", "(1.0,(2,[0,0],[1,2]))",
           "(1.0,(2,[0],[1,2]))", "(NaN,[1.0,2.0])", "(1.0,[Infinity,2.0])", "(1e999,[1.0,2.0])",
           "(1.0,[1.0,2.0,3.0])", "(1.0,[1.0])", "(1.0,[1.0,2.0]", "1.0,2.0  3.0", "1.0, 2.0 3.0",
           "label,features", "(1.0,  [1.0,2.0])", "(1.0,[1.0,,2.0])", "(1.0,(2.0,[0],[1]))"]
    got = _points(spark, bad, 2)
    for v in bad:
        label, feats, reason = got[v]
        assert reason is not None and label is None and feats is None, v


def test_long_line_does_not_overflow(spark):
    # Made-up line with thousands of features, like the occasional corrupt landing.
    long_line = "(1.0,[" + ",".join(["0.5"] * 5000) + "])"
    got = _points(spark, [long_line], 10)
    assert got[long_line][2] == "expected 10 features, found 5000"


def test_observation_fixture(spark):
    lines = ["0.5,2", "0.5,2,7", "0.5,2,", "0.5,2,,", " 0.5 , 2 ", "0.5,2,abc", "0.5", "label,feature", "",
             "0.4,,0.7", "NaN,1", "1,Infinity", ",,,"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["value"]: r for r in with_parsed_observations(df).collect()}
    for ok in lines[:5]:
        r = got[ok]
        assert (r["label"], r["feature"], r["weight"], r["reason"]) == (0.5, 2.0, 1.0, None), ok
    for bad in lines[5:]:
        assert got[bad]["reason"] is not None and got[bad]["label"] is None, bad


def test_valid_and_rejected_cover_every_line(spark, sf001):
    from slopekit.plans.inputs import parsed_point_lines
    from slopekit.sources.tables import read_table

    total = read_table(spark, sf001, "point_lines").count()
    p = parsed_point_lines(spark, sf001)
    good = p.filter(F.col("reason").isNull()).count()
    bad = p.filter(F.col("reason").isNotNull()).count()
    assert good + bad == total and bad > 0


def test_odd_tables_parse(spark, data_root):
    import os

    from slopekit.plans.inputs import parsed_observation_lines, parsed_point_lines

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set next to the scale factors")
    p = parsed_point_lines(spark, odd)
    o = parsed_observation_lines(spark, odd)
    assert p.filter(F.col("reason").isNull() & (F.size("features") != 10)).count() == 0
    assert o.filter(F.col("reason").isNull() & F.col("label").isNull()).count() == 0
