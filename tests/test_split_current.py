"""Hash splits and latest-delivery merges: laws that must hold at any scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from slopekit.functions.split import hash_bucket, is_test
from slopekit.operators.current import latest_by_key, merge_latest


def test_bucket_matches_definition(spark):
    import hashlib

    got = spark.range(5).select("id", hash_bucket("id").alias("b")).collect()
    for r in got:
        h = hashlib.md5(f"42:{r['id']}".encode()).hexdigest()[:8]
        assert r["b"] == int(h, 16) / 2 ** 32


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumn("t", is_test(hash_bucket("id")))
    a = {r["id"] for r in df.coalesce(1).filter("t").collect()}
    b = {r["id"] for r in df.repartition(9).filter("t").collect()}
    assert a == b and 100 < len(a) < 300


def test_null_key_lands_in_training(spark):
    df = spark.createDataFrame([(None,), (1,)], "k bigint")
    assert df.filter(is_test(hash_bucket("k"))).filter(F.col("k").isNull()).count() == 0


def test_latest_wins_and_merge_is_idempotent(spark):
    rows = [(1, 10, "2025-01-01", "a"), (1, 11, "2025-01-03", "b"), (1, 12, "2025-01-03", "c"),
            (2, 20, "2025-01-02", "d"), (2, 21, "2025-01-01", "late")]
    df = spark.createDataFrame(rows, "key int, record_id int, ts string, v string")
    once = latest_by_key(df, "key", ["ts", "record_id"])
    assert sorted((r["key"], r["v"]) for r in once.collect()) == [(1, "c"), (2, "d")]
    again = merge_latest(once, df, "key", ["ts", "record_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    late_first = merge_latest(df.filter("v = 'late'"), df.filter("v != 'late'"), "key", ["ts", "record_id"])
    assert sorted(map(tuple, late_first.collect())) == sorted(map(tuple, once.collect()))
