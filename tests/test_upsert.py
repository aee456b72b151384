"""The upserted table after late, repeated and replayed batches."""

from __future__ import annotations

import os
import random

from slopekit.streaming.ingest import read_upserted, upsert_batch

SCHEMA = "k bigint, at int, id int, v string"


def test_batches_rewrite_only_their_buckets(spark, scratch_dir):
    rng = random.Random(3)
    target = os.path.join(scratch_dir, "table")
    merge = upsert_batch(target, "k", ["at", "id"], buckets=8)
    assert read_upserted(spark, target, SCHEMA).count() == 0
    rows = [(rng.choice([None, *range(40)]), rng.randrange(5), i, f"v{i}") for i in range(200)]
    rng.shuffle(rows)
    batches = [rows[:120], rows[120:198], [], rows[198:199], rows[199:], rows[:50]]
    for number, batch in enumerate(batches):
        merge(spark.createDataFrame(batch, SCHEMA), number)
    merge(spark.createDataFrame([(1, 99, 999, "ignored")], SCHEMA), 0)  # batch 0 was merged before
    newest = {r[0]: r for r in sorted(rows, key=lambda r: r[1:3])}
    got = read_upserted(spark, target, SCHEMA).collect()
    assert {r["k"]: tuple(r) for r in got} == newest and len(got) == len(newest)
    assert len([n for n in os.listdir(f"{target}/batch=000000003") if n.startswith("_bucket=")]) == 1
