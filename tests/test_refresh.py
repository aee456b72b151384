"""Models refreshed batch by batch against models fitted afresh."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slopekit.functions.validity import point_usable
from slopekit.operators.current import current_points
from slopekit.operators.linear import fit_by_group
from slopekit.streaming.refresh import read_models, refresh_models_batch

SCHEMA = "point_id bigint, record_id bigint, scheme_id bigint, label double, features array<double>, updated_at timestamp"


def test_models_equal_a_fresh_fit_after_every_batch(spark, scratch_dir):
    rng = random.Random(4)
    rows = []
    for record in range(120):  # corrections, late deliveries, moves to another scheme and unusable values
        point = rng.randrange(40)
        label = rng.choice([rng.random()] * 6 + [None, float("nan")])
        rows.append((point, record, rng.randrange(3), label, [rng.random(), rng.random()], datetime(2026, 1, 1) + timedelta(hours=rng.randrange(50))))
    last = datetime(2027, 1, 1)
    rows.append((100, 900, 7, 1.0, [1.0, 0.5], datetime(2026, 1, 1)))
    gone = (100, 901, 7, None, [1.0, 0.5], last)  # scheme 7 loses its only point
    batches = [rows[60:], rows[:60], [gone], rows[:5]]
    refresh = refresh_models_batch(scratch_dir, width=2, buckets=4)
    seen: list[tuple] = []
    for number, batch in enumerate(batches):
        seen += batch
        for _ in range(2):  # a batch that runs again changes nothing
            refresh(spark.createDataFrame(batch, SCHEMA), number)
        current = current_points(spark.createDataFrame(seen, SCHEMA)).where(point_usable(F.col("label"), F.col("features"), 2))
        fresh = {r["scheme_id"]: r for r in fit_by_group(current, ["scheme_id"], width=2).collect()}
        kept = {r["scheme_id"]: r for r in read_models(spark, scratch_dir).collect()}
        assert kept.keys() == fresh.keys()
        for scheme, row in kept.items():
            assert (row["n"], row["iterations"]) == (fresh[scheme]["n"], fresh[scheme]["iterations"])
            assert row["weights"] == pytest.approx(fresh[scheme]["weights"], rel=1e-9)
    assert 7 not in kept
