"""Every query that has a reference statement matches it on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from slopekit.plans.reference_sql import load_reference_sql
from tests.compare import assert_same, duck_result

MODULES = ["slopekit.plans.linear_queries", "slopekit.plans.monotone_queries", "slopekit.plans.text_jobs",
           "slopekit.plans.catalog_queries", "slopekit.plans.retraining_queries", "slopekit.plans.landing_jobs"]


def _query(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(load_reference_sql()))
def test_query_matches_reference(spark, sf001, name):
    sql = load_reference_sql()[name]
    assert_same(_query(name)(spark, sf001), duck_result(sf001, sql))
