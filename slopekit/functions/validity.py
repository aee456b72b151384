"""Column predicates that decide whether a delivery can enter a fit.

Every predicate is a plain Column expression, so it runs inside whole-stage
code generation and is pushed into the same projection as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; never null."""
    # NaN compares greater than every double, so abs(NaN) < inf is false.
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def all_finite(arr: Column, width: int) -> Column:
    """True when ``arr`` holds exactly ``width`` non-null finite values."""
    return F.coalesce(
        (F.size(arr) == width) & F.forall(arr, lambda x: x.isNotNull() & (F.abs(x) < F.lit(INF))),
        F.lit(False),
    )


def point_problem(label: Column, features: Column, width: int = 10) -> Column:
    """Why a (label, features) delivery is unusable, or null when usable."""
    return (
        F.when(features.isNull(), F.lit("features missing"))
        .when(
            F.size(features) != width,
            F.concat(F.lit(f"expected {width} features, found "), F.size(features).cast("string")),
        )
        .when(~all_finite(features, width), F.lit("a feature is null, NaN or infinite"))
        .when(label.isNull(), F.lit("label missing"))
        .when(~is_finite(label), F.lit("label is NaN or infinite"))
    )


def point_usable(label: Column, features: Column, width: int = 10) -> Column:
    return is_finite(label) & all_finite(features, width)


def observation_problem(label: Column, feature: Column, weight: Column) -> Column:
    """Why a weighted observation cannot enter a monotone fit, or null."""
    return (
        F.when(label.isNull(), F.lit("label missing"))
        .when(~is_finite(label), F.lit("label is NaN or infinite"))
        .when(feature.isNull(), F.lit("feature missing"))
        .when(~is_finite(feature), F.lit("feature is NaN or infinite"))
        .when(weight.isNull(), F.lit("weight missing"))
        .when(~is_finite(weight), F.lit("weight is NaN or infinite"))
        .when(weight < 0, F.lit("negative weight"))
    )


def observation_usable(label: Column, feature: Column, weight: Column) -> Column:
    return is_finite(label) & is_finite(feature) & is_finite(weight) & (weight >= 0)
