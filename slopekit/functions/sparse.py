"""Sparse labeled points: only the listed positions and their values are kept.

A point is a row of ``label``, ``indices`` and ``values``; positions that are not
listed are 0, and a point may list none. Nothing ever takes the vector's full
width in memory, however wide it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.functions.parse import INF, NUM_CHARS, SPARSE_RE

_NUMBERS_RE = rf"^({NUM_CHARS}|, ?(?=[^ ,]))*\z"
_POSITIONS_RE = r"^([0-9]|, ?(?=[0-9]))*\z"


def with_sparse_points(lines: DataFrame, width: int, value_col: str = "value") -> DataFrame:
    """Add ``label``, ``indices``, ``values`` and ``reason`` to a line table.

    A valid line is ``(label,(width,[i1,...],[v1,...]))`` with finite numbers, as
    many values as indices, and distinct zero-based indices below ``width`` in any
    order; a space may follow a comma. Other lines get a reason and nulls.
    """
    v = F.col(value_col)
    parts = lines.select("*", *[F.regexp_extract(v, SPARSE_RE, i + 1).alias(f"_{n}") for i, n in enumerate(("label", "size", "at", "of"))])

    def split(text: str, kind: str) -> F.Column:
        tokens = F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(text, ", ?", -1))
        return F.transform(tokens, lambda t: t.try_cast(kind))

    typed = parts.select(
        "*", F.col("_label").try_cast("double").alias("_y"), split("_at", "int").alias("_indices"), split("_of", "double").alias("_values")
    )
    y, indices, values = F.col("_y"), F.col("_indices"), F.col("_values")
    known = F.col("_label").rlike(rf"^{NUM_CHARS}+\z") & F.col("_of").rlike(_NUMBERS_RE) & y.isNotNull() & ~F.exists(values, lambda x: x.isNull())
    reason = (
        F.when(F.trim(v) == "", F.lit("blank line"))
        .when(v.isNull() | ~v.rlike(SPARSE_RE), F.lit("not a sparse labeled point"))
        .when(~known, F.lit("a token is not a number"))
        .when((F.abs(y) >= INF) | F.exists(values, lambda x: F.abs(x) >= INF), F.lit("non-finite number"))
        .when(~F.col("_size").rlike(r"^[0-9]+\z") | ~F.col("_at").rlike(_POSITIONS_RE) | (F.size(F.filter(indices, lambda i: i.isNull())) > 0),
              F.lit("sparse size or index is not an integer"))
        .when(F.coalesce(F.col("_size").try_cast("int"), F.lit(-1)) != width, F.lit(f"sparse size is not {width}"))
        .when(F.size(indices) != F.size(values), F.lit("sparse index and value counts differ"))
        .when(F.exists(indices, lambda i: i >= width), F.lit("sparse index out of range"))
        .when(F.size(F.array_distinct(indices)) != F.size(indices), F.lit("repeated sparse index"))
    )
    checked = typed.select("*", reason.alias("_reason"))
    ok = F.col("_reason").isNull()
    return checked.select(
        *lines.columns, F.when(ok, y).alias("label"), F.when(ok, indices).alias("indices"), F.when(ok, values).alias("values"),
        F.col("_reason").alias("reason"),
    )


def sparse_of_dense(features: F.Column) -> tuple[F.Column, F.Column]:
    """Positions and values of the elements of a dense vector that are not 0."""
    listed = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.size(features) - 1).alias("at"), features.alias("of")), lambda p: p["of"] != 0)
    return F.transform(listed, lambda p: p["at"]), F.transform(listed, lambda p: p["of"])
