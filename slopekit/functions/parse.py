"""Strict parsers for labeled-point and label,feature text lines.

The parsers are Column expressions (regular expressions, ``split``,
``try_cast``, higher-order array functions), so parsing runs in the JVM next
to the scan and never shuffles. Each parser returns the typed values plus a
``reason`` column: null for a valid line, otherwise a short explanation, so
valid and rejected lines come from the same expression and together cover the
input exactly once.

Labeled-point forms (ten features by default):

- dense ``(label,[v1,...,v10])``
- sparse ``(label,(10,[i1,...],[u1,...]))`` with distinct zero-based indices
- legacy ``label,v1 v2 ... v10``

A single space may follow any comma of the bracket forms. Numbers are decimal
literals (optional sign, digits, optional fraction, optional exponent) with a
finite value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a decimal literal exactly when it uses only these characters and
# parses as a double: the JVM parser accepts no other string built from them.
# Patterns end in \z, because $ also matches before a final line end.
NUM_CHARS = r"[0-9eE+.\-]"

# Line shapes use only character classes, never a repeated group, so the JVM
# matcher runs in constant stack depth even on lines with thousands of
# numbers.
_ATOM = r"[^,()\[\]]*"
_LIST = r"[^()\[\]]*"
DENSE_RE = rf"^\(({_ATOM}), ?\[({_LIST})\]\)\z"
SPARSE_RE = rf"^\(({_ATOM}), ?\(({_ATOM}), ?\[({_LIST})\], ?\[({_LIST})\]\)\)\z"
LEGACY_RE = r"^([^,()\[\]]*),([^,()\[\]]*)\z"
# Lists are checked with plain character classes (no repeated groups): a
# bracket list holds number characters, commas and spaces, and a space may
# only follow a comma; empty tokens from doubled separators fail to parse.
_BRACKET_LIST_RE = r"^[0-9eE+.\-, ]*\z"
_LEGACY_LIST_RE = r"^[0-9eE+.\- ]*\z"
_INT_LIST_RE = r"^[0-9, ]*\z"
_STRAY_SPACE_RE = r"(^|[^,]) "
_LABEL_RE = rf"^{NUM_CHARS}+\z"

INF = float("inf")


def _tokens(list_text: Column, sep: str) -> Column:
    return F.when(list_text == "", F.array().cast("array<string>")).otherwise(F.split(list_text, sep, -1))


def with_parsed_points(lines: DataFrame, value_col: str = "value", width: int = 10) -> DataFrame:
    """Add ``label``, ``features`` and ``reason`` columns to a line table.

    Built as a few stacked projections so every intermediate value (shape,
    extracted parts, tokens, numbers) is computed once per line.
    """
    v = F.col(value_col)
    after_paren = F.substring(v, 2, 1 << 30)
    shaped = lines.select(
        "*",
        F.when(v.rlike(DENSE_RE), F.lit("d")).when(v.rlike(SPARSE_RE), F.lit("s"))
        .when(v.rlike(LEGACY_RE), F.lit("l")).alias("_form"),
    )
    form = F.col("_form")
    parts = shaped.select(
        "*",
        F.when(form == "l", F.substring_index(v, ",", 1)).when(form.isNotNull(), F.substring_index(after_paren, ",", 1))
        .alias("_label_t"),
        F.when(form == "d", F.substring_index(F.substring_index(v, "]", 1), "[", -1))
        .when(form == "s", F.substring_index(F.substring_index(v, "[", -1), "]", 1))
        .when(form == "l", F.substring_index(v, ",", -1)).alias("_nums_t"),
        F.when(form == "s", F.substring_index(F.substring_index(v, "(", -1), ",", 1)).alias("_size_t"),
        F.when(form == "s", F.substring_index(F.substring_index(v, "]", 1), "[", -1)).alias("_idx_t"),
    )
    nums_t = F.col("_nums_t")
    typed = parts.select(
        "*",
        F.col("_label_t").try_cast("double").alias("_label"),
        F.transform(_tokens(nums_t, ", ?"), lambda t: t.try_cast("double")).alias("_bnums"),
        F.transform(_tokens(nums_t, " "), lambda t: t.try_cast("double")).alias("_lnums"),
        F.transform(_tokens(F.col("_idx_t"), ", ?"), lambda t: t.try_cast("int")).alias("_idx"),
    ).select(
        "*",
        F.when(form == "l", F.col("_lnums")).otherwise(F.col("_bnums")).alias("_nums"),
    )
    nums, idx, label = F.col("_nums"), F.col("_idx"), F.col("_label")
    list_ok = F.when(form == "l", nums_t.rlike(_LEGACY_LIST_RE)).otherwise(
        nums_t.rlike(_BRACKET_LIST_RE) & ~nums_t.rlike(_STRAY_SPACE_RE))
    all_parsed = F.coalesce(F.forall(nums, lambda x: x.isNotNull()), F.lit(False))
    finite = F.coalesce(F.forall(nums, lambda x: F.abs(x) < F.lit(INF)), F.lit(False)) & (F.abs(label) < F.lit(INF))
    s_problem = (
        F.when(~F.col("_size_t").rlike(r"^[0-9]+\z") | ~F.col("_idx_t").rlike(_INT_LIST_RE)
               | F.col("_idx_t").rlike(_STRAY_SPACE_RE)
               | ~F.coalesce(F.forall(idx, lambda i: i.isNotNull()), F.lit(False)),
               F.lit("sparse size or index is not an integer"))
        .when(F.col("_size_t").try_cast("int") != width, F.lit(f"sparse size is not {width}"))
        .when(F.size(idx) != F.size(nums), F.lit("sparse index and value counts differ"))
        .when(~F.forall(idx, lambda i: i < width), F.lit("sparse index out of range"))
        .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated sparse index"))
    )
    reason = (
        F.when(F.trim(v) == "", F.lit("blank line"))
        .when(form.isNull(), F.lit("not a dense, sparse or legacy labeled point"))
        .when(~F.col("_label_t").rlike(_LABEL_RE) | label.isNull() | ~list_ok | ~all_parsed,
              F.lit("a token is not a number"))
        .when(~finite, F.lit("non-finite number"))
        .when(form == "s", s_problem)
        .when(F.size(nums) != width,
              F.concat(F.lit(f"expected {width} features, found "), F.size(nums).cast("string")))
    )
    checked = typed.select("*", reason.alias("_reason"))
    ok = F.col("_reason").isNull()
    dense_of_sparse = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(F.array_position(idx, i) > 0,
                         F.element_at(nums, F.array_position(idx, i).cast("int"))).otherwise(F.lit(0.0)),
    )
    return checked.select(
        *lines.columns,
        F.when(ok, label).alias("label"),
        F.when(ok, F.when(form == "s", dense_of_sparse).otherwise(nums)).alias("features"),
        F.col("_reason").alias("reason"),
    )


def parse_observation_text(value: Column) -> Column:
    """Struct ``(label, feature, weight, reason)`` for one label,feature line.

    The line is split at every comma and trailing empty fields are dropped.
    It is valid when at least two fields remain and every one, trimmed of
    surrounding white space, is a finite decimal number. The first field is
    the label, the second the feature; later fields are checked but ignored,
    and the weight is always 1.0.
    """
    stripped = F.regexp_replace(value, r",+\z", "")
    fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))
    trimmed = F.transform(fields, lambda f: F.regexp_replace(f, r"^\s+|\s+\z", ""))
    numeric = F.coalesce(
        F.forall(trimmed, lambda f: f.rlike(_LABEL_RE) & (F.abs(f.try_cast("double")) < F.lit(INF))),
        F.lit(False),
    )
    reason = (
        F.when(F.trim(value) == "", F.lit("blank line"))
        .when(F.size(fields) < 2, F.lit("fewer than two fields"))
        .when(~numeric, F.lit("a field is not a finite number"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.element_at(trimmed, 1).try_cast("double")).alias("label"),
        F.when(ok, F.element_at(trimmed, 2).try_cast("double")).alias("feature"),
        F.when(ok, F.lit(1.0)).alias("weight"),
        reason.alias("reason"),
    )


def with_parsed_observations(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``label``, ``feature``, ``weight`` and ``reason`` to a line table."""
    p = parse_observation_text(F.col(value_col)).alias("_p")
    return lines.select("*", p).select(*lines.columns, "_p.label", "_p.feature", "_p.weight", "_p.reason")


def _split_by_reason(parsed: DataFrame, valid: bool) -> DataFrame:
    # The rows are kept by a generator over the parsed struct, not by a
    # Filter: a Filter on ``reason`` would be pushed below the projections and
    # re-evaluate the whole parse, while a Generate is evaluated once per row.
    row = F.struct(*[F.col(c) for c in parsed.columns])
    keep = (lambda r: r["reason"].isNull()) if valid else (lambda r: r["reason"].isNotNull())
    return parsed.select(F.inline(F.filter(F.array(row), keep)))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed line table whose ``reason`` is null."""
    return _split_by_reason(parsed, True)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed line table with a rejection ``reason``."""
    return _split_by_reason(parsed, False)
