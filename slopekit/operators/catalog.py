"""Saved-model catalog: validation, the model in force, and scoring with it.

The catalog has one row per saved model folder (``model_catalog``) and, for
monotone models, their knots (``isotonic_knots``). Both tables grow only with
the number of schemes, so per-model windows and broadcasts of the valid
models are bounded; broadcasts are still size-checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopekit.functions.validity import all_finite, is_finite
from slopekit.operators.curve import score_on_segments, segments_from_knots
from slopekit.operators.linear import dot
from slopekit.session import small_side

# Class names written in saved-model metadata by Spark's RDD-based trainers.
LINEAR_CLASS = "org.apache.spark.mllib.regression.LinearRegressionModel"
ISOTONIC_CLASS = "org.apache.spark.mllib.regression.IsotonicRegressionModel"
FORMAT_VERSION = "1.0"

_META_SCHEMA = "class string, version string, numFeatures bigint, isotonic boolean"


def parse_metadata(metadata: F.Column) -> F.Column:
    """Struct of the metadata fields, or null when it is not a JSON object."""
    text = F.trim(metadata)
    looks_object = text.startswith("{") & text.endswith("}")
    parsed = F.from_json(metadata, _META_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(looks_object, parsed)


def knot_checks(isotonic_knots: DataFrame) -> DataFrame:
    """Per model: knot count and whether boundaries/predictions are sound."""
    w = Window.partitionBy("model_id").orderBy("boundary")
    prev = F.lag("prediction").over(w)
    k = isotonic_knots.select(
        "model_id", "boundary", "prediction",
        F.when(prev.isNull(), 0).when(F.col("prediction") < prev, 1).otherwise(0).alias("_down"),
        F.when(prev.isNull(), 0).when(F.col("prediction") > prev, 1).otherwise(0).alias("_up"),
    )
    return k.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_knots"),
        F.count_distinct("boundary").alias("n_boundaries"),
        F.min(is_finite(F.col("boundary")).cast("int")).alias("_fin_b"),
        F.min(is_finite(F.col("prediction")).cast("int")).alias("_fin_p"),
        F.sum("_down").alias("_n_down"),
        F.sum("_up").alias("_n_up"),
    )


def validate_models(model_catalog: DataFrame, isotonic_knots: DataFrame, linear_width: int | None = None) -> DataFrame:
    """Every catalog row with ``valid`` and ``reason`` (null when valid).

    ``linear_width`` additionally requires linear models to declare and hold
    exactly that many weights.
    """
    meta = parse_metadata(F.col("metadata"))
    kc = knot_checks(isotonic_knots)
    cat = model_catalog.withColumn("_m", meta).join(kc, "model_id", "left")
    m = F.col("_m")
    nfeat = m["numFeatures"]
    lin_reason = (
        F.when(m.isNull() | m["class"].isNull(), F.lit("metadata is not a JSON object"))
        .when(m["class"] != LINEAR_CLASS, F.lit("metadata class is not the linear model class"))
        .when(m["version"].isNull() | (m["version"] != FORMAT_VERSION), F.lit("unsupported metadata version"))
        .when(nfeat.isNull(), F.lit("numFeatures missing or not an integer"))
        .when(F.col("weights").isNull(), F.lit("weights missing"))
        .when(F.size("weights") != nfeat, F.lit("weight count differs from numFeatures"))
        .when(~all_finite(F.col("weights"), F.size("weights")), F.lit("a weight is null, NaN or infinite"))
        .when(~is_finite(F.col("intercept")), F.lit("intercept is null, NaN or infinite"))
    )
    if linear_width is not None:
        lin_reason = lin_reason.when(nfeat != linear_width, F.lit(f"numFeatures is not {linear_width}"))
    up = m["isotonic"]
    iso_reason = (
        F.when(m.isNull() | m["class"].isNull(), F.lit("metadata is not a JSON object"))
        .when(m["class"] != ISOTONIC_CLASS, F.lit("metadata class is not the isotonic model class"))
        .when(m["version"].isNull() | (m["version"] != FORMAT_VERSION), F.lit("unsupported metadata version"))
        .when(up.isNull(), F.lit("isotonic flag missing or not a boolean"))
        .when(F.coalesce(F.col("n_knots"), F.lit(0)) == 0, F.lit("no knots"))
        .when(F.col("_fin_b") == 0, F.lit("a boundary is NaN or infinite"))
        .when(F.col("n_boundaries") != F.col("n_knots"), F.lit("repeated boundary"))
        .when(F.col("_fin_p") == 0, F.lit("a prediction is NaN or infinite"))
        .when(up & (F.col("_n_down") > 0), F.lit("predictions decrease in an isotonic model"))
        .when(~up & (F.col("_n_up") > 0), F.lit("predictions increase in an antitonic model"))
    )
    reason = (
        F.when(F.col("kind") == "linear", lin_reason)
        .when(F.col("kind") == "isotonic", iso_reason)
        .otherwise(F.concat(F.lit("unknown model kind: "), F.coalesce(F.col("kind"), F.lit("null"))))
    )
    return cat.select(
        *model_catalog.columns,
        m["isotonic"].alias("is_isotonic"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def latest_valid(validated: DataFrame, kind: str | None = None) -> DataFrame:
    """The valid model in force per (scheme, kind): newest saved_at, then model_id."""
    v = validated.filter("valid")
    if kind is not None:
        v = v.filter(F.col("kind") == kind)
    cols = [c for c in v.columns if c not in ("scheme_id", "kind")]
    best = F.max_by(F.struct(*cols), F.struct("saved_at", "model_id"))
    return v.groupBy("scheme_id", "kind").agg(best.alias("_m")).select(
        "scheme_id", "kind", *[F.col(f"_m.{c}").alias(c) for c in cols]
    )


def latest_linear_models(model_catalog: DataFrame, isotonic_knots: DataFrame, width: int = 10) -> DataFrame:
    """Per scheme: model_id, weights, intercept, saved_at of the linear model in force."""
    v = validate_models(model_catalog, isotonic_knots.limit(0), linear_width=width)
    return latest_valid(v, "linear").select("scheme_id", "model_id", "weights", "intercept", "saved_at")


def score_linear_catalog(points: DataFrame, models: DataFrame, width: int = 10) -> DataFrame:
    """Join points to their scheme's model and add ``prediction``."""
    m = small_side(models.select("scheme_id", "model_id", F.col("weights").alias("_w"),
                                 F.col("intercept").alias("_b")))
    return (points.join(m, "scheme_id")
            .withColumn("prediction", dot(F.col("_w"), F.col("features"), width) + F.col("_b"))
            .drop("_w", "_b"))


def linear_validity_intervals(model_catalog: DataFrame, width: int = 10) -> DataFrame:
    """Valid linear models with the period each one is in force.

    A model is in force from its saved_at until the next valid model of its
    scheme; of models saved at the same instant only the greatest model_id
    can win, so the others are dropped and the periods are disjoint.
    """
    empty_knots = model_catalog.sparkSession.createDataFrame([], "model_id bigint, boundary double, prediction double")
    v = validate_models(model_catalog, empty_knots, linear_width=width).filter("valid").filter(
        F.col("kind") == "linear")
    same_instant = Window.partitionBy("scheme_id", "saved_at")
    v = v.withColumn("_top", F.max("model_id").over(same_instant)).filter(F.col("model_id") == F.col("_top"))
    order = Window.partitionBy("scheme_id").orderBy("saved_at")
    return v.select("scheme_id", "model_id", "saved_at", "weights", "intercept",
                    F.lead("saved_at").over(order).alias("until"))


def score_linear_as_of(points: DataFrame, model_catalog: DataFrame, width: int = 10,
                       at: str = "as_of") -> DataFrame:
    """Score each point with the model its scheme had in force at ``at``."""
    iv = small_side(linear_validity_intervals(model_catalog, width).select(
        "scheme_id", "model_id", "saved_at", "until", F.col("weights").alias("_w"), F.col("intercept").alias("_b")))
    cond = (points["scheme_id"] == iv["scheme_id"]) & (iv["saved_at"] <= points[at]) & (
        iv["until"].isNull() | (points[at] < iv["until"]))
    joined = points.join(iv, cond).drop(iv["scheme_id"])
    return joined.withColumn("prediction", dot(F.col("_w"), F.col("features"), width) + F.col("_b")).drop(
        "_w", "_b", "until")


def latest_isotonic_curves(model_catalog: DataFrame, isotonic_knots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(models in force per scheme, their segments keyed by model_id)."""
    v = validate_models(model_catalog, isotonic_knots)
    models = latest_valid(v, "isotonic").select("scheme_id", "model_id", "saved_at")
    ids = small_side(models.select("model_id"))
    segs = segments_from_knots(isotonic_knots.join(ids, "model_id"), ["model_id"])
    return models, segs


def score_isotonic_catalog(rows: DataFrame, model_catalog: DataFrame, isotonic_knots: DataFrame,
                           x: str = "feature") -> DataFrame:
    """Score rows (with scheme_id) on their scheme's monotone model in force."""
    models, segs = latest_isotonic_curves(model_catalog, isotonic_knots)
    with_model = rows.join(small_side(models.select("scheme_id", "model_id")), "scheme_id")
    return score_on_segments(with_model, segs, ["model_id"], x)


def isotonic_validity_intervals(model_catalog: DataFrame, isotonic_knots: DataFrame) -> DataFrame:
    """Valid monotone models with the period each one is in force (see the linear case)."""
    v = validate_models(model_catalog, isotonic_knots).filter("valid").filter(F.col("kind") == "isotonic")
    same_instant = Window.partitionBy("scheme_id", "saved_at")
    v = v.withColumn("_top", F.max("model_id").over(same_instant)).filter(F.col("model_id") == F.col("_top"))
    order = Window.partitionBy("scheme_id").orderBy("saved_at")
    return v.select("scheme_id", "model_id", "saved_at", F.lead("saved_at").over(order).alias("until"))


def score_isotonic_as_of(rows: DataFrame, model_catalog: DataFrame, isotonic_knots: DataFrame,
                         x: str = "feature", at: str = "observed_at") -> DataFrame:
    """Score rows on the monotone model their scheme had in force at ``at``."""
    iv = small_side(isotonic_validity_intervals(model_catalog, isotonic_knots))
    cond = (rows["scheme_id"] == iv["scheme_id"]) & (iv["saved_at"] <= rows[at]) & (
        iv["until"].isNull() | (rows[at] < iv["until"]))
    with_model = rows.join(iv, cond).drop(iv["scheme_id"]).drop("until")
    ids = small_side(iv.select("model_id"))
    segs = segments_from_knots(isotonic_knots.join(ids, "model_id"), ["model_id"])
    return score_on_segments(with_model, segs, ["model_id"], x)
