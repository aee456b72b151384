"""Linear-model queries over the typed point deliveries and the driver views.

Every fit reads its rows once: one aggregate of moments (per group where
there are groups), then gradient descent on the moments. Scoring joins rows
to a table of models with one row per group (size-checked broadcast) or uses
literal weights for a single model, so no query shuffles rows to score them.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopekit.functions.split import fold_of, hash_bucket, is_test
from slopekit.functions.validity import point_problem, point_usable
from slopekit.operators.current import latest_by_key
from slopekit.operators.linear import (
    descend, dot, fit_by_group, fit_from_moments, fit_weights, moments, mse,
    score_by_group,
)
from slopekit.plans.inputs import SEED, WIDTH, run_folder, split_points, usable_current_points
from slopekit.session import settled, small_side
from slopekit.sources.models import refuse_existing, save_linear_model
from slopekit.sources.tables import read_current_version, read_table, write_next_version

log = logging.getLogger(__name__)

STEP_GRID = (0.01, 0.1, 0.5, 0.85, 1.5, 5.0, 20.0)


def _weights_rows(fit: DataFrame, keys: list[str]) -> DataFrame:
    return fit.select(*keys, F.posexplode("weights").alias("feature_index", "weight"), "iterations").select(
        *keys, F.col("feature_index").cast("int"), "weight", "iterations")


# ---------------------------------------------------------------- deliveries

def select_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable delivery (no deduplication): record_id, label, features."""
    rp = read_table(spark, folder, "risk_points")
    return rp.filter(point_usable(F.col("label"), F.col("features"), WIDTH)).select("record_id", "label", "features")


def unusable_points(risk_points: DataFrame) -> DataFrame:
    return risk_points.withColumn("reason", point_problem(F.col("label"), F.col("features"), WIDTH)).filter(
        F.col("reason").isNotNull()).select("record_id", "point_id", "scheme_id", "reason")


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to a new quarantine table and read it back."""
    refuse_existing(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def invalid_point_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable deliveries with a reason, written to a quarantine table."""
    bad = unusable_points(read_table(spark, folder, "risk_points"))
    return quarantine(bad, run_folder(spark, "point-quarantine"))


def merge_into_table(spark: SparkSession, deliveries: DataFrame, target: str, key: str, order: list[str]) -> DataFrame:
    """Upsert deliveries into the versioned table at ``target``.

    The newest version of a key always wins, so merging the same deliveries
    again gives the same table, whatever the order of merges.
    """
    cols = deliveries.columns
    current = read_current_version(spark, target)
    combined = deliveries if current is None else current.select(*cols).unionByName(deliveries)
    return write_next_version(spark, latest_by_key(combined, key, order), target)


def point_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-points table: latest delivery per point_id, as delivered."""
    rp = read_table(spark, folder, "risk_points")
    cols = ["point_id", "record_id", "scheme_id", "label", "features", "as_of", "updated_at", "source"]
    return merge_into_table(spark, rp.select(*cols), run_folder(spark, "current-points"), "point_id",
                            ["updated_at", "record_id"])


def observation_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-observations table: latest delivery per obs_id, as delivered."""
    ro = read_table(spark, folder, "risk_observations")
    cols = ["obs_id", "record_id", "scheme_id", "label", "feature", "weight", "observed_at", "ingested_at"]
    return merge_into_table(spark, ro.select(*cols), run_folder(spark, "current-observations"), "obs_id",
                            ["ingested_at", "record_id"])


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable current points with their seeded bucket and test flag."""
    return split_points(usable_current_points(spark, folder)).select("point_id", "scheme_id", "bucket", "is_test")


# --------------------------------------------------------------------- fits

def linear_gd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of one fit over all usable current points."""
    fit = fit_from_moments(moments(usable_current_points(spark, folder), width=WIDTH), WIDTH)
    return _weights_rows(fit, [])


def linear_gd_fit_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """One fit per scheme: scheme_id, feature_index, weight, n, iterations."""
    fit = fit_by_group(usable_current_points(spark, folder), ["scheme_id"], width=WIDTH)
    return fit.select("scheme_id", "n", F.posexplode("weights").alias("feature_index", "weight"), "iterations").select(
        "scheme_id", F.col("feature_index").cast("int"), "weight", "n", "iterations")


def linear_gd_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss and step length after every iteration of the fit."""
    fit = fit_from_moments(moments(usable_current_points(spark, folder), width=WIDTH), WIDTH)
    z = fit.select(F.arrays_zip("loss_curve", "step_norms").alias("h")).select(F.posexplode("h").alias("iteration", "s"))
    return z.select(F.col("iteration").cast("int"), F.col("s.loss_curve").alias("loss"),
                    F.col("s.step_norms").alias("step_norm"))


def linear_gd_divergence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme: initial and final training loss and a divergence flag."""
    fit = fit_by_group(usable_current_points(spark, folder), ["scheme_id"], width=WIDTH)
    fin = F.col("final_loss")
    out = fit.select(
        "scheme_id", "n", "initial_loss", "final_loss", "iterations",
        (~F.coalesce(F.abs(fin) < F.lit(float("inf")), F.lit(False)) | (fin > F.col("initial_loss"))).alias("diverged"),
    ).transform(settled)
    for r in out.filter("diverged").select("scheme_id", "final_loss").collect():
        log.warning("gradient descent diverged for scheme %s (final loss %s)", r["scheme_id"], r["final_loss"])
    return out


def step_size_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the fit for every step of a fixed grid."""
    pts = settled(split_points(usable_current_points(spark, folder)).select("label", "features", "is_test"))
    train_m = moments(pts.filter(~F.col("is_test")), width=WIDTH)
    grid = train_m.withColumn("step", F.explode(F.array(*[F.lit(float(s)) for s in STEP_GRID])))
    fits = fit_from_moments(grid, WIDTH, step="step").select("step", "weights", "iterations")
    test = pts.filter("is_test").select("label", "features")
    models = small_side(fits.select("step", F.col("weights").alias("_w"), "iterations"))
    # Each test point is scored once per grid step (the grid is the feature).
    scored = (test.select("label", "features", F.explode(F.array(*[F.lit(float(s)) for s in STEP_GRID])).alias("step"))
              .join(models, "step")
              .withColumn("prediction", dot(F.col("_w"), F.col("features"), WIDTH)))
    err = mse(scored, groups=["step"]).withColumnRenamed("n", "n_test")
    return (models.select("step", "iterations").join(err, "step", "left")
            .select("step", "iterations", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mse"))


def scaled_linear_gd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on features divided by their largest absolute value."""
    pts = usable_current_points(spark, folder)
    scales = [F.max(F.abs(F.col("features")[j])).alias(f"s{j}") for j in range(WIDTH)]
    row = pts.agg(*scales).first()
    scale = [float(row[f"s{j}"]) if row[f"s{j}"] not in (None, 0.0) else 1.0 for j in range(WIDTH)]
    z = pts.select("label", F.array(*[F.col("features")[j] / F.lit(scale[j]) for j in range(WIDTH)]).alias("features"))
    fit = fit_from_moments(moments(z, width=WIDTH), WIDTH)
    lit_scales = F.array(*[F.lit(s) for s in scale])
    return fit.select(F.posexplode("weights").alias("feature_index", "weight_scaled")).select(
        F.col("feature_index").cast("int"),
        lit_scales[F.col("feature_index")].alias("scale"),
        "weight_scaled",
        (F.col("weight_scaled") / lit_scales[F.col("feature_index")]).alias("weight"),
    )


def embeddings_wide_linear_gd(spark: SparkSession, folder: str) -> DataFrame:
    """The fit on 64-value embedding vectors (the wide-moments path)."""
    width = 64
    emb = read_table(spark, folder, "embeddings")
    feats = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    rows = emb.select(F.col("label").cast("double").alias("label"), feats.alias("features")).filter(
        F.col("label").isNotNull() & point_usable(F.lit(0.0), F.col("features"), width))
    fit = fit_from_moments(moments(rows, width=width), width)
    return _weights_rows(fit, [])


# ----------------------------------------------------------------- holdouts

def holdout_mse_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme: fit on its training points, error on its test points."""
    # The fit and the error both read the points; the latest deliveries are picked once.
    pts = settled(split_points(usable_current_points(spark, folder)).select("scheme_id", "label", "features", "is_test"))
    models = fit_by_group(pts.filter(~F.col("is_test")), ["scheme_id"], width=WIDTH).select(
        "scheme_id", F.col("n").alias("n_train"), "weights")
    models = small_side(models)
    scored = score_by_group(pts.filter("is_test"), models, ["scheme_id"])
    err = mse(scored, groups=["scheme_id"]).withColumnRenamed("n", "n_test")
    return models.join(err, "scheme_id", "left").select(
        "scheme_id", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mse")


def kfold_cross_validation(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated error, folds from the seeded key hash.

    Moments are computed once per fold; the training moments of fold k are
    the total minus fold k's, so the data is read once for all ten fits.
    """
    pts = usable_current_points(spark, folder).withColumn(
        "fold", fold_of(hash_bucket("point_id", seed=SEED), folds))
    pts = settled(pts.select("fold", "label", "features"))
    per_fold = moments(pts, width=WIDTH, groups=["fold"]).withColumn("_all", F.lit(0))
    schema = T.StructType([
        T.StructField("fold", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ])

    def train_all(pdf: pd.DataFrame) -> pd.DataFrame:
        sxx = np.stack(pdf["sxx"].to_numpy())
        sxy = np.stack(pdf["sxy"].to_numpy())
        out = []
        for i, rec in enumerate(pdf.itertuples()):
            n = int(pdf["n"].sum() - rec.n)
            if n == 0:
                continue
            w, _, _ = descend(sxx.sum(0) - sxx[i], sxy.sum(0) - sxy[i], float(pdf["syy"].sum() - rec.syy), n, WIDTH)
            out.append((int(rec.fold), w.tolist()))
        return pd.DataFrame(out, columns=["fold", "weights"])

    models = per_fold.groupBy("_all").applyInPandas(train_all, schema)
    scored = score_by_group(pts, small_side(models), ["fold"])
    return mse(scored, groups=["fold"]).select("fold", F.col("n").alias("n_test"), "mse")


def linear_table_fit_and_score(points: DataFrame):
    """(weights, scored test points) of the keyed-holdout fit."""
    pts = split_points(points)
    weights, _ = fit_weights(pts.filter(~F.col("is_test")), width=WIDTH)
    scored = pts.filter("is_test").withColumn("prediction", dot(weights, F.col("features"), WIDTH))
    return weights, scored


def linear_regression_table_job(spark: SparkSession, folder: str, model_path: str | None = None,
                                quarantine_path: str | None = None) -> DataFrame:
    """Current points, keyed holdout, fit, held-out error; saves the model.

    Invalid current points go to a quarantine table first; an existing model
    path is refused before any training.
    """
    run = run_folder(spark, "linear-table-job")
    model_path = model_path or f"{run}/model"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    refuse_existing(spark, model_path)
    from slopekit.operators.current import current_points

    # Read by the quarantine, the fit and the error: computed once.
    cur = settled(current_points(read_table(spark, folder, "risk_points")))
    quarantine(unusable_points(cur), quarantine_path)
    weights, scored = linear_table_fit_and_score(cur.filter(point_usable(F.col("label"), F.col("features"), WIDTH)))
    save_linear_model(spark, model_path, weights, 0.0)
    return mse(scored)


def lineitem_net_price_view(lineitem: DataFrame) -> DataFrame:
    """label = net price / 1e5; features = price / 1e5, discount * 10, tax * 10."""
    from slopekit.functions.validity import is_finite

    ok = is_finite(F.col("l_extendedprice")) & is_finite(F.col("l_discount")) & is_finite(F.col("l_tax"))
    return lineitem.filter(ok).select(
        (F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax")) / 100000).alias("label"),
        F.array(F.col("l_extendedprice") / 100000, F.col("l_discount") * 10, F.col("l_tax") * 10).alias("features"),
        is_test(hash_bucket("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", seed=SEED)).alias("is_test"),
    )


def lineitem_linear_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Net line price from three scaled features: n, mse, weights."""
    v = lineitem_net_price_view(read_table(spark, folder, "lineitem"))
    weights, _ = fit_weights(v.filter(~F.col("is_test")), width=3)
    scored = v.filter("is_test").withColumn("prediction", dot(weights, F.col("features"), 3))
    return mse(scored).withColumn("weights", F.array(*[F.lit(float(w)) for w in weights]))


def events_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed ten-percent test part of the event table."""
    ev = read_table(spark, folder, "events")
    return ev.filter(is_test(hash_bucket("event_id", seed=SEED))).select("event_id")


# ------------------------------------------------------------------ profile

def scheme_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme and feature: n, mean, min, max, largest |value|, zero share.

    One grouped aggregate with ten sets of columns, then unpivoted, so rows
    are not multiplied by ten before the shuffle.
    """
    pts = usable_current_points(spark, folder)
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(WIDTH):
        aggs += [F.avg(x[j]).alias(f"mean{j}"), F.min(x[j]).alias(f"min{j}"), F.max(x[j]).alias(f"max{j}"),
                 F.max(F.abs(x[j])).alias(f"abs{j}"),
                 F.avg(F.when(x[j] == 0.0, 1.0).otherwise(0.0)).alias(f"zero{j}")]
    per = pts.groupBy("scheme_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("feature_index"), F.col(f"mean{j}").alias("mean"),
                              F.col(f"min{j}").alias("min_value"), F.col(f"max{j}").alias("max_value"),
                              F.col(f"abs{j}").alias("max_abs"), F.col(f"zero{j}").alias("zero_share"))
                     for j in range(WIDTH)])
    return per.select("scheme_id", "n", F.inline(rows)).select(
        "scheme_id", "feature_index", "n", "mean", "min_value", "max_value", "max_abs", "zero_share")


# ------------------------------------------------------------ publishing

def publish_scheme_models(spark: SparkSession, folder: str, models_root: str | None = None,
                          catalog_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Fit a model per scheme on all its points, save each, merge the catalog.

    Model folders are named by scheme code and ``run_id``. A job that was
    stopped is run again with the same ``run_id``: models already saved are
    neither overwritten nor listed twice. The catalog at ``catalog_path`` is a
    versioned table with the columns of ``model_catalog``.
    """
    import json
    import uuid

    from slopekit.sources.model_folders import save_model_folders
    from slopekit.sources.models import linear_metadata, linear_models_frame

    run = run_folder(spark, "publish")
    models_root = models_root or f"{run}/models"
    catalog_path = catalog_path or f"{run}/catalog"
    run_id = run_id or uuid.uuid4().hex[:12]
    fits = fit_by_group(usable_current_points(spark, folder), ["scheme_id"], width=WIDTH)
    schemes = read_table(spark, folder, "schemes").select("scheme_id", "scheme_code")
    meta = json.dumps(linear_metadata(WIDTH), separators=(",", ":"))
    path = F.concat(F.lit(f"{models_root}/"), F.col("scheme_code"), F.lit(f"/linear/{run_id}"))
    table = settled(fits.join(small_side(schemes), "scheme_id").select(
        "scheme_id", "scheme_code", "n", "weights", F.lit(0.0).alias("intercept"), F.lit(meta).alias("metadata"),
        path.alias("model_path")))
    rows = linear_models_frame(table).select("model_path", "weights", "intercept")
    save_model_folders(rows, table.select("model_path", "metadata"), models_root, skip_existing=True)
    entries = table.select(
        F.xxhash64("model_path").alias("model_id"), "scheme_id", F.lit("linear").alias("kind"), "model_path", "metadata",
        "weights", "intercept", F.current_timestamp().alias("saved_at"))
    listed = read_current_version(spark, catalog_path)
    if listed is not None:
        entries = entries.join(listed.select("model_path"), "model_path", "left_anti").select(*entries.columns)
    merge_into_table(spark, entries, catalog_path, "model_path", ["saved_at"])
    return table.drop("model_path")
