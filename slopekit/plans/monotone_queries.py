"""Monotone-curve queries: observation fits, lineitem views, calibration.

Fits use the distributed pool-adjacent-violators of
``slopekit.operators.isotonic``; scoring uses the interval lookup join of
``slopekit.operators.curve``. Neither collects a curve to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.functions.split import hash_bucket, is_test
from slopekit.functions.validity import is_finite, observation_problem, observation_usable
from slopekit.operators.current import current_observations
from slopekit.operators.curve import score_on_segments
from slopekit.operators.isotonic import knots, monotone_fit, segments_from_fit
from slopekit.operators.linear import dot, fit_weights, mse
from slopekit.plans.inputs import SEED, WIDTH, run_folder, split_points, usable_current_observations, \
    usable_current_points
from slopekit.plans.linear_queries import quarantine
from slopekit.session import settled
from slopekit.sources.models import refuse_existing, save_isotonic_model
from slopekit.sources.tables import read_table

_ONE = "_curve"


def fit_and_score(train: DataFrame, test: DataFrame, increasing: bool, x: str = "feature",
                  weight: str | None = None, test_x: str | None = None, groups: tuple[str, ...] = ()):
    """Fit on ``train`` and score ``test`` at ``test_x``; return (fit, scored)."""
    g = list(groups)
    fit = monotone_fit(train, feature=x, label="label", weight=weight, groups=g, increasing=increasing,
                       require_rows=True)
    segs = segments_from_fit(fit, g)
    rows = test
    keys = g
    if not g:
        segs = segs.withColumn(_ONE, F.lit(0))
        rows = test.withColumn(_ONE, F.lit(0))
        keys = [_ONE]
    scored = score_on_segments(rows, segs, keys, test_x or x)
    if not g:
        scored = scored.drop(_ONE)
    return fit, scored


# ------------------------------------------------------- observation fits

def isotonic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted non-decreasing fit over all usable current observations."""
    fit = monotone_fit(usable_current_observations(spark, folder), increasing=True)
    return fit.select("feature", "total_weight", "fitted")


def antitonic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted non-increasing fit over all usable current observations."""
    fit = monotone_fit(usable_current_observations(spark, folder), increasing=False)
    return fit.select("feature", "total_weight", "fitted")


def isotonic_knots_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Knot list of the non-decreasing fit (ends of equal-value runs)."""
    return knots(monotone_fit(usable_current_observations(spark, folder), increasing=True))


def isotonic_fit_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted non-decreasing curve per scheme."""
    fit = monotone_fit(usable_current_observations(spark, folder), groups=["scheme_id"], increasing=True)
    return fit.select("scheme_id", "feature", "total_weight", "fitted")


def direction_selection_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme: weighted SSE of both directions and the better one.

    SSE is summed per distinct feature from ``sum w, sum wy, sum wy^2``, so
    rows are aggregated once and never joined to the fits.
    """
    obs = usable_current_observations(spark, folder)
    up = monotone_fit(obs, groups=["scheme_id"], increasing=True).select("scheme_id", "feature",
                                                                          F.col("fitted").alias("f_up"))
    down = monotone_fit(obs, groups=["scheme_id"], increasing=False).select("scheme_id", "feature",
                                                                             F.col("fitted").alias("f_down"))
    w, y = F.col("weight"), F.col("label")
    stats = obs.groupBy("scheme_id", "feature").agg(
        F.sum(w).alias("sw"), F.sum(w * y).alias("swy"), F.sum(w * y * y).alias("swyy")).filter("sw > 0")
    j = stats.join(up, ["scheme_id", "feature"]).join(down, ["scheme_id", "feature"])

    def sse(f):
        # Spread of the labels around their mean at this feature, plus the mean's distance from the curve.
        mean = F.col("swy") / F.col("sw")
        within = F.greatest(F.col("swyy") - F.col("swy") * mean, F.lit(0.0))
        return F.sum(within + F.col("sw") * (mean - f) * (mean - f))

    per = j.groupBy("scheme_id").agg(sse(F.col("f_up")).alias("sse_isotonic"),
                                     sse(F.col("f_down")).alias("sse_antitonic"), F.sum("swyy").alias("_total"))
    a, b = F.col("sse_isotonic"), F.col("sse_antitonic")
    tie = F.abs(a - b) <= F.lit(1e-12) * F.col("_total")
    return per.select("scheme_id", "sse_isotonic", "sse_antitonic",
                      F.when((a <= b) | tie, F.lit("isotonic")).otherwise(F.lit("antitonic")).alias("chosen"))


def binned_isotonic_fit(spark: SparkSession, folder: str, bins: int = 1024) -> DataFrame:
    """Approximate non-decreasing fit on at most ``bins`` feature bins.

    Features are cut at approximate quantiles; each bin is pooled to its
    weighted mean and the bins are fitted exactly. Every feature takes its
    bin's value, so the model has at most ``bins`` steps. The extra error is
    the within-bin spread of the exact curve, which shrinks as bins narrow.
    """
    from pyspark.ml.feature import Bucketizer

    obs = usable_current_observations(spark, folder).filter(F.col("weight") > 0)
    probs = [i / bins for i in range(1, bins)]
    cuts = sorted(set(obs.approxQuantile("feature", probs, 0.5 / bins)))
    splits = [-math.inf] + cuts + [math.inf]
    splits = [s for i, s in enumerate(splits) if i == 0 or s > splits[i - 1]]
    binned = Bucketizer(splits=splits, inputCol="feature", outputCol="bin").transform(obs)
    fit = monotone_fit(binned, feature="bin", label="label", weight="weight", increasing=True).select(
        F.col("feature").alias("bin"), "fitted")
    features = binned.groupBy("feature").agg(F.first("bin").alias("bin"))
    return features.join(fit, "bin").select("feature", "fitted")


# ------------------------------------------------------------ table job

def unusable_observations(risk_observations: DataFrame) -> DataFrame:
    reason = observation_problem(F.col("label"), F.col("feature"), F.col("weight"))
    return risk_observations.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "record_id", "obs_id", "scheme_id", "reason")


def invalid_observation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that cannot enter a weighted fit, written to quarantine."""
    bad = unusable_observations(read_table(spark, folder, "risk_observations"))
    return quarantine(bad, run_folder(spark, "observation-quarantine"))


def isotonic_regression_table_job(spark: SparkSession, folder: str, model_path: str | None = None,
                                  quarantine_path: str | None = None) -> DataFrame:
    """Current observations, keyed holdout, weighted fit, held-out error."""
    run = run_folder(spark, "isotonic-table-job")
    model_path = model_path or f"{run}/model"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    refuse_existing(spark, model_path)
    # Read by the quarantine, the fit and the error: computed once.
    cur = settled(current_observations(read_table(spark, folder, "risk_observations")))
    quarantine(unusable_observations(cur), quarantine_path)
    ok = cur.filter(observation_usable(F.col("label"), F.col("feature"), F.col("weight"))).withColumn(
        "is_test", is_test(hash_bucket("obs_id", seed=SEED)))
    fit, scored = fit_and_score(ok.filter(~F.col("is_test")), ok.filter("is_test"), True, weight="weight")
    save_isotonic_model(spark, model_path, knots(fit), True)
    return mse(scored)


# ------------------------------------------------------------- lineitem

def lineitem_split(lineitem: DataFrame) -> F.Column:
    return is_test(hash_bucket("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", seed=SEED))


def lineitem_unit_price_antitonic(spark: SparkSession, folder: str) -> DataFrame:
    """How unit price falls as quantity rises: non-increasing fit, keyed holdout."""
    li = read_table(spark, folder, "lineitem")
    ok = is_finite(F.col("l_quantity")) & is_finite(F.col("l_extendedprice")) & (F.col("l_quantity") != 0)
    v = li.filter(ok).select((F.col("l_extendedprice") / F.col("l_quantity")).alias("label"),
                             F.col("l_quantity").alias("feature"), lineitem_split(li).alias("is_test"))
    _, scored = fit_and_score(v.filter(~F.col("is_test")), v.filter("is_test"), False)
    return mse(scored)


def _discount_view(li: DataFrame) -> DataFrame:
    ok = is_finite(F.col("l_extendedprice")) & is_finite(F.col("l_discount"))
    return li.filter(ok).select(
        (F.col("l_extendedprice") * F.col("l_discount")).alias("label"),
        (F.floor(F.col("l_extendedprice") / 1000) * 1000 + 500).cast("double").alias("feature"),
        F.col("l_extendedprice").alias("price"),
        lineitem_split(li).alias("is_test"),
    )


def lineitem_discount_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Discount amount as a non-decreasing curve of binned price."""
    v = _discount_view(read_table(spark, folder, "lineitem"))
    _, scored = fit_and_score(v.filter(~F.col("is_test")), v.filter("is_test"), True)
    return mse(scored)


def lineitem_price_interpolated_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The binned-price curve scored at raw prices; counts clamped rows."""
    v = _discount_view(read_table(spark, folder, "lineitem"))
    train = v.filter(~F.col("is_test"))
    _, scored = fit_and_score(train, v.filter("is_test"), True, test_x="price")
    rng = train.agg(F.min("feature").alias("lo"), F.max("feature").alias("hi"))
    lo_hi = rng.first()
    clamped = (F.col("price") < F.lit(lo_hi["lo"])) | (F.col("price") > F.lit(lo_hi["hi"]))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("prediction") - F.col("label")) * (F.col("prediction") - F.col("label"))).alias("mse"),
                      F.count(F.when(clamped, 1)).alias("n_clamped"))


# ---------------------------------------------------------- calibration

def linear_then_isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Linear fit, then a non-decreasing calibration curve on its scores."""
    pts = split_points(usable_current_points(spark, folder))
    train = pts.filter(~F.col("is_test"))
    weights, _ = fit_weights(train, width=WIDTH)
    score = dot(weights, F.col("features"), WIDTH)
    tr = train.select("label", score.alias("score"))
    te = pts.filter("is_test").select("label", score.alias("score"))
    _, scored = fit_and_score(tr, te, True, x="score")

    def sq(p):
        return (F.col(p) - F.col("label")) * (F.col(p) - F.col("label"))

    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(sq("score")).alias("mse_linear"),
                      F.avg(sq("prediction")).alias("mse_calibrated"))
