"""Queries that tell when and with what to retrain: backtests, drift, driver choice and risk ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopekit.functions.parse import valid_rows, with_parsed_points
from slopekit.functions.validity import point_usable
from slopekit.operators.catalog import latest_linear_models, score_isotonic_catalog, validate_models
from slopekit.operators.curve import score_on_segments
from slopekit.operators.factors import error_factors, factor_errors, factor_moments
from slopekit.operators.isotonic import monotone_fit, pav_blocks, segments_from_fit
from slopekit.operators.linear import descend, dot, fit_by_group, fit_weights, mse, score_by_group
from slopekit.operators.running import running_sum
from slopekit.plans.catalog_queries import utc_month
from slopekit.plans.inputs import POINT_COLUMNS, WIDTH, run_folder, split_points, usable_current_observations, usable_current_points
from slopekit.plans.text_jobs import latest_landing_lines, write_new_table
from slopekit.session import settled, small_side
from slopekit.sources.models import load_linear_model, path_exists, save_linear_model
from slopekit.sources.tables import read_table

# Errors closer than this share of their size are ties.
TIED = 1e-9
MODELS_AT_ONCE = 4096
# Points of a scheme up to which one task fits a curve to them.
CURVE_POINTS = 4_000_000


def _backtest(months: pa.Table) -> pa.Table:
    """Fit on all months before each month and measure the error in it."""
    months = months.sort_by("month")
    n = months["n"].to_numpy()
    factors = [np.reshape(f, (WIDTH + 1, WIDTH + 1)) for f in months["factor"].to_pylist()]
    trained, error = np.cumsum(n) - n, []
    xx, xy, yy = factor_moments(factors[0])
    for i in range(1, len(n)):
        weights, _, _ = descend(xx, xy, yy, trained[i], WIDTH)
        error.append(factor_errors(factors[i], weights[None], n[i])[0])
        more = factor_moments(factors[i])
        xx, xy, yy = xx + more[0], xy + more[1], yy + more[2]
    tested = months.slice(1)
    return pa.table([tested["scheme_id"], tested["month"], pa.array(trained[1:]), tested["n"], pa.array(error, pa.float64())],
                    names=["scheme_id", "month", "n_train", "n_test", "mse"])


def walk_forward_backtest_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheme and UTC month: error of a linear fit on everything measured before that month.

    The points are read once, for one factor of each scheme and month; both the
    fits and their errors follow from those.
    """
    points = usable_current_points(spark, folder).withColumn("month", utc_month("as_of"))
    monthly = error_factors(points, ["scheme_id", "month"], width=WIDTH)
    return monthly.groupBy("scheme_id").applyInArrow(_backtest, "scheme_id bigint, month date, n_train bigint, n_test bigint, mse double")


def feature_drift_since_model(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution moved since the scheme's linear model was saved.

    ``drift`` is the greatest distance between the two cumulative distributions
    (the Kolmogorov-Smirnov statistic) of the points measured up to then and after.
    """
    models = latest_linear_models(read_table(spark, folder, "model_catalog"), read_table(spark, folder, "isotonic_knots"), WIDTH)
    old = (F.col("as_of") <= F.col("saved_at")).cast("long")
    points = usable_current_points(spark, folder).join(small_side(models.select("scheme_id", "model_id", "saved_at")), "scheme_id")
    points = settled(points.select("scheme_id", "model_id", old.alias("old"), "features"))
    sizes = points.groupBy("scheme_id", "model_id").agg(F.sum("old").alias("n_old"), F.sum(1 - F.col("old")).alias("n_new"))
    values = points.select("scheme_id", "old", F.posexplode("features").alias("feature_index", "value"))
    values = values.withColumn("value", F.col("value") + 0.0)  # makes -0.0 the same as 0.0
    counts = values.groupBy("scheme_id", "feature_index", "value").agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"))
    below = running_sum(counts, ["scheme_id", "feature_index"], ["value"], {"old_below": F.col("old"), "new_below": F.col("new")})
    gap = F.abs(F.col("old_below") / F.col("n_old") - F.col("new_below") / F.col("n_new"))
    compared = below.join(small_side(sizes.where("n_old > 0 AND n_new > 0")), "scheme_id")
    return compared.groupBy("scheme_id", "model_id", "feature_index", "n_old", "n_new").agg(F.max(gap).alias("drift"))


def _curve_errors(rows: pa.Table) -> pa.Table:
    """Held-out errors of the non-decreasing and the non-increasing curve of one scheme on one feature."""
    test = rows["is_test"].to_numpy()
    x, y = rows["feature"].to_numpy(), rows["label"].to_numpy()
    known, at = np.unique(x[~test], return_inverse=True)
    weight, total = np.bincount(at).astype(np.float64), np.bincount(at, y[~test])
    errors = []
    for sign in (1.0, -1.0):
        block, w, wy = pav_blocks(weight, sign * total)
        errors.append(np.square(np.interp(x[test], known, sign * (wy / w)[block]) - y[test]).mean())
    keys = rows.select(["scheme_id", "feature_index"]).take([0, 0])
    return keys.append_column("isotonic", pa.array([True, False])).append_column("mse", pa.array(errors, pa.float64()))


def _spread_curve_errors(rows: DataFrame, curve: list[str]) -> DataFrame:
    """The same errors for curves of any size: each one's fit and scoring span many tasks."""
    errors = []
    for increasing in (True, False):
        fit = monotone_fit(rows.where("NOT is_test"), weight=None, groups=curve, increasing=increasing)
        segments = settled(segments_from_fit(fit, curve))  # looked up and measured by the scoring
        scored = score_on_segments(rows.where("is_test"), segments, curve, "feature")
        errors.append(mse(scored, groups=curve).select(*curve, F.lit(increasing).alias("isotonic"), "mse"))
    return errors[0].unionByName(errors[1])


def driver_errors(points: DataFrame, most: int = CURVE_POINTS) -> DataFrame:
    """Held-out error of a monotone curve on each feature, in both directions; each scheme's best are ``selected``.

    ``points`` has ``scheme_id, is_test, label, features``. A curve of up to ``most``
    points is fitted and measured by one task, which reads them once for both
    directions; those of larger schemes span many tasks.
    """
    points = settled(points.select("scheme_id", "is_test", "label", "features"))
    sizes = points.groupBy("scheme_id").agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    sizes = settled(sizes.where("n_train > 0 AND n_test > 0"))
    large = F.col("n_train") + F.col("n_test") > most
    curve = ["scheme_id", "feature_index"]

    def rows(schemes: DataFrame) -> DataFrame:
        held = points.join(small_side(schemes.select("scheme_id")), "scheme_id")
        values = held.select("scheme_id", "is_test", "label", F.posexplode("features").alias("feature_index", "feature"))
        return values.withColumn("feature", F.col("feature") + 0.0)  # makes -0.0 the same as 0.0

    errors = rows(sizes.where(~large)).groupBy(*curve).applyInArrow(
        _curve_errors, "scheme_id bigint, feature_index int, isotonic boolean, mse double")
    if not sizes.where(large).isEmpty():
        errors = errors.unionByName(_spread_curve_errors(rows(sizes.where(large)), curve))
    errors = settled(errors)
    best = errors.groupBy("scheme_id").agg(F.min("mse").alias("least"))
    return errors.join(small_side(sizes.join(best, "scheme_id")), "scheme_id").select(
        *curve, "isotonic", "n_train", "n_test", "mse", (F.col("mse") <= (1 + TIED) * F.col("least")).alias("selected"))


def monotone_driver_selection_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheme, which feature and direction of a monotone curve predict held-out points best."""
    return driver_errors(split_points(usable_current_points(spark, folder)))


def scheme_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All schemes by the exposure-weighted risk their monotone models predict, next to the risk observed.

    Schemes within 1e-9 of each other share a rank; schemes without exposure have none.
    """
    scored = score_isotonic_catalog(
        usable_current_observations(spark, folder), read_table(spark, folder, "model_catalog"),
        read_table(spark, folder, "isotonic_knots"), "feature")
    weight = F.col("weight")
    risks = scored.groupBy("scheme_id").agg(
        F.count("*").alias("n"), F.sum(weight).alias("exposure"),
        F.try_divide(F.sum(weight * F.col("prediction")), F.sum(weight)).alias("predicted_risk"),
        F.try_divide(F.sum(weight * F.col("label")), F.sum(weight)).alias("observed_risk"))
    schemes = read_table(spark, folder, "schemes").select("scheme_id", "scheme_code").join(risks, "scheme_id", "left")
    # The window holds one row for each scheme.
    above = F.expr("count(predicted_risk) OVER (ORDER BY predicted_risk RANGE BETWEEN 1e-9D FOLLOWING AND UNBOUNDED FOLLOWING)")
    return schemes.select(
        "scheme_id", "scheme_code", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("exposure", F.lit(0.0)).alias("exposure"),
        "predicted_risk", "observed_risk", F.when(F.col("predicted_risk").isNotNull(), 1 + above).alias("risk_rank"))


def _refit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare saved weights with a new fit, from factors whose last feature is the constant 1."""
    for batch in batches:
        found = []
        for r in batch.to_pylist():
            factor = np.reshape(r["factor"], (WIDTH + 2, WIDTH + 2))
            weights, _, _ = descend(*factor_moments(np.delete(factor, WIDTH, axis=1)), r["n"], WIDTH)
            both = np.array([[*r["weights"], r["intercept"]], [*weights, 0.0]])
            found.append((float(np.abs(weights - r["weights"]).max()), *factor_errors(factor, both, r["n"])))
        columns = zip(*found, strict=True) if found else ([], [], [])
        names = ["model_id", "scheme_id", "saved_at", "n"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in names), *(pa.array(c, pa.float64()) for c in columns)], names=[*names, "max_weight_gap", "mse_saved", "mse_refit"])


def saved_model_reproduction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit every valid linear model on its scheme's points as they were known when it was saved.

    A delivery is known from its ``updated_at`` until the point's next one, so
    each model's training points are those known at its ``saved_at``. They are
    only reduced to factors, which give the new fit and both errors.
    """
    models = validate_models(read_table(spark, folder, "model_catalog"), read_table(spark, folder, "isotonic_knots"), WIDTH)
    models = models.where("valid AND kind = 'linear'").select("scheme_id", "model_id", "saved_at", "weights", "intercept")
    versions = Window.partitionBy("point_id").orderBy("updated_at", "record_id")
    known = read_table(spark, folder, "risk_points").select(*POINT_COLUMNS).withColumn("until", F.lead("updated_at").over(versions))
    usable = known.where(point_usable(F.col("label"), F.col("features"), WIDTH))
    saved = small_side(models.select("scheme_id", "model_id", "saved_at"))
    at_save = usable.join(saved, "scheme_id").where("updated_at <= saved_at AND (until IS NULL OR saved_at < until)")
    rows = at_save.select("model_id", "label", F.concat("features", F.array(F.lit(1.0))).alias("features"))
    reduced = error_factors(rows, ["model_id"], width=WIDTH + 1).join(models, "model_id")
    return reduced.mapInArrow(
        _refit, "model_id bigint, scheme_id bigint, saved_at timestamp, n bigint, max_weight_gap double, mse_saved double, mse_refit double")


def _try_models(models_at: int) -> Callable:
    """Errors of a block of models on each scheme: its own model's, the least, and all models within rounding of that."""

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                ids, weights = np.array([m["model_id"] for m in r["models"] or []]), np.array([m["weights"] for m in r["models"] or []])
                if not len(ids):
                    found.append((None, None, None))
                    continue
                errors = np.nan_to_num(factor_errors(np.reshape(r["factor"], (models_at + 1, models_at + 1)), weights, r["n"]), nan=np.inf, posinf=np.inf)
                own = errors[ids == r["own_model_id"]]
                best = np.flatnonzero(errors <= (1 + TIED) * errors.min())
                found.append((own[0] if len(own) else None, errors.min(), [{"mse": errors[i], "model_id": ids[i]} for i in best]))
            kinds = [pa.float64(), pa.float64(), pa.list_(pa.struct([("mse", pa.float64()), ("model_id", pa.int64())]))]
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True) if found else [()] * 3, kinds, strict=True)]
            names = ["scheme_id", "n", "own_model_id"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *columns], names=[*names, "own_mse", "least", "best"])

    return tried


def borrowed_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheme, whose saved linear model predicts its points best: its own or another scheme's.

    The points are read once, for one factor of each scheme, on which every
    scheme's model in force is tried; models come in blocks, so neither side is
    ever whole in one task. Within 1e-9 of the least error the scheme's own model
    wins, then the smallest ``model_id``.
    """
    models = latest_linear_models(read_table(spark, folder, "model_catalog"), read_table(spark, folder, "isotonic_knots"), WIDTH)
    models = settled(models.select("scheme_id", "model_id", F.concat("weights", F.array("intercept")).alias("weights")))
    blocks = max(1, math.ceil(models.count() / MODELS_AT_ONCE))
    dealt = models.groupBy(F.pmod(F.xxhash64("model_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("model_id", "weights")).alias("models"))

    points = usable_current_points(spark, folder).select("scheme_id", "label", F.concat("features", F.array(F.lit(1.0))).alias("features"))
    factors = error_factors(points, ["scheme_id"], width=WIDTH + 1)
    factors = factors.join(models.select("scheme_id", F.col("model_id").alias("own_model_id")), "scheme_id", "left")
    spread = factors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    tried = spread.join(dealt, "block", "left").drop("block").mapInArrow(
        _try_models(WIDTH + 1),
        "scheme_id bigint, n bigint, own_model_id bigint, own_mse double, least double, best array<struct<mse: double, model_id: bigint>>")
    whole = tried.groupBy("scheme_id", "n", "own_model_id").agg(
        F.max("own_mse").alias("own_mse"), F.min("least").alias("least"), F.flatten(F.collect_list("best")).alias("best"))
    tied = F.filter("best", lambda m: m["mse"] <= (1 + TIED) * F.col("least"))
    own = F.filter(tied, lambda m: m["model_id"] == F.col("own_model_id"))
    first = F.array_min(F.transform(tied, lambda m: F.struct(m["model_id"].alias("model_id"), m["mse"].alias("mse"))))
    chosen = F.when(F.size(own) > 0, F.struct(F.col("own_model_id").alias("model_id"), F.col("own_mse").alias("mse"))).otherwise(first)
    return whole.withColumn("chosen", chosen).select(
        "scheme_id", "n", "own_model_id", "own_mse", F.col("chosen.model_id").alias("best_model_id"), F.col("chosen.mse").alias("best_mse"))


def prediction_intervals(points: DataFrame, bounds_path: str, coverage: tuple[int, int] = (9, 10)) -> DataFrame:
    """Half the width of each scheme's prediction range, and how many held-out points it covers.

    ``points`` has ``bucket``, a seeded share in [0, 1): a tenth is held out, the next
    tenth calibrates, and the rest trains the scheme's linear model. The half width is
    the calibration error whose rank leaves ``coverage`` below it; with too few
    calibration points there is none. Every held-out point's prediction is written
    to ``bounds_path`` with its lower and upper bound.
    """
    part = F.when(F.col("bucket") < 0.1, "test").when(F.col("bucket") < 0.2, "calibration").otherwise("train")
    points = settled(points.select("scheme_id", "point_id", "label", "features", part.alias("part")))
    models = settled(fit_by_group(points.where("part = 'train'"), ["scheme_id"], width=WIDTH).select("scheme_id", F.col("n").alias("n_train"), "weights"))
    scored = settled(score_by_group(points.where("part != 'train'"), models, ["scheme_id"]).withColumn("error", F.abs(F.col("prediction") - F.col("label"))))

    # Errors are ranked over ranges of values, so a scheme of any size spans many tasks.
    errors = scored.where("part = 'calibration'").groupBy("scheme_id", "error").agg(F.count("*").alias("n"))
    ranked = running_sum(errors, ["scheme_id"], ["error"], {"rank": F.col("n")})
    sizes = errors.groupBy("scheme_id").agg(F.sum("n").alias("n_calibration"))
    share, whole = coverage
    wanted = F.ceil(F.lit(share) * (F.col("n_calibration") + 1) / F.lit(whole))
    widths = ranked.join(small_side(sizes), "scheme_id").groupBy("scheme_id", "n_calibration").agg(
        F.min(F.when(F.col("rank") >= wanted, F.col("error"))).alias("half_width"))
    ranges = settled(models.drop("weights").join(widths, "scheme_id", "left"))

    tested = scored.where("part = 'test'").join(small_side(ranges.select("scheme_id", "half_width")), "scheme_id")
    half = F.col("half_width")
    write_new_table(tested.select("scheme_id", "point_id", "prediction", (F.col("prediction") - half).alias("lower"), (F.col("prediction") + half).alias("upper")), bounds_path)
    covered = tested.groupBy("scheme_id").agg(F.count("*").alias("n_test"), F.count_if(F.col("error") <= half).alias("covered"))
    none = F.lit(0).cast("long")
    return ranges.join(covered, "scheme_id", "left").select(
        "scheme_id", "n_train", F.coalesce("n_calibration", none).alias("n_calibration"), F.coalesce("n_test", none).alias("n_test"), "half_width",
        F.when(half.isNotNull(), F.coalesce("covered", none)).alias("n_covered"))


def prediction_intervals_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """A range for each scheme's risk predictions that should hold nine times in ten, checked on held-out points."""
    points = split_points(usable_current_points(spark, folder))
    return prediction_intervals(points, f"{run_folder(spark, 'prediction-intervals')}/bounds")


def score_landings(spark: SparkSession, lines: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score parsed lines with the model saved at ``model_path`` and write them as a table.

    The table appears only when complete; scoring into it again returns it as it is.
    """
    if not path_exists(spark, output_path):
        model = load_linear_model(spark, model_path).first()
        prediction = dot(model["weights"], F.col("features"), len(model["weights"])) + model["intercept"]
        write_new_table(lines.select("file_path", "line_no", prediction.alias("prediction"), "label"), output_path)
    return spark.read.parquet(output_path)


def score_new_landings_with_saved_model(spark: SparkSession, folder: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Train on the files of the days before ``cutoff``, save the model, then load it to score the files since.

    A file's day is the date after ``dt=`` in its path; files without one are left out.
    """
    run = run_folder(spark, "new-landings")
    lines = latest_landing_lines(read_table(spark, folder, "point_lines"))
    lines = lines.withColumn("day", F.regexp_extract("file_path", r"dt=(\d{4}-\d{2}-\d{2})/", 1)).where("day != ''")
    valid = valid_rows(with_parsed_points(lines, width=WIDTH))
    weights, _ = fit_weights(valid.where(F.col("day") < cutoff), width=WIDTH)
    save_linear_model(spark, f"{run}/model", weights)
    return score_landings(spark, valid.where(F.col("day") >= cutoff), f"{run}/model", f"{run}/scored")
