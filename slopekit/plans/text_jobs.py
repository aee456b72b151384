"""Jobs over landed text lines: parsing, quarantine, quality, and the two
entry points (linear and monotone) that read text, hold out a tenth, fit,
score, report and save.

The entry points take a line table (``file_path, line_no, landed_at,
value``) and output paths. They check every output path before any work, and
write each output all-or-nothing (staging folder, then rename), so a rerun
after a stop can tell finished outputs from unfinished ones: with
``resume=True`` finished outputs are kept as they are and only missing ones
are produced.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.functions.parse import rejected_rows, valid_rows, with_parsed_observations, with_parsed_points
from slopekit.functions.split import hash_bucket, is_test
from slopekit.operators.isotonic import knots
from slopekit.operators.linear import DEFAULT_ITERATIONS, DEFAULT_STEP, dot, fit_from_moments, fit_weights, moments, mse, require_finite
from slopekit.plans.inputs import SEED, TEST_FRACTION, WIDTH, parsed_observation_lines, parsed_point_lines, \
    run_folder, split_lines
from slopekit.plans.monotone_queries import fit_and_score
from slopekit.session import settled, small_side
from slopekit.sources.models import (
    _publish, _staging, is_complete_model, isotonic_metadata, linear_metadata, linear_models_frame, load_linear_model, move_aside, path_exists,
    refuse_existing, report_line, save_isotonic_model, save_linear_model, save_models, write_text_report,
)
from slopekit.sources.tables import read_table

log = logging.getLogger(__name__)
LINE_COLS = ["file_path", "line_no", "landed_at"]


# ------------------------------------------------------------- parsing

def parse_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labeled-point lines: where they came from, label, features."""
    p = parsed_point_lines(spark, folder)
    return valid_rows(p).select(*LINE_COLS, "label", "features")


def rejected_point_lines(lines: DataFrame) -> DataFrame:
    p = with_parsed_points(lines, width=WIDTH)
    return rejected_rows(p).select(*LINE_COLS, "value", "reason")


def rejected_observation_lines(lines: DataFrame) -> DataFrame:
    p = with_parsed_observations(lines)
    return rejected_rows(p).select(*LINE_COLS, "value", "reason")


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder that appears only when complete."""
    spark = df.sparkSession
    refuse_existing(spark, path)
    stage = _staging(path)
    df.write.parquet(stage)
    _publish(spark, stage, path)
    return spark.read.parquet(path)


def reject_invalid_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every labeled-point line that does not parse, with a reason."""
    bad = rejected_point_lines(read_table(spark, folder, "point_lines"))
    return write_new_table(bad, run_folder(spark, "point-line-quarantine"))


def parse_observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid label,feature lines as weighted observations (weight 1)."""
    p = parsed_observation_lines(spark, folder)
    return valid_rows(p).select(*LINE_COLS, "label", "feature", "weight")


def reject_invalid_observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every label,feature line that does not parse, with a reason."""
    bad = rejected_observation_lines(read_table(spark, folder, "observation_lines"))
    return write_new_table(bad, run_folder(spark, "observation-line-quarantine"))


def ingest_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid line counts per kind and landing of a file."""
    pts = parsed_point_lines(spark, folder).select(F.lit("points").alias("kind"), *LINE_COLS, "reason")
    obs = parsed_observation_lines(spark, folder).select(F.lit("observations").alias("kind"), *LINE_COLS, "reason")
    both = pts.unionByName(obs)
    return both.groupBy("kind", "file_path", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_lines"),
    ).withColumn("invalid_share", F.col("invalid_lines") / F.col("lines"))


def latest_landing_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no) of each file's latest landing.

    The latest landing per file comes from a partial-plus-final aggregate
    (one row per file), joined back by file_path; copies then collapse.
    """
    latest = lines.groupBy("file_path").agg(F.max("landed_at").alias("_latest"))
    kept = lines.join(latest, "file_path").filter(F.col("landed_at") == F.col("_latest"))
    return kept.dropDuplicates(["file_path", "line_no"]).select("file_path", "line_no", "value", "landed_at")


def dedupe_relanded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landing of every file, one row per line, written as a table."""
    out = latest_landing_lines(read_table(spark, folder, "point_lines"))
    path = run_folder(spark, "deduplicated-point-lines")
    out.write.parquet(path)
    return spark.read.parquet(path)


def line_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid observation lines split by a seeded hash of the line text."""
    p = valid_rows(parsed_observation_lines(spark, folder))
    return p.select(*LINE_COLS, is_test(hash_bucket("value", seed=SEED), TEST_FRACTION).alias("is_test"))


# ---------------------------------------------------------- entry points

def _check_outputs(spark: SparkSession, paths: list[str | None], resume: bool, model_path: str | None = None) -> None:
    for p in paths:
        if p is None:
            continue
        if not resume:
            refuse_existing(spark, p)
    if resume and model_path and path_exists(spark, model_path) and not is_complete_model(spark, model_path):
        move_aside(spark, model_path)


def run_linear_text_job(spark: SparkSession, lines: DataFrame, model_path: str, report_path: str | None = None,
                        quarantine_path: str | None = None, iterations: int = DEFAULT_ITERATIONS,
                        step: float = DEFAULT_STEP, resume: bool = False) -> DataFrame:
    """Labeled-point text to a saved linear model; returns one row n, mse.

    Invalid lines are quarantined with file_path, line_no and landed_at; the
    report holds ``prediction<TAB><TAB>label`` for every test line.
    """
    _check_outputs(spark, [model_path, report_path, quarantine_path], resume, model_path)
    # Parsed once; quarantine, fit, report and error all read this copy.
    parsed = settled(with_parsed_points(lines, width=WIDTH))
    if quarantine_path and not path_exists(spark, quarantine_path):
        write_new_table(rejected_rows(parsed).select(*LINE_COLS, "value", "reason"),
                         quarantine_path)
    valid = split_lines(valid_rows(parsed))
    if resume and is_complete_model(spark, model_path):
        weights = load_linear_model(spark, model_path).first()["weights"]
    else:
        weights, _ = fit_weights(valid.filter(~F.col("is_test")), width=WIDTH, iterations=iterations, step=step)
    scored = valid.filter("is_test").withColumn("prediction", dot(weights, F.col("features"), WIDTH))
    if report_path and not path_exists(spark, report_path):
        write_text_report(spark, scored, report_path, report_line())
    if not (resume and path_exists(spark, model_path)):
        save_linear_model(spark, model_path, weights, 0.0)
    return mse(scored)


def run_monotone_text_job(spark: SparkSession, lines: DataFrame, model_path: str, increasing: bool = True,
                          quarantine_path: str | None = None, resume: bool = False) -> DataFrame:
    """label,feature text to a saved monotone model; returns one row n, mse."""
    _check_outputs(spark, [model_path, quarantine_path], resume, model_path)
    parsed = settled(with_parsed_observations(lines))
    if quarantine_path and not path_exists(spark, quarantine_path):
        write_new_table(rejected_rows(parsed).select(*LINE_COLS, "value", "reason"),
                         quarantine_path)
    valid = split_lines(valid_rows(parsed))
    fit, scored = fit_and_score(valid.filter(~F.col("is_test")), valid.filter("is_test"), increasing)
    if not (resume and path_exists(spark, model_path)):
        save_isotonic_model(spark, model_path, knots(fit), increasing)
    return mse(scored)


def linear_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """The linear entry point on point_lines (30 iterations, step 0.85)."""
    run = run_folder(spark, "linear-job")
    return run_linear_text_job(spark, read_table(spark, folder, "point_lines"), f"{run}/model",
                               f"{run}/report", f"{run}/quarantine")


def isotonic_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monotone entry point on observation_lines, non-decreasing."""
    run = run_folder(spark, "isotonic-job")
    return run_monotone_text_job(spark, read_table(spark, folder, "observation_lines"), f"{run}/model", True,
                                 f"{run}/quarantine")


def antitonic_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monotone entry point on observation_lines, non-increasing."""
    run = run_folder(spark, "antitonic-job")
    return run_monotone_text_job(spark, read_table(spark, folder, "observation_lines"), f"{run}/model", False,
                                 f"{run}/quarantine")


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and label of every test line, also written as text."""
    lines = read_table(spark, folder, "point_lines")
    valid = settled(split_lines(valid_rows(with_parsed_points(lines, width=WIDTH))))
    weights, _ = fit_weights(valid.filter(~F.col("is_test")), width=WIDTH)
    scored = valid.filter("is_test").withColumn("prediction", dot(weights, F.col("features"), WIDTH))
    rows = scored.select(*LINE_COLS, "prediction", "label")
    write_text_report(spark, rows, run_folder(spark, "prediction-report"), report_line())
    return rows


def linear_model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear job's model, save it, and read it back."""
    path = f"{run_folder(spark, 'linear-model')}/model"
    refuse_existing(spark, path)
    lines = read_table(spark, folder, "point_lines")
    valid = split_lines(valid_rows(with_parsed_points(lines, width=WIDTH)))
    weights, _ = fit_weights(valid.filter(~F.col("is_test")), width=WIDTH)
    save_linear_model(spark, path, weights, 0.0)
    return load_linear_model(spark, path)


def isotonic_model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the monotone job's model, save its knots, and read them back."""
    from slopekit.operators.isotonic import monotone_fit
    from slopekit.sources.models import load_isotonic_model

    path = f"{run_folder(spark, 'isotonic-model')}/model"
    refuse_existing(spark, path)
    valid = split_lines(valid_rows(parsed_observation_lines(spark, folder)))
    fit = monotone_fit(valid.filter(~F.col("is_test")), increasing=True)
    save_isotonic_model(spark, path, knots(fit), True)
    return load_isotonic_model(spark, path).select("boundary", "prediction", "isotonic")


def linear_job_unseeded_split(spark: SparkSession, folder: str) -> DataFrame:
    """The linear text job with an unseeded random 1:9 split, as first written.

    Each run draws a different split, so its result varies between runs.
    """
    lines = read_table(spark, folder, "point_lines")
    valid = settled(valid_rows(with_parsed_points(lines, width=WIDTH)))
    test, train = valid.randomSplit([1.0, 9.0])
    weights, _ = fit_weights(train, width=WIDTH)
    scored = test.withColumn("prediction", dot(weights, F.col("features"), WIDTH))
    write_text_report(spark, scored, run_folder(spark, "unseeded-report"), report_line())
    return mse(scored)


def isotonic_job_unseeded_split(spark: SparkSession, folder: str) -> DataFrame:
    """The monotone text job with an unseeded random 1:9 split.

    Saves the curve, logs its held-out error, and returns every valid line
    with its part and, for test lines, its prediction. The random part is
    written out first, so fit and scores see the same one.
    """
    run = run_folder(spark, "unseeded-isotonic")
    refuse_existing(spark, f"{run}/model")
    lines = valid_rows(parsed_observation_lines(spark, folder)).select(*LINE_COLS, "label", "feature", "weight")
    lines.withColumn("is_test", F.rand() < TEST_FRACTION).write.parquet(f"{run}/split")
    rows = spark.read.parquet(f"{run}/split")
    train = rows.filter(~F.col("is_test"))
    fit, scored = fit_and_score(train, rows.filter("is_test"), True)
    save_isotonic_model(spark, f"{run}/model", knots(fit), True)
    log.info("held-out error: %s", mse(scored).first())
    out = [*LINE_COLS, "label", "feature", "is_test", "prediction"]
    return scored.select(*out).unionByName(train.withColumn("prediction", F.lit(None).cast("double")).select(*out))


# ------------------------------------------------------- from a folder

def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, value`` of every line under a folder; large files are split over tasks."""
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file_path"), "value")


def _split_by_text(lines: DataFrame) -> DataFrame:
    """Mark a tenth of the lines as test lines by a seeded hash of their text alone."""
    return lines.withColumn("is_test", is_test(hash_bucket("value", seed=SEED), TEST_FRACTION))


def linear_job_from_text_folder(spark: SparkSession, input_path: str, model_path: str, report_path: str | None = None,
                                quarantine_path: str | None = None, iterations: int = DEFAULT_ITERATIONS,
                                step: float = DEFAULT_STEP) -> DataFrame:
    """Train on a folder of labeled-point text and save the model.

    Returns one row: how many lines were invalid, trained on and held out, the
    saved weights, the held-out error, and whether the training loss ended
    above its start. Weights that are not finite are an error.
    """
    _check_outputs(spark, [model_path, report_path, quarantine_path], False)
    parsed = with_parsed_points(read_text_folder(spark, input_path), width=WIDTH).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            write_new_table(rejected_rows(parsed).select("file_path", "value", "reason"), quarantine_path)
        valid = _split_by_text(valid_rows(parsed))
        fit = fit_from_moments(moments(valid.filter(~F.col("is_test")), width=WIDTH), WIDTH, iterations, step).first()
        if not fit["n"]:
            raise ValueError("cannot fit a linear model on an empty training set")
        require_finite(fit["weights"])
        diverged = fit["final_loss"] > fit["initial_loss"]
        if diverged:
            log.warning("gradient descent diverged: loss %s after %s", fit["final_loss"], fit["initial_loss"])
        scored = valid.filter("is_test").withColumn("prediction", dot(fit["weights"], F.col("features"), WIDTH))
        if report_path:
            write_text_report(spark, scored, report_path, report_line())
        save_linear_model(spark, model_path, fit["weights"], 0.0)
        weights = list(load_linear_model(spark, model_path).first()["weights"])
        error, invalid = mse(scored).first(), rejected_rows(parsed).count()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(
        [(invalid, fit["n"], error["n"], weights, error["mse"], diverged)],
        "n_invalid bigint, n_train bigint, n_test bigint, weights array<double>, mse double, diverged boolean")


def isotonic_job_from_text_folder(spark: SparkSession, input_path: str, model_path: str, isotonic: bool = True,
                                  quarantine_path: str | None = None) -> DataFrame:
    """Fit a monotone curve on a folder of label,feature text and save it.

    Returns one row: how many lines were invalid, trained on and held out, and
    the held-out error.
    """
    _check_outputs(spark, [model_path, quarantine_path], False)
    parsed = with_parsed_observations(read_text_folder(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            write_new_table(rejected_rows(parsed).select("file_path", "value", "reason"), quarantine_path)
        valid = _split_by_text(valid_rows(parsed))
        train = valid.filter(~F.col("is_test"))
        fit, scored = fit_and_score(train, valid.filter("is_test"), isotonic)
        save_isotonic_model(spark, model_path, knots(fit), isotonic)
        error = mse(scored).first()
        counts = rejected_rows(parsed).count(), train.count()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(
        [(*counts, error["n"], error["mse"])], "n_invalid bigint, n_train bigint, n_test bigint, mse double")


# --------------------------------------------------------- per folder

def scheme_code_of(path_col: F.Column) -> F.Column:
    """Text after ``scheme=`` up to the next ``/``; null when absent."""
    code = F.regexp_extract(path_col, r"(?:^|/)scheme=([^/]*)", 1)
    return F.when(path_col.rlike(r"(?:^|/)scheme=[^/]*/"), code)


def _refuse_scheme_models(lines: DataFrame, models_root: str) -> None:
    """Fail before any training when a scheme's model folder is already taken."""
    for row in lines.select("scheme_code").distinct().where("scheme_code IS NOT NULL").collect():
        refuse_existing(lines.sparkSession, f"{models_root}/{row['scheme_code']}")


def linear_job_by_scheme_folder(spark: SparkSession, folder: str, models_root: str | None = None) -> DataFrame:
    """The linear text job once per scheme folder; one model per scheme.

    All schemes are fitted by one grouped aggregate of moments; the small
    per-scheme model table is then saved folder by folder.
    """
    from slopekit.operators.linear import fit_by_group, score_by_group

    models_root = models_root or f"{run_folder(spark, 'linear-by-scheme')}/models"
    lines = read_table(spark, folder, "point_lines").withColumn("scheme_code", scheme_code_of(F.col("file_path")))
    _refuse_scheme_models(lines, models_root)
    valid = split_lines(valid_rows(with_parsed_points(lines.filter(F.col("scheme_code").isNotNull()), width=WIDTH))
                        ).transform(settled)
    fits = fit_by_group(valid.filter(~F.col("is_test")), ["scheme_code"], width=WIDTH).select(
        "scheme_code", F.col("n").alias("n_train"), "weights",
        F.concat(F.lit(f"{models_root}/"), F.col("scheme_code")).alias("model_path")).transform(settled)
    paths = [r["model_path"] for r in fits.select("model_path").collect()]
    save_models(spark, linear_models_frame(fits.withColumn("intercept", F.lit(0.0))), models_root, "model_path",
                ["weights", "intercept"], {p: linear_metadata(WIDTH) for p in paths})
    scored = score_by_group(valid.filter("is_test"), small_side(fits), ["scheme_code"])
    err = mse(scored, groups=["scheme_code"]).withColumnRenamed("n", "n_test")
    return fits.join(err, "scheme_code", "left").select(
        "scheme_code", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mse")


def isotonic_job_by_scheme_folder(spark: SparkSession, folder: str, models_root: str | None = None) -> DataFrame:
    """The monotone text job once per scheme folder, with knot counts."""
    from slopekit.operators.isotonic import monotone_fit

    models_root = models_root or f"{run_folder(spark, 'isotonic-by-scheme')}/models"
    lines = read_table(spark, folder, "observation_lines").withColumn(
        "scheme_code", scheme_code_of(F.col("file_path")))
    _refuse_scheme_models(lines, models_root)
    valid = split_lines(valid_rows(with_parsed_observations(lines.filter(F.col("scheme_code").isNotNull())))
                        ).transform(settled)
    train = valid.filter(~F.col("is_test"))
    fit, scored = fit_and_score(train, valid.filter("is_test"), True, groups=("scheme_code",))
    kn = settled(knots(fit, ["scheme_code"]))
    codes = [r["scheme_code"] for r in kn.select("scheme_code").distinct().collect()]
    save_models(spark, kn.withColumn("model_path", F.concat(F.lit(f"{models_root}/"), F.col("scheme_code"))),
                models_root, "model_path", ["boundary", "prediction"],
                {f"{models_root}/{c}": isotonic_metadata(True) for c in codes})
    n_train = train.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("n_train"))
    k = kn.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("knots"))
    err = mse(scored, groups=["scheme_code"]).withColumnRenamed("n", "n_test")
    return n_train.join(k, "scheme_code").join(err, "scheme_code", "left").select(
        "scheme_code", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "knots", "mse")
