"""Model folders: layout, Spark's own loaders, refusal of existing paths, reports."""

from __future__ import annotations

import json
import os

import pytest

from slopekit.sources.models import (
    PathExistsError, is_complete_model, load_isotonic_model, load_linear_model, report_line, save_isotonic_model,
    save_linear_model, write_text_report,
)


def test_linear_round_trip_and_spark_loader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lin")
    save_linear_model(spark, path, [0.5, -1.25, 3.0], 0.0)
    assert is_complete_model(spark, path)
    meta = json.loads(open([os.path.join(path, "metadata", f) for f in os.listdir(os.path.join(path, "metadata"))
                            if f.startswith("part-")][0]).read())
    assert meta == {"class": "org.apache.spark.mllib.regression.LinearRegressionModel", "version": "1.0",
                    "numFeatures": 3}
    row = load_linear_model(spark, path).first()
    assert row["weights"] == [0.5, -1.25, 3.0] and row["intercept"] == 0.0 and row["num_features"] == 3
    from pyspark.mllib.regression import LinearRegressionModel

    model = LinearRegressionModel.load(spark.sparkContext, path)
    assert list(model.weights.toArray()) == [0.5, -1.25, 3.0]


def test_isotonic_round_trip_and_spark_loader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "iso")
    kn = spark.createDataFrame([(3.0, 5.0), (1.0, 1.0), (2.0, 3.0)], "boundary double, prediction double")
    save_isotonic_model(spark, path, kn, True)
    got = sorted((r["boundary"], r["prediction"], r["isotonic"]) for r in load_isotonic_model(spark, path).collect())
    assert got == [(1.0, 1.0, True), (2.0, 3.0, True), (3.0, 5.0, True)]
    from pyspark.mllib.regression import IsotonicRegressionModel

    model = IsotonicRegressionModel.load(spark.sparkContext, path)
    assert model.predict(1.5) == pytest.approx(2.0)
    assert model.isotonic


def test_existing_path_is_refused_and_untouched(spark, scratch_dir):
    path = os.path.join(scratch_dir, "taken")
    os.makedirs(path)
    marker = os.path.join(path, "keep.txt")
    open(marker, "w").write("x")
    with pytest.raises(PathExistsError):
        save_linear_model(spark, path, [1.0], 0.0)
    assert os.listdir(path) == ["keep.txt"]


def test_report_lines_read_back_exactly(spark, scratch_dir):
    df = spark.createDataFrame([(0.1 + 0.2, 1e-7), (-3.0, 123456789.125)], "prediction double, label double")
    path = os.path.join(scratch_dir, "report")
    write_text_report(spark, df, path, report_line())
    back = sorted(tuple(float(v) for v in r["value"].split("\t\t")) for r in spark.read.text(path).collect())
    assert back == sorted((r["prediction"], r["label"]) for r in df.collect())


def test_many_models_in_one_write(spark, scratch_dir):
    from pyspark.mllib.regression import IsotonicRegressionModel, LinearRegressionModel

    from slopekit.sources.models import isotonic_metadata, linear_metadata, linear_models_frame, save_models

    root = os.path.join(scratch_dir, "many")
    lin = spark.createDataFrame([(f"{root}/a/lin", [1.0, 2.0], 0.0), (f"{root}/b/lin", [3.0, 4.0], 0.5)],
                                "model_path string, weights array<double>, intercept double")
    save_models(spark, linear_models_frame(lin), root, "model_path", ["weights", "intercept"],
                {f"{root}/a/lin": linear_metadata(2), f"{root}/b/lin": linear_metadata(2)})
    b = LinearRegressionModel.load(spark.sparkContext, f"{root}/b/lin")
    assert list(b.weights.toArray()) == [3.0, 4.0] and b.intercept == 0.5
    kn = spark.createDataFrame([(f"{root}/c/iso", 1.0, 1.0), (f"{root}/c/iso", 2.0, 3.0), (f"{root}/d/iso", 5.0, 7.0)],
                               "model_path string, boundary double, prediction double")
    save_models(spark, kn, root, "model_path", ["boundary", "prediction"],
                {f"{root}/c/iso": isotonic_metadata(True), f"{root}/d/iso": isotonic_metadata(True)})
    c = IsotonicRegressionModel.load(spark.sparkContext, f"{root}/c/iso")
    assert c.predict(1.5) == pytest.approx(2.0)
    assert is_complete_model(spark, f"{root}/d/iso")
    with pytest.raises(PathExistsError):
        save_models(spark, kn, root, "model_path", ["boundary", "prediction"], {f"{root}/c/iso": isotonic_metadata(True)})
