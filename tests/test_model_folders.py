"""Many models saved by tasks: complete ones or none, and nothing overwritten."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from slopekit.sources import model_folders
from slopekit.sources.model_folders import save_model_folders
from slopekit.sources.models import PathExistsError, is_complete_model, linear_models_frame, load_linear_model


def _models(spark, root: str, count: int):
    table = spark.range(count).select(
        F.concat(F.lit(f"{root}/m"), "id").alias("model_path"), F.array(F.col("id") * 1.5, F.lit(2.0)).alias("weights"),
        F.lit(0.0).alias("intercept"), F.lit('{"class":"c","version":"1.0","numFeatures":2}').alias("metadata"))
    return linear_models_frame(table).select("model_path", "weights", "intercept"), table.select("model_path", "metadata")


@pytest.mark.parametrize("by_driver", [False, True])
def test_saves_what_is_missing(spark, scratch_dir, monkeypatch, by_driver):
    if by_driver:  # as for a file system that only Hadoop knows
        monkeypatch.setattr(model_folders, "TaskFiles", lambda root: arrow_does_not_know(root))

        def arrow_does_not_know(root):
            raise ValueError(root)

    assert {r[0] for r in save_model_folders(*_models(spark, scratch_dir, 5), scratch_dir).collect()} == {f"{scratch_dir}/m{i}" for i in range(5)}
    with pytest.raises(PathExistsError):
        save_model_folders(*_models(spark, scratch_dir, 9), scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/m7")
    more = save_model_folders(*_models(spark, scratch_dir, 9), scratch_dir, skip_existing=True)
    assert {r[0] for r in more.collect()} == {f"{scratch_dir}/m{i}" for i in range(5, 9)}
    assert all(is_complete_model(spark, f"{scratch_dir}/m{i}") for i in range(9))
    assert load_linear_model(spark, f"{scratch_dir}/m7").first()["weights"] == [10.5, 2.0]


def test_a_task_that_stopped_goes_on(scratch_dir):
    stage, target = f"{scratch_dir}/stage", f"{scratch_dir}/deep/model"
    for half in ("metadata", "data"):
        os.makedirs(f"{stage}/{half}/_model=k")
        open(f"{stage}/{half}/_model=k/part-0", "w").close()

    class Stops(model_folders.TaskFiles):
        steps = 0

        def __getattribute__(self, name):
            if name in ("make", "move", "mark"):
                if Stops.steps == 0:
                    raise ConnectionError("executor lost")
                Stops.steps -= 1
            return super().__getattribute__(name)

    for steps in range(7):
        assert not os.path.exists(target)
        Stops.steps = steps
        with pytest.raises(ConnectionError):
            model_folders._place(Stops(scratch_dir), stage, "k", target)
    for _ in range(2):  # a second attempt of a task that had finished changes nothing
        model_folders._place(model_folders.TaskFiles(scratch_dir), stage, "k", target)
        assert sorted(os.listdir(f"{target}/data")) == ["_SUCCESS", "part-0"]
