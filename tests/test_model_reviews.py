"""Comparison of saved models, feature importance, the run log and retraining."""

from __future__ import annotations

from datetime import datetime

import pytest

from kinetiq.operators import models as M
from kinetiq.plans import training as T
from kinetiq.sources.tables import read_table
from kinetiq.sources.versions import current_version, write_version


def test_versions_replace_each_other_and_survive_lost_writes(spark, scratch):
    path = f"{scratch}/table"
    assert current_version(spark, path) is None
    for n in (1, 2):
        write_version(spark, path, spark.range(n).write.parquet)

    def lost(folder):
        spark.range(3).write.parquet(folder)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        write_version(spark, path, lost)
    assert spark.read.parquet(current_version(spark, path)).count() == 2


def test_training_report_counts_every_holdout_row(spark, sf001, scratch):
    windows = read_table(spark, sf001, "train_windows")
    job = T.train_mlp(spark, windows, f"{scratch}/model", f"{scratch}/report").first()
    pairs = spark.read.parquet(f"{scratch}/report/confusion_counts").collect()
    assert sum(r["count"] for r in pairs) == job.n_holdout
    assert sum(r["count"] for r in pairs if r.prediction == r.label) == pytest.approx(job.accuracy * job.n_holdout)
    assert len(M.labels_of(T.load_model(spark, f"{scratch}/model", M.MLP))) == job.classes


def test_perceptron_learns_the_larger_table(spark, data_root):
    job = T.train_mlp_job(spark, f"{data_root}/sf0.1").first()
    assert job.n_valid >= 500 and job.accuracy > 0.5
