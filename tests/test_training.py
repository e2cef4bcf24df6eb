"""Laws of the trained models (their exact numbers depend on random starts)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paths import data_root
from shelfwise.plans import training


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


def test_factor_model_beats_train_mean(spark, small):
    rows = {r["model"]: r for r in training.baseline_comparison(spark, small).collect()}
    assert rows["mf"]["rmse"] < 0.9 * rows["global_mean"]["rmse"]
    for r in rows.values():
        assert 0 <= r["mae"] <= r["rmse"]


def test_fit_output_shape(spark, small):
    out = training.fit_biased_mf(spark, small)
    entities = {r["entity"]: r["c"] for r in out.groupBy("entity").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert entities["global"] == 1 and entities["user"] > 0 and entities["book"] > 0
    sizes = {r[0] for r in out.where("entity != 'global'").select(F.size("factors")).distinct().collect()}
    assert sizes == {training.DEFAULT_RANK}
    g = out.where("entity = 'global'").first()
    assert g["id"] is None and g["factors"] == []


def test_metrics_run_laws(spark, small):
    metrics = {r["metric"]: r["value"] for r in training.recommendation_run(spark, small, rank=8, epochs=10).collect()}
    assert set(metrics) == {"RMSE", "MAE", "Precision@5", "Recall@5", "Precision@10", "Recall@10"}
    assert metrics["MAE"] <= metrics["RMSE"]
    for k in ("Precision@5", "Recall@5", "Precision@10", "Recall@10"):
        assert 0.0 <= metrics[k] <= 1.0


def jobs_of(spark, work):
    spark.sparkContext.setJobGroup("counted", "")
    work()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
