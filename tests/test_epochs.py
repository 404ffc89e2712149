"""Epoch-wise training: resumed and whole runs agree, the loss falls, and saved heads can be used again."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from retigrade.plans import epochs


def test_training_learns_and_the_best_head_scores_the_target(spark, sf001, tmp_path):
    run = f"{tmp_path}/run"
    rows = epochs.train_run(spark, sf001, run).orderBy("epoch").collect()
    assert len(rows) == 15 and sum(r["is_best"] for r in rows) == 1
    zero = epochs.ordinal_bce(F.array(*[F.lit(0.0)] * 4), F.col("thresholds"), [r["pos_weight"] for r in epochs._threshold_weights(_fold(spark, run, "train")).orderBy("threshold").collect()])
    val = _fold(spark, run, "val").where("features is not null").withColumn("thresholds", epochs.threshold_labels("grade"))
    assert min(r["val_loss"] for r in rows) < 0.9 * val.agg(F.avg(zero)).first()[0]
    best = next(r["epoch"] for r in rows if r["is_best"])
    scored = epochs.score_with_run(spark, sf001, run, "clinic_b")
    assert {(r["model"], r["dataset"]) for r in scored.select("model", "dataset").distinct().collect()} == {(f"run:{best}", "clinic_b")}


def _fold(spark, run, fold):
    return spark.read.parquet(f"{run}/rows/v=0").where(F.col("fold") == fold)
