"""Grow one ordinal head epoch by epoch on feature vectors, and use saved heads later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions.grades import threshold_labels
from retigrade.operators import heads as HD
from retigrade.operators.descent import learning_rate, train_epoch
from retigrade.operators.history import best_epochs
from retigrade.operators.losses import ordinal_bce
from retigrade.operators.sampling import assign_batches, balanced_resample, threshold_weights as _threshold_weights
from retigrade.plans.common import KEY, TARGET, Project
from retigrade.plans.training import SEED
from retigrade.session import new_run_dir
from retigrade.sources.runs import load_head, load_run, save_epoch
from retigrade.sources.sinks import write_table
from retigrade.sources.versioned import versions, write_version

K = 5
FEATURES = 32


def train_run(
    spark: SparkSession, root: str, run_dir: str, epochs: int = 15, batch_size: int = 32, seed: int = SEED, stop_after: int | None = None
) -> DataFrame:
    """Train up to ``epochs`` epochs in ``run_dir``, going on from the last one saved there.

    An epoch takes its class-balanced draws of the training fold that have features, in batches, and starts from the head
    of the epoch before. Returns a row for each saved epoch with its head, validation loss and whether it improved.
    """
    if not versions(spark, f"{run_dir}/rows"):
        project = Project(spark, root)
        feats = HD.latest_features(project.table("image_features"), FEATURES).select(*KEY, "features")
        write_version(project.source_split().join(feats, KEY, "left"), f"{run_dir}/rows", 0)
    rows = spark.read.parquet(f"{run_dir}/rows/v=0").withColumn("thresholds", threshold_labels("grade", K))
    train, val = (rows.where(F.col("fold") == fold).drop("fold") for fold in ("train", "val"))
    # Weights come from the whole training fold, also from images without features.
    pos_weight = [r["pos_weight"] for r in _threshold_weights(train, K).orderBy("threshold").collect()]

    saved = load_run(spark, run_dir).orderBy("epoch").collect()
    losses = [r["val_loss"] for r in saved]
    head = [[*w, b] for w, b in zip(saved[-1]["weights"], saved[-1]["intercepts"])] if saved else [[0.0] * (FEATURES + 1)] * (K - 1)
    for epoch in range(len(saved), min(epochs, stop_after or epochs)):
        draws = assign_batches(balanced_resample(train, epoch, seed), batch_size).where(F.col("features").isNotNull())
        head = train_epoch(draws.withColumnRenamed("thresholds", "labels"), head, pos_weight, learning_rate(losses), seed)
        logits = F.array(*[HD.dot_logit("features", w[:-1], w[-1]) for w in head])
        scored = val.where(F.col("features").isNotNull()).select("thresholds", logits.alias("logits"))
        losses.append(scored.agg(F.avg(ordinal_bce(F.col("logits"), F.col("thresholds"), pos_weight))).first()[0])
        save_epoch(spark, run_dir, epoch, head, losses[-1])
    history = best_epochs(load_run(spark, run_dir).withColumn("run_id", F.lit(run_dir)))
    return history.select("epoch", "weights", "intercepts", "val_loss", "improved", "is_best")


def score_with_run(spark: SparkSession, root: str, run_dir: str, dataset: str | None = None) -> DataFrame:
    """Logits and predicted grades of a saved run's best head on the latest features of ``dataset``, or of all images."""
    feats = HD.latest_features(Project(spark, root).table("image_features"), FEATURES)
    feats = feats.where(F.col("dataset") == dataset) if dataset else feats
    return HD.score_linear_heads(feats, [load_head(spark, run_dir)], K)


def train_by_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Train a head over 15 epochs, saving each, and grade the target's images with the best one."""
    run_dir = new_run_dir(spark, "train_by_epochs")
    history = train_run(spark, root, run_dir)
    write_table(score_with_run(spark, root, run_dir, TARGET), f"{run_dir}/target_scores")
    return history
