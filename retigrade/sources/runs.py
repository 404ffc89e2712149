"""Saved training runs: one folder a run, with the head and validation loss of every epoch that was finished.

An epoch is a version of the run's table, so one that was interrupted while being written doesn't count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retigrade.sources.versioned import versions, write_version

EPOCH = "epoch int, weights array<array<double>>, intercepts array<double>, val_loss double"


def save_epoch(spark: SparkSession, run_dir: str, epoch: int, head: Sequence[Sequence[float]], val_loss: float) -> None:
    """Save ``head``, a row of weights and an intercept for each output, as the result of ``epoch``."""
    row = (epoch, [list(w[:-1]) for w in head], [w[-1] for w in head], val_loss)
    write_version(spark.createDataFrame([row], EPOCH), f"{run_dir}/epochs", epoch)


def load_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """All saved epochs of a run; none for a folder without any."""
    found = [f"{run_dir}/epochs/v={v}" for v in versions(spark, f"{run_dir}/epochs")]
    return spark.read.schema(EPOCH).parquet(*found) if found else spark.createDataFrame([], EPOCH)


def load_head(spark: SparkSession, run_dir: str, epoch: int | None = None) -> dict:
    """An ordinal head for :func:`~retigrade.operators.heads.score_linear_heads`, named after the run and epoch.

    Without ``epoch`` the one of lowest validation loss is taken, the earliest on ties.
    """
    run = load_run(spark, run_dir)
    rows = run.orderBy("val_loss", "epoch") if epoch is None else run.where(run["epoch"] == epoch)
    best = rows.first()
    if best is None:
        raise ValueError(f"no such saved epoch in {run_dir}")
    name = f"{run_dir.rstrip('/').rsplit('/', 1)[-1]}:{best['epoch']}"
    return {"model": name, "head": "ordinal", "weights": best["weights"], "bias": best["intercepts"]}
