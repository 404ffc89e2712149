"""Streaming jobs: restarts, late files and replays end at the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from retigrade.operators.manifest import clean_manifest
from retigrade.operators.scores import latest_scores
from retigrade.streaming import labels as SL
from retigrade.streaming import scores as SS


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet folders that together hold every row once."""
    ordered = df.withColumn("_slice", F.pmod(F.xxhash64("label_id"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_slice") == i).drop("_slice").write.parquet(path)
        paths.append(path)
    return paths


def test_label_ingest_survives_restart_and_late_files(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "grade_labels.parquet"))
    staging = tempfile.mkdtemp(prefix="retigrade-stream-src-")
    pieces = _split_into_files(labels, staging, 3)
    inbox = tempfile.mkdtemp(prefix="retigrade-stream-in-")
    out = tempfile.mkdtemp(prefix="retigrade-stream-out-")
    ckpt = os.path.join(out, "_checkpoints")

    def arrive(i):
        for name in os.listdir(pieces[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(pieces[i], name), os.path.join(inbox, f"p{i}-{name}"))

    arrive(0)
    for q in SL.start_label_ingest(spark, inbox, out, ckpt, labels.schema, max_files_per_trigger=1):
        q.awaitTermination()
    first = SL.current_manifest(spark, out).count()
    arrive(1)
    arrive(2)
    for q in SL.start_label_ingest(spark, inbox, out, ckpt, labels.schema, max_files_per_trigger=1):
        q.awaitTermination()
    got = sorted(SL.current_manifest(spark, out).select("dataset", "split", "id_code", "grade").collect())
    want = sorted(clean_manifest(labels).collect())
    assert first > 0 and got == want


def test_latest_score_merge_is_order_free_and_idempotent(spark, sf001):
    scores = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="retigrade-merge-"), "latest")
    halves = [scores.where(F.col("split") == "test"), scores.where(F.col("split") != "test")]
    for part in halves + halves[:1]:
        merged = SS.merge_latest_scores(spark, target, part)
    want = latest_scores(scores).select(*SS.LATEST_COLUMNS)
    assert sorted(merged.collect()) == sorted(want.collect())


def test_score_monitor_counts_latest_scores_when_old_rows_arrive_late(spark, sf001):
    from retigrade.operators.manifest import clean_manifest
    from retigrade.operators.scores import build_predictions

    scores = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    models = spark.read.parquet(os.path.join(sf001, "models.parquet"))
    manifest = clean_manifest(spark.read.parquet(os.path.join(sf001, "grade_labels.parquet")))
    cut = scores.selectExpr("percentile_approx(unix_micros(scored_at), 0.5) AS m").first()["m"]
    newer = scores.where(F.unix_micros("scored_at") > cut)
    older = scores.where(F.unix_micros("scored_at") <= cut)
    inbox = tempfile.mkdtemp(prefix="retigrade-scores-in-")
    out = tempfile.mkdtemp(prefix="retigrade-scores-out-")
    ckpt = os.path.join(out, "_checkpoints")
    newer.write.parquet(os.path.join(inbox, "a-newer"))
    q = SS.start_score_monitor(spark, os.path.join(inbox, "*"), scores.schema, models, manifest, out, ckpt)
    q.awaitTermination()
    older.write.parquet(os.path.join(inbox, "b-older"))
    older.write.parquet(os.path.join(inbox, "c-older-again"))  # the late rows arrive twice
    q = SS.start_score_monitor(spark, os.path.join(inbox, "*"), scores.schema, models, manifest, out, ckpt)
    q.awaitTermination()
    got = sorted(SS.current_monitor(spark, out).select("model", "dataset", "n_rows", "n_correct").collect())
    preds = build_predictions(scores, models, manifest)
    want = sorted(
        preds.groupBy("model", "dataset")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("correct").alias("n_correct"))
        .collect()
    )
    assert got == want
