"""Incremental jobs over a folder of tables: streamed label ingest, score monitor, latest-score merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.plans.common import KEY, MANIFEST_SQL, PREDICTIONS_SQL, Project
from retigrade.session import new_run_dir
from retigrade.sources.sinks import write_table
from retigrade.streaming import labels as SL
from retigrade.streaming import scores as SS


# Batches in which stored scores are merged.
MERGED_BATCHES = 3


def _source_glob(root: str, name: str) -> str:
    """A pattern that matches exactly the named table; streams accept a single file only as a pattern."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def stream_label_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the clean manifest from label rows read as a stream; returns the maintained table."""
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "stream_label_ingest")
    schema = project.table("grade_labels").schema
    for q in SL.start_label_ingest(spark, _source_glob(root, "grade_labels"), out_dir, f"{out_dir}/_checkpoints", schema):
        q.awaitTermination()
    return SL.current_manifest(spark, out_dir).select(*KEY, "grade")


def stream_score_monitor(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running accuracy per model and dataset from scores read as a stream."""
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "stream_score_monitor")
    write_table(project.manifest(), f"{out_dir}/static/manifest")
    write_table(project.table("models"), f"{out_dir}/static/models")
    manifest = spark.read.parquet(f"{out_dir}/static/manifest")
    models = spark.read.parquet(f"{out_dir}/static/models")
    schema = project.table("model_scores").schema
    q = SS.start_score_monitor(
        spark, _source_glob(root, "model_scores"), schema, models, manifest, out_dir, f"{out_dir}/_checkpoints"
    )
    q.awaitTermination()
    return SS.current_monitor(spark, out_dir).select("model", "dataset", "n_rows", "n_correct", "accuracy")


def latest_scores_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge scoring output into a latest-score table in batches that cut across images.

    Scores of one image are spread over the batches whatever their age, so older ones also arrive after newer
    ones, and the first batch is merged a second time; the table ends with the latest score of every key.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "latest_scores_merge")
    scores = project.table("model_scores")
    batch = F.pmod(F.xxhash64("score_id"), F.lit(MERGED_BATCHES))
    table = SS.score_table(spark, f"{out_dir}/latest_scores")
    for number in (*range(MERGED_BATCHES), 0):
        table.merge(scores.where(batch == number).select(*SS.LATEST_COLUMNS))
    return table.read().select(*SS.LATEST_COLUMNS)


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB): what the maintained tables hold once every row has arrived
# --------------------------------------------------------------------------- #

STREAM_LABEL_INGEST_SQL = "WITH " + MANIFEST_SQL + "\nSELECT dataset, split, id_code, grade FROM manifest"

STREAM_SCORE_MONITOR_SQL = (
    "WITH "
    + PREDICTIONS_SQL
    + """
SELECT model, dataset, count(*) AS n_rows, count_if(correct) AS n_correct, count_if(correct) / count(*) AS accuracy
FROM predictions GROUP BY model, dataset"""
)

LATEST_SCORES_MERGE_SQL = """
SELECT model, dataset, split, id_code, score_id, logits, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model, dataset, split, id_code ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores) WHERE rn = 1"""
