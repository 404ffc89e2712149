"""Latest-score tables and running accuracy while model scores stream in.

The latest score per model and image (latest ``scored_at``, ties to the larger ``score_id``) is kept in a
:class:`~retigrade.sources.buckets.KeyedTable`, so a rescored image always counts once, by its newest score, however late
or often rows arrive, and a batch rewrites only the buckets of the models and folders it scores. The monitor keeps
counts for each bucket and adds them up when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retigrade.operators.common import checked_broadcast
from retigrade.operators.scores import SCORE_KEY, decode_predictions, latest_scores, valid_logits
from retigrade.sources.buckets import KeyedTable

IMAGE_KEY = ["dataset", "split", "id_code"]
LATEST_COLUMNS = [*SCORE_KEY, "score_id", "logits", "scored_at"]


def score_table(spark: SparkSession, target: str) -> KeyedTable:
    """The latest-score table at ``target``. Null or malformed logits are stored as they are."""
    return KeyedTable(spark, target, SCORE_KEY, latest_scores, together=["model", "dataset", "split"])


def merge_latest_scores(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame | None:
    """Fold ``batch`` into the latest-score table at ``target`` and return the table; older and repeated rows change nothing."""
    table = score_table(spark, target)
    table.merge(batch.select(*LATEST_COLUMNS))
    return table.read()


def count_right(latest: DataFrame, models: DataFrame, manifest: DataFrame, by: list[str], k: int = 5) -> DataFrame:
    """Rows and right rows of latest scores in each group."""
    catalogue = checked_broadcast(models.select("model", "head", "n_outputs").dropDuplicates(["model"]), 100_000)
    scored = valid_logits(latest.join(catalogue, "model", "inner"))
    decoded = decode_predictions(scored, k).where(F.col("pred").isNotNull())
    joined = decoded.join(manifest.select(*IMAGE_KEY, "grade"), IMAGE_KEY, "inner")
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("pred") == F.col("grade")).alias("n_correct")
    )


def start_score_monitor(
    spark: SparkSession,
    source: str,
    schema,
    models: DataFrame,
    manifest: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running-accuracy query over score files matching ``source``.

    ``manifest`` and ``models`` are static; pass materialised tables so each
    micro-batch reads them instead of recomputing them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    table, counts = score_table(spark, f"{out_dir}/latest"), _counts_table(spark, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = table.merge(batch.select(*LATEST_COLUMNS))
        if not touched:
            return
        rows = table.read(touched).withColumn("part", table.bucket)
        found = count_right(rows, models, manifest, ["part", "model", "dataset"])
        per = found.groupBy("part").agg(F.collect_list(F.struct("model", "dataset", "n_rows", "n_correct")).alias("counts"))
        parts = spark.createDataFrame([(b,) for b in touched], "part int").join(per, "part", "left")
        counts.merge(parts.withColumn("batch", F.lit(batch_id)))

    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{checkpoint_dir}/monitor").foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _counts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """For each bucket of scores its counts per model and dataset: a few numbers, whatever the bucket holds."""
    newest = lambda rows, key: rows.groupBy(*key).agg(F.max_by(F.struct("counts", "batch"), "batch").alias("b")).select(*key, "b.*")
    return KeyedTable(spark, f"{out_dir}/monitor", ["part"], newest, buckets=1)


def current_monitor(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Rows, right rows and accuracy per (model, dataset) as of the last batch."""
    stored = _counts_table(spark, out_dir).read()
    if stored is None:
        return None
    total = stored.select(F.inline("counts")).groupBy("model", "dataset").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
    return total.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
