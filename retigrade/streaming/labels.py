"""Keep the clean grade manifest up to date while label rows stream in.

Two streaming queries share the input. The first keeps, per image key, the
smallest and largest valid grade seen so far in Spark's checkpointed state
store; every micro-batch merges the keys it changed into a keyed table, from which
the manifest is read (keys whose grades agree), so a key that later receives a
conflicting grade drops out. The second appends undecodable rows (empty id, bad
grade) to a quarantine folder per micro-batch. Checkpoints make a restart resume
where it stopped; a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retigrade.functions import strip_ws, valid_grade_text
from retigrade.sources.buckets import KeyedTable

KEY = ["dataset", "split", "id_code"]


def _checked(stream: DataFrame, k: int) -> DataFrame:
    id_code = strip_ws("image_name")
    grade = valid_grade_text("grade", k)
    reason = F.when(id_code.isNull() | (id_code == F.lit("")), F.lit("empty_id")).when(grade.isNull(), F.lit("bad_grade"))
    return stream.select(
        "label_id", "dataset", "split", "source_file", "line_no", id_code.alias("id_code"), grade.alias("grade"), reason.alias("reason")
    )


def grade_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Smallest and largest valid grade and label rows of every image, as of the last micro-batch."""
    state = F.struct("grade_lo", "grade_hi", "n_rows", "batch")
    newest = lambda rows, key: rows.groupBy(*key).agg(F.max_by(state, "batch").alias("s")).select(*key, "s.*")
    return KeyedTable(spark, f"{out_dir}/manifest", KEY, newest, together=["dataset", "split"])


def start_label_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    k: int = 5,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the manifest and quarantine queries over label files matching ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    checked = _checked(reader.parquet(source), k)

    grades = checked.where(F.col("reason").isNull()).groupBy(*KEY).agg(
        F.min("grade").alias("grade_lo"), F.max("grade").alias("grade_hi"), F.count(F.lit(1)).alias("n_rows")
    )

    table = grade_table(spark, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id)))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={int(batch_id)}")

    def start(frame: DataFrame, mode: str, fn, name: str) -> StreamingQuery:
        writer = frame.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint_dir}/{name}").foreachBatch(fn)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return [
        start(grades, "update", publish, "manifest"),
        start(checked.where(F.col("reason").isNotNull()), "append", quarantine, "quarantine"),
    ]


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The maintained manifest as of the last completed micro-batch."""
    grades = grade_table(spark, out_dir).read()
    return None if grades is None else grades.where("grade_lo = grade_hi").select(*KEY, F.col("grade_lo").alias("grade"))
