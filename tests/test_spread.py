"""An image that is drawn very often must not keep one task busy alone."""

from pyspark.sql import functions as F

from retigrade.operators.common import join_uses


def test_uses_of_one_row_spread_over_tasks(spark):
    rows = spark.createDataFrame([(i, f"image {i}") for i in range(20)], "id long, image string")
    uses = spark.range(10_400).select(F.when(F.col("id") < 10_000, 3).otherwise(F.col("id") % 20).cast("long").alias("id"), F.col("id").alias("draw_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_uses(rows, uses, ["id"], "draw_id").withColumn("task", F.spark_partition_id())
        found = joined.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r["draw_id"] for r in found) == list(range(10_400))
    assert all(r["image"] == f"image {r['id']}" for r in found)
    hot = [r["task"] for r in found if r["id"] == 3]
    assert len(set(hot)) == 8 and max(map(hot.count, set(hot))) < 2 * len(hot) / 8
