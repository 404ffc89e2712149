"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows; otherwise join by shuffle.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_uses(rows: DataFrame, uses: DataFrame, key: Sequence[str], use_id: str, together: int = 64) -> DataFrame:
    """Join ``rows``, unique by ``key``, with their ``uses``, of which a few rows may have very many.

    A row with more than ``together`` uses is copied, and its uses are dealt to the copies by ``use_id``, so that large rows
    such as images, and the work on each use, spread over tasks. Only keys are counted and compared for that.
    """
    counts = uses.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > together)
    copies = checked_broadcast(counts.select(*key, F.ceil(F.col("_n") / together).alias("_copies")), 1_000_000)
    some = F.coalesce("_copies", F.lit(1))
    dealt = uses.join(copies, list(key), "left").withColumn("_copy", F.pmod(F.xxhash64(use_id), some)).drop("_copies")
    copied = rows.join(copies, list(key), "left").withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), some - 1))).drop("_copies")
    return copied.join(dealt, [*key, "_copy"]).drop("_copy")


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Hash-spread ``df`` over the cluster's cores when it comes from fewer files than cores.

    Python stages (pixels, per-batch mixing) run one task per partition; a small
    table stored as a single file would otherwise run on one core. Inputs of many
    files are left as they are. The files are counted from the plan, so nothing runs here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(cores, *key)
    return df
