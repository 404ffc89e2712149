"""Shards of a document table along a Hilbert curve through its metadata.

Each metadata dimension is quantised to levels of about equal row counts, the
levels give a cell, and the cells are visited in Hilbert order, which keeps
documents that are close in every dimension close in the order. Runs of that
order become shards, so the minimum and maximum of each dimension in a shard's
files stay narrow and readers can skip files by any of the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retigrade.llm.rows import BROADCAST_ROWS, ROW, number_rows
from retigrade.operators.common import checked_broadcast
from retigrade.session import ensure_checkpoint_dir

# Steps between the smallest and largest value that are counted to place the levels.
FINE = 4096

# Hash buckets that split the rows of a cell, so that one crowded cell is ranked by many tasks.
BUCKETS = 1024

# Neighbouring rows of a shard that are written together.
FILE_ROWS = 250_000


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given as rows of ``levels`` (each below ``2**bits``).

    The levels are turned into the transposed index by undoing the curve's
    reflections and rotations from the highest bit down, then Gray-decoded.
    """
    x = levels.astype(np.int64).T.copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        high, low = 1 << shift, (1 << shift) - 1
        for i in range(n):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        carry ^= np.where((x[n - 1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= carry
    index = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> shift) & 1)
    return index


def _string_level(docs: DataFrame, name: str, bits: int) -> Column:
    """Level of a string column by the exact row counts of its distinct values in sorted order; null is 0.

    Values are counted per range of the order, so only the ranges' sums and the least value of each level reach the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = docs.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    counts = counts.repartitionByRange(F.col("value")).withColumn("part", F.spark_partition_id()).checkpoint()
    before, total = [], 0
    for part, n in sorted(counts.groupBy("part").agg(F.sum("n")).collect()):
        before.append((part, total))
        total += n
    if not total:
        return F.lit(0)
    starts = docs.sparkSession.createDataFrame(before, "part int, start long")
    rows = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n")
    levels = counts.join(F.broadcast(starts), "part").select("value", F.floor(rows * 2**bits / total).cast("int").alias("level"))
    cuts = sorted(levels.where("value is not null").groupBy("level").agg(F.min("value")).collect())
    steps = [F.when(F.col(name) >= F.lit(value), level - below).otherwise(0) for (level, value), below in zip(cuts, [0, *(c[0] for c in cuts)])]
    return reduce(add, steps, F.lit(0))


def _steps(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension on a scale from 0 to ``FINE - 1`` between its smallest and largest value; null is -1."""
    ends = docs.agg(*[f(F.col(d)).alias(f"{k}{i}") for i, d in enumerate(dimensions) for k, f in (("lo", F.min), ("hi", F.max))]).first()
    steps = []
    for i, name in enumerate(dimensions):
        lo, hi, value = ends[f"lo{i}"], ends[f"hi{i}"], F.col(name)
        if lo is None:
            steps.append(F.lit(-1))
            continue
        scaled = (value.cast("double") - F.lit(float(lo))) / F.lit(max(float(hi) - float(lo), 1e-300))
        steps.append(F.coalesce(F.floor(scaled * (FINE - 1)).cast("int"), F.lit(-1)))
    return steps


def quantise(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Columns with the level of each dimension, 0 to ``2**bits - 1``, of about equal row counts.

    Counts are exact over all rows; at most ``FINE + 1`` of them per dimension reach the driver.
    """
    strings = {d: _string_level(docs, d, bits) for d in dimensions if isinstance(docs.schema[d].dataType, StringType)}
    numbers = [d for d in dimensions if d not in strings]
    found = dict(zip(numbers, _number_levels(docs, numbers, bits))) if numbers else {}
    return [strings[d] if d in strings else found[d] for d in dimensions]


def _number_levels(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    steps = _steps(docs, dimensions)
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("d"), s.alias("step")) for i, s in enumerate(steps)]))
    counts = docs.select(pairs.alias("p")).groupBy("p.d", "p.step").count().collect()
    levels = []
    for i, step in enumerate(steps):
        own = sorted((r["step"], r["count"]) for r in counts if r["d"] == i)
        total, before, cuts, level = sum(n for _, n in own), 0, [], 0
        for value, n in own:
            while level < before * 2**bits // total:
                cuts.append(value)
                level += 1
            before += n
        levels.append(reduce(add, [(step >= c).cast("int") for c in cuts], F.lit(0)))
    return levels


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], ties: Sequence[str], n_shards: int, bits: int = 5) -> DataFrame:
    """``docs`` with ``curve`` (position on the curve), ``shard`` and ``slot`` (place in the shard, from 0).

    Row counts of shards differ by one at most. Rows of one cell follow a hash of the
    ``ties`` columns, so reruns agree; rows equal in all of them are interchangeable. Null
    values share the lowest level. An empty table stays empty. Columns named ``curve``,
    ``shard`` or ``slot`` are replaced.

    A cell may hold most rows, so rows are ranked within (cell, hash bucket) and the
    buckets' offsets, at most ``2**(dimensions * bits) * BUCKETS`` small rows, are joined.
    """
    spark, n = docs.sparkSession, len(dimensions)
    docs = docs.drop("curve", "shard", "slot")
    levels = quantise(docs, dimensions, bits)
    cells = np.arange(2 ** (n * bits))
    points = np.stack([(cells >> (bits * (n - 1 - i))) & (2**bits - 1) for i in range(n)], axis=1)
    curve = spark.createDataFrame(pd.DataFrame({"_cell": cells, "curve": hilbert_index(points, bits)}))
    cell = reduce(lambda a, b: a * 2**bits + b, levels).cast("bigint")
    tie = F.xxhash64(*ties)
    placed = docs.withColumns({"_cell": cell, "_bucket": F.pmod(tie, F.lit(BUCKETS)).cast("int")})
    placed = placed.join(F.broadcast(curve), "_cell").drop("_cell")

    sizes = placed.groupBy("curve", "_bucket").agg(F.count("*").alias("_n"))
    per_cell = sizes.groupBy("curve").agg(F.sum("_n").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    starts = per_cell.select("curve", (F.sum("_n").over(Window.orderBy("curve")) - F.col("_n")).alias("_cell_start"), total.alias("_total"))
    in_cell = F.sum("_n").over(Window.partitionBy("curve").orderBy("_bucket")) - F.col("_n")
    offsets = sizes.withColumn("_in_cell", in_cell).join(F.broadcast(starts), "curve").drop("_n")

    local = F.row_number().over(Window.partitionBy("curve", "_bucket").orderBy(tie, *ties)) - 1
    ranked = placed.withColumn("_local", local).join(offsets, ["curve", "_bucket"])
    rank = F.col("_cell_start") + F.col("_in_cell") + F.col("_local")
    shard = F.expr(f"(_rank * {n_shards}) div _total")
    first = F.expr(f"(shard * _total + {n_shards} - 1) div {n_shards}")
    out = ranked.withColumn("_rank", rank).withColumn("shard", shard).withColumn("slot", F.col("_rank") - first)
    return out.select(*docs.columns, "curve", F.col("shard").cast("int").alias("shard"), "slot")


def lay_out_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with ``curve``, ``shard`` and ``slot`` along source, language and text size, in curve order.

    Each partition holds up to :data:`FILE_ROWS` neighbouring rows of one shard.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = number_rows(docs.drop("curve", "shard", "slot"))
    size = F.log(F.octet_length(F.coalesce("text", F.lit(""))) + 16.0)
    placed = hilbert_shards(rows.select(ROW, "source", "lang", size.alias("size")).checkpoint(), ["source", "lang", "size"], [ROW], n_shards)
    placed = checked_broadcast(placed.select(ROW, "curve", "shard", "slot").checkpoint(), BROADCAST_ROWS)
    return rows.join(placed, ROW).drop(ROW).repartition("shard", F.expr(f"slot div {FILE_ROWS}")).sortWithinPartitions("shard", "slot")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write ``docs`` in the new folder ``path``, one folder per shard, so that files can be pruned by the metadata."""
    lay_out_documents(docs, n_shards).write.partitionBy("shard").parquet(path)


def measure_pruning(spark: SparkSession, path: str, bands: Sequence[tuple[str, int, int]]) -> DataFrame:
    """How many of the shard files in ``path`` a reader can skip for each source, each language and each band of text sizes.

    A file can be skipped if the least and greatest values of its rows rule out a match. ``bands`` are (name, least, greatest)
    values of ``n_chars``. One row per ``filter`` and ``value``: ``n_docs`` that match, ``n_files``, ``n_skipped``, ``skipped_share``.
    """
    docs = spark.read.parquet(path).select("source", "lang", F.col("n_chars").cast("bigint").alias("size"), F.col("_metadata.file_path").alias("file"))
    names = ("source", "lang", "size")
    files = docs.groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)]).checkpoint()
    n_files = files.count()
    found = []
    for name in ("source", "lang"):
        values = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n_docs"))
        found.append(values.select(F.lit(name).alias("filter"), "value", F.col("value").alias("lo"), F.col("value").alias("hi"), "n_docs"))
    sizes = spark.createDataFrame(list(bands), "value string, lo long, hi long")
    held = [F.count_if(F.col("size").between(lo, hi)).alias(f"band{i}") for i, (_, lo, hi) in enumerate(bands)]
    counts = docs.agg(*held).select(F.explode(F.array(*[F.struct(F.lit(name).alias("value"), F.col(f"band{i}").alias("n_docs")) for i, (name, *_) in enumerate(bands)])).alias("b"))
    sized = sizes.join(counts.select("b.*"), "value").select(F.lit("size").alias("filter"), "value", "lo", "hi", "n_docs")

    def report(values: DataFrame, names: Sequence[str]) -> DataFrame:
        # Files meet only the values in their range.
        reads = reduce(or_, [(F.col("filter") == c) & (F.col("lo") <= F.col(f"max_{c}")) & (F.col("hi") >= F.col(f"min_{c}")) for c in names])
        read = values.join(F.broadcast(files) if n_files <= BROADCAST_ROWS else files, reads, "left")
        return read.groupBy("filter", "value", "n_docs").agg((F.lit(n_files) - F.count("file")).alias("n_skipped"))

    out = report(found[0].union(found[1]), ("source", "lang")).unionByName(report(sized, ("size",)))
    share = F.when(F.lit(n_files) > 0, F.col("n_skipped") / F.lit(float(max(n_files, 1))))
    return out.select("filter", "value", "n_docs", F.lit(n_files).cast("bigint").alias("n_files"), "n_skipped", share.alias("skipped_share"))
