"""Reproducible splits, class weights, balanced resampling, batching and row picking.

Randomness comes from keyed hashes of each row's key (see
:mod:`retigrade.functions.hashing`), never from ``rand()``, so a retried task or
a different partitioning yields the same split and the same draws.

Exact ranks within a class use hash buckets: ``Window.partitionBy("grade")``
would put a whole class (often half the rows) into one task. Rows are instead
ranked within ``(grade, bucket)``, where the bucket is the top bits of the
ordering hash, and shifted by the sizes of the earlier buckets. Those prefix
counts form a table of at most ``k * 2**bits`` rows, which is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retigrade.functions import keyed_hash, keyed_uniform, threshold_labels

HASH_BITS = 52
KEY = ["dataset", "split", "id_code"]


def _bucketed(df: DataFrame, order_hash: Column, bucket_bits: int) -> DataFrame:
    if not 0 < bucket_bits <= 20:
        raise ValueError("bucket_bits must be between 1 and 20")
    shift = HASH_BITS - bucket_bits
    return df.withColumn("_h", order_hash).withColumn("_bucket", F.shiftright(F.col("_h"), shift).cast("int"))


def bucket_sizes(rows: DataFrame, class_col: str) -> dict[tuple[int, int], int]:
    """Rows per ``(class, bucket)``: at most ``classes * 2**bits`` numbers, brought to the driver."""
    got = rows.groupBy(class_col, "_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    return {(r[class_col], r["_bucket"]): r["n"] for r in got}


def _offsets(sizes: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    """Rows of earlier buckets of the same class, per ``(class, bucket)``."""
    out, running = [], {}
    for (g, b) in sorted(sizes):
        out.append((int(g), int(b), int(running.get(g, 0))))
        running[g] = running.get(g, 0) + sizes[(g, b)]
    return out


def _ranked(rows: DataFrame, class_col: str, tiebreak: str, offsets: list, extra: dict[int, int] | None, out_col: str):
    """Rank rows of a bucketed frame using driver-computed offsets (and optional per-class values)."""
    spark = rows.sparkSession
    schema = f"{class_col} int, _bucket int, _offset bigint, _extra bigint"
    table = spark.createDataFrame([(g, b, o, (extra or {}).get(g, 0)) for g, b, o in offsets], schema)
    # An id can sit in several splits, whose rows share its hash.
    rest = [c for c in ("dataset", "split") if c in rows.columns and c != tiebreak]
    local = Window.partitionBy(class_col, "_bucket").orderBy("_h", tiebreak, *rest)
    ranked = rows.withColumn("_local", F.row_number().over(local) - 1)
    ranked = ranked.join(F.broadcast(table), [class_col, "_bucket"], "inner")
    return ranked.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_h", "_bucket", "_local", "_offset"
    )


def exact_rank(
    df: DataFrame,
    class_col: str,
    order_hash: Column,
    tiebreak: str = "id_code",
    bucket_bits: int = 10,
    out_col: str = "rank",
) -> DataFrame:
    """0-based rank of each row within its class, ordered by ``(order_hash, tiebreak)``.

    ``class_col`` must take few values (grades): the per-bucket sizes gathered on
    the driver number at most ``classes * 2**bucket_bits``, and the offset table
    built from them is broadcast.
    """
    rows = _bucketed(df, order_hash, bucket_bits)
    offsets = _offsets(bucket_sizes(rows, class_col))
    return _ranked(rows, class_col, tiebreak, offsets, None, out_col).drop("_extra")


def class_sizes(df: DataFrame, class_col: str = "grade") -> list[tuple[int, int]]:
    """``(class, rows)`` pairs sorted by class; a class-sized result brought to the driver."""
    rows = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r[class_col], r["n"]) for r in rows)


def split_quotas(sizes: Sequence[tuple[int, int]], test_size: float = 0.2) -> dict[int, int]:
    """Validation rows per class with exact class proportions.

    The validation total is ``ceil(test_size * n)``; class ``c`` gets
    ``floor(V * n_c / n)`` and the remaining slots go one each to the largest
    fractional parts, ties to the lower class. Integer arithmetic throughout.
    """
    n = sum(c for _, c in sizes)
    if n == 0:
        return {}
    small = [g for g, c in sizes if c < 2]
    if small:
        raise ValueError(f"classes with fewer than two rows cannot be split: {small}")
    frac = Fraction(str(test_size))
    total = math.ceil(frac * n)
    quotas = {g: (total * c) // n for g, c in sizes}
    left = total - sum(quotas.values())
    order = sorted(sizes, key=lambda gc: (-((total * gc[1]) % n), gc[0]))
    for g, _ in order[:left]:
        quotas[g] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 78,
    class_col: str = "grade",
    id_col: str = "id_code",
    bucket_bits: int = 10,
) -> DataFrame:
    """Add ``fold`` ('train' or 'val'): per class, the quota rows with the smallest ``h`` go to 'val'.

    ``h`` is the keyed hash ``md5('<seed>:split:<id>')``, ties by id, so the split
    is rebuilt exactly from the seed. One small job gathers the per-bucket class
    sizes; quotas and rank offsets are computed from them on the driver.
    """
    rows = _bucketed(df, keyed_hash(seed, "split", id_col), bucket_bits)
    sizes = bucket_sizes(rows, class_col)
    per_class: dict[int, int] = {}
    for (g, _), c in sizes.items():
        per_class[g] = per_class.get(g, 0) + c
    quotas = split_quotas(sorted(per_class.items()), test_size)
    ranked = _ranked(rows, class_col, id_col, _offsets(sizes), quotas, "_rank")
    fold = F.when(F.col("_rank") < F.col("_extra"), F.lit("val")).otherwise(F.lit("train"))
    return ranked.withColumn("fold", fold).drop("_rank", "_extra")


def class_weights(train: DataFrame, class_col: str = "grade") -> DataFrame:
    """Per present class: rows, ``1 / rows`` and that weight normalised to sum to one."""
    counts = train.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.withColumn("weight", F.lit(1.0) / F.col("n"))
    everything = Window.partitionBy(F.lit(0))
    return weighted.withColumn("norm_weight", F.col("weight") / F.sum("weight").over(everything))


def sample_weights(train: DataFrame, class_col: str = "grade") -> DataFrame:
    """Each row weighted by the inverse of its class size; the class table (at most k rows) is broadcast."""
    counts = train.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    return train.join(F.broadcast(counts), class_col, "inner").withColumn(
        "sample_weight", F.lit(1.0) / F.col("_n")
    ).drop("_n")


def threshold_weights(train: DataFrame, k: int = 5, class_col: str = "grade") -> DataFrame:
    """Positive weight per threshold ``t = 1..k-1``: summed normalised weights of classes ``>= t``."""
    cw = class_weights(train, class_col)
    per = [F.coalesce(F.sum(F.when(F.col(class_col) >= t, F.col("norm_weight"))), F.lit(0.0)) for t in range(1, k)]
    agg = cw.agg(F.array(*per).alias("pw"))
    return agg.select(F.posexplode("pw").alias("threshold", "pos_weight")).select(
        (F.col("threshold") + 1).cast("int").alias("threshold"), "pos_weight"
    )


def balanced_resample(
    train: DataFrame,
    epoch: int | Sequence[int],
    seed: int = 78,
    n: int | None = None,
    class_col: str = "grade",
    id_col: str = "id_code",
    bucket_bits: int = 10,
) -> DataFrame:
    """Exactly ``n`` draws with replacement for each ``epoch``, each class equally likely, rows uniform within a class.

    With weights ``1 / n_c`` every class carries equal mass, so a draw picks a
    class uniformly and then a rank in it uniformly; draws join rows on
    ``(class, rank)``. A small class is hit by many draws; AQE splits that skewed
    join partition.
    """
    spark: SparkSession = train.sparkSession
    sizes = class_sizes(train, class_col)
    if not sizes:
        raise ValueError("cannot resample an empty training fold")
    n = sum(c for _, c in sizes) if n is None else n
    grades = F.array(*[F.lit(int(g)) for g, _ in sizes])
    counts = F.array(*[F.lit(int(c)) for _, c in sizes])
    g_count = len(sizes)
    draws = spark.range(0, n, 1, max(1, spark.sparkContext.defaultParallelism)).withColumnRenamed("id", "draw_id")
    epochs = [epoch] if isinstance(epoch, int) else epoch
    draws = draws.withColumn("epoch", F.explode(F.array(*[F.lit(e).cast("int") for e in epochs])))
    pick = F.floor(keyed_uniform(seed, "class", "epoch", "draw_id") * g_count).cast("int")
    draws = draws.withColumn("_pick", pick)
    draws = draws.withColumn(class_col, F.element_at(grades, F.col("_pick") + 1)).withColumn(
        "_rank", F.floor(keyed_uniform(seed, "row", "epoch", "draw_id") * F.element_at(counts, F.col("_pick") + 1)).cast(
            "bigint"
        )
    )
    ranked = exact_rank(train, class_col, keyed_hash(seed, "order", id_col), id_col, bucket_bits, "_rank")
    out = draws.select("epoch", "draw_id", class_col, "_rank").join(ranked, [class_col, "_rank"], "inner")
    return out.select("epoch", "draw_id", *[c for c in ranked.columns if c != "_rank"])


def assign_batches(draws: DataFrame, size: int = 32, position_col: str = "draw_id") -> DataFrame:
    """Consecutive batches of ``size`` by draw position; the last batch keeps the remainder."""
    if size < 1:
        raise ValueError("batch size must be positive")
    return draws.withColumn("batch_id", F.floor(F.col(position_col) / F.lit(size)).cast("bigint"))


def batch_balance(batches: DataFrame, k: int = 5, class_col: str = "grade") -> DataFrame:
    """Per batch and present grade: draws of that grade and the number of distinct grades in the batch."""
    g = F.col(class_col)
    agg = batches.groupBy("epoch", "batch_id").agg(F.array(*[F.count_if(g == i) for i in range(k)]).alias("_c"))
    n_grades = sum((F.col("_c")[i] > 0).cast("int") for i in range(k))
    rows = agg.select("epoch", "batch_id", n_grades.alias("n_grades"), F.posexplode("_c").alias(class_col, "n"))
    return rows.where(F.col("n") > 0).select(
        "epoch", "batch_id", F.col(class_col).cast("int").alias(class_col), F.col("n").cast("bigint").alias("n"), "n_grades"
    )


def sample_rows(df: DataFrame, n: int, seed: int, id_cols: Sequence[str] = ("id_code",)) -> DataFrame:
    """``n`` rows uniformly without replacement: the ``n`` smallest keyed hashes.

    A top-``n`` by hash is a uniformly random subset, computed as a distributed
    take-ordered (each task keeps its best ``n``).
    """
    h = keyed_hash(seed, "sample", *id_cols)
    return df.withColumn("_h", h).orderBy("_h", *id_cols).limit(n).drop("_h")


def take_rows(df: DataFrame, positions: Sequence[int], partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows at the given 0-based positions of each partition's ordering; missing positions give no row.

    The filter on ``row_number`` lets Spark keep only the first rows of each
    partition before the shuffle.
    """
    wanted = sorted({int(p) for p in positions if p >= 0})
    if not wanted:
        return df.limit(0).withColumn("position", F.lit(None).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= wanted[-1] + 1)
    return ranked.where((F.col("_rn") - 1).isin(wanted)).withColumn("position", (F.col("_rn") - 1).cast("int")).drop("_rn")


def pick_examples(
    preds: DataFrame, n: int = 6, by: Sequence[str] = ("model", "dataset", "split"), order: str = "id_code"
) -> DataFrame:
    """First ``n // 2`` right and first ``n // 2`` wrong rows per group; a short side is not topped up."""
    half = n // 2
    w = Window.partitionBy(*by, "correct").orderBy(order)
    ranked = preds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= half)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_thresholds(df: DataFrame, k: int = 5) -> DataFrame:
    """Add int threshold labels of the grade."""
    return df.withColumn("thresholds", threshold_labels("grade", k))
