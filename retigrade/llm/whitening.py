"""Whiten embedding vectors with MLlib's block matrices.

Vectors are put on an integer grid, so that sums are exact and equal vectors are recognised. The distinct ones,
centred and indexed, form a matrix in blocks of rows. Its transpose times itself is their scatter, whose
eigenvectors (found on the driver, as the scatter has only as many rows as a vector has entries) make the
whitening matrix. The matrix times that one gives the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retigrade.session import ensure_checkpoint_dir

# Rows of a block, and blocks that one task of the scatter multiplies.
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16

# Components with less than this share of the variance are rounding errors.
NO_VARIANCE = 1e-12


def grid_vectors(rows: DataFrame, vector: str, steps: int = 256) -> DataFrame:
    """``rows`` with usable vectors, and ``x``: whole steps of 1 / ``steps`` in each entry.

    Vectors that are null or hold null or non-finite entries are left out, as are those whose length isn't the most common one.
    """
    ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    good = rows.where(F.col(vector).isNotNull() & F.forall(vector, ok))
    length = good.agg(F.mode(F.size(vector), deterministic=True)).first()[0]
    good = good.where(F.size(vector) == (length or 0)).where(F.size(vector) > 0)
    return good.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("bigint")))


def _number_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (stored ones) with a gapless ``index``."""
    place = F.struct(F.shiftright(F.monotonically_increasing_id(), 33).alias("part"), F.expr("monotonically_increasing_id() & 8589934591").alias("local"))
    rows = rows.withColumn("_place", place)
    counts = dict(rows.groupBy("_place.part").count().collect())
    starts = np.cumsum([0, *[counts.get(i, 0) for i in range(max(counts, default=0) + 1)]]).tolist()
    start = F.element_at(F.lit(starts), (F.col("_place.part") + 1).cast("int"))
    return rows.withColumn("index", (start + F.col("_place.local")).cast("bigint")).drop("_place")


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, with its rows split between tasks and added up block by block."""
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """``rows`` with usable vectors, whitened along the ``components`` directions of largest variance.

    The directions are those of the distinct vectors (on the grid), so copies don't count twice. Adds ``whitened`` (one
    value a component), ``explained`` (each component's share of the variance), ``n`` (distinct vectors), ``deviation`` (the
    exact squared distance of n times the vector from the sum of all) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity at most). Directions without variance are left out; where none has any, no
    row is returned. Columns with the names of the results are replaced.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.drop("x", "whitened", "explained", "n", "deviation", "identity_error")
    placed = grid_vectors(rows, vector)
    distinct = placed.select("x").distinct().checkpoint()
    n = distinct.count()
    size = len(distinct.first()["x"]) if n else 0
    sums = list(distinct.agg(*[F.sum(F.col("x")[i]) for i in range(size)]).first()) if n else []
    indexed = _number_rows(distinct)

    centred = F.zip_with("x", F.lit([s / n for s in sums] or [0.0]), lambda x, mean: x - mean)
    vectors = MLUtils.convertVectorColumnsFromML(indexed.select("index", array_to_vector(centred).alias("vector")), "vector")
    if n:
        matrix = IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, size).persist(StorageLevel.MEMORY_AND_DISK)
        variances, directions = np.linalg.eigh(scatter(matrix) / n)
        total = variances.sum()
        kept = [i for i in range(size - 1, -1, -1) if variances[i] > NO_VARIANCE * total][:components]
    if not n or not kept:
        return _result(placed.limit(0), F.array(F.lit(0.0)), F.lit([0.0]), 0, F.lit(0).cast("decimal(38,0)"), 0.0).drop("x")
    to_white = directions[:, kept] / np.sqrt(variances[kept])
    block = spark.sparkContext.parallelize([((0, 0), Matrices.dense(size, len(kept), to_white.flatten("F").tolist()))], 1)
    product = matrix.multiply(BlockMatrix(block, size, len(kept), size, len(kept))).toIndexedRowMatrix()
    white = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    white = white.select("index", vector_to_array("vector").alias("whitened")).checkpoint()
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)

    pairs = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j) for i in range(len(kept)) for j in range(i + 1)]
    error = max(abs(v) for v in white.agg(*pairs).first())
    # n * x - sums fits a long; its square may not.
    square = lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)")
    apart = F.zip_with("x", F.lit(sums), lambda x, s: x * n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, d: (t + square(d)).cast("decimal(38,0)"))
    found = indexed.select("index", *_names(F.col("x")), deviation.alias("deviation")).join(white, "index").drop("index")
    joined = placed.withColumns(dict(zip(("_a", "_b"), _names(F.col("x"))))).drop("x").join(found, ["_a", "_b"]).drop("_a", "_b")
    return _result(joined, F.col("whitened"), F.lit((variances[kept] / total).tolist()), n, F.col("deviation"), error)


def _names(x: Column) -> list[Column]:
    """128 bits that stand for a vector, so that joins don't move it."""
    return [F.xxhash64(x).alias("_a"), F.xxhash64(F.lit("second"), x).alias("_b")]


def _result(rows: DataFrame, whitened: Column, explained: Column, n: int, deviation: Column, error: float) -> DataFrame:
    return rows.withColumns(
        {"whitened": whitened, "explained": explained, "n": F.lit(n).cast("bigint"), "deviation": deviation, "identity_error": F.lit(float(error))}
    )
