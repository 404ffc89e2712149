"""Matching manifests to image files and decoded images.

All matches are equi-joins on ``(dataset, split, name)`` so they shuffle on the
image key and never probe files one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retigrade.functions.images import image_valid

KEY = ["dataset", "split", "id_code"]

# Candidate file names of an id, in priority order: id + '.png', id + '.jpg', bare id.
CANDIDATE_EXTENSIONS = (".png", ".jpg", "")


def list_image_files(files: DataFrame, ext: str = ".png") -> DataFrame:
    """Files whose name ends with ``ext`` (case-sensitive), with size in MiB."""
    return files.where(F.col("file_name").endswith(ext)).select(
        "path",
        "dataset",
        "split",
        "file_name",
        (F.col("length").cast("double") / F.lit(1048576.0)).alias("size_mib"),
        "modified_at",
    )


def image_paths(
    manifest: DataFrame, root: str | F.Column, ext: str = ".png", folder_col: str | None = None, out_col: str = "path"
) -> DataFrame:
    """Add the conventional file path ``root[/<folder_col>]/<id_code><ext>`` of each manifest row.

    For folders addressed by convention rather than listed; ``folder_col`` names a
    column (for example a split's folder) placed between the root and the file name.
    """
    base = root if isinstance(root, F.Column) else F.lit(root.rstrip("/"))
    parts = [base] + ([F.col(folder_col)] if folder_col else []) + [F.concat(F.col("id_code"), F.lit(ext))]
    return manifest.withColumn(out_col, F.concat_ws("/", *parts))


def _files_by_id(files: DataFrame, ext: str) -> DataFrame:
    """Image keys served by files named ``<id><ext>``.

    ``file_name == id_code + ext`` holds exactly when the name ends with ``ext``
    and the rest equals the id, so the match becomes an equi-join on the image
    key ``(dataset, split, id_code)``, the key the manifest is already
    partitioned by.
    """
    named = files.where(F.col("file_name").endswith(ext)) if ext else files
    id_code = F.expr(f"substring(file_name, 1, length(file_name) - {len(ext)})") if ext else F.col("file_name")
    return named.select("dataset", "split", id_code.alias("id_code"))


def filter_existing(manifest: DataFrame, files: DataFrame, ext: str = ".png") -> DataFrame:
    """Manifest rows whose file ``id_code + ext`` exists in the same dataset and split."""
    return manifest.join(_files_by_id(files, ext), KEY, "left_semi")


def missing_images(manifest: DataFrame, files: DataFrame, ext: str = ".png", first: int = 10) -> DataFrame:
    """Per (dataset, split) of the manifest: rows without file ``id_code + ext`` and the smallest missing ids.

    The smallest ids come from a per-group top-k (``row_number <= first``), which
    Spark limits before the shuffle, so a group with many missing rows never
    gathers them in one task.
    """
    missing = manifest.select(*KEY).join(_files_by_id(files, ext), KEY, "left_anti")
    counts = missing.groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("n_missing"))
    w = _group_order("dataset", "split")
    smallest = (
        missing.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= first)
        .groupBy("dataset", "split")
        .agg(F.array_sort(F.collect_list("id_code")).alias("first_missing"))
    )
    groups = manifest.select("dataset", "split").distinct()
    return (
        groups.join(counts, ["dataset", "split"], "left")
        .join(smallest, ["dataset", "split"], "left")
        .select(
            "dataset",
            "split",
            F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
            F.coalesce("first_missing", F.array().cast("array<string>")).alias("first_missing"),
        )
    )


def _group_order(*cols: str):
    return Window.partitionBy(*cols).orderBy("id_code")


def resolve_image_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Each manifest row with the path of its first existing candidate file, or null.

    Candidates are ``id + '.png'``, ``id + '.jpg'`` and the bare id. Instead of
    exploding candidates on the manifest side, each file states which id it would
    serve and at what priority, so the join and the per-key choice share one
    shuffle on the manifest key.
    """
    served = [
        F.struct(
            F.when(F.col("file_name").endswith(ext), F.expr(f"substring(file_name, 1, length(file_name) - {len(ext)})"))
            .alias("id_code")
            if ext
            else F.col("file_name").alias("id_code"),
            F.lit(priority).alias("priority"),
        )
        for priority, ext in enumerate(CANDIDATE_EXTENSIONS)
    ]
    offers = (
        files.select("dataset", "split", "path", F.explode(F.array(*served)).alias("offer"))
        .select("dataset", "split", "path", "offer.id_code", "offer.priority")
        .where(F.col("id_code").isNotNull())
    )
    matched = manifest.join(offers, KEY, "left")
    order = F.when(F.col("path").isNotNull(), F.struct("priority", "path"))
    return matched.groupBy(*KEY, "grade").agg(F.min_by("path", order).alias("path"))


def unresolved(resolved: DataFrame) -> DataFrame:
    """Rows of :func:`resolve_image_files` that found no file."""
    return resolved.where(F.col("path").isNull()).select(*KEY, "grade")


def require_resolved(resolved: DataFrame) -> DataFrame:
    """Strict mode: fail the job when any manifest row has no file.

    The check is a filter that keeps every row and raises on a missing path; as
    a filter it is always evaluated (an unused column would be pruned away).
    """
    message = F.concat(F.lit("no image file for "), F.concat_ws("/", *[F.col(c) for c in KEY]))
    guard = F.when(F.col("path").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return resolved.where(guard)


def image_decode_audit(files: DataFrame, images: DataFrame) -> DataFrame:
    """Per image folder: files listed, decoded, undecodable, grey and with alpha."""
    img = images.select(
        "path",
        image_valid("image").alias("valid"),
        F.col("image.nChannels").alias("channels"),
    )
    joined = files.select("path", "dataset", "split").join(img, "path", "left")
    valid = F.coalesce(F.col("valid"), F.lit(False))
    return joined.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(valid).alias("n_decoded"),
        F.count_if(F.col("valid").isNotNull() & ~valid).alias("n_invalid"),
        F.count_if(valid & (F.col("channels") == 1)).alias("n_grey"),
        F.count_if(valid & (F.col("channels") == 4)).alias("n_alpha"),
    )
