"""Label manifests: normalise raw label rows, validate, de-duplicate, quarantine, encode.

A manifest row is keyed by ``(dataset, split, id_code)``: the same id may be
labelled in two splits, and each split is a separate folder of images.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retigrade.functions import grade_name, strip_ws, threshold_labels, valid_grade_text

KEY = ["dataset", "split", "id_code"]


def normalize_manifest(labels: DataFrame, id_col: str = "image_name", grade_col: str = "grade") -> DataFrame:
    """Keep id and grade of raw label rows: the id stripped of edge white space, the grade as an integer.

    Every row is kept, repeats included. A grade that is not a base-10 integer
    (with an optional minus sign) becomes null; out-of-range values are kept so a
    later validation step can report them.
    """
    grade_text = strip_ws(grade_col)
    grade = F.when(grade_text.rlike(r"^-?[0-9]+$"), grade_text.try_cast("int"))
    return labels.select(
        "label_id",
        "dataset",
        "split",
        strip_ws(id_col).alias("id_code"),
        grade.alias("grade"),
    )


def _validated(labels: DataFrame, k: int) -> DataFrame:
    """Raw rows with cleaned id, validated grade (null when invalid) and the first failing reason."""
    id_code = strip_ws("image_name")
    grade = valid_grade_text("grade", k)
    reason = F.when(id_code.isNull() | (id_code == F.lit("")), F.lit("empty_id")).when(grade.isNull(), F.lit("bad_grade"))
    return labels.select(
        "label_id",
        "dataset",
        "split",
        "source_file",
        "line_no",
        id_code.alias("id_code"),
        grade.alias("grade"),
        reason.alias("reason"),
    )


def _key_grades(valid: DataFrame) -> DataFrame:
    """Per key, the smallest and largest valid grade; a partial aggregate, so hot keys combine map-side."""
    return valid.groupBy(*KEY).agg(F.min("grade").alias("grade_lo"), F.max("grade").alias("grade_hi"))


def clean_manifest(labels: DataFrame, k: int = 5) -> DataFrame:
    """Validated, de-duplicated grade manifest ``dataset, split, id_code, grade``.

    A row is valid when its stripped id is non-empty and its stripped grade text is
    exactly one digit 0..k-1. Repeats of a key with one grade collapse to one row;
    a key seen with two different valid grades is left out (see :func:`label_quarantine`).
    """
    checked = _validated(labels, k).where(F.col("reason").isNull())
    grades = _key_grades(checked)
    return grades.where(F.col("grade_lo") == F.col("grade_hi")).select(*KEY, F.col("grade_lo").alias("grade"))


def label_quarantine(labels: DataFrame, k: int = 5) -> DataFrame:
    """Every raw label row that cannot enter the manifest, with its reason.

    Reasons, first that applies: ``empty_id``, ``bad_grade``, ``conflict`` (a valid
    row whose key carries two or more different valid grades). Together with
    :func:`clean_manifest` this accounts for every raw row.
    """
    checked = _validated(labels, k)
    invalid = checked.where(F.col("reason").isNotNull())
    valid = checked.where(F.col("reason").isNull())
    conflicts = _key_grades(valid).where(F.col("grade_lo") != F.col("grade_hi")).select(*KEY)
    conflicted = valid.join(conflicts, KEY, "left_semi").withColumn("reason", F.lit("conflict"))
    cols = ["label_id", "dataset", "split", "source_file", "line_no", "id_code", "reason"]
    return invalid.select(*cols).unionByName(conflicted.select(*cols))


def grade_names(manifest: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Attach the display name of each grade."""
    return manifest.withColumn("grade_name", grade_name("grade", names))


def ordinal_encode(manifest: DataFrame, k: int = 5, out_col: str = "thresholds") -> DataFrame:
    """Add cumulative threshold labels: entry ``t`` (1..k-1) is 1 when ``grade >= t``."""
    return manifest.withColumn(out_col, threshold_labels("grade", k))


def thresholds_to_grade(df: DataFrame, hard_col: str = "thresholds", soft_col: str | None = None) -> DataFrame:
    """Turn threshold vectors back into grades.

    ``grade_hard`` is the sum of a hard 0/1 vector; ``grade_soft`` counts entries
    of a blended vector that are strictly above one half.
    """
    out = df.withColumn("grade_hard", F.aggregate(hard_col, F.lit(0), lambda acc, x: acc + x).cast("int"))
    if soft_col is not None:
        out = out.withColumn("grade_soft", F.size(F.filter(soft_col, lambda x: x > F.lit(0.5))).cast("int"))
    return out


def class_counts(manifest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per grade within each group (grades with no rows are absent)."""
    by = ["dataset", "split"] if by is None else by
    return manifest.groupBy(*by, "grade").agg(F.count(F.lit(1)).alias("n"))


def dataset_sizes(manifest: DataFrame) -> DataFrame:
    """Rows per (dataset, split), per dataset (split null) and in total (both null)."""
    return manifest.rollup("dataset", "split").agg(F.count(F.lit(1)).alias("n"))


def union_splits(named: Mapping[str, DataFrame], column: str = "split") -> DataFrame:
    """Append frames, tagging each with its name in ``column``; duplicates are kept."""
    frames = [df.withColumn(column, F.lit(name)) for name, df in named.items()]
    if not frames:
        raise ValueError("union_splits needs at least one frame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
