"""Access to the project's tables, stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a grading project.
TABLE_NAMES = (
    "grade_labels",
    "image_files",
    "fundus_images",
    "model_scores",
    "image_features",
    "cam_inputs",
    "train_batches",
    "models",
    "head_weights",
    "saved_networks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
