"""Writers for job outputs: Parquet tables and small CSV reports."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite", compression: str | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, optionally partitioned or with another than the session's compression; returns the path."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(df: DataFrame, path: str) -> DataFrame:
    """Read the table that ``df`` was written to, with its types.

    Partition values are stored as folder names, so without the schema an id like '007' would come back as 7.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file with a header and no index column.

    Reports are class- or model-sized, so a single output file is cheap.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_all(*writes: tuple) -> list[str]:
    """Run independent writes as concurrent Spark jobs.

    Each item is ``(writer, df, path, *args)`` with ``writer`` one of the functions
    above; the outputs must not depend on each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        jobs = [pool.submit(w[0], *w[1:]) for w in writes]
        return [j.result() for j in jobs]
