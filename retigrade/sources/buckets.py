"""Keyed tables in buckets, of which a merge rewrites only those it touches.

A key's bucket follows from hashes of its parts: rows that tend to arrive together, such as one model's scores of one
folder, share a few buckets. Each merge writes the buckets it changes under a new version and then an index of
every bucket's current version, so readers see all of a merge or nothing of it, and other buckets keep their files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.sources.versioned import read_current, versions, write_version

BUCKET = "_bucket"


class KeyedTable:
    """The table stored at ``root``, with one row per ``key``.

    ``newest(rows, key)`` reduces the stored and new rows of each key to one. Rows alike in the columns ``together`` share
    ``spread`` of the ``buckets``. These three stay as they were when the table was made. A task merges one bucket, so
    choose enough buckets for the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        newest: Callable[[DataFrame, list[str]], DataFrame],
        together: Sequence[str] = (),
        buckets: int = 64,
        spread: int = 4,
    ):
        self.spark, self.root, self.key, self.newest = spark, root.rstrip("/"), list(key), newest
        own = F.pmod(F.xxhash64(*key), F.lit(spread if together else buckets))
        self.bucket = F.pmod((F.xxhash64(*together) % buckets if together else F.lit(0)) + own, F.lit(buckets)).cast("int")
        self._made: dict[int, int] = {}
        self._old: list[str] = []

    def _current(self) -> dict[int, int]:
        index = read_current(self.spark, f"{self.root}/index")
        return {} if index is None else {r["bucket"]: r["version"] for r in index.collect()}

    def _paths(self, current: dict[int, int]) -> list[str]:
        return [f"{self.root}/data/version={v}/{BUCKET}={b}" for b, v in sorted(current.items())]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """All rows, or those of ``buckets``; None where nothing is stored. The frame stays readable until the merge after the next."""
        current = {b: v for b, v in self._current().items() if buckets is None or b in buckets}
        return self.spark.read.parquet(*self._paths(current)) if current else None

    def merge(self, rows: DataFrame) -> list[int]:
        """Fold ``rows`` into the table and return the buckets that were rewritten.

        Merging the same rows again changes nothing that is read, however often a stopped merge is repeated.
        """
        placed = rows.withColumn(BUCKET, self.bucket)
        touched = sorted(r[0] for r in placed.select(BUCKET).distinct().collect())
        if not touched:
            return []
        current, found = self._current(), versions(self.spark, f"{self.root}/index")
        version = found[-1] + 1 if found else 0
        stored = self._paths({b: current[b] for b in touched if b in current})
        if stored:
            old = self.spark.read.option("basePath", f"{self.root}/data").parquet(*stored).drop("version")
            placed = placed.unionByName(old)
        # Rows that share a bucket share a task, which serves the search for the newest as well.
        merged = self.newest(placed.repartition(BUCKET), [BUCKET, *self.key])
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/data/version={version}")
        changed = current | {b: version for b in touched}
        write_version(self.spark.createDataFrame(sorted(changed.items()), "bucket int, version int"), f"{self.root}/index", version)
        self._drop_old({b: current[b] for b in touched if b in current and self._made.get(b) == current[b]})
        self._made |= {b: version for b in touched}
        return touched

    def _drop_old(self, replaced: dict[int, int]) -> None:
        """Remove what the merge before last left behind, as far as this object wrote it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for old in self._old:
            path(old).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path(old), True)
        self._old = self._paths(replaced)
