"""Keyed tables: merges leave other buckets' files alone, and replaced ones go."""

import glob
import os

from pyspark.sql import functions as F

from retigrade.sources.buckets import KeyedTable


def newest(rows, key):
    return rows.groupBy(*key).agg(F.max("n").alias("n"))


def test_merges_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    root = str(tmp_path / "table")
    make = lambda: KeyedTable(spark, root, ["model", "id"], newest, together=["model"], buckets=16, spread=2)
    rows = lambda model, n: spark.range(40).select(F.lit(model).alias("model"), "id", F.lit(n).alias("n"))
    files = lambda: glob.glob(f"{root}/data/*/*/*.parquet")
    table = make()
    assert table.read() is None and table.merge(rows("a", 1).limit(0)) == []
    models = [f"m{i}" for i in range(8)]
    for m in models:
        table.merge(rows(m, 5))
    current = lambda: {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in table.read().inputFiles()}
    before = current()
    touched = table.merge(rows("m3", 7))
    assert 0 < len(touched) <= 2
    kept = {f: t for f, t in before.items() if int(f.split("_bucket=")[1].split("/")[0]) not in touched}
    assert kept and kept.items() <= current().items()
    found = {(r["model"], r["id"]): r["n"] for r in table.read().collect()}
    assert found == {(m, i): 7 if m == "m3" else 5 for m in models for i in range(40)}

    # Old rows and rows merged again change nothing, also for a new process.
    make().merge(rows("m3", 6))
    make().merge(rows("m3", 7))
    assert {(r["model"], r["id"]): r["n"] for r in make().read().collect()} == found

    # What this table replaced is gone after the next merge.
    size = len(files())
    for n in range(8, 13):
        table.merge(rows("m3", n))
    assert len(files()) <= size + 2 * len(touched)
