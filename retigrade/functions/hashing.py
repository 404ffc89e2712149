"""Keyed hashing: reproducible pseudo-random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so retried or re-partitioned
tasks would draw differently. Instead every draw is a function of its key:
``h(tag, key)`` is the first 13 hex digits of ``md5('<seed>:<tag>:<key>')`` read
as a 52-bit integer, and ``u = (h + 0.5) / 2**52`` is uniform on (0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def keyed_hash(seed: int | str | Column, tag: str, *key: Column | str) -> Column:
    """52-bit integer hash of ``'<seed>:<tag>:<key>'``; multi-part keys are joined with ':'."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    parts = [seed_col.cast("string"), F.lit(tag)] + [_text(k) for k in key]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def keyed_uniform(seed: int | str | Column, tag: str, *key: Column | str) -> Column:
    """Uniform draw on (0, 1) from :func:`keyed_hash`."""
    return (keyed_hash(seed, tag, *key).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)
