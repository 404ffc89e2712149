"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task can join by itself: 16 bytes each.
ONE_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node with a link in ``links`` (a, b).

    Up to :data:`ONE_TASK` links are joined in one task, which saves dozens of small shuffles. More are joined by
    alternating star steps, which hang each node's neighbours on its smallest one until all nodes of a component hang
    on the same root; their number grows with the logarithm of the component's width. Both give the same result. The
    session needs a checkpoint folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if edges.count() <= ONE_TASK:
        return edges.coalesce(1).mapInArrow(_join_all, "node long, root long").checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("a > m").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def _join_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the links with its root: each round takes the least root on either side of a link, then roots of roots."""
    pairs = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if not pairs:
        return
    nodes, at = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    yield pa.record_batch([pa.array(nodes), pa.array(nodes[root])], names=["node", "root"])
