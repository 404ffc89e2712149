"""Gradient-weighted class activation maps from stored activations and gradients.

A channel's weight is the mean of its gradient; the map is the ReLU of the
weighted sum of channel activations, scaled to ``[0, 1]``. The per-position sums
are one aggregate with ``cells`` conditional sums per image (no explode), so
each image's channels combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from retigrade.operators import pixels as P
from retigrade.operators.common import spread
from retigrade.operators.images import PRESETS, apply_stages, map_pixels, pixel_source, read_rows, record_batches

CAM_KEY = ["model", "dataset", "split", "id_code"]


def usable_channels(cam_inputs: DataFrame, cells: int = 49) -> DataFrame:
    """Distinct channel rows (by ``cam_id``) whose activation and gradient both hold ``cells`` values."""
    ok = (
        F.col("activation").isNotNull()
        & F.col("gradient").isNotNull()
        & (F.size("activation") == cells)
        & (F.size("gradient") == cells)
    )
    return cam_inputs.dropDuplicates(["cam_id"]).where(ok)


def cam_heatmaps(cam_inputs: DataFrame, cells: int = 49, key: Sequence[str] = CAM_KEY) -> DataFrame:
    """``n_channels``, ``raw`` (ReLU of the weighted sum) and ``heatmap`` (scaled to [0, 1]) per image."""
    rows = usable_channels(cam_inputs, cells)
    g, a = F.col("gradient"), F.col("activation")
    weight = sum(g[i] for i in range(cells)) / F.lit(float(cells))
    rows = rows.select(*key, weight.alias("_a"), "activation")
    sums = [F.sum(a[p] * F.col("_a")).alias(f"_s{p}") for p in range(cells)]
    agg = rows.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("n_channels"), *sums)
    raw = F.array(*[F.greatest(F.col(f"_s{p}"), F.lit(0.0)) for p in range(cells)])
    return _scaled(agg.select(*key, "n_channels", raw.alias("raw")))


def token_heatmaps(tokens: DataFrame, cells: int = 49, key: Sequence[str] = CAM_KEY) -> DataFrame:
    """The maps of :func:`cam_heatmaps` from transformer layout: a row per image token instead of one per channel.

    ``tokens`` holds ``token`` (its cell, row by row) and the ``activations`` and ``gradients`` of all channels there. The rows
    of an image, at most ``cells``, are gathered and turned into one grid. Images without a usable row for every token are left out.
    """
    usable = F.col("token").between(0, cells - 1) & (F.size("activations") == F.size("gradients")) & (F.size("activations") > 0)
    found = tokens.where(F.coalesce(usable, F.lit(False))).dropDuplicates([*key, "token"])
    grids = found.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("token", "activations", "gradients"))).alias("grid"))
    sizes = F.array_distinct(F.transform("grid", lambda t: F.size(t["activations"])))
    grids = grids.where((F.size("grid") == cells) & (F.size(sizes) == 1)).withColumn("n_channels", sizes[0].cast("int"))
    none = F.array_repeat(F.lit(0.0), F.col("n_channels"))
    total = F.aggregate("grid", none, lambda sums, t: F.zip_with(sums, t["gradients"], lambda s, g: s + g))
    grids = grids.withColumn("weights", F.transform(total, lambda s: s / F.lit(float(cells))))
    value = lambda t: F.aggregate(F.zip_with("weights", t["activations"], lambda w, a: w * a), F.lit(0.0), lambda s, v: s + v)
    out = grids.select(*key, "n_channels", F.transform("grid", lambda t: F.greatest(value(t), F.lit(0.0))).alias("raw"))
    return _scaled(out)


def _scaled(maps: DataFrame) -> DataFrame:
    lo, hi = F.array_min("raw"), F.array_max("raw")
    return maps.withColumn("heatmap", F.transform("raw", lambda x: (x - lo) / (hi - lo + F.lit(1e-8))))


def border_share(raw: str = "raw", grid: int = 7) -> F.Column:
    """Share of a map that lies on the outer cells of its ``grid`` x ``grid`` cells; null for an empty map."""
    outer = [i for i in range(grid * grid) if i // grid in (0, grid - 1) or i % grid in (0, grid - 1)]
    total = lambda cells: sum(F.col(raw)[i] for i in cells)
    return F.when(total(range(grid * grid)) > 0, F.least(total(outer) / total(range(grid * grid)), F.lit(1.0)))


def resize_heatmaps(heatmaps: DataFrame, size: int = 224, grid: int = 7, key: Sequence[str] = CAM_KEY) -> DataFrame:
    """Bilinear resize of each raw grid to ``size x size``, then scaled to [0, 1]."""
    src = spread(heatmaps.select(*key, "raw"), key[-1])
    schema = StructType([f for f in src.schema.fields if f.name in key] + [StructField("heatmap", ArrayType(DoubleType()))])
    arrow_schema = to_arrow_schema(schema)

    def results(batches):
        for row in read_rows(batches):
            yield {**{c: row[c] for c in key}, "heatmap": _resized(row["raw"], grid, size)}

    return src.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)


def _resized(raw: Sequence[float], grid: int, size: int) -> np.ndarray:
    return P.scale01(P.resize_float(np.asarray(raw, dtype=np.float64).reshape(grid, grid), size, size))


def overlay_heatmaps(
    images_with_maps: DataFrame, alpha: float = 0.5, size: int = 224, grid: int = 7, key: Sequence[str] = CAM_KEY
) -> DataFrame:
    """Blend the jet-coloured heatmap onto the image as its model saw it, in [0, 1].

    ``images_with_maps`` holds a raw or RGB image per row plus the ``raw`` grid of :func:`cam_heatmaps`, the
    key columns and ``preset``, the preset whose evaluation form the model reads.
    """
    keep = [*key, "raw", "preset"]
    src = pixel_source(images_with_maps, keep)

    def blend(img, row):
        shown = apply_stages(img, PRESETS[row["preset"]]["eval"], size).astype(np.float64) / 255.0
        return {"overlay": P.overlay(shown, _resized(row["raw"], grid, size), alpha)}

    out = map_pixels(src, blend, [StructField("overlay", BinaryType())], keep)
    return out.select(*key, "path", "overlay")
