"""Grade images with trained networks stored as ONNX files.

One Python pass prepares each image as the networks read it and runs all of them on small batches, so
neither tensors nor images leave the task. Each image is scored by itself, so its logits don't depend on its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from retigrade.functions import argmax_first, ordinal_count
from retigrade.operators import pixels as P
from retigrade.operators.images import PRESETS, apply_stages, decode_row, pixel_source, read_rows, record_batches

# Images that a network reads at once.
BATCH = 32


def best_networks(saved: DataFrame) -> list[tuple[str, int, bytes]]:
    """Of each network (network, epoch, val_loss, content) the epoch of lowest loss, the earliest on ties.

    One file per network comes to the driver; there are as many as were trained, whatever the number of images.
    """
    best = saved.where("val_loss is not null and not isnan(val_loss)").groupBy("network").agg(
        F.min_by(F.struct("epoch", "content"), F.struct("val_loss", "epoch")).alias("b")
    )
    return [(r["network"], r["b"]["epoch"], bytes(r["b"]["content"])) for r in best.orderBy("network").collect()]


def _session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark runs a task per core already.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(content, options, providers=["CPUExecutionProvider"])


def grade_images(images: DataFrame, networks: Sequence[tuple[str, int, bytes]], keep: Sequence[str] = (), preset: str = "baseline", size: int = 224) -> DataFrame:
    """``path, <keep>, network, epoch, logits, pred`` for every valid image and every network (name, epoch, ONNX file).

    The networks take ``images`` (3 x size x size, normalised) and give ``logits``: four thresholds or five classes.
    """
    src, keep = pixel_source(images, keep), ["path", *[c for c in keep if c != "path"]]
    fields = [StructField("network", StringType()), StructField("epoch", IntegerType()), StructField("logits", ArrayType(DoubleType()))]
    schema = StructType([src.schema[c] for c in keep] + fields)
    shared = src.sparkSession.sparkContext.broadcast(list(networks))

    def results(batches):
        sessions = [(name, epoch, _session(content)) for name, epoch, content in shared.value]
        rows, held = read_rows(batches), np.empty((BATCH, 3, size, size), np.float32)
        while some := list(islice(rows, BATCH)):
            tensors = held[: len(some)]
            for tensor, row in zip(tensors, some):
                P.normalize(apply_stages(decode_row(row), PRESETS[preset]["eval"], size), tensor)
            for name, epoch, session in sessions:
                for row, logits in zip(some, session.run(["logits"], {"images": tensors})[0]):
                    yield {**{c: row[c] for c in keep}, "network": name, "epoch": epoch, "logits": logits.astype(np.float64)}

    arrow_schema = to_arrow_schema(schema)
    scored = src.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)
    pred = F.when(F.size("logits") == 4, ordinal_count("logits", 4)).otherwise(argmax_first("logits"))
    return scored.withColumn("pred", pred.cast("int"))
