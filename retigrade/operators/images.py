"""Image-table jobs: decode, measure, crop, pad, resize, augment and normalise images.

Every operator accepts either the raw table of Spark's image source (``path``,
``image`` struct in B, G, R(, A) order) or an RGB table (``path``, ``height``,
``width``, ``rgb``). Validity checks and random parameters are ordinary Spark
columns evaluated in the JVM; the pixels are handled by NumPy kernels
(:mod:`retigrade.operators.pixels`) in a single ``mapInArrow`` pass per job, so
decoding and all stages share one trip through Python.

Random parameters are keyed hashes of ``(seed, epoch, key)``: a retried task
reproduces the same pixels, and repeated draws of an image (different keys)
get different augmentations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    StructField,
    StructType,
)

from retigrade.functions import keyed_uniform
from retigrade.functions.images import image_valid
from retigrade.operators import pixels as P
from retigrade.operators.common import spread

# Bytes and rows of results that a task holds before it sends them on; small rows take far more than their bytes.
OUT_BYTES = 4 << 20
OUT_ROWS = 4096

# Orders in which colour jitter applies brightness (0), contrast (1) and saturation (2).
JITTER_ORDERS = ((0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0))


def pixel_source(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid images as ``path, <keep>, _h, _w, _c, _data, _bgr`` from a raw or an RGB image table."""
    keep = [c for c in keep if c != "path"]
    # An image that was drawn often doesn't go to one task with all its draws.
    key = ["path", *[c for c in keep if c == "draw_id"]]
    if "image" in df.columns:
        img = F.col("image")
        return spread(df.where(image_valid(img)), *key).select(
            "path",
            *keep,
            img["height"].alias("_h"),
            img["width"].alias("_w"),
            img["nChannels"].alias("_c"),
            img["data"].alias("_data"),
            F.lit(True).alias("_bgr"),
        )
    return spread(df, *key).select(
        "path",
        *keep,
        F.col("height").alias("_h"),
        F.col("width").alias("_w"),
        F.lit(3).alias("_c"),
        F.col("rgb").alias("_data"),
        F.lit(False).alias("_bgr"),
    )


def invalid_images(raw: DataFrame) -> DataFrame:
    """Rows of the raw image table that cannot be decoded, with their stated geometry."""
    img = F.col("image")
    return raw.where(~image_valid(img)).select(
        "path",
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("channels"),
        F.octet_length(img["data"]).alias("n_bytes"),
    )


def decode_row(row: dict[str, Any]) -> np.ndarray:
    """The RGB pixels of a row of :func:`pixel_source`."""
    if row["_bgr"]:
        return P.to_rgb(row["_data"], row["_h"], row["_w"], row["_c"])
    return np.frombuffer(row["_data"], dtype=np.uint8).reshape(row["_h"], row["_w"], 3)


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """The rows of Arrow batches, turned into Python values one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def record_batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in Arrow batches of about :data:`OUT_BYTES`, however many rows a task reads at once.

    NumPy arrays are stored as bytes if they hold bytes, and as lists otherwise.
    """
    held: list[dict[str, Any]] = []
    size = 0
    for row in rows:
        row = {c: v if not isinstance(v, np.ndarray) else v.tobytes() if v.dtype == np.uint8 else v.ravel() for c, v in row.items()}
        held.append(row)
        size += sum(v.nbytes if isinstance(v, np.ndarray) else len(v) if isinstance(v, bytes) else 8 for v in row.values())
        if size >= OUT_BYTES or len(held) >= OUT_ROWS:
            yield _columns(held, schema)
            held, size = [], 0
    if held:
        yield _columns(held, schema)


def _columns(rows: list[dict[str, Any]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: [row[name] for row in rows] for name in schema.names}, schema=schema)


def map_pixels(
    src: DataFrame,
    fn: Callable[[np.ndarray, dict[str, Any]], dict[str, Any]],
    out_fields: Sequence[StructField],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn(rgb, row) -> {column: value}`` to every image of a :func:`pixel_source` frame.

    ``keep`` columns (and ``path``) pass through unchanged; NumPy arrays in the
    result are stored as Arrow lists or bytes according to ``out_fields``.
    """
    keep = ["path", *[c for c in keep if c != "path"]]
    in_fields = {f.name: f for f in src.schema.fields}
    schema = StructType([in_fields[c] for c in keep] + list(out_fields))
    arrow_schema = to_arrow_schema(schema)
    out_names = [f.name for f in out_fields]

    def results(batches):
        for row in read_rows(batches):
            found = fn(decode_row(row), row)
            yield {**{c: row[c] for c in keep}, **{name: found.get(name) for name in out_names}}

    return src.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)


def _rgb_fields() -> list[StructField]:
    return [StructField("height", IntegerType()), StructField("width", IntegerType()), StructField("rgb", BinaryType())]


def _as_rgb(img: np.ndarray) -> dict[str, Any]:
    return {"height": int(img.shape[0]), "width": int(img.shape[1]), "rgb": np.ascontiguousarray(img, dtype=np.uint8)}


# --------------------------------------------------------------------------- #
# Decoding and statistics
# --------------------------------------------------------------------------- #


def rgb_images(images: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid images as 8-bit RGB: ``path, height, width, rgb`` (row-major R, G, B bytes)."""
    return map_pixels(pixel_source(images, keep), lambda img, row: _as_rgb(img), _rgb_fields(), keep)


STAT_NAMES = ("brightness", "contrast", "r_mean", "g_mean", "b_mean")


def image_stats(images: DataFrame) -> DataFrame:
    """Per valid image: brightness and contrast of ``(R+G+B)/3`` and the three channel means."""
    fields = [StructField(n, DoubleType()) for n in STAT_NAMES]

    def stats(img, row):
        return dict(zip(STAT_NAMES, P.image_stats(img)))

    return map_pixels(pixel_source(images), stats, fields)


# --------------------------------------------------------------------------- #
# Geometry
# --------------------------------------------------------------------------- #


def crop_foreground(images: DataFrame, threshold: int = 10, min_fraction: float | None = 0.5) -> DataFrame:
    """Crop each image to its largest bright region when the region is large enough.

    ``crop_top``, ``crop_left`` give the box origin and ``cropped`` whether the
    box replaced the image.
    """
    fields = [
        StructField("crop_top", IntegerType()),
        StructField("crop_left", IntegerType()),
        StructField("cropped", BooleanType()),
        *_rgb_fields(),
    ]

    def crop(img, row):
        top, left, bh, bw = P.crop_box(img, threshold, min_fraction)
        out = img[top : top + bh, left : left + bw]
        return {"crop_top": top, "crop_left": left, "cropped": (bh, bw) != img.shape[:2], **_as_rgb(out)}

    return map_pixels(pixel_source(images), crop, fields)


def square_pad(images: DataFrame, fill: int = 0) -> DataFrame:
    """Centre each image on a square of its longer side; the odd pixel goes right or bottom."""
    fields = [
        StructField("side", IntegerType()),
        StructField("pad_left", IntegerType()),
        StructField("pad_top", IntegerType()),
        StructField("pad_right", IntegerType()),
        StructField("pad_bottom", IntegerType()),
        StructField("rgb", BinaryType()),
    ]

    def pad(img, row):
        m, left, top, right, bottom = P.pad_amounts(*img.shape[:2])
        return {
            "side": m,
            "pad_left": left,
            "pad_top": top,
            "pad_right": right,
            "pad_bottom": bottom,
            "rgb": P.square_pad(img, fill),
        }

    return map_pixels(pixel_source(images), pad, fields)


def geometry_audit(images: DataFrame, threshold: int = 10, min_fraction: float | None = 0.5) -> DataFrame:
    """Original, cropped and padded size of each image."""
    fields = [
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("crop_height", IntegerType()),
        StructField("crop_width", IntegerType()),
        StructField("padded_side", IntegerType()),
        StructField("padded_side_after_crop", IntegerType()),
    ]

    def audit(img, row):
        h, w = img.shape[:2]
        _, _, bh, bw = P.crop_box(img, threshold, min_fraction)
        return {
            "height": h,
            "width": w,
            "crop_height": bh,
            "crop_width": bw,
            "padded_side": max(h, w),
            "padded_side_after_crop": max(bh, bw),
        }

    return map_pixels(pixel_source(images), audit, fields)


def resize_images(images: DataFrame, out_h: int = 224, out_w: int = 224) -> DataFrame:
    """Resize to ``out_h x out_w`` ignoring aspect ratio (bilinear; antialiased when shrinking)."""
    return map_pixels(
        pixel_source(images), lambda img, row: {"rgb": P.resize(img, out_h, out_w)}, [StructField("rgb", BinaryType())]
    )


# --------------------------------------------------------------------------- #
# Random augmentations
# --------------------------------------------------------------------------- #


def _u(seed: int, tag: str, epoch: int | F.Column, key: Sequence[str]) -> F.Column:
    return keyed_uniform(seed, tag, F.lit(epoch), *key)


def random_flip(images: DataFrame, seed: int, epoch: int, p: float = 0.5, key: Sequence[str] = ("path",)) -> DataFrame:
    """Mirror left-right and top-bottom, each independently with probability ``p``."""
    src = pixel_source(images, key).withColumns(
        {"hflip": _u(seed, "hflip", epoch, key) < p, "vflip": _u(seed, "vflip", epoch, key) < p}
    )
    fields = [StructField("rgb", BinaryType())]
    out = map_pixels(src, lambda img, row: {"rgb": P.flip(img, row["hflip"], row["vflip"])}, fields, [*key, "hflip", "vflip"])
    return out.select("path", "hflip", "vflip", "rgb")


def random_rotate(images: DataFrame, seed: int, epoch: int, degrees: float = 10.0, key: Sequence[str] = ("path",)) -> DataFrame:
    """Rotate by a uniform angle in ``[-degrees, degrees]``; same size, black fill, nearest neighbour."""
    angle = (F.lit(2.0) * _u(seed, "rotate", epoch, key) - F.lit(1.0)) * F.lit(float(degrees))
    src = pixel_source(images, key).withColumn("angle", angle)
    fields = [StructField("rgb", BinaryType())]
    out = map_pixels(src, lambda img, row: {"rgb": P.rotate(img, row["angle"])}, fields, [*key, "angle"])
    return out.select("path", "angle", "rgb")


def _jitter_columns(seed: int, epoch: int | F.Column, key: Sequence[str], b: float, c: float, s: float) -> dict[str, F.Column]:
    def factor(tag: str, x: float) -> F.Column:
        return F.lit(1.0) + (F.lit(2.0) * _u(seed, tag, epoch, key) - F.lit(1.0)) * F.lit(float(x))

    order = F.floor(_u(seed, "jitter_order", epoch, key) * len(JITTER_ORDERS)).cast("int")
    return {"brightness": factor("brightness", b), "contrast": factor("contrast", c), "saturation": factor("saturation", s), "jitter_order": order}


def color_jitter(
    images: DataFrame,
    seed: int,
    epoch: int,
    brightness: float = 0.3,
    contrast: float = 0.3,
    saturation: float = 0.2,
    key: Sequence[str] = ("path",),
) -> DataFrame:
    """Scale brightness, contrast and saturation by factors uniform in ``1 +- x``, in a random order."""
    cols = _jitter_columns(seed, epoch, key, brightness, contrast, saturation)
    src = pixel_source(images, key).withColumns(cols)

    def jitter(img, row):
        order = JITTER_ORDERS[row["jitter_order"]]
        return {"rgb": P.color_jitter(img, row["brightness"], row["contrast"], row["saturation"], order)}

    out = map_pixels(src, jitter, [StructField("rgb", BinaryType())], [*key, *cols])
    return out.select("path", "brightness", "contrast", "saturation", "jitter_order", "rgb")


def gaussian_blur(
    images: DataFrame, seed: int, epoch: int, sigma: tuple[float, float] = (0.1, 1.0), key: Sequence[str] = ("path",)
) -> DataFrame:
    """Blur with a 3 x 3 Gaussian whose sigma is uniform on ``sigma``, borders reflected."""
    lo, hi = sigma
    sig = F.lit(float(lo)) + _u(seed, "blur", epoch, key) * F.lit(float(hi - lo))
    src = pixel_source(images, key).withColumn("sigma", sig)
    out = map_pixels(src, lambda img, row: {"rgb": P.gaussian_blur(img, row["sigma"])}, [StructField("rgb", BinaryType())], [*key, "sigma"])
    return out.select("path", "sigma", "rgb")


# --------------------------------------------------------------------------- #
# Photometric and tensor stages
# --------------------------------------------------------------------------- #


# A stage turns one RGB image (height x width x 3 bytes) into another of any size.
Stage = Callable[[np.ndarray], np.ndarray]

STAGES: dict[str, Stage] = {
    "crop_foreground": P.crop_foreground,
    "square_pad": P.square_pad,
    "equalize_contrast": P.equalize_contrast,
    "resize": P.resize,
}


def run_stages(images: DataFrame, stages: Sequence[str | Stage]) -> DataFrame:
    """Each valid image after ``stages``, run in order in one pass; a stage is a name in :data:`STAGES` or a function."""
    steps = [STAGES[s] if isinstance(s, str) else s for s in stages]
    return map_pixels(pixel_source(images), lambda img, row: _as_rgb(reduce(lambda x, step: step(x), steps, img)), _rgb_fields())


def equalize_contrast(images: DataFrame, clip: float = 2.0, grid: int = 8) -> DataFrame:
    """CLAHE on the lightness channel (clip limit ``clip``, ``grid x grid`` tiles), returned as RGB."""
    return map_pixels(
        pixel_source(images),
        lambda img, row: _as_rgb(P.equalize_contrast(img, clip, grid)),
        _rgb_fields(),
    )


def normalize_images(images: DataFrame) -> DataFrame:
    """Channel-major float tensors standardised with the fixed channel means and deviations."""
    fields = [StructField("height", IntegerType()), StructField("width", IntegerType()), StructField("tensor", ArrayType(FloatType()))]

    def norm(img, row):
        return {"height": int(img.shape[0]), "width": int(img.shape[1]), "tensor": P.normalize(img)}

    return map_pixels(pixel_source(images), norm, fields)


def denormalize_images(tensors: DataFrame) -> DataFrame:
    """Undo normalisation: pixel-major values in ``[0, 1]`` (``path, height, width, pixels``)."""
    src = spread(tensors.select("path", "height", "width", "tensor"), "path")
    schema = StructType(
        [
            StructField("path", src.schema["path"].dataType),
            StructField("height", IntegerType()),
            StructField("width", IntegerType()),
            StructField("pixels", ArrayType(FloatType())),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def results(batches):
        for batch in batches:
            path, height, width, tensor = (batch.column(c) for c in ("path", "height", "width", "tensor"))
            for i in range(batch.num_rows):
                h, w = height[i].as_py(), width[i].as_py()
                # The values are read from the Arrow buffer, not turned into Python objects.
                values = tensor[i].values.to_numpy(zero_copy_only=False)
                yield {"path": path[i].as_py(), "height": h, "width": w, "pixels": P.denormalize(values, h, w)}

    return src.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)


# --------------------------------------------------------------------------- #
# Presets: fused stage lists
# --------------------------------------------------------------------------- #

# Stage lists per preset: training form and evaluation form.
PRESETS = {
    "baseline": {
        "train": ["pad", "resize", "flip", "rotate10", "blur", "normalize"],
        "eval": ["pad", "resize", "normalize"],
    },
    "cropped": {
        "train": ["crop", "pad", "resize", "flip", "rotate10", "jitter", "blur", "normalize"],
        "eval": ["crop", "pad", "resize", "normalize"],
    },
    "clahe": {
        "train": ["clahe", "resize", "flip", "rotate15", "jitter", "blur", "normalize"],
        "eval": ["clahe", "resize", "normalize"],
    },
}


def apply_stages(img: np.ndarray, stages: Sequence[str], size: int = 224, row: dict[str, Any] | None = None) -> np.ndarray:
    """One RGB image after a preset's stages, short of normalising; random stages read their parameters from ``row``."""
    for stage in stages:
        if stage == "crop":
            img = P.crop_foreground(img)
        elif stage == "pad":
            img = P.square_pad(img)
        elif stage == "clahe":
            img = P.equalize_contrast(img)
        elif stage == "resize":
            img = P.resize(img, size, size)
        elif stage == "flip":
            img = P.flip(img, row["hflip"], row["vflip"])
        elif stage.startswith("rotate"):
            img = P.rotate(img, row["angle"] * float(stage[len("rotate") :]))
        elif stage == "jitter":
            order = JITTER_ORDERS[row["jitter_order"]]
            img = P.color_jitter(img, row["brightness"], row["contrast"], row["saturation"], order)
        elif stage == "blur":
            img = P.gaussian_blur(img, row["sigma"])
    return img


def prepare_images(images: DataFrame, preset: str = "baseline", size: int = 224, keep: Sequence[str] = ()) -> DataFrame:
    """RGB images after the stages of a preset that draw nothing at random.

    Training reads these in every epoch, so that the costly stages run once per image.
    """
    stages = PRESETS[preset]["eval"]
    return map_pixels(pixel_source(images, keep), lambda img, row: _as_rgb(apply_stages(img, stages, size)), _rgb_fields(), keep)


def _random_columns(seed: int, epoch: int | F.Column, key: Sequence[str]) -> dict[str, F.Column]:
    """Parameters of the presets' random stages."""
    return {
        "hflip": _u(seed, "hflip", epoch, key) < 0.5,
        "vflip": _u(seed, "vflip", epoch, key) < 0.5,
        "angle": F.lit(2.0) * _u(seed, "rotate", epoch, key) - F.lit(1.0),
        "sigma": F.lit(0.1) + _u(seed, "blur", epoch, key) * F.lit(0.9),
        **_jitter_columns(seed, epoch, key, 0.3, 0.3, 0.2),
    }


def describe_draws(
    prepared: DataFrame, draws: DataFrame, by: Sequence[str], preset: str, seed: int, pool: int, size: int = 224, together: int = 64
) -> DataFrame:
    """``epoch, batch_id, draw_id, grade, descriptor`` of every draw, augmented as :func:`preprocess` does for training.

    ``draws`` (epoch, batch_id, draw_id and the key ``by``) may be of many epochs. They are gathered by image, so that an
    image of :func:`prepare_images` moves once for up to ``together`` of its draws, and more are dealt to several tasks.
    """
    stages = PRESETS[preset]["train"]
    stages = stages[stages.index("resize") + 1 :]
    params = _random_columns(seed, F.col("epoch"), ["draw_id"])
    counts = draws.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    copy = F.pmod(F.xxhash64("epoch", "draw_id"), F.ceil(F.col("_n") / together)).alias("_copy")
    uses = F.collect_list(F.struct("epoch", "batch_id", "draw_id", *[c.alias(n) for n, c in params.items()])).alias("uses")
    gathered = draws.join(counts, list(by)).groupBy(*by, copy).agg(uses)
    src = spread(prepared.join(gathered, list(by)), *by, "_copy").select("height", "width", "rgb", "grade", "uses")
    schema = StructType(
        [draws.schema[c] for c in ("epoch", "batch_id", "draw_id")] + [src.schema["grade"], StructField("descriptor", ArrayType(FloatType()))]
    )
    arrow_schema = to_arrow_schema(schema)

    def results(batches):
        for row in read_rows(batches):
            img = np.frombuffer(row["rgb"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
            for use in row["uses"]:
                found = P.pooled(P.normalize(apply_stages(img, stages, size, use)), pool)
                yield {**{c: use[c] for c in ("epoch", "batch_id", "draw_id")}, "grade": row["grade"], "descriptor": found}

    return src.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)


def preprocess(
    images: DataFrame,
    preset: str = "baseline",
    train: bool = False,
    seed: int = 78,
    epoch: int = 0,
    size: int = 224,
    key: Sequence[str] = ("path",),
    keep: Sequence[str] = (),
    summary: bool = False,
    pool: int | None = None,
    prepared: bool = False,
    packed: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Run a preset's stages in one Python pass and return ``path, <keep>, tensor`` (3 x size x size).

    With ``summary`` the pass also emits ``tensor_len`` and the per-channel means
    ``mean_0..2``, so a written tensor table can be checked without reading the tensors.
    With ``pool`` the tensor is average-pooled to ``3 x pool x pool`` values and
    returned as ``descriptor`` instead, so full tensors never leave the worker.
    With ``packed`` it is returned as the bytes ``packed``, which take far less room once compressed
    and from which :func:`unpack_tensors` restores every value exactly. With ``compressed`` it is returned
    as ``compressed`` instead, the same bytes compressed already, for tensors that move between tasks.
    Images that are ``prepared`` come from :func:`prepare_images` with the same preset and size.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {sorted(PRESETS)}")
    stages = PRESETS[preset]["train" if train else "eval"]
    if prepared:
        stages = stages[stages.index("resize") + 1 :]
    passthrough = list(dict.fromkeys([*key, *keep]))
    src = pixel_source(images, passthrough)
    params: dict[str, F.Column] = {}
    if train:
        params = _random_columns(seed, epoch, key)
        src = src.withColumns(params)

    def run(img, row):
        img = apply_stages(img, stages, size, row)
        t = P.normalize(img)
        if pool:
            return {"descriptor": P.pooled(t, pool)}
        out = {"compressed": P.compress(img)} if compressed else {"packed": P.pack(img)} if packed else {"tensor": t}
        if summary:
            out.update({"tensor_len": int(t.size), **{f"mean_{c}": float(t[c].mean(dtype=np.float64)) for c in range(3)}})
        return out

    if pool:
        out = map_pixels(src, run, [StructField("descriptor", ArrayType(FloatType()))], [*passthrough, *params])
        return out.select("path", *[c for c in passthrough if c != "path"], "descriptor")
    stored = "compressed" if compressed else "packed"
    fields = [StructField(stored, BinaryType()) if packed or compressed else StructField("tensor", ArrayType(FloatType()))]
    extra = []
    if summary:
        extra = ["tensor_len", "mean_0", "mean_1", "mean_2"]
        fields += [StructField("tensor_len", IntegerType())] + [StructField(f"mean_{c}", DoubleType()) for c in range(3)]
    out = map_pixels(src, run, fields, [*passthrough, *params])
    return out.select("path", *[c for c in passthrough if c != "path"], fields[0].name, *extra)


def unpack_tensors(stored: DataFrame, size: int = 224) -> DataFrame:
    """``stored`` with the ``tensor`` (3 x size x size) that :func:`preprocess` packed in place of its ``packed`` bytes."""
    keep = [f for f in stored.schema.fields if f.name != "packed"]
    schema = StructType([*keep, StructField("tensor", ArrayType(FloatType()))])
    arrow_schema = to_arrow_schema(schema)

    def results(batches):
        for row in read_rows(batches):
            yield {**row, "tensor": P.normalize(P.unpack(row["packed"], size, size))}

    return stored.mapInArrow(lambda batches: record_batches(results(batches), arrow_schema), schema)
