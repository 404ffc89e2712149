"""NumPy kernels for one image, applied inside Arrow batches by :mod:`retigrade.operators.images`.

Images are ``H x W x 3`` uint8 RGB arrays; tensors are channel-major float32
``3 x H x W``. Each kernel is a small pure function so a fused pass can chain
them without leaving the Python worker. Arithmetic runs on whole channel planes,
in place where it can, as short inner loops over three channels cost most of the time.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Channel means and standard deviations used to standardise tensors (ImageNet statistics).
MEAN = np.array([0.485, 0.456, 0.406], dtype=np.float64)
STD = np.array([0.229, 0.224, 0.225], dtype=np.float64)


# Normalised value of each byte, per channel.
_NORMALISED = ((np.arange(256)[:, None] / 255.0 - MEAN) / STD).T.astype(np.float32)


def _planes(rgb: np.ndarray) -> np.ndarray:
    """Channel planes ``3 x H x W`` as float64."""
    return np.ascontiguousarray(rgb.transpose(2, 0, 1)).astype(np.float64)


def _to_bytes(planes: np.ndarray) -> np.ndarray:
    """Planes, which are overwritten, rounded to an ``H x W x 3`` byte image."""
    np.clip(np.rint(planes, out=planes), 0, 255, out=planes)
    out = np.empty((*planes.shape[1:], 3), np.uint8)
    for c, plane in enumerate(planes.astype(np.uint8)):
        out[..., c] = plane
    return out


# --------------------------------------------------------------------------- #
# Decoding
# --------------------------------------------------------------------------- #


def to_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Row-major B, G, R(, A) or grey bytes to an ``H x W x 3`` RGB array."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    return np.ascontiguousarray(a[:, :, [2, 1, 0]])


# --------------------------------------------------------------------------- #
# Statistics
# --------------------------------------------------------------------------- #


def image_stats(rgb: np.ndarray) -> tuple[float, float, float, float, float]:
    """Brightness and contrast (mean and population std of ``(R+G+B)/3``) and channel means."""
    x = rgb.astype(np.float64)
    g = x.sum(axis=2) / 3.0
    means = x.reshape(-1, 3).mean(axis=0)
    return float(g.mean()), float(g.std()), float(means[0]), float(means[1]), float(means[2])


# --------------------------------------------------------------------------- #
# Geometry
# --------------------------------------------------------------------------- #


def luma(rgb: np.ndarray) -> np.ndarray:
    """Integer luma ``(19595 R + 38470 G + 7471 B + 32768) >> 16``."""
    x = rgb.astype(np.int64)
    return (19595 * x[..., 0] + 38470 * x[..., 1] + 7471 * x[..., 2] + 32768) >> 16


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every horizontal run of true pixels."""
    edges = np.diff(np.pad(mask.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1]


def _regions(row: np.ndarray, start: np.ndarray, end: np.ndarray, width: int, diagonal: bool) -> np.ndarray:
    """Region number of each run: runs of neighbouring rows belong together where they touch.

    Runs are in reading order, so those that a run touches in the row above are neighbours in the list.
    """
    reach, line = int(diagonal), width + 2
    above = (row - 1) * line
    first = np.searchsorted(row * line + end, above + start - reach, "right")
    last = np.searchsorted(row * line + start, above + end + reach, "left")
    n = np.maximum(last - first, 0)
    lower = np.repeat(np.arange(len(row)), n)
    upper = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
    region = np.arange(len(row))
    while True:
        a, b = region[lower], region[upper]
        if (a == b).all():
            return region
        np.minimum.at(region, np.maximum(a, b), np.minimum(a, b))
        while (region[region] != region).any():
            region = region[region]


def fill_holes(mask: np.ndarray) -> np.ndarray:
    """``mask`` with every dark area that it encloses set to true."""
    dark = np.pad(~mask, 1, constant_values=True)
    row, start, end = _runs(dark)
    region = _regions(row, start, end, dark.shape[1], diagonal=False)
    # The padding joins all dark areas that reach the border; its first run is region 0.
    inner = region != 0
    change = np.zeros((dark.shape[0], dark.shape[1] + 1), np.int8)
    change[row[inner], start[inner]] = 1
    change[row[inner], end[inner]] -= 1
    return mask | (np.cumsum(change, axis=1)[1:-1, 1:-2] > 0)


def largest_blob_box(mask: np.ndarray) -> tuple[int, int, int, int] | None:
    """Bounding box ``(top, left, height, width)`` of the 8-connected region of ``mask`` that encloses the largest area.

    Holes count as part of the region around them, so a thin ring outweighs a smaller solid block.
    """
    row, start, end = _runs(fill_holes(mask))
    if not len(row):
        return None
    region = _regions(row, start, end, mask.shape[1], diagonal=True)
    own = region == np.bincount(region, end - start).argmax()
    top, left = int(row[own].min()), int(start[own].min())
    return top, left, int(row[own].max()) - top + 1, int(end[own].max()) - left


def crop_box(rgb: np.ndarray, threshold: int = 10, min_fraction: float | None = 0.5) -> tuple[int, int, int, int]:
    """Box kept by :func:`crop_foreground`: the bright region's box, or the whole image.

    The whole image is kept when nothing is brighter than ``threshold`` or, with
    a size guard, unless both box sides exceed ``min_fraction`` of the original.
    """
    h, w = rgb.shape[:2]
    box = largest_blob_box(luma(rgb) > threshold)
    if box is None:
        return 0, 0, h, w
    top, left, bh, bw = box
    if min_fraction is not None and not (bh > min_fraction * h and bw > min_fraction * w):
        return 0, 0, h, w
    return top, left, bh, bw


def crop_foreground(rgb: np.ndarray, threshold: int = 10, min_fraction: float | None = 0.5) -> np.ndarray:
    top, left, bh, bw = crop_box(rgb, threshold, min_fraction)
    return np.ascontiguousarray(rgb[top : top + bh, left : left + bw])


def pad_amounts(height: int, width: int) -> tuple[int, int, int, int, int]:
    """``(side, left, top, right, bottom)`` centring an image on a square of its longer side."""
    m = max(height, width)
    left, top = (m - width) // 2, (m - height) // 2
    return m, left, top, m - width - left, m - height - top


def square_pad(rgb: np.ndarray, fill: int = 0) -> np.ndarray:
    h, w = rgb.shape[:2]
    m, left, top, _, _ = pad_amounts(h, w)
    out = np.full((m, m, rgb.shape[2]), fill, dtype=rgb.dtype)
    out[top : top + h, left : left + w] = rgb
    return out


@lru_cache(maxsize=64)
def _resample_weights(n_in: int, n_out: int) -> np.ndarray:
    """``n_out x n_in`` linear-interpolation weights with pixel centres at half-integers.

    Enlarging gives plain bilinear interpolation with edge clamping; shrinking
    widens the triangle filter by the scale (antialiasing), so each output is a
    weighted mean of the source pixels it covers.
    """
    scale = n_in / n_out
    centre = (np.arange(n_out) + 0.5) * scale
    w = np.maximum(1.0 - np.abs(np.arange(n_in) + 0.5 - centre[:, None]) / max(scale, 1.0), 0.0)
    outside = np.flatnonzero(w.sum(axis=1) == 0.0)
    w[outside, np.clip(np.floor(centre[outside]).astype(int), 0, n_in - 1)] = 1.0
    return w / w.sum(axis=1, keepdims=True)


def resize(rgb: np.ndarray, out_h: int = 224, out_w: int = 224) -> np.ndarray:
    """Resize ignoring aspect ratio (separable linear resampling), rounded to bytes."""
    wy = _resample_weights(rgb.shape[0], out_h)
    wx = _resample_weights(rgb.shape[1], out_w)
    return _to_bytes(wy @ _planes(rgb) @ wx.T)


def resize_float(grid: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of a 2-D float grid (no rounding)."""
    return _resample_weights(grid.shape[0], out_h) @ grid @ _resample_weights(grid.shape[1], out_w).T


def flip(rgb: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    # Whole pixels are moved, not single bytes.
    pixels = np.ascontiguousarray(rgb).view("V3")[..., 0]
    out = pixels[:: -1 if vertical else 1, :: -1 if horizontal else 1]
    return np.ascontiguousarray(out).view(np.uint8).reshape(rgb.shape)


def rotate(rgb: np.ndarray, degrees: float, fill: int = 0) -> np.ndarray:
    """Rotate counter-clockwise about the centre, nearest neighbour, same size, ``fill`` outside."""
    h, w = rgb.shape[:2]
    theta = math.radians(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    dy, dx = np.arange(h)[:, None] - cy, np.arange(w)[None, :] - cx
    cos, sin = math.cos(theta), math.sin(theta)
    sx = cos * dx - sin * dy + cx
    sy = sin * dx + cos * dy + cy
    np.rint(sx, out=sx)
    np.rint(sy, out=sy)
    outside = (sx < 0) | (sx >= w) | (sy < 0) | (sy >= h)
    sy *= w
    sy += sx
    sy[outside] = 0
    out = np.take(rgb.reshape(-1, 3), sy.astype(np.intp), axis=0)
    out[outside] = fill
    return out


# --------------------------------------------------------------------------- #
# Photometric stages
# --------------------------------------------------------------------------- #


def _grey(x: np.ndarray) -> np.ndarray:
    """Grey values of channel planes."""
    return 0.299 * x[0] + 0.587 * x[1] + 0.114 * x[2]


def color_jitter(rgb: np.ndarray, brightness: float, contrast: float, saturation: float, order: tuple[int, ...]) -> np.ndarray:
    """Scale brightness, contrast and saturation (stage order given by ``order``, 0, 1, 2)."""
    x = _planes(rgb)
    for stage in order:
        if stage == 0:
            x *= brightness
        else:
            grey, factor = (_grey(x).mean(), contrast) if stage == 1 else (_grey(x), saturation)
            x -= grey
            x *= factor
            x += grey
        np.clip(x, 0.0, 255.0, out=x)
    return _to_bytes(x)


def gaussian_kernel(sigma: float) -> np.ndarray:
    """Normalised three-tap Gaussian weights at -1, 0, 1."""
    k = np.exp(-np.array([-1.0, 0.0, 1.0]) ** 2 / (2.0 * sigma * sigma))
    return k / k.sum()


def gaussian_blur(rgb: np.ndarray, sigma: float) -> np.ndarray:
    """3 x 3 Gaussian blur along rows then columns, borders reflected onto the inner neighbour."""
    k = gaussian_kernel(sigma)
    x = _planes(rgb)
    for axis in (2, 1):
        if x.shape[axis] > 1:
            p = np.moveaxis(x, axis, 0)
            side = k[0] * p
            out = k[1] * p
            out[1:] += side[:-1]
            out[0] += side[1]
            # The kernel is symmetric.
            out[:-1] += side[1:]
            out[-1] += side[-2]
            x = np.moveaxis(out, 0, axis)
    return _to_bytes(x)


def normalize(rgb: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Channel-major float32 tensor ``(x / 255 - mean) / std``, placed in ``out`` if given."""
    out = np.empty((3, *rgb.shape[:2]), np.float32) if out is None else out
    for c, values in enumerate(_NORMALISED):
        np.take(values, rgb[..., c], out=out[c], mode="clip")
    return out


def pack(rgb: np.ndarray) -> np.ndarray:
    """Channel planes as differences between neighbouring rows and columns, which compress far better than pixels."""
    planes = np.diff(rgb.transpose(2, 0, 1), axis=1, prepend=np.uint8(0))
    return np.diff(planes, axis=2, prepend=np.uint8(0))


def unpack(packed: bytes, height: int, width: int) -> np.ndarray:
    """The image that :func:`pack` was given."""
    planes = np.frombuffer(packed, np.uint8).reshape(3, height, width)
    planes = np.cumsum(np.cumsum(planes, axis=2, dtype=np.uint8), axis=1, dtype=np.uint8)
    return np.ascontiguousarray(planes.transpose(1, 2, 0))


def compress(rgb: np.ndarray) -> bytes:
    """The bytes of :func:`pack`, compressed for tables that are shuffled."""
    return pa.Codec("zstd", 1).compress(pack(rgb).tobytes(), asbytes=True)


def decompress(compressed: bytes, height: int, width: int) -> np.ndarray:
    """The image that :func:`compress` was given."""
    return unpack(pa.Codec("zstd").decompress(compressed, 3 * height * width, asbytes=True), height, width)


def pooled(tensor: np.ndarray, grid: int) -> np.ndarray:
    """Average-pool a channel-major tensor to ``3 x grid x grid`` values (float32); every pixel is in one cell."""
    _, h, w = tensor.shape
    rows, columns = np.arange(grid) * h // grid, np.arange(grid) * w // grid
    sums = np.add.reduceat(np.add.reduceat(tensor, rows, axis=1, dtype=np.float64), columns, axis=2)
    pixels = np.outer(np.diff([*rows, h]), np.diff([*columns, w]))
    return (sums / pixels).astype(np.float32).ravel()


def denormalize(tensor: np.ndarray, height: int, width: int) -> np.ndarray:
    """Channel-major tensor back to pixel-major values in ``[0, 1]``."""
    t = tensor.astype(np.float64).reshape(3, height, width)
    x = t * STD[:, None, None] + MEAN[:, None, None]
    return np.clip(x, 0.0, 1.0).transpose(1, 2, 0).astype(np.float32)


# --------------------------------------------------------------------------- #
# Contrast-limited adaptive histogram equalisation on CIE L*
# --------------------------------------------------------------------------- #

_RGB_TO_XYZ = np.array(
    [[0.412453, 0.357580, 0.180423], [0.212671, 0.715160, 0.072169], [0.019334, 0.119193, 0.950227]]
)
_WHITE = np.array([0.950456, 1.0, 1.088754])


def _srgb_to_linear(v: np.ndarray) -> np.ndarray:
    return np.where(v <= 0.04045, v / 12.92, ((v + 0.055) / 1.055) ** 2.4)


def _linear_to_srgb(v: np.ndarray) -> np.ndarray:
    v = np.clip(v, 0.0, 1.0)
    return np.where(v <= 0.0031308, v * 12.92, 1.055 * v ** (1 / 2.4) - 0.055)


def rgb_to_lab(rgb: np.ndarray) -> np.ndarray:
    lin = _srgb_to_linear(rgb.astype(np.float64) / 255.0)
    xyz = lin @ _RGB_TO_XYZ.T / _WHITE
    f = np.where(xyz > 0.008856, np.cbrt(xyz), 7.787 * xyz + 16.0 / 116.0)
    lum = np.where(xyz[..., 1] > 0.008856, 116.0 * f[..., 1] - 16.0, 903.3 * xyz[..., 1])
    a = 500.0 * (f[..., 0] - f[..., 1])
    b = 200.0 * (f[..., 1] - f[..., 2])
    return np.stack([lum, a, b], axis=-1)


def lab_to_rgb(lab: np.ndarray) -> np.ndarray:
    lum, a, b = lab[..., 0], lab[..., 1], lab[..., 2]
    fy = (lum + 16.0) / 116.0
    fx, fz = fy + a / 500.0, fy - b / 200.0
    f = np.stack([fx, fy, fz], axis=-1)
    xyz = np.where(f > 0.206893, f**3, (f - 16.0 / 116.0) / 7.787) * _WHITE
    lin = xyz @ np.linalg.inv(_RGB_TO_XYZ).T
    return np.clip(np.rint(_linear_to_srgb(lin) * 255.0), 0, 255).astype(np.uint8)


def clahe(channel: np.ndarray, clip: float = 2.0, grid: int = 8) -> np.ndarray:
    """CLAHE of one uint8 channel: clipped per-tile histograms, LUTs blended bilinearly between tiles."""
    h, w = channel.shape
    th, tw = -(-h // grid), -(-w // grid)
    ph, pw = th * grid - h, tw * grid - w
    padded = np.pad(channel, ((0, ph), (0, pw)), mode="reflect") if (ph or pw) and min(h, w) > 1 else np.pad(
        channel, ((0, ph), (0, pw)), mode="edge"
    )
    area = th * tw
    limit = max(int(clip * area / 256), 1)
    luts = np.zeros((grid, grid, 256), dtype=np.float64)
    for ty in range(grid):
        for tx in range(grid):
            tile = padded[ty * th : (ty + 1) * th, tx * tw : (tx + 1) * tw]
            hist = np.bincount(tile.ravel(), minlength=256).astype(np.int64)
            excess = int(np.maximum(hist - limit, 0).sum())
            hist = np.minimum(hist, limit)
            hist += excess // 256
            rest = excess % 256
            if rest:
                step = max(256 // rest, 1)
                hist[::step][:rest] += 1
            luts[ty, tx] = np.clip(np.rint(np.cumsum(hist) * (255.0 / area)), 0, 255)
    gy = (np.arange(h) + 0.5) / th - 0.5
    gx = (np.arange(w) + 0.5) / tw - 0.5
    y0 = np.clip(np.floor(gy).astype(int), 0, grid - 1)
    x0 = np.clip(np.floor(gx).astype(int), 0, grid - 1)
    y1, x1 = np.minimum(y0 + 1, grid - 1), np.minimum(x0 + 1, grid - 1)
    fy = np.clip(gy - np.floor(gy), 0, 1)[:, None]
    fx = np.clip(gx - np.floor(gx), 0, 1)[None, :]
    fy = np.where((gy < 0)[:, None] | (gy > grid - 1)[:, None], 0.0, fy)
    fx = np.where((gx < 0)[None, :] | (gx > grid - 1)[None, :], 0.0, fx)
    v = channel.astype(np.int64)
    yy0, yy1, xx0, xx1 = y0[:, None], y1[:, None], x0[None, :], x1[None, :]
    top = luts[yy0, xx0, v] * (1 - fx) + luts[yy0, xx1, v] * fx
    bottom = luts[yy1, xx0, v] * (1 - fx) + luts[yy1, xx1, v] * fx
    return np.clip(np.rint(top * (1 - fy) + bottom * fy), 0, 255).astype(np.uint8)


def equalize_contrast(rgb: np.ndarray, clip: float = 2.0, grid: int = 8) -> np.ndarray:
    """CLAHE on the lightness of CIE L*a*b* (scaled to 0-255), colour channels untouched."""
    lab = rgb_to_lab(rgb)
    l8 = np.clip(np.rint(lab[..., 0] * 255.0 / 100.0), 0, 255).astype(np.uint8)
    lab[..., 0] = clahe(l8, clip, grid).astype(np.float64) * 100.0 / 255.0
    return lab_to_rgb(lab)


# --------------------------------------------------------------------------- #
# Heatmaps
# --------------------------------------------------------------------------- #

# Breakpoints of the 'jet' colour map per channel: (position, value).
_JET = {
    "r": [(0.0, 0.0), (0.35, 0.0), (0.66, 1.0), (0.89, 1.0), (1.0, 0.5)],
    "g": [(0.0, 0.0), (0.125, 0.0), (0.375, 1.0), (0.64, 1.0), (0.91, 0.0), (1.0, 0.0)],
    "b": [(0.0, 0.5), (0.11, 1.0), (0.34, 1.0), (0.65, 0.0), (1.0, 0.0)],
}


def jet(values: np.ndarray) -> np.ndarray:
    """Map values in ``[0, 1]`` to RGB in ``[0, 1]`` with the jet colour map."""
    v = np.clip(values, 0.0, 1.0)
    chans = [np.interp(v, [p for p, _ in pts], [c for _, c in pts]) for pts in (_JET["r"], _JET["g"], _JET["b"])]
    return np.stack(chans, axis=-1)


def overlay(image01: np.ndarray, heatmap: np.ndarray, alpha: float = 0.5) -> np.ndarray:
    """Blend ``alpha * jet(heatmap) + (1 - alpha) * image`` and return RGB bytes."""
    mixed = alpha * jet(heatmap) + (1.0 - alpha) * image01
    return np.clip(np.rint(mixed * 255.0), 0, 255).astype(np.uint8)


def scale01(x: np.ndarray) -> np.ndarray:
    """``(x - min) / (max - min + 1e-8)``."""
    return (x - x.min()) / (x.max() - x.min() + 1e-8)
