"""Image kernels and image jobs on small pixels the tests build."""

import numpy as np
import pytest

from retigrade.operators import images as I
from retigrade.operators import pixels as P

STRUCT = "path string, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"


def raw_row(path, rgb=None, grey=None, alpha=None, bad=False):
    if bad:
        return (path, (path, -1, -1, -1, -1, b""))
    if grey is not None:
        h, w = grey.shape
        return (path, (path, h, w, 1, 0, grey.astype(np.uint8).tobytes()))
    h, w, _ = rgb.shape
    bgr = rgb[:, :, ::-1]
    if alpha is not None:
        bgr = np.concatenate([bgr, np.full((h, w, 1), alpha, dtype=np.uint8)], axis=2)
    return (path, (path, h, w, bgr.shape[2], 16, np.ascontiguousarray(bgr, dtype=np.uint8).tobytes()))


FOUR = np.array([[[0, 0, 0], [255, 255, 255]], [[255, 0, 0], [0, 30, 60]]], dtype=np.uint8)


def test_stats_and_luma():
    b, c, r, g, bl = P.image_stats(FOUR)
    assert (b, c, r, g, bl) == pytest.approx((92.5, 98.647098, 127.5, 71.25, 78.75), abs=1e-6)
    assert P.luma(FOUR).ravel().tolist() == [0, 255, 76, 24]


def test_crop_guard():
    img = np.zeros((10, 10, 3), dtype=np.uint8)
    six = img.copy()
    six[2:8, 3:9] = 200
    assert P.crop_box(six) == (2, 3, 6, 6)
    five = img.copy()
    five[1:6, 1:9] = 200  # exactly half the height: not cropped
    assert P.crop_box(five) == (0, 0, 10, 10)
    assert P.crop_box(img) == (0, 0, 10, 10)
    blobs = img.copy()
    blobs[0:2, 0:2] = 255
    blobs[3:10, 3:10] = 255
    assert P.crop_box(blobs) == (3, 3, 7, 7)


def test_pad_amounts_and_pixels():
    assert P.pad_amounts(2, 5) == (5, 0, 1, 0, 2)
    out = P.square_pad(np.full((2, 5, 3), 9, dtype=np.uint8))
    assert out.shape == (5, 5, 3) and out[1:3].min() == 9 and out[0].max() == 0 and out[3:].max() == 0


def test_blur_kernel_and_normalise_values():
    assert P.gaussian_kernel(1.0).tolist() == pytest.approx([0.274069, 0.451863, 0.274069], abs=1e-6)
    white = P.normalize(np.full((1, 1, 3), 255, dtype=np.uint8)).ravel()
    black = P.normalize(np.zeros((1, 1, 3), dtype=np.uint8)).ravel()
    assert white.tolist() == pytest.approx([2.248908, 2.428571, 2.64], abs=1e-5)
    assert black.tolist() == pytest.approx([-2.117904, -2.035714, -1.804444], abs=1e-5)
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, (5, 7, 3), dtype=np.uint8)
    assert np.allclose(P.denormalize(P.normalize(img), 5, 7), img / 255.0, atol=1e-6)


def test_blur_matches_direct_convolution():
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, (6, 5, 3), dtype=np.uint8)
    k = P.gaussian_kernel(0.7)
    pad = np.pad(img.astype(float), ((1, 1), (1, 1), (0, 0)), mode="reflect")
    exact = sum(k[i] * k[j] * pad[i : i + 6, j : j + 5] for i in range(3) for j in range(3))
    assert np.abs(P.gaussian_blur(img, 0.7).astype(float) - np.rint(exact)).max() <= 1


def test_resize_is_bilinear_when_enlarging_and_bounded_when_shrinking():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, (4, 3, 3), dtype=np.uint8).astype(float)
    out = P.resize(img.astype(np.uint8), 9, 7)
    for i in range(9):
        y = min(max((i + 0.5) * 4 / 9 - 0.5, 0), 3)
        y0 = int(np.floor(y)); y1 = min(y0 + 1, 3); fy = y - y0
        for j in range(7):
            x = min(max((j + 0.5) * 3 / 7 - 0.5, 0), 2)
            x0 = int(np.floor(x)); x1 = min(x0 + 1, 2); fx = x - x0
            v = (img[y0, x0] * (1 - fx) + img[y0, x1] * fx) * (1 - fy) + (img[y1, x0] * (1 - fx) + img[y1, x1] * fx) * fy
            assert np.abs(out[i, j] - np.rint(v)).max() <= 2
    big = rng.integers(0, 256, (40, 40, 3), dtype=np.uint8)
    small = P.resize(big, 8, 8)
    assert small.min() >= big.min() and small.max() <= big.max()


def test_flip_rotate_jitter_clahe_invariants():
    rng = np.random.default_rng(4)
    img = rng.integers(0, 256, (12, 10, 3), dtype=np.uint8)
    assert np.array_equal(P.flip(P.flip(img, True, True), True, True), img)
    assert np.array_equal(P.rotate(img, 0.0), img)
    assert P.rotate(img, 10.0).shape == img.shape
    assert np.array_equal(P.color_jitter(img, 1.0, 1.0, 1.0, (0, 1, 2)), img)
    eq = P.equalize_contrast(img)
    assert eq.shape == img.shape and eq.dtype == np.uint8
    flat = np.full((16, 16, 3), 90, dtype=np.uint8)
    assert np.ptp(P.equalize_contrast(flat).astype(int)) <= 2


def test_image_jobs_decode_layouts_and_skip_invalid(spark):
    grey = np.array([[0, 50], [100, 200]], dtype=np.uint8)
    rows = [raw_row("a", FOUR), raw_row("g", grey=grey), raw_row("t", FOUR, alpha=77), raw_row("bad", bad=True)]
    raw = spark.createDataFrame(rows, STRUCT)
    rgb = {r["path"]: r for r in I.rgb_images(raw).collect()}
    assert set(rgb) == {"a", "g", "t"}
    assert np.frombuffer(rgb["a"]["rgb"], np.uint8).reshape(2, 2, 3).tolist() == FOUR.tolist()
    assert np.frombuffer(rgb["t"]["rgb"], np.uint8).reshape(2, 2, 3).tolist() == FOUR.tolist()
    assert np.frombuffer(rgb["g"]["rgb"], np.uint8).reshape(2, 2, 3)[:, :, 1].tolist() == grey.tolist()
    stats = I.image_stats(raw).where("path = 'a'").first()
    assert stats["contrast"] == pytest.approx(98.647098, abs=1e-6)
    pads = {r["path"]: r for r in I.square_pad(raw).collect()}
    assert pads["a"]["side"] == 2
    flips = I.random_flip(raw, 1, 0)
    again = I.random_flip(raw.repartition(3), 1, 0)
    assert sorted(flips.collect()) == sorted(again.collect())
    for r in flips.collect():
        img = np.frombuffer(rgb[r["path"]]["rgb"], np.uint8).reshape(2, 2, 3)
        assert np.frombuffer(r["rgb"], np.uint8).reshape(2, 2, 3).tolist() == P.flip(img, r["hflip"], r["vflip"]).tolist()
    den = I.denormalize_images(I.normalize_images(raw)).where("path = 'a'").first()
    assert np.allclose(np.array(den["pixels"]).reshape(2, 2, 3), FOUR / 255.0, atol=1e-6)
    assert I.invalid_images(raw).first()["path"] == "bad"


def test_flip_and_blur_draws_are_fair(spark):
    rows = [raw_row(f"p{i}", FOUR) for i in range(400)]
    raw = spark.createDataFrame(rows, STRUCT)
    flips = I.random_flip(raw, 5, 0).collect()
    n = len(flips)
    assert abs(sum(r["hflip"] for r in flips) / n - 0.5) <= 4 / n**0.5
    assert abs(sum(r["vflip"] for r in flips) / n - 0.5) <= 4 / n**0.5
    sigmas = [r["sigma"] for r in I.gaussian_blur(raw, 5, 0).collect()]
    assert min(sigmas) >= 0.1 and max(sigmas) <= 1.0 and abs(sum(sigmas) / n - 0.55) <= 1 / n**0.5
    other = I.random_flip(raw, 5, 1).collect()
    assert [r["hflip"] for r in other] != [r["hflip"] for r in flips]
