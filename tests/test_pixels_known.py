"""Pixel stages against answers worked out by hand or by a plain restatement."""

import numpy as np
import pytest

from retigrade.operators import pixels as P


def test_a_quarter_turn_moves_every_pixel():
    image = np.arange(27, dtype=np.uint8).reshape(3, 3, 3)
    assert np.array_equal(P.rotate(image, 90), np.rot90(image))
    assert np.array_equal(P.rotate(image, -90), np.rot90(image, -1))
    assert np.array_equal(P.rotate(image, 180), image[::-1, ::-1])


def test_a_small_turn_fills_the_corners():
    turned = P.rotate(np.full((101, 101, 3), 200, np.uint8), 10)
    assert turned[0, 0].tolist() == turned[-1, -1].tolist() == [0, 0, 0] and turned[50, 50].tolist() == [200, 200, 200]
    # Four corner triangles turn out of the square and leave as much of it black.
    assert (turned[..., 0] > 0).mean() == pytest.approx(0.925, abs=0.01)


def test_jitter_scales_around_the_right_centre():
    image = np.array([[[100, 50, 20], [200, 100, 40]]], np.uint8)
    assert P.color_jitter(image, 1.2, 1, 1, (0, 1, 2)).tolist() == [[[120, 60, 24], [240, 120, 48]]]
    grey = image @ np.array([0.299, 0.587, 0.114])
    assert np.array_equal(P.color_jitter(image, 1, 0.5, 1, (0, 1, 2)), np.rint((image - grey.mean()) * 0.5 + grey.mean()))
    assert np.array_equal(P.color_jitter(image, 1, 1, 0, (0, 1, 2)), np.rint(np.repeat(grey[..., None], 3, axis=2)))
    # The order matters where values are clipped in between.
    bright = P.color_jitter(image, 2, 0.5, 1, (0, 1, 2)).astype(int)
    assert np.abs(bright - P.color_jitter(image, 2, 0.5, 1, (1, 0, 2))).max() > 10


def test_one_tile_without_clipping_is_plain_equalisation():
    levels = np.repeat(np.array([10, 20, 30, 40], np.uint8), 16).reshape(8, 8)
    # Each level goes to the share of pixels up to it.
    assert [int(v) for v in np.unique(P.clahe(levels, 1e9, 1))] == [64, 128, 191, 255]


def test_clipping_limits_the_contrast_of_flat_tiles():
    noise = np.random.default_rng(1).integers(100, 104, (64, 64)).astype(np.uint8)
    spans = [int(np.ptp(P.clahe(noise, clip, 4).astype(int))) for clip in (1.0, 4.0, 40.0)]
    assert spans[0] < spans[1] < spans[2]


def test_weights_of_many_image_sizes_are_computed_once():
    P._resample_weights.cache_clear()
    for _ in range(2):
        for side in range(10, 50):
            P.resize(np.zeros((side, side, 3), np.uint8), 8, 8)
    assert P._resample_weights.cache_info().misses == 40


def test_normalised_pixels_fill_a_given_tensor():
    image = np.random.default_rng(2).integers(0, 256, (5, 4, 3), dtype=np.uint8)
    tensors = np.zeros((2, 3, 5, 4), np.float32)
    P.normalize(image, tensors[1])
    assert np.array_equal(tensors[1], P.normalize(image)) and not tensors[0].any()
