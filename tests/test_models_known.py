"""Grad-CAM, mixup and linear heads on small hand-built rows."""

import numpy as np
import pytest

from retigrade.operators import cam as C

CAM_SCHEMA = "cam_id bigint, model string, dataset string, split string, id_code string, channel int, activation array<double>, gradient array<double>"


def test_cam_heatmap_known_answer(spark):
    rows = [
        (1, "m", "d", "s", "a", 0, [1.0, 2.0, 3.0, 4.0], [1.0, 1.0, 1.0, 1.0]),
        (2, "m", "d", "s", "a", 1, [4.0, 0.0, 0.0, 1.0], [-2.0, 0.0, 0.0, 0.0]),
        (2, "m", "d", "s", "a", 1, [4.0, 0.0, 0.0, 1.0], [-2.0, 0.0, 0.0, 0.0]),  # exact repeat
        (3, "m", "d", "s", "a", 2, [9.0, 9.0, 9.0, 9.0], None),  # unusable channel
    ]
    cams = spark.createDataFrame(rows, CAM_SCHEMA)
    r = C.cam_heatmaps(cams, cells=4).first()
    assert r["n_channels"] == 2
    assert r["raw"] == pytest.approx([0.0, 2.0, 3.0, 3.5], abs=1e-9)
    assert r["heatmap"] == pytest.approx([0.0, 0.571429, 0.857143, 1.0], abs=1e-6)


def _planted(spark, n=600, dim=6, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    score = x[:, 0] + 0.5 * x[:, 1]
    grade = np.digitize(score, [-0.8, 0.0, 0.6, 1.2])
    rows = [(f"id{i}", int(g), [float(v) for v in xi], 1.0) for i, (g, xi) in enumerate(zip(grade, x))]
    return spark.createDataFrame(rows, "id_code string, grade int, features array<double>, sample_weight double")
