"""Model jobs on the sf0.01 tables: resized heatmaps against brute force, fitted heads against their laws."""

import numpy as np
import pytest
from retigrade.plans import models as MD


def _bilinear_grid(raw, size):
    n = raw.shape[0]
    c = np.clip((np.arange(size) + 0.5) * n / size - 0.5, 0, n - 1)
    i0 = np.floor(c).astype(int)
    i1 = np.minimum(i0 + 1, n - 1)
    f = c - i0
    rows = raw[i0] * (1 - f)[:, None] + raw[i1] * f[:, None]
    return rows[:, i0] * (1 - f)[None, :] + rows[:, i1] * f[None, :]


def test_resized_heatmaps_match_brute_force(spark, sf001):
    key = ["model", "dataset", "split", "id_code"]
    raw = {tuple(r[k] for k in key): np.array(r["raw"]).reshape(7, 7) for r in MD.cam_heatmaps(spark, sf001).collect()}
    got = MD.cam_heatmaps_resized(spark, sf001).collect()
    assert len(got) == len(raw)
    for r in got:
        v = _bilinear_grid(raw[tuple(r[k] for k in key)], 224)
        want = (v - v.min()) / (v.max() - v.min() + 1e-8)
        assert np.allclose(np.array(r["heatmap"]), want.ravel(), atol=1e-9)
