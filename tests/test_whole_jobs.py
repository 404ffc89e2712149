"""Jobs that train, blend, explain and merge, checked on what they write and return."""

import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retigrade.operators import images as I
from retigrade.operators import pixels as P
from retigrade.plans import models
from retigrade.plans.common import KEY, Project
from retigrade.streaming.scores import merge_latest_scores


def _weights(spark, run_dir, epoch):
    rows = spark.read.parquet(f"{run_dir}/checkpoints/epoch={epoch}").orderBy("output").collect()
    return np.array([[*r["weights"], r["intercept"]] for r in rows])


def test_blending_descriptors_equals_describing_blends():
    random = np.random.default_rng(5)
    a, b = (P.normalize(random.integers(0, 256, (30, 30, 3), dtype=np.uint8)) for _ in range(2))
    blended = (0.3 * a + 0.7 * b).astype(np.float32)
    assert np.allclose(P.pooled(blended, 4), 0.3 * P.pooled(a, 4) + 0.7 * P.pooled(b, 4), atol=1e-5)
    # Every pixel counts, also where the cells are unequal.
    assert P.pooled(a, 4)[0] == pytest.approx(a[0, :7, :7].mean(), abs=1e-5)
    assert P.pooled(a, 4)[15] == pytest.approx(a[0, 22:, 22:].mean(), abs=1e-5)


def test_overlays_show_images_as_their_model_reads_them(spark, sf001):
    project = Project(spark, sf001)
    presets = {r["model"]: r["preset"] for r in project.table("models").collect()}
    shown = models.overlay_heatmaps(spark, sf001, alpha=0.0).collect()
    one_each = {presets[r["model"]]: r for r in shown}
    assert set(one_each) == {"baseline", "cropped", "clahe"}
    for preset, row in one_each.items():
        image = project.table("fundus_images").where(F.col("path") == row["path"]).first()["image"]
        rgb = P.to_rgb(image["data"], image["height"], image["width"], image["nChannels"])
        if preset == "cropped":
            rgb = P.crop_foreground(rgb)
        rgb = P.equalize_contrast(rgb) if preset == "clahe" else P.square_pad(rgb)
        got = np.frombuffer(row["overlay"], np.uint8).reshape(224, 224, 3).astype(int)
        assert np.abs(got - P.resize(rgb)).max() <= 1


def test_explained_images_carry_the_models_prediction(spark, sf001, tmp_path):
    rows = models.explain_samples(spark, sf001, out_dir=str(tmp_path)).collect()
    predicted = Project(spark, sf001).predictions().where("model = 'rn50_ord_base'")
    predicted = {tuple(r[c] for c in KEY): r["pred"] for r in predicted.collect()}
    assert rows and all(r["pred"] == predicted.get(tuple(r[c] for c in KEY)) for r in rows)
    assert spark.read.parquet(str(tmp_path / "overlays")).count() == len(rows)


def test_an_older_score_never_replaces_a_newer_one(spark, tmp_path):
    schema = "model string, dataset string, split string, id_code string, score_id bigint, logits array<double>, scored_at timestamp"
    day = lambda n: datetime.datetime(2024, 1, n)
    batch = lambda *rows: spark.createDataFrame([("m", "d", "s", i, n, [0.5], at) for i, n, at in rows], schema)
    target = str(tmp_path / "latest")
    merge_latest_scores(spark, target, batch(("a", 1, day(5)), ("b", 2, day(2))))
    merge_latest_scores(spark, target, batch(("a", 3, day(4)), ("b", 4, day(2)), ("c", 5, day(1))))
    found = merge_latest_scores(spark, target, batch(("a", 1, day(5)), ("b", 2, day(2))))
    assert {r["id_code"]: r["score_id"] for r in found.collect()} == {"a": 1, "b": 4, "c": 5}


def test_results_leave_a_task_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(I, "OUT_BYTES", 1000)
    rows = ({"n": i, "rgb": np.full(300, i, np.uint8)} for i in range(10))
    batches = list(I.record_batches(rows, pa.schema([("n", pa.int32()), ("rgb", pa.binary())])))
    assert [b.num_rows for b in batches] == [4, 4, 2]
    assert batches[1].column("rgb")[0].as_py() == bytes([4] * 300)


def test_draws_of_several_epochs_are_described_in_one_pass(spark):
    rng = np.random.default_rng(3)
    images = [(f"i{i}", 12, 12, bytearray(rng.integers(0, 256, 432, dtype=np.uint8).tobytes()), i) for i in range(3)]
    prepared = spark.createDataFrame(images, "path string, height int, width int, rgb binary, grade int")
    # The first image has more draws than one task takes together.
    uses = [(epoch, d // 32, d, f"i{max(d - 5, 0) % 3 if d < 9 else 0}") for epoch in (0, 2) for d in range(12)]
    draws = spark.createDataFrame(uses, "epoch int, batch_id long, draw_id long, path string")
    found = I.describe_draws(prepared, draws, ["path"], "cropped", 7, 2, size=12, together=4).collect()
    assert len(found) == len(uses)
    for epoch in (0, 2):
        one = prepared.join(draws.where(F.col("epoch") == epoch), "path")
        alone = I.preprocess(one, "cropped", True, 7, epoch, 12, key=("draw_id",), keep=["grade"], pool=2, prepared=True).collect()
        assert {(r["draw_id"], r["grade"], *r["descriptor"]) for r in alone} == {
            (r["draw_id"], r["grade"], *r["descriptor"]) for r in found if r["epoch"] == epoch
        }


def test_small_results_are_sent_on_after_a_bounded_number():
    rows = ({"n": i} for i in range(10_000))
    sizes = [b.num_rows for b in I.record_batches(rows, pa.schema([("n", pa.int32())]))]
    assert sum(sizes) == 10_000 and max(sizes) <= 4096
