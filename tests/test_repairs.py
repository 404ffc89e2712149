"""Cases that once gave wrong answers: crops, column order, types read back, ties, and repeated pixel work."""

import time

import numpy as np
import pytest
from retigrade.operators import pixels as P
from retigrade.operators.sampling import stratified_split
from retigrade.plans import evaluation
from retigrade.plans.common import KEY
from retigrade.sources.sinks import read_written, write_table
from tests.oracle import assert_frames_match, duck


def test_a_thin_ring_outweighs_a_solid_block():
    y, x = np.mgrid[:200, :200]
    distance = np.hypot(y - 80, x - 80)
    mask = (distance < 70) & (distance > 68)
    mask[160:190, 160:195] = True
    assert mask[160:190, 160:195].sum() > mask[:155, :155].sum()
    assert P.largest_blob_box(mask) == (11, 11, 139, 139)


def test_boxes_match_a_flood_fill():
    random = np.random.default_rng(3)
    for density in (0.2, 0.45, 0.6, 0.8):
        mask = random.random((30, 37)) < density
        filled = ~_flood(~np.pad(mask, 1), [(0, 0)], diagonal=False)[1:-1, 1:-1]
        assert (P.fill_holes(mask) == filled).all()
        areas, left = [], filled.copy()
        while left.any():
            region = _flood(left, [tuple(np.argwhere(left)[0])], diagonal=True)
            rows, columns = np.nonzero(region)
            areas.append((region.sum(), (rows.min(), columns.min(), np.ptp(rows) + 1, np.ptp(columns) + 1)))
            left &= ~region
        largest = max(a for a, _ in areas)
        assert P.largest_blob_box(mask) in [box for a, box in areas if a == largest]


def _flood(mask, waiting, diagonal):
    seen = np.zeros_like(mask)
    while waiting:
        y, x = waiting.pop()
        if 0 <= y < mask.shape[0] and 0 <= x < mask.shape[1] and mask[y, x] and not seen[y, x]:
            seen[y, x] = True
            waiting += [(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1) if diagonal or a == 0 or b == 0]
    return seen


def test_noise_is_cropped_in_seconds():
    start = time.process_time()
    P.largest_blob_box(np.random.default_rng(0).random((3000, 3000)) < 0.5)
    assert time.process_time() - start < 30


def test_partition_columns_keep_their_type(spark, tmp_path):
    runs = spark.createDataFrame([("007", 1)], "run_id string, n int")
    write_table(runs, str(tmp_path / "runs"), partition_by=["run_id"])
    assert read_written(runs, str(tmp_path / "runs")).first()["run_id"] == "007"


def test_splits_do_not_depend_on_row_order(spark):
    rows = [("screen_a", split, f"i{n}", n % 5) for n in range(60) for split in ("train", "test")]
    folds = []
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "dataset string, split string, id_code string, grade int")
        folds.append({tuple(r) for r in stratified_split(frame, test_size=0.2, seed=1).select(*KEY, "fold").collect()})
    assert folds[0] == folds[1]


def test_confusion_shares_match_reference_sql(spark, sf001):
    report = evaluation.per_model_confusion_shares_report(spark, sf001)
    assert_frames_match(report, duck(sf001, evaluation.PER_MODEL_CONFUSION_SHARES_SQL), ["model", "grade"])
