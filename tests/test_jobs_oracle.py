"""Score, loss, training-data, run-history, streaming and heatmap jobs against reference SQL at sf0.01."""

import pytest

from retigrade.plans import models as MD
from retigrade.plans import scores as SC
from retigrade.plans import streams as ST
from retigrade.plans import training as TR
from tests.oracle import assert_frames_match, duck

KEY = ["dataset", "split", "id_code"]
BY = ["model", "dataset", "split"]

CASES = [
    ("ordinal_decode", SC.ordinal_decode, SC.ORDINAL_DECODE_SQL, ["score_id"]),
    ("argmax_decode", SC.argmax_decode, SC.ARGMAX_DECODE_SQL, ["score_id"]),
    ("softmax_confidence", SC.softmax_confidence, SC.SOFTMAX_CONFIDENCE_SQL, ["score_id"]),
    ("ordinal_bce_loss", SC.ordinal_bce_loss, SC.ORDINAL_BCE_LOSS_SQL, BY),
    ("cross_entropy_loss", SC.cross_entropy_loss, SC.CROSS_ENTROPY_LOSS_SQL, BY),
    ("stratified_split", TR.stratified_split, TR.STRATIFIED_SPLIT_SQL, KEY),
    ("class_weights", TR.class_weights, TR.CLASS_WEIGHTS_SQL, ["grade"]),
    ("sample_weights", TR.sample_weights, TR.SAMPLE_WEIGHTS_SQL, KEY),
    ("threshold_weights", TR.threshold_weights, TR.THRESHOLD_WEIGHTS_SQL, ["threshold"]),
    ("prepare_training_set", TR.prepare_training_set, TR.PREPARE_TRAINING_SET_SQL, KEY),
    ("balanced_resample", TR.balanced_resample, TR.BALANCED_RESAMPLE_SQL, ["epoch", "draw_id"]),
    ("assign_batches", TR.assign_batches, TR.ASSIGN_BATCHES_SQL, ["epoch", "draw_id"]),
    ("batch_balance", TR.batch_balance, TR.BATCH_BALANCE_SQL, ["epoch", "batch_id", "grade"]),
    ("epoch_metrics", TR.epoch_metrics, TR.EPOCH_METRICS_SQL, ["run_id", "epoch", "phase"]),
    ("best_epochs", TR.best_epochs, TR.BEST_EPOCHS_SQL, ["run_id", "epoch"]),
    ("resume_training_state", TR.resume_training_state, TR.RESUME_TRAINING_STATE_SQL, ["run_id"]),
    ("stream_label_ingest", ST.stream_label_ingest, ST.STREAM_LABEL_INGEST_SQL, KEY),
    ("stream_score_monitor", ST.stream_score_monitor, ST.STREAM_SCORE_MONITOR_SQL, ["model", "dataset"]),
    ("latest_scores_merge", ST.latest_scores_merge, ST.LATEST_SCORES_MERGE_SQL, [*BY, "id_code"]),
    ("cam_heatmaps", MD.cam_heatmaps, MD.CAM_HEATMAPS_SQL, [*BY, "id_code"]),
    ("score_linear_head", MD.score_linear_head, MD.SCORE_LINEAR_HEAD_SQL, ["model", *KEY]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_frames_match(fn(spark, sf001), duck(sf001, sql), keys)
