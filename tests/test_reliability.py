"""Paired comparison, cutoffs, intervals, refreshed scores and token maps against plain restatements."""

import glob
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retigrade.operators import cam
from retigrade.plans import models, refresh, reliability
from retigrade.plans.common import KEY, Project, domain_predictions
from retigrade.plans.evaluation import qwk_retention
from tests.oracle import assert_frames_match, duck


def kappa(pairs, labels=None):
    """Quadratic weighted kappa of (grade, prediction) pairs on the labels seen."""
    labels = sorted(labels or {v for p in pairs for v in p})
    if not pairs:
        return None
    at = {v: i for i, v in enumerate(labels)}
    observed = sum((at[g] - at[p]) ** 2 for g, p in pairs)
    expected = sum((at[g] - at[p]) ** 2 for g, _ in pairs for _, p in pairs) / len(pairs)
    return 1 - observed / expected if expected else None


def close(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


@pytest.fixture(scope="module")
def graded(spark, sf0001):
    rows = domain_predictions(Project(spark, sf0001)).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r["domain"], r["model"]][tuple(r[c] for c in KEY)] = r["grade"], r["pred"]
    return found


def test_pairs_match_a_plain_double_loop(spark, sf0001, graded):
    found = {(r["domain"], r["model_a"], r["model_b"]): r for r in reliability.paired_model_comparison(spark, sf0001).collect()}
    n = 0
    for (domain, a), (other, b) in combinations(sorted(graded), 2):
        common = graded[domain, a].keys() & graded[other, b].keys()
        if domain != other or not common:
            continue
        n += 1
        left, right = ([graded[domain, m][i] for i in common] for m in (a, b))
        r = found[domain, a, b]
        assert r["n_common"] == len(common)
        assert r["n_only_a"] == sum(x == g != y for (g, x), (_, y) in zip(left, right))
        assert r["n_only_b"] == sum(y == g != x for (g, x), (_, y) in zip(left, right))
        assert close(r["qwk_a"], kappa(left)) and close(r["qwk_b"], kappa(right))
    assert n == len(found) > 0


def test_cutoffs_are_the_best_on_the_source(spark, sf0001):
    project = Project(spark, sf0001)
    graded = reliability.graded_scores(project.table("model_scores"), project.table("models"), project.manifest()).where("n_outputs = 4")
    rows = domain_predictions(project, preds=graded).collect()
    found = {r["model"]: r for r in reliability.tune_cutoff(spark, sf0001).collect()}
    for model in {r["model"] for r in rows}:
        at = lambda domain, percent: kappa([
            (r["grade"], sum(1 / (1 + math.exp(-max(min(z, 700), -700))) > percent / 100 for z in r["logits"])) for r in rows if (r["model"], r["domain"]) == (model, domain)
        ])
        tried = {c: at("source", c) for c in range(5, 100, 5)}
        defined = [q for q in tried.values() if q is not None]
        if not defined:
            assert model not in found
            continue
        best = min((c for c, q in tried.items() if q is not None and q >= max(defined) - 1e-9), key=lambda c: (abs(c - 50), c))
        r = found.pop(model)
        assert r["cutoff"] == best / 100 and close(r["source_qwk"], tried[best]) and close(r["source_qwk_default"], tried[50])
        assert close(r["target_qwk"], at("target", best)) and close(r["target_qwk_default"], at("target", 50))
    assert not found


def test_intervals_repeat_and_match_redrawn_rows(spark, sf001):
    first = reliability.retention_intervals(spark, sf001).orderBy("model").collect()
    assert first == reliability.retention_intervals(spark, sf001).orderBy("model").collect()
    retention = {r["model"]: r["retention_pct"] for r in qwk_retention(spark, sf001).where("retention_pct is not null").collect()}
    assert {r["model"]: r["retention_pct"] for r in first} == retention and all(r["low"] <= r["high"] for r in first)

    rng, pairs = np.random.default_rng(1), {}
    for domain, noise in (("source", 1), ("target", 2)):
        grade = rng.integers(0, 5, 150)
        pairs[domain] = list(zip(grade.tolist(), np.clip(grade + rng.integers(-noise, noise + 1, 150), 0, 4).tolist()))
    cells = lambda rows: [sum(r == (i, j) for r in rows) for i in range(5) for j in range(5)]
    draw = lambda rows: [rows[i] for i in rng.integers(0, len(rows), len(rows))]
    kept = [100 * kappa(draw(pairs["target"]), range(5)) / kappa(draw(pairs["source"]), range(5)) for _ in range(600)]
    low, high = np.quantile(kept, [0.025, 0.975])
    got = reliability._interval(cells(pairs["source"]), cells(pairs["target"]), 3, 4000, 5)
    assert abs(got[0] - low) < 0.15 * (high - low) and abs(got[1] - high) < 0.15 * (high - low)


def test_due_scores_match_reference_sql_and_a_second_run_finds_none(spark, sf001, tmp_path):
    store = str(tmp_path)
    due = refresh.refresh_run(spark, sf001, store)
    assert {r["reason"] for r in due.select("reason").distinct().collect()} >= {"new", "invalid"}
    assert_frames_match(due, duck(sf001, refresh.REFRESH_SCORES_SQL), ["model", *KEY])
    before = refresh.score_table(spark, f"{store}/scores").read()
    kept = before.join(due, ["model", *KEY], "left_anti").select("score_id").collect()
    latest = duck(sf001, "SELECT score_id FROM model_scores")
    assert {r["score_id"] for r in kept} <= set(latest["score_id"])
    files = glob.glob(f"{store}/scores/data/*/*/*.parquet")
    assert refresh.refresh_run(spark, sf001, store).count() == 0
    assert glob.glob(f"{store}/scores/data/*/*/*.parquet") == files


def test_explanations_match_reference_sql(spark, sf001):
    assert_frames_match(models.explanation_report(spark, sf001), duck(sf001, models.EXPLANATION_REPORT_SQL), ["model", *KEY])


def test_token_and_channel_layouts_give_the_same_map(spark):
    rng = np.random.default_rng(2)
    act, grad = rng.normal(size=(2, 3, 49))
    name = ("m", "d", "s")
    channels = [(*name, "a", c, c, act[c].tolist(), grad[c].tolist()) for c in range(3)]
    tokens = [(*name, "a", t, act[:, t].tolist(), grad[:, t].tolist()) for t in rng.permutation(49).tolist()]
    # A repeated row changes nothing; images with a token missing, of another length or null are left out.
    tokens += [tokens[5], *[(*name, "b", *r[4:]) for r in tokens[1:]], *[(*name, "c", r[4], r[5][: 2 + (r[4] > 0)], r[6][: 2 + (r[4] > 0)]) for r in tokens]]
    tokens += [(*name, "e", r[4], None if r[4] == 3 else r[5], r[6]) for r in tokens[:49]]
    key = "model string, dataset string, split string, id_code string"
    by_channel = cam.cam_heatmaps(spark.createDataFrame(channels, f"{key}, channel int, cam_id long, activation array<double>, gradient array<double>")).collect()
    by_token = cam.token_heatmaps(spark.createDataFrame(tokens, f"{key}, token int, activations array<double>, gradients array<double>").repartition(4)).collect()
    assert len(by_token) == 1 and by_token[0]["n_channels"] == by_channel[0]["n_channels"] == 3
    assert np.allclose(by_token[0]["raw"], by_channel[0]["raw"]) and np.allclose(by_token[0]["heatmap"], by_channel[0]["heatmap"])


def test_border_share_counts_the_outer_cells(spark):
    ones = spark.createDataFrame([([1.0] * 49,), ([0.0] * 49,)], "raw array<double>")
    assert [r[0] for r in ones.select(cam.border_share()).collect()] == [pytest.approx(24 / 49), None]
    assert ones.select(F.size("raw")).count() == 2
