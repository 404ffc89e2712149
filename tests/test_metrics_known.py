"""Metric operators on small hand-built predictions with known answers."""

import pytest
from pyspark.sql import functions as F

from retigrade.operators import metrics as M

GRADES = [0, 0, 0, 0, 1, 1, 2, 2, 2, 3, 4, 4]
PREDS = [0, 0, 0, 1, 0, 2, 2, 2, 1, 2, 4, 2]
BY = ["g"]


def preds_frame(spark, grades, preds, group="x", confidence=None):
    conf = confidence or [None] * len(grades)
    rows = [(group, t, p, c) for t, p, c in zip(grades, preds, conf)]
    return spark.createDataFrame(rows, "g string, grade int, pred int, confidence double")


def approx(x):
    return pytest.approx(x, abs=1e-6)


def test_confusion_matrix(spark):
    rows = M.confusion_matrix(preds_frame(spark, GRADES, PREDS), BY).collect()
    grid = [[0] * 5 for _ in range(5)]
    for r in rows:
        grid[r["grade"]][r["pred"]] = r["n"]
    assert len(rows) == 25
    assert grid == [[3, 1, 0, 0, 0], [1, 0, 1, 0, 0], [0, 1, 2, 0, 0], [0, 0, 1, 0, 0], [0, 0, 1, 0, 1]]


def test_accuracy_per_class_and_errors(spark):
    df = preds_frame(spark, GRADES, PREDS)
    assert M.accuracy(df, BY).first()["accuracy"] == approx(0.5)
    per = {r["grade"]: r for r in M.per_class_metrics(df, BY).collect()}
    assert [per[g]["precision"] for g in range(5)] == [approx(v) for v in (0.75, 0, 0.4, 0, 1)]
    assert [per[g]["sensitivity"] for g in range(5)] == [approx(v) for v in (0.75, 0, 0.666667, 0, 0.5)]
    errs = {r["abs_error"]: r["n"] for r in M.error_distribution(df, BY).collect()}
    assert [errs[e] for e in range(5)] == [6, 5, 1, 0, 0]
    assert M.within_k_accuracy(df, BY).first()["within_pct"] == approx(91.666667)


def test_macro_weighted_and_kappa(spark):
    df = preds_frame(spark, GRADES, PREDS)
    m = M.macro_metrics(df, BY).first()
    assert (m["macro_precision"], m["macro_recall"], m["macro_f1"]) == (approx(0.43), approx(0.383333), approx(0.383333))
    rep = {r["row"]: r for r in M.classification_report(df, BY).collect()}
    w = rep["weighted avg"]
    assert (w["precision"], w["recall"], w["f1"]) == (approx(0.516667), approx(0.5), approx(0.486111))
    assert rep["accuracy"]["f1"] == approx(0.5) and rep["accuracy"]["precision"] is None
    assert M.quadratic_kappa(df, BY).first()["qwk"] == approx(0.787402)


def test_absent_grades_use_observed_labels(spark):
    df = preds_frame(spark, [0, 0, 1, 1, 4, 4], [0, 1, 1, 4, 4, 1])
    assert M.quadratic_kappa(df, BY).first()["qwk"] == approx(0.571429)
    assert M.macro_metrics(df, BY).first()["macro_f1"] == approx(0.522222)
    fixed = list(range(5))
    assert M.quadratic_kappa(df, BY, labels=fixed).first()["qwk"] == approx(0.412371)
    assert M.macro_metrics(df, BY, labels=fixed).first()["macro_f1"] == approx(0.313333)


def test_single_class_kappa_is_null_and_empty_input_gives_no_rows(spark):
    one = preds_frame(spark, [2, 2, 2], [2, 2, 2])
    assert M.quadratic_kappa(one, BY).first()["qwk"] is None
    empty = preds_frame(spark, [1], [1]).where(F.lit(False))
    assert M.quadratic_kappa(empty, BY).count() == 0
    assert M.confusion_matrix(empty, BY).count() == 0


def test_null_grades_and_predictions_are_not_counted(spark):
    rows = [("x", 1, 1, None), ("x", None, 2, None), ("x", 3, None, None), ("x", 3, 3, None)]
    df = spark.createDataFrame(rows, "g string, grade int, pred int, confidence double")
    assert M.quadratic_kappa(df, BY).first()["n_rows"] == 2


def test_confidence_bands_and_class_confidence(spark):
    df = preds_frame(spark, [0, 0, 1, 1], [0, 1, 1, 1], confidence=[0.49, 0.5, 0.8, 0.81])
    bands = {r["band"]: r for r in M.confidence_bands(df, BY).collect()}
    assert {b: bands[b]["n"] for b in bands} == {"low": 1, "medium": 2, "high": 1}
    assert bands["medium"]["accuracy"] == approx(0.5)
    per = {r["grade"]: r for r in M.class_confidence(df, BY).collect()}
    assert per[0]["conf_correct"] == approx(0.49) and per[0]["conf_wrong"] == approx(0.5)
    assert per[3]["n"] == 0 and per[3]["accuracy_pct"] == 0.0


def test_density_histogram(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(5)] + [("c", 7.0), ("c", 7.0)], "g string, v double")
    rows = {(r["g"], r["bin"]): r for r in M.density_histogram(df, "v", ["g"], 2).collect()}
    assert (rows[("a", 0)]["n"], rows[("a", 1)]["n"]) == (2, 3)
    assert (rows[("a", 0)]["density"], rows[("a", 1)]["density"]) == (approx(0.2), approx(0.3))
    assert rows[("c", 0)]["bin_lo"] == approx(6.5) and rows[("c", 1)]["bin_hi"] == approx(7.5)


def test_repartitioning_never_changes_a_report(spark):
    df = preds_frame(spark, GRADES * 20, PREDS * 20)
    a = sorted(M.classification_report(df, BY).collect())
    b = sorted(M.classification_report(df.repartition(7), BY).collect())
    assert a == b
