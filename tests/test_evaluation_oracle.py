"""Evaluation reports against their reference SQL at sf0.01."""

import pytest

from retigrade.plans import evaluation as E
from tests.oracle import assert_frames_match, duck

BY = ["model", "dataset", "split"]

CASES = [
    ("build_predictions", E.build_predictions, E.BUILD_PREDICTIONS_SQL, [*BY, "id_code"]),
    ("prediction_errors", E.prediction_errors, E.PREDICTION_ERRORS_SQL, [*BY, "id_code"]),
    ("accuracy", E.accuracy, E.ACCURACY_SQL, BY),
    ("confusion_matrix", E.confusion_matrix, E.CONFUSION_MATRIX_SQL, [*BY, "grade", "pred"]),
    ("confusion_normalized", E.confusion_normalized, E.CONFUSION_NORMALIZED_SQL, [*BY, "grade", "pred"]),
    ("per_class_metrics", E.per_class_metrics, E.PER_CLASS_METRICS_SQL, [*BY, "grade"]),
    ("macro_metrics", E.macro_metrics, E.MACRO_METRICS_SQL, BY),
    ("quadratic_kappa", E.quadratic_kappa, E.QUADRATIC_KAPPA_SQL, BY),
    ("classification_report", E.classification_report, E.CLASSIFICATION_REPORT_SQL, [*BY, "row"]),
    ("error_distribution", E.error_distribution, E.ERROR_DISTRIBUTION_SQL, [*BY, "abs_error"]),
    ("within_one_accuracy", E.within_one_accuracy, E.WITHIN_ONE_ACCURACY_SQL, BY),
    ("confidence_bands", E.confidence_bands, E.CONFIDENCE_BANDS_SQL, [*BY, "band"]),
    ("class_confidence", E.class_confidence, E.CLASS_CONFIDENCE_SQL, [*BY, "grade"]),
    ("confidence_histogram", E.confidence_histogram, E.CONFIDENCE_HISTOGRAM_SQL, [*BY, "correct", "bin"]),
    ("pick_examples", E.pick_examples, E.PICK_EXAMPLES_SQL, [*BY, "id_code"]),
    ("evaluate_domains", E.evaluate_domains, E.EVALUATE_DOMAINS_SQL, ["model", "domain"]),
    ("qwk_retention", E.qwk_retention, E.QWK_RETENTION_SQL, ["model"]),
    ("compare_domains", E.compare_domains, E.COMPARE_DOMAINS_SQL, ["model", "grade"]),
    ("cross_domain_report", E.cross_domain_report, E.CROSS_DOMAIN_REPORT_SQL, ["grade"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_frames_match(fn(spark, sf001), duck(sf001, sql), keys)
