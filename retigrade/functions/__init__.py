"""Column expressions shared by the operators: text cleaning, keyed hashing, logit decoding."""

from retigrade.functions.grades import GRADE_NAMES, SHORT_STAGE_NAMES, grade_name, threshold_labels, valid_grade_text
from retigrade.functions.hashing import keyed_hash, keyed_uniform
from retigrade.functions.logits import (
    all_finite,
    argmax_first,
    logsumexp,
    non_monotone,
    ordinal_count,
    softmax_confidence,
    softmax_probs,
    softplus,
)
from retigrade.functions.text import strip_ws

__all__ = [
    "GRADE_NAMES",
    "SHORT_STAGE_NAMES",
    "all_finite",
    "argmax_first",
    "grade_name",
    "keyed_hash",
    "keyed_uniform",
    "logsumexp",
    "non_monotone",
    "ordinal_count",
    "softmax_confidence",
    "softmax_probs",
    "softplus",
    "strip_ws",
    "threshold_labels",
    "valid_grade_text",
]
