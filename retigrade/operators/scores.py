"""Model scores: keep the latest score per image, validate logits, decode predicted grades.

Ordinal graders emit K-1 threshold logits and predict the number of thresholds
passed; softmax graders emit K class logits and predict the first largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retigrade.functions import all_finite, argmax_first, non_monotone, ordinal_count, softmax_confidence, softmax_probs
from retigrade.operators.common import checked_broadcast

SCORE_KEY = ["model", "dataset", "split", "id_code"]
IMAGE_KEY = ["dataset", "split", "id_code"]


def latest_scores(scores: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: the score with the latest ``scored_at``, ties to the larger ``score_id``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so repeated and rescored rows never travel twice.
    """
    key = SCORE_KEY if key is None else key
    order = F.struct("scored_at", "score_id")
    best = F.max_by(F.struct("score_id", "logits", "scored_at"), order).alias("best")
    return scores.groupBy(*key).agg(best).select(*key, "best.score_id", "best.logits", "best.scored_at")


def with_model_heads(scores: DataFrame, models: DataFrame, max_models: int = 100_000) -> DataFrame:
    """Attach ``head`` and ``n_outputs`` from the model catalogue; scores of unknown models drop out.

    The catalogue is broadcast only after its row count is checked.
    """
    catalogue = models.select("model", "head", "n_outputs").dropDuplicates(["model"])
    return scores.join(checked_broadcast(catalogue, max_models), "model", "inner")


def valid_logits(df: DataFrame, n_col: str = "n_outputs") -> DataFrame:
    """Rows whose logits are non-null, of the expected length, with no null or NaN entry."""
    return df.where(all_finite("logits", F.col(n_col)))


def invalid_logits(df: DataFrame, n_col: str = "n_outputs") -> DataFrame:
    """Rows rejected by :func:`valid_logits`, for reporting."""
    return df.where(~all_finite("logits", F.col(n_col)))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per ``score_id``: rows sharing a score id are exact copies."""
    return scores.dropDuplicates(["score_id"])


def ordinal_decode(scores: DataFrame, models: DataFrame, cutoff: float = 0.5, k: int = 5) -> DataFrame:
    """Decode threshold logits of ordinal graders by counting thresholds passed.

    Every threshold counts, even after an earlier one fails; ``non_monotone``
    flags rows where a later threshold passes while an earlier one fails.
    """
    n = k - 1
    rows = with_model_heads(distinct_scores(scores), models).where(F.col("head") == "ordinal")
    rows = rows.where(all_finite("logits", n))
    return rows.select(
        "score_id",
        "model",
        "dataset",
        "split",
        "id_code",
        ordinal_count("logits", n, cutoff).alias("pred"),
        F.coalesce(non_monotone("logits", n, cutoff), F.lit(False)).alias("non_monotone"),
    )


def argmax_decode(scores: DataFrame, models: DataFrame, k: int = 5) -> DataFrame:
    """Decode class logits of softmax graders to the first largest position."""
    rows = with_model_heads(distinct_scores(scores), models).where(F.col("head") == "softmax")
    rows = rows.where(all_finite("logits", k))
    return rows.select("score_id", "model", "dataset", "split", "id_code", argmax_first("logits").alias("pred"))


def softmax_confidence_table(scores: DataFrame, models: DataFrame, k: int = 5) -> DataFrame:
    """Softmax probabilities, predicted grade and confidence of softmax graders."""
    rows = with_model_heads(distinct_scores(scores), models).where(F.col("head") == "softmax")
    rows = rows.where(all_finite("logits", k))
    return rows.select(
        "score_id",
        softmax_probs("logits", k).alias("probs"),
        argmax_first("logits").alias("pred"),
        softmax_confidence("logits", k).alias("confidence"),
    )


def decode_predictions(df: DataFrame, k: int = 5, cutoff: float = 0.5) -> DataFrame:
    """Add ``pred`` and ``confidence`` to validated latest scores carrying ``n_outputs``.

    With k-1 outputs the grade is the number of thresholds passed; with k outputs
    it is the first largest logit and ``confidence`` its softmax probability.
    """
    n = F.col("n_outputs")
    pred = F.when(n == k - 1, ordinal_count("logits", k - 1, cutoff)).when(n == k, argmax_first("logits"))
    confidence = F.when(n == k, softmax_confidence("logits", k))
    return df.withColumn("pred", pred.cast("int")).withColumn("confidence", confidence.cast("double"))


def scored_latest(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Latest score per key with its model's head; invalid logits still present."""
    return with_model_heads(latest_scores(scores), models)


def graded_scores(
    scores: DataFrame,
    models: DataFrame,
    manifest: DataFrame,
    k: int = 5,
    cutoff: float = 0.5,
) -> DataFrame:
    """Latest valid, decoded score of each key joined to its clean grade; logits and head kept.

    Scores are hash-partitioned by the image key once: that partitioning serves
    both the latest-score aggregate (whose key adds the model) and the join with
    the manifest (already partitioned by the image key by its own aggregate), so
    score rows cross the network once instead of twice. Rescored and repeated
    rows are few, so little is lost by not combining them before the shuffle.
    """
    latest = valid_logits(scored_latest(scores.repartition(*IMAGE_KEY), models))
    decoded = decode_predictions(latest, k, cutoff).where(F.col("pred").isNotNull())
    return decoded.join(manifest.select(*IMAGE_KEY, "grade"), IMAGE_KEY, "inner")


def build_predictions(
    scores: DataFrame,
    models: DataFrame,
    manifest: DataFrame,
    k: int = 5,
    cutoff: float = 0.5,
) -> DataFrame:
    """Predictions table ``model, dataset, split, id_code, grade, pred, confidence, correct``.

    Latest score per key, logits validated against the model's output count,
    decoded, and inner-joined to the clean manifest on the image key.
    """
    joined = graded_scores(scores, models, manifest, k, cutoff)
    return joined.select(
        *SCORE_KEY,
        "grade",
        "pred",
        "confidence",
        (F.col("pred") == F.col("grade")).alias("correct"),
    )


def prediction_errors(preds: DataFrame) -> DataFrame:
    """Right/wrong flag and absolute grade error of each prediction."""
    return preds.select(
        *SCORE_KEY,
        "grade",
        "pred",
        (F.col("pred") == F.col("grade")).alias("correct"),
        F.abs(F.col("grade") - F.col("pred")).cast("int").alias("abs_error"),
    )
