"""Score jobs: decoding, losses and the latest-score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions import threshold_labels
from retigrade.operators import losses as LS
from retigrade.operators import scores as SC
from retigrade.plans.common import PREDICTIONS_SQL, Project

BY = ["model", "dataset", "split"]


def ordinal_decode(spark: SparkSession, root: str, cutoff: float = 0.5) -> DataFrame:
    """Predicted grade and monotonicity flag of every ordinal score."""
    project = Project(spark, root)
    return SC.ordinal_decode(project.table("model_scores"), project.table("models"), cutoff)


def argmax_decode(spark: SparkSession, root: str) -> DataFrame:
    """Predicted grade of every softmax score."""
    project = Project(spark, root)
    return SC.argmax_decode(project.table("model_scores"), project.table("models"))


def softmax_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities, predicted grade and confidence of every softmax score."""
    project = Project(spark, root)
    return SC.softmax_confidence_table(project.table("model_scores"), project.table("models"))


def _graded(project: Project) -> DataFrame:
    return SC.graded_scores(project.table("model_scores"), project.table("models"), project.manifest())


def ordinal_bce_loss(spark: SparkSession, root: str, pos_weight: tuple[float, ...] = (1.0, 1.0, 1.0, 1.0)) -> DataFrame:
    """Mean weighted binary cross-entropy of ordinal graders per model, dataset and split."""
    rows = _graded(Project(spark, root)).where(F.col("n_outputs") == len(pos_weight))
    rows = rows.withColumn("thresholds", threshold_labels("grade", len(pos_weight) + 1))
    return LS.ordinal_bce_loss(rows, BY, pos_weight)


def cross_entropy_loss(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean softmax cross-entropy of softmax graders per model, dataset and split."""
    rows = _graded(Project(spark, root)).where(F.col("n_outputs") == k)
    return LS.cross_entropy_loss(rows, BY, k)


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) of the jobs above
# --------------------------------------------------------------------------- #

_DISTINCT_SCORES_SQL = """
WITH distinct_scores AS (SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id),
heads AS (
  SELECT s.*, m.head FROM distinct_scores s JOIN models m ON s.model = m.model
  WHERE s.logits IS NOT NULL AND len(list_filter(s.logits, lambda x: x IS NULL OR isnan(x))) = 0
)"""

ORDINAL_DECODE_SQL = (
    _DISTINCT_SCORES_SQL
    + """
SELECT score_id, model, dataset, split, id_code,
       CAST(len(list_filter(logits, lambda x: x > 0)) AS INTEGER) AS pred,
       (logits[1] <= 0 AND (logits[2] > 0 OR logits[3] > 0 OR logits[4] > 0))
         OR (logits[2] <= 0 AND (logits[3] > 0 OR logits[4] > 0))
         OR (logits[3] <= 0 AND logits[4] > 0) AS non_monotone
FROM heads WHERE head = 'ordinal' AND len(logits) = 4"""
)

ARGMAX_DECODE_SQL = (
    _DISTINCT_SCORES_SQL
    + """
SELECT score_id, model, dataset, split, id_code, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred
FROM heads WHERE head = 'softmax' AND len(logits) = 5"""
)

SOFTMAX_CONFIDENCE_SQL = (
    _DISTINCT_SCORES_SQL
    + """,
shifted AS (SELECT score_id, logits, list_max(logits) AS m FROM heads WHERE head = 'softmax' AND len(logits) = 5),
sums AS (SELECT *, list_sum(list_transform(logits, lambda x: exp(x - m))) AS z FROM shifted)
SELECT score_id, list_transform(logits, lambda x: exp(x - m) / z) AS probs,
       CAST(list_position(logits, m) - 1 AS INTEGER) AS pred, 1.0 / z AS confidence
FROM sums"""
)

_SOFTPLUS = "(greatest({x}, 0) + ln(1 + exp(-abs({x}))))"

ORDINAL_BCE_LOSS_SQL = (
    "WITH "
    + PREDICTIONS_SQL
    + """,
rows AS (SELECT model, dataset, split, logits, grade FROM predictions WHERE n_outputs = 4),
terms AS (
  SELECT model, dataset, split, ("""
    + " + ".join(
        f"CAST(grade >= {k} AS DOUBLE) * {_SOFTPLUS.format(x=f'-logits[{k}]')} + (1 - CAST(grade >= {k} AS DOUBLE)) * {_SOFTPLUS.format(x=f'logits[{k}]')}"
        for k in range(1, 5)
    )
    + """) / 4 AS loss
  FROM rows
)
SELECT model, dataset, split, count(*) AS n_rows, avg(loss) AS loss FROM terms GROUP BY ALL"""
)

CROSS_ENTROPY_LOSS_SQL = (
    "WITH "
    + PREDICTIONS_SQL
    + """,
rows AS (SELECT model, dataset, split, logits, grade, list_max(logits) AS m FROM predictions WHERE n_outputs = 5)
SELECT model, dataset, split, count(*) AS n_rows,
       avg(m + ln(list_sum(list_transform(logits, lambda x: exp(x - m)))) - logits[grade + 1]) AS loss
FROM rows GROUP BY ALL"""
)
