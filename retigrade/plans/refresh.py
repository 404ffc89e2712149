"""Incremental scoring: score only the images whose stored score is missing, unusable or older than their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions import all_finite
from retigrade.operators import heads as HD
from retigrade.operators.scores import SCORE_KEY
from retigrade.plans.common import KEY, Project
from retigrade.plans.models import SCORE_LINEAR_HEAD_SQL
from retigrade.session import new_run_dir
from retigrade.sources.sinks import write_table
from retigrade.streaming.scores import LATEST_COLUMNS, score_table


def due_scores(features: DataFrame, heads: list[dict], stored: DataFrame) -> DataFrame:
    """A row for every image and head that must be scored (again), with its features and the ``reason``.

    ``stored`` holds the latest score of each model and image. Only keys and dates meet it; features follow for what is due.
    """
    models = F.explode(F.array(*[F.struct(F.lit(h["model"]).alias("model"), F.lit(len(h["bias"])).alias("n_outputs")) for h in heads]))
    wanted = features.select(*KEY, "extracted_at", models.alias("m")).select(*KEY, "extracted_at", "m.*")
    old = stored.select(*SCORE_KEY, "logits", "scored_at")
    reason = (
        F.when(F.col("scored_at").isNull(), "new")
        .when(~F.coalesce(all_finite("logits", F.col("n_outputs")), F.lit(False)), "invalid")
        .when(F.col("scored_at") < F.col("extracted_at"), "stale")
    )
    due = wanted.join(old, SCORE_KEY, "left").select(*SCORE_KEY, reason.alias("reason")).where("reason is not null")
    return due.join(features.select(*KEY, "features"), KEY)


def refresh_run(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the score table at ``store`` up to date and return what was scored, with the reason.

    The first run takes over the scores in ``model_scores``. New scores are dated later than all scores and features, so a
    second run finds nothing due.
    """
    project = Project(spark, root)
    table = score_table(spark, f"{store}/scores")
    if table.read() is None:
        table.merge(project.table("model_scores").select(*LATEST_COLUMNS))
    heads = HD.valid_heads(project.table("head_weights"), project.table("models"))
    features, stored = HD.latest_features(project.table("image_features")), table.read()
    if stored is None:
        stored = project.table("model_scores").limit(0)
    run = new_run_dir(spark, "refreshed")
    if not heads:
        nothing = "model string, dataset string, split string, id_code string, reason string, logits array<double>, pred int"
        return spark.createDataFrame([], nothing)
    write_table(HD.score_with_own_head(due_scores(features, heads, stored), heads).drop("features"), run)
    scored = spark.read.parquet(run)
    last = max((t for t in (stored.agg(F.max("scored_at")).first()[0], features.agg(F.max("extracted_at")).first()[0]) if t), default=None)
    now = F.greatest(F.current_timestamp(), F.lit(last) + F.expr("interval 1 microsecond"))
    ids = F.xxhash64(*SCORE_KEY, now).alias("score_id")
    table.merge(scored.select(*SCORE_KEY, ids, "logits", now.alias("scored_at")))
    return scored.select(*SCORE_KEY, "reason", "logits", "pred")


def refresh_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score what is due in a new copy of the stored scores."""
    return refresh_run(spark, root, new_run_dir(spark, "refresh_scores"))


REFRESH_SCORES_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model, dataset, split, id_code ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores) t WHERE rn = 1
),
extracted AS (SELECT dataset, split, id_code, max(extracted_at) AS extracted_at FROM image_features GROUP BY ALL),
candidates AS ({SCORE_LINEAR_HEAD_SQL}),
reasons AS (
  SELECT c.*, CASE
    WHEN l.model IS NULL THEN 'new'
    WHEN l.logits IS NULL OR len(l.logits) <> m.n_outputs OR len(list_filter(l.logits, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'invalid'
    WHEN l.scored_at < e.extracted_at THEN 'stale' END AS reason
  FROM candidates c JOIN models m USING (model) JOIN extracted e USING (dataset, split, id_code)
  LEFT JOIN latest l USING (model, dataset, split, id_code)
)
SELECT model, dataset, split, id_code, reason, logits, pred FROM reasons WHERE reason IS NOT NULL"""
