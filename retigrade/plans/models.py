"""Model jobs: fit linear heads on image features, score stored heads, explain predictions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions import grade_name
from retigrade.operators import cam as C
from retigrade.operators import heads as HD
from retigrade.operators.files import resolve_image_files
from retigrade.operators.images import PRESETS
from retigrade.operators.sampling import sample_rows, threshold_weights as _threshold_weights
from retigrade.plans.common import KEY, PREDICTIONS_SQL, TARGET, TARGET_SPLIT, Project
from retigrade.plans.training import SEED, training_manifest
from retigrade.session import new_run_dir
from retigrade.sources.sinks import read_written, write_table


def training_rows(project: Project) -> DataFrame:
    """Training-manifest rows (fold, thresholds, weights) joined to the latest valid feature vector."""
    split = project.source_split()
    manifest = training_manifest(split)
    feats = HD.latest_features(project.table("image_features"))
    return manifest.join(feats, KEY, "inner")


def fit_ordinal_head(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Four threshold logits fitted on the training fold under class-balanced, positive-weighted BCE.

    Saves the MLlib models and the coefficient table, reloads both, and writes
    the objective of every iteration as a run log.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "fit_ordinal_head")
    rows = training_rows(project)
    train = rows.where(F.col("fold") == "train")
    # Weights come from the whole training fold, also from images without features.
    pw = [r["pos_weight"] for r in _threshold_weights(project.training_fold()).orderBy("threshold").collect()]
    heads, log, models = HD.fit_ordinal_head(train, pw)
    for t, model in enumerate(models, start=1):
        model.write().overwrite().save(f"{out_dir}/model/threshold={t}")
    reloaded = [LogisticRegressionModel.load(f"{out_dir}/model/threshold={t}") for t in range(1, len(models) + 1)]
    for (t, w, b), model in zip(heads, reloaded):
        if [float(v) for v in model.coefficients.toArray()] != w or float(model.intercept) != b:
            raise RuntimeError(f"reloaded threshold {t} differs from the fitted one")
    spark.createDataFrame(log, "threshold int, iteration int, objective double").write.mode("overwrite").parquet(
        f"{out_dir}/objective_log"
    )
    write_table(HD.heads_frame(spark, heads, "threshold"), f"{out_dir}/head")
    return spark.read.parquet(f"{out_dir}/head").select("threshold", "weights", "intercept")


def fit_softmax_head(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Five class logits fitted on the training fold under class-balanced cross-entropy; saved and reloaded."""
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "fit_softmax_head")
    train = training_rows(project).where(F.col("fold") == "train")
    heads, log, model = HD.fit_softmax_head(train, k)
    model.write().overwrite().save(f"{out_dir}/model")
    reloaded = LogisticRegressionModel.load(f"{out_dir}/model")
    if reloaded.coefficientMatrix.toArray().tolist() != model.coefficientMatrix.toArray().tolist():
        raise RuntimeError("reloaded softmax head differs from the fitted one")
    spark.createDataFrame(log, "part int, iteration int, objective double").write.mode("overwrite").parquet(
        f"{out_dir}/objective_log"
    )
    write_table(HD.heads_frame(spark, heads, "class_index"), f"{out_dir}/head")
    return spark.read.parquet(f"{out_dir}/head").select("class_index", "weights", "intercept")


def score_linear_head(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Logits and predicted grade of every stored linear head on every image's latest features.

    Scores are written as a table partitioned by model and read back.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "score_linear_head")
    heads = HD.valid_heads(project.table("head_weights"), project.table("models"))
    feats = HD.latest_features(project.table("image_features"))
    scores = HD.score_linear_heads(feats, heads)
    write_table(scores, f"{out_dir}/scores", partition_by=["model"])
    return read_written(scores, f"{out_dir}/scores").select("model", *KEY, "logits", "pred")


def cam_heatmaps(spark: SparkSession, root: str) -> DataFrame:
    """Grad-CAM heatmaps on the 7 x 7 grid from stored activations and gradients."""
    return C.cam_heatmaps(Project(spark, root).table("cam_inputs"))


def cam_heatmaps_resized(spark: SparkSession, root: str, size: int = 224) -> DataFrame:
    """Grad-CAM heatmaps resized to the model input size and scaled to [0, 1]."""
    return C.resize_heatmaps(C.cam_heatmaps(Project(spark, root).table("cam_inputs")), size)


def _maps_with_images(project: Project, maps: DataFrame) -> DataFrame:
    resolved = resolve_image_files(project.manifest(), project.table("image_files")).where(F.col("path").isNotNull())
    keyed = maps.select(*C.CAM_KEY, "raw").join(resolved.select(*KEY, "path"), KEY, "inner")
    # A model without a known preset is taken to read padded, resized images.
    presets = project.table("models").groupBy("model").agg(F.max("preset").alias("preset"))
    preset = F.when(F.col("preset").isin(*PRESETS), F.col("preset")).otherwise("baseline")
    keyed = keyed.join(presets, "model", "left").withColumn("preset", preset)
    return project.table("fundus_images").join(keyed, "path", "inner")


def overlay_heatmaps(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    """Jet-coloured heatmaps blended onto the images they explain, each prepared as its model reads it."""
    project = Project(spark, root)
    maps = C.cam_heatmaps(project.table("cam_inputs"))
    return C.overlay_heatmaps(_maps_with_images(project, maps), alpha)


def explain_samples(
    spark: SparkSession,
    root: str,
    model: str = "rn50_ord_base",
    n: int = 3,
    seed: int = SEED,
    dataset: str = TARGET,
    split: str = TARGET_SPLIT,
    alpha: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Pick sample target images that have attribution inputs, compute their heatmaps and overlays.

    Writes the overlays and returns one row per explained image, with its true grade and the
    model's latest prediction (null where it has no valid score).
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "explain_samples")
    cams = project.table("cam_inputs").where(
        (F.col("model") == model) & (F.col("dataset") == dataset) & (F.col("split") == split)
    )
    maps = C.cam_heatmaps(cams)
    eligible = project.manifest().join(maps.select(*KEY), KEY, "left_semi")
    picked = sample_rows(eligible.where((F.col("dataset") == dataset) & (F.col("split") == split)), n, seed)
    chosen = maps.join(picked.select(*KEY, "grade"), KEY, "inner")
    write_table(C.overlay_heatmaps(_maps_with_images(project, chosen), alpha), f"{out_dir}/overlays")
    overlays = spark.read.parquet(f"{out_dir}/overlays")
    predicted = project.predictions().where(F.col("model") == model).select(*KEY, "pred")
    return chosen.join(overlays.select(*KEY, "path", "overlay"), KEY, "left").join(predicted, KEY, "left").select(
        "model", *KEY, "grade", "pred", "n_channels", "heatmap", "path", "overlay"
    )


def explanation_report(spark: SparkSession, root: str) -> DataFrame:
    """For every explained image what its model predicted, whether that was right, and how much attention fell on the border."""
    project = Project(spark, root)
    maps = C.cam_heatmaps(project.table("cam_inputs")).select(*C.CAM_KEY, C.border_share().alias("border_share"))
    rows = maps.join(project.predictions().select(*C.CAM_KEY, "grade", "pred", "correct"), C.CAM_KEY, "left")
    title = F.concat(F.lit("True: "), grade_name("grade"), F.lit(" | Pred: "), grade_name("pred"))
    return rows.select(*C.CAM_KEY, "grade", "pred", "correct", title.alias("title"), "border_share")


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) of the heatmap job
# --------------------------------------------------------------------------- #

CAM_HEATMAPS_SQL = """
WITH channels AS (
  SELECT DISTINCT ON (cam_id) * FROM cam_inputs
  WHERE activation IS NOT NULL AND gradient IS NOT NULL AND len(activation) = 49 AND len(gradient) = 49
  ORDER BY cam_id
),
cells AS (
  SELECT c.model, c.dataset, c.split, c.id_code, p.i, c.activation[p.i] * list_avg(c.gradient) AS v
  FROM channels c, range(1, 50) p(i)
),
sums AS (SELECT model, dataset, split, id_code, i, greatest(sum(v), 0) AS raw FROM cells GROUP BY ALL),
grids AS (
  SELECT model, dataset, split, id_code, list(raw ORDER BY i) AS raw, min(raw) AS lo, max(raw) AS hi FROM sums GROUP BY ALL
),
counts AS (SELECT model, dataset, split, id_code, CAST(count(*) AS INTEGER) AS n_channels FROM channels GROUP BY ALL)
SELECT g.model, g.dataset, g.split, g.id_code, c.n_channels, g.raw,
       list_transform(g.raw, lambda x: (x - g.lo) / (g.hi - g.lo + 1e-8)) AS heatmap
FROM grids g JOIN counts c USING (model, dataset, split, id_code)"""

EXPLANATION_REPORT_SQL = (
    "WITH "
    + PREDICTIONS_SQL
    + ", maps AS ("
    + CAM_HEATMAPS_SQL
    + """),
shares AS (
  SELECT model, dataset, split, id_code, list_sum(raw) AS total,
         list_sum([raw[i] for i in range(1, 50) if (i - 1) // 7 IN (0, 6) OR (i - 1) % 7 IN (0, 6)]) AS outer_cells
  FROM maps
),
names AS (SELECT ['No DR', 'Mild', 'Moderate', 'Severe', 'Proliferative'] AS name)
SELECT s.model, s.dataset, s.split, s.id_code, p.grade, p.pred, p.correct,
       'True: ' || name[p.grade + 1] || ' | Pred: ' || name[p.pred + 1] AS title,
       CASE WHEN total > 0 THEN outer_cells / total END AS border_share
FROM shares s CROSS JOIN names LEFT JOIN predictions p USING (model, dataset, split, id_code)"""
)

SCORE_LINEAR_HEAD_SQL = """
WITH feats AS (
  SELECT dataset, split, id_code, features FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, split, id_code ORDER BY extracted_at DESC, feature_id DESC) AS rn
    FROM image_features) t
  WHERE rn = 1 AND features IS NOT NULL AND len(features) = 32
    AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
),
hw AS (SELECT DISTINCT ON (model, output) * FROM head_weights ORDER BY model, output),
heads AS (SELECT hw.*, m.head, m.n_outputs FROM hw JOIN models m USING (model)),
valid AS (
  SELECT model FROM heads GROUP BY model
  HAVING count(*) = max(n_outputs) AND min(output) = 0 AND max(output) = max(n_outputs) - 1
     AND bool_and(weights IS NOT NULL AND len(weights) = 32 AND bias IS NOT NULL
                  AND len(list_filter(weights, lambda x: x IS NULL)) = 0)
),
logits AS (
  SELECT h.model, h.head, f.dataset, f.split, f.id_code, h.output,
         h.bias + list_sum(list_transform(list_zip(h.weights, f.features), lambda p: p[1] * CAST(p[2] AS DOUBLE))) AS z
  FROM heads h JOIN valid USING (model) CROSS JOIN feats f
),
scored AS (
  SELECT model, max(head) AS head, dataset, split, id_code, list(z ORDER BY output) AS logits
  FROM logits GROUP BY model, dataset, split, id_code
)
SELECT model, dataset, split, id_code, logits,
       CAST(CASE WHEN head = 'ordinal' THEN len(list_filter(logits, lambda x: x > 0))
                 ELSE list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS pred
FROM scored"""
