"""Inputs shared by the jobs: the tables of a project folder and derived frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.operators.files import filter_existing
from retigrade.operators.manifest import clean_manifest
from retigrade.operators.sampling import stratified_split
from retigrade.operators.scores import build_predictions
from retigrade.sources.tables import read_table

KEY = ["dataset", "split", "id_code"]

# Default datasets: graders train on the source and are evaluated on the target's test split.
SOURCE = "screen_a"
TARGET = "clinic_b"
TARGET_SPLIT = "test"
SPLIT_SEED = 78
TEST_SIZE = 0.2


class Project:
    """Lazy access to a project's tables and the frames every job starts from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def manifest(self) -> DataFrame:
        return clean_manifest(self.table("grade_labels"))

    def predictions(self) -> DataFrame:
        return build_predictions(self.table("model_scores"), self.table("models"), self.manifest())

    def source_with_files(self, source: str = SOURCE, ext: str = ".png") -> DataFrame:
        manifest = self.manifest().where(F.col("dataset") == source)
        return filter_existing(manifest, self.table("image_files"), ext)

    def source_split(self, source: str = SOURCE, seed: int = SPLIT_SEED, test_size: float = TEST_SIZE) -> DataFrame:
        return stratified_split(self.source_with_files(source), test_size=test_size, seed=seed)

    def training_fold(self, source: str = SOURCE) -> DataFrame:
        return self.source_split(source).where(F.col("fold") == "train").drop("fold")


def domain_predictions(
    project: Project,
    source: str = SOURCE,
    target: str = TARGET,
    target_split: str = TARGET_SPLIT,
    preds: DataFrame | None = None,
) -> DataFrame:
    """Predictions (``preds``, or the project's) tagged ``domain``: the source's validation fold and the target's chosen split.

    Both domains come from one pass over the predictions: rows of either domain
    are kept, and a left join with the (small) validation keys tells source
    rows of the validation fold apart.
    """
    preds = project.predictions() if preds is None else preds
    val_keys = project.source_split(source).where(F.col("fold") == "val").select(*KEY)
    is_source = F.col("dataset") == source
    is_target = (F.col("dataset") == target) & (F.col("split") == target_split)
    if source == target:
        src = preds.where(is_source).join(val_keys, KEY, "left_semi").withColumn("domain", F.lit("source"))
        return src.unionByName(preds.where(is_target).withColumn("domain", F.lit("target")))
    tagged = preds.where(is_source | is_target).join(val_keys.withColumn("_val", F.lit(True)), KEY, "left")
    domain = F.when(is_source & F.col("_val").isNotNull(), F.lit("source")).when(is_target, F.lit("target"))
    return tagged.withColumn("domain", domain).where(F.col("domain").isNotNull()).drop("_val")


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) for the frames above, used to test the jobs
# --------------------------------------------------------------------------- #

# Leading/trailing Unicode white space (RE2 syntax).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The clean manifest: stripped ids, grades that are exactly one digit 0-4, keys with one grade.
MANIFEST_SQL = f"""
labels_checked AS (
  SELECT label_id, dataset, split, source_file, line_no,
         regexp_replace(image_name, '^{_WS}+|{_WS}+$', '', 'g') AS id_code,
         regexp_replace(grade, '^{_WS}+|{_WS}+$', '', 'g') AS grade_text
  FROM grade_labels
),
labels_valid AS (
  SELECT dataset, split, id_code, CAST(grade_text AS INTEGER) AS grade
  FROM labels_checked
  WHERE id_code IS NOT NULL AND id_code <> '' AND grade_text IN ('0', '1', '2', '3', '4')
),
manifest AS (
  SELECT dataset, split, id_code, min(grade) AS grade
  FROM labels_valid GROUP BY dataset, split, id_code HAVING min(grade) = max(grade)
)"""

# Latest valid score per model and image, decoded, joined to the manifest.
PREDICTIONS_SQL = (
    MANIFEST_SQL
    + """,
scores_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, dataset, split, id_code ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores
),
scores_latest AS (
  SELECT s.model, s.dataset, s.split, s.id_code, s.score_id, s.logits, m.n_outputs, list_max(s.logits) AS zmax
  FROM scores_ranked s JOIN models m ON s.model = m.model
  WHERE s.rn = 1 AND s.logits IS NOT NULL AND len(s.logits) = m.n_outputs
    AND len(list_filter(s.logits, lambda x: x IS NULL OR isnan(x))) = 0
),
scores_decoded AS (
  SELECT model, dataset, split, id_code, logits, n_outputs,
         CASE WHEN n_outputs = 4 THEN len(list_filter(logits, lambda x: x > 0))
              WHEN n_outputs = 5 THEN list_position(logits, zmax) - 1 END AS pred,
         CASE WHEN n_outputs = 5 THEN 1.0 / list_sum(list_transform(logits, lambda x: exp(x - zmax))) END AS confidence
  FROM scores_latest
),
predictions AS (
  SELECT d.model, d.dataset, d.split, d.id_code, mf.grade, CAST(d.pred AS INTEGER) AS pred, d.confidence,
         d.pred = mf.grade AS correct, d.logits, d.n_outputs
  FROM scores_decoded d JOIN manifest mf ON d.dataset = mf.dataset AND d.split = mf.split AND d.id_code = mf.id_code
)"""
)

# Source rows with a '.png' file, split into folds by the seeded hash with exact class quotas.
SPLIT_SQL = (
    PREDICTIONS_SQL
    + """,
source_files AS (
  SELECT mf.* FROM manifest mf
  WHERE mf.dataset = 'screen_a' AND EXISTS (
    SELECT 1 FROM image_files f
    WHERE f.dataset = mf.dataset AND f.split = mf.split AND f.file_name = mf.id_code || '.png')
),
split_counts AS (
  SELECT grade, count(*) AS n_c, sum(count(*)) OVER () AS n FROM source_files GROUP BY grade
),
split_base AS (
  SELECT grade, n_c, n, CAST(ceil(CAST(n AS DOUBLE) / 5) AS BIGINT) AS v FROM split_counts
),
split_floor AS (
  SELECT grade, v, (v * n_c) // n AS q0, (v * n_c) % n AS r FROM split_base
),
split_quota AS (
  SELECT grade,
         q0 + CASE WHEN row_number() OVER (ORDER BY r DESC, grade) <= v - sum(q0) OVER () THEN 1 ELSE 0 END AS quota
  FROM split_floor
),
split_ranked AS (
  SELECT s.*, row_number() OVER (
           PARTITION BY s.grade
           ORDER BY CAST(('0x' || substr(md5('78:split:' || s.id_code), 1, 13)) AS BIGINT), s.id_code) - 1 AS rk
  FROM source_files s
),
source_split AS (
  SELECT r.dataset, r.split, r.id_code, r.grade, CASE WHEN r.rk < q.quota THEN 'val' ELSE 'train' END AS fold
  FROM split_ranked r JOIN split_quota q ON r.grade = q.grade
)"""
)
