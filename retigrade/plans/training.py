"""Training-data jobs: split, weights, epoch samples and batches, run histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions import threshold_labels
from retigrade.operators import history as H
from retigrade.operators import sampling as S
from retigrade.operators.manifest import class_counts, label_quarantine
from retigrade.plans.common import KEY, SOURCE, SPLIT_SQL, Project
from retigrade.session import new_run_dir
from retigrade.sources.sinks import read_written, write_all, write_table

SEED = 78


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Source rows with an image file, split into 'train' and 'val' folds from the fixed seed."""
    return Project(spark, root).source_split().select(*KEY, "grade", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency weights of the training fold, raw and normalised."""
    return S.class_weights(Project(spark, root).training_fold()).select("grade", "n", "weight", "norm_weight")


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each training row weighted by the inverse of its class size."""
    return S.sample_weights(Project(spark, root).training_fold()).select(*KEY, "grade", "sample_weight")


def threshold_weights(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Positive-class weight of each ordinal threshold."""
    return S.threshold_weights(Project(spark, root).training_fold(), k)


def training_manifest(split: DataFrame, k: int = 5) -> DataFrame:
    """Split rows with threshold labels and, for the training fold, inverse class-size weights."""
    train = split.where(F.col("fold") == "train")
    counts = train.groupBy("grade").agg(F.count(F.lit(1)).alias("_n"))
    out = split.join(F.broadcast(counts), "grade", "left")
    weight = F.when(F.col("fold") == "train", F.lit(1.0) / F.col("_n"))
    return out.select(*KEY, "grade", "fold", threshold_labels("grade", k).alias("thresholds"), weight.alias("sample_weight"))


def prepare_training_set(spark: SparkSession, root: str, source: str = SOURCE, out_dir: str | None = None) -> DataFrame:
    """Whole data preparation before training.

    Cleans the source labels (quarantining bad rows), keeps rows with an image
    file (reporting the others), splits from the fixed seed, encodes thresholds,
    weights the training fold, and writes the training manifest with the
    threshold weights and fold reports beside it.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "prepare_training_set")
    labels = project.table("grade_labels").where(F.col("dataset") == source)
    manifest = project.manifest().where(F.col("dataset") == source)
    with_files = project.source_with_files(source)
    split = S.stratified_split(with_files, seed=SEED)
    write_all(
        (write_table, label_quarantine(labels), f"{out_dir}/quarantine"),
        (write_table, manifest.join(with_files.select(*KEY), KEY, "left_anti"), f"{out_dir}/dropped_without_file"),
        (write_table, training_manifest(split), f"{out_dir}/training_manifest"),
    )
    written = spark.read.parquet(f"{out_dir}/training_manifest")
    train = written.where(F.col("fold") == "train")
    write_all(
        (write_table, class_counts(written, ["fold"]), f"{out_dir}/fold_class_counts"),
        (write_table, S.threshold_weights(train), f"{out_dir}/threshold_weights"),
    )
    return written


def balanced_resample(spark: SparkSession, root: str, epoch: int = 0, seed: int = SEED) -> DataFrame:
    """One epoch's class-balanced draws with replacement from the training fold."""
    draws = S.balanced_resample(Project(spark, root).training_fold(), epoch, seed)
    return draws.select("epoch", "draw_id", *KEY, "grade")


def assign_batches(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    """Epoch 0's draws cut into consecutive batches."""
    draws = balanced_resample(spark, root, 0)
    return S.assign_batches(draws, size).select("epoch", "draw_id", "batch_id", "id_code", "grade")


def batch_balance(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    """Grades and their counts per training batch."""
    return S.batch_balance(assign_batches(spark, root, size))


def epoch_metrics(spark: SparkSession, root: str, weighting: str = "sample") -> DataFrame:
    """Loss and accuracy per run, epoch and phase from the batch log."""
    return H.epoch_metrics(Project(spark, root).table("train_batches"), weighting)


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs that improve the validation loss and the epoch kept as best, per run."""
    metrics = H.epoch_metrics(Project(spark, root).table("train_batches"))
    val = metrics.where(F.col("phase") == "val").select("run_id", "epoch", F.col("loss").alias("val_loss"))
    return H.best_epochs(val).select("run_id", "epoch", "val_loss", "improved", "is_best")


def resume_training_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per run: next epoch, loss histories and best validation loss so far.

    The run history is written partitioned by run and the state is derived from
    the written table, so reloading it yields the same state.
    """
    out_dir = out_dir or new_run_dir(spark, "resume_training_state")
    metrics = H.epoch_metrics(Project(spark, root).table("train_batches"))
    write_table(metrics, f"{out_dir}/history", partition_by=["run_id"])
    return H.resume_state(read_written(metrics, f"{out_dir}/history"))


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) of the jobs above
# --------------------------------------------------------------------------- #

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_SQL + "\nSELECT dataset, split, id_code, grade, fold FROM source_split"

_TRAIN_COUNTS_SQL = """,
train_fold AS (SELECT * FROM source_split WHERE fold = 'train'),
train_counts AS (SELECT grade, count(*) AS n FROM train_fold GROUP BY grade),
train_weights AS (SELECT grade, n, 1.0 / n AS weight, (1.0 / n) / sum(1.0 / n) OVER () AS norm_weight FROM train_counts)"""

CLASS_WEIGHTS_SQL = "WITH " + SPLIT_SQL + _TRAIN_COUNTS_SQL + "\nSELECT grade, n, weight, norm_weight FROM train_weights"

SAMPLE_WEIGHTS_SQL = (
    "WITH "
    + SPLIT_SQL
    + _TRAIN_COUNTS_SQL
    + """
SELECT t.dataset, t.split, t.id_code, t.grade, 1.0 / c.n AS sample_weight
FROM train_fold t JOIN train_counts c USING (grade)"""
)

THRESHOLD_WEIGHTS_SQL = (
    "WITH "
    + SPLIT_SQL
    + _TRAIN_COUNTS_SQL
    + """
SELECT CAST(k.t AS INTEGER) AS threshold, coalesce(sum(w.norm_weight), 0.0) AS pos_weight
FROM range(1, 5) k(t) LEFT JOIN train_weights w ON w.grade >= k.t GROUP BY k.t"""
)

PREPARE_TRAINING_SET_SQL = (
    "WITH "
    + SPLIT_SQL
    + _TRAIN_COUNTS_SQL
    + """
SELECT s.dataset, s.split, s.id_code, s.grade, s.fold,
       [CAST(s.grade >= 1 AS INTEGER), CAST(s.grade >= 2 AS INTEGER), CAST(s.grade >= 3 AS INTEGER), CAST(s.grade >= 4 AS INTEGER)] AS thresholds,
       CASE WHEN s.fold = 'train' THEN 1.0 / c.n END AS sample_weight
FROM source_split s LEFT JOIN train_counts c USING (grade)"""
)

_EPOCHS_SQL = """
WITH batches AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, phase, batch_no ORDER BY logged_at DESC, log_id DESC) AS rn
    FROM train_batches) WHERE rn = 1
),
epochs AS (
  SELECT run_id, max(model) AS model, epoch, phase, count(*) AS n_batches, sum(n) AS n_samples,
         sum(n_correct) / sum(n) AS accuracy,
         sum(CASE WHEN loss IS NOT NULL THEN loss * n END) / sum(CASE WHEN loss IS NOT NULL THEN n END) AS loss
  FROM batches GROUP BY run_id, epoch, phase
)"""

EPOCH_METRICS_SQL = (
    _EPOCHS_SQL + "\nSELECT run_id, model, epoch, phase, n_batches, CAST(n_samples AS BIGINT) AS n_samples, accuracy, loss FROM epochs"
)

BEST_EPOCHS_SQL = (
    _EPOCHS_SQL
    + """,
val AS (SELECT run_id, epoch, loss AS val_loss FROM epochs WHERE phase = 'val'),
flags AS (
  SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         min(val_loss) OVER (PARTITION BY run_id) AS best
  FROM val
),
firsts AS (SELECT run_id, min(epoch) FILTER (WHERE val_loss = best) AS best_epoch FROM flags GROUP BY run_id)
SELECT f.run_id, f.epoch, f.val_loss,
       coalesce(f.val_loss IS NOT NULL AND (f.prev IS NULL OR f.val_loss < f.prev), false) AS improved,
       coalesce(f.epoch = b.best_epoch, false) AS is_best
FROM flags f JOIN firsts b USING (run_id)"""
)

RESUME_TRAINING_STATE_SQL = (
    _EPOCHS_SQL
    + """,
per_epoch AS (
  SELECT run_id, epoch, max(model) AS model,
         max(CASE WHEN phase = 'train' THEN loss END) AS train_loss,
         max(CASE WHEN phase = 'val' THEN loss END) AS val_loss,
         max(CASE WHEN phase = 'val' THEN 1 ELSE 0 END) AS complete
  FROM epochs GROUP BY run_id, epoch
),
runs AS (SELECT run_id, max(model) AS model, max(CASE WHEN complete = 1 THEN epoch END) AS e FROM per_epoch GROUP BY run_id),
done AS (
  SELECT r.run_id, r.model, r.e, s.i AS epoch, p.train_loss, p.val_loss
  FROM runs r, range(0, coalesce(r.e, -1) + 1) s(i)
  LEFT JOIN per_epoch p ON p.run_id = r.run_id AND p.epoch = s.i
),
hist AS (
  SELECT run_id, list(train_loss ORDER BY epoch) AS train_losses, list(val_loss ORDER BY epoch) AS val_losses,
         min(val_loss) AS best_val_loss, min(epoch) FILTER (WHERE val_loss IS NOT NULL) AS first_epoch
  FROM done GROUP BY run_id
),
best AS (
  SELECT d.run_id, min(d.epoch) AS best_epoch FROM done d JOIN hist h USING (run_id)
  WHERE d.val_loss = h.best_val_loss GROUP BY d.run_id
)
SELECT r.run_id, r.model, CAST(coalesce(r.e + 1, 0) AS INTEGER) AS next_epoch,
       coalesce(h.train_losses, []) AS train_losses, coalesce(h.val_losses, []) AS val_losses,
       l.train_loss AS last_train_loss, l.val_loss AS last_val_loss, h.best_val_loss, CAST(b.best_epoch AS INTEGER) AS best_epoch
FROM runs r LEFT JOIN hist h USING (run_id) LEFT JOIN best b USING (run_id)
LEFT JOIN per_epoch l ON l.run_id = r.run_id AND l.epoch = r.e"""
)

# Keyed uniform draw u = (h + 0.5) / 2^52 of the text '<seed>:<tag>:<key>' (see retigrade.functions.hashing).
_U = "((CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)"
_H = "CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT)"

_DRAWS_SQL = (
    SPLIT_SQL
    + """,
train_rows AS (SELECT * FROM source_split WHERE fold = 'train'),
classes AS (
  SELECT grade, count(*) AS n_c, row_number() OVER (ORDER BY grade) - 1 AS idx, count(*) OVER () AS g
  FROM train_rows GROUP BY grade
),
ranked_rows AS (
  SELECT t.*, row_number() OVER (PARTITION BY grade ORDER BY """
    + _H.format(text="'78:order:' || id_code")
    + """, id_code) - 1 AS rk
  FROM train_rows t
),
draw_ids AS (SELECT range AS draw_id FROM range(0, (SELECT count(*) FROM train_rows))),
draw_u AS (
  SELECT draw_id, """
    + _U.format(text="'78:class:0:' || CAST(draw_id AS VARCHAR)")
    + """ AS u1, """
    + _U.format(text="'78:row:0:' || CAST(draw_id AS VARCHAR)")
    + """ AS u2
  FROM draw_ids
),
picked AS (
  SELECT d.draw_id, c.grade, CAST(floor(d.u2 * c.n_c) AS BIGINT) AS rk
  FROM draw_u d JOIN classes c ON c.idx = CAST(floor(d.u1 * c.g) AS BIGINT)
),
draws AS (
  SELECT 0 AS epoch, p.draw_id, r.dataset, r.split, r.id_code, r.grade
  FROM picked p JOIN ranked_rows r ON r.grade = p.grade AND r.rk = p.rk
)"""
)

BALANCED_RESAMPLE_SQL = (
    "WITH " + _DRAWS_SQL + "\nSELECT CAST(epoch AS INTEGER) AS epoch, draw_id, dataset, split, id_code, grade FROM draws"
)

ASSIGN_BATCHES_SQL = (
    "WITH "
    + _DRAWS_SQL
    + "\nSELECT CAST(epoch AS INTEGER) AS epoch, draw_id, draw_id // 32 AS batch_id, id_code, grade FROM draws"
)

BATCH_BALANCE_SQL = (
    "WITH "
    + _DRAWS_SQL
    + """,
per AS (SELECT epoch, draw_id // 32 AS batch_id, grade, count(*) AS n FROM draws GROUP BY ALL)
SELECT CAST(epoch AS INTEGER) AS epoch, batch_id, grade, n,
       CAST(count(*) OVER (PARTITION BY epoch, batch_id) AS INTEGER) AS n_grades
FROM per"""
)
