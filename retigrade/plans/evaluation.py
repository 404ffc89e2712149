"""Evaluation jobs: metrics per model, dataset and split, and source-versus-target comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retigrade.functions import SHORT_STAGE_NAMES, grade_name
from retigrade.operators import metrics as M
from retigrade.operators.files import resolve_image_files, unresolved
from retigrade.operators.sampling import pick_examples as _pick
from retigrade.operators.scores import invalid_logits, prediction_errors as _prediction_errors, scored_latest
from retigrade.plans.common import PREDICTIONS_SQL, SOURCE, SPLIT_SQL, TARGET, TARGET_SPLIT, Project, domain_predictions
from retigrade.sources.sinks import read_written, write_all, write_csv_report, write_table
from retigrade.session import new_run_dir

K = 5
BY = ["model", "dataset", "split"]

# Columns of the confusion report, in order of the predicted grade.
SHARE_COLUMNS = ("no_dr", "mild", "moderate", "severe", "proliferative")


# --------------------------------------------------------------------------- #
# Predictions and per-group metrics
# --------------------------------------------------------------------------- #


def build_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid score per model and image, decoded and joined to its clean grade.

    Writes the predictions partitioned by model and dataset, and a count of keys
    dropped for invalid logits, then returns the written predictions.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "build_predictions")
    latest = scored_latest(project.table("model_scores"), project.table("models"))
    rejected = invalid_logits(latest).groupBy("model").agg(F.count(F.lit(1)).alias("n_invalid"))
    predictions = project.predictions()
    write_all(
        (write_table, rejected, f"{out_dir}/invalid_logits"),
        (write_table, predictions, f"{out_dir}/predictions", ["model", "dataset"]),
    )
    return read_written(predictions, f"{out_dir}/predictions").select(
        "model", "dataset", "split", "id_code", "grade", "pred", "confidence", "correct"
    )


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Right/wrong flag and absolute error of every prediction."""
    return _prediction_errors(Project(spark, root).predictions())


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled confusion counts per model, dataset and split."""
    return M.confusion_matrix(Project(spark, root).predictions(), BY, K)


def per_model_confusion_shares_report(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Row-normalised confusion matrix of every model on the whole target dataset, one line per true grade."""
    preds = Project(spark, root).predictions().where((F.col("dataset") == target) & F.col("split").isin("train", "test"))
    cells = M.confusion_matrix(preds, ["model"], K)
    shares = [F.sum(F.when(F.col("pred") == p, F.col("n"))) / F.nullif(F.sum("n"), F.lit(0)) for p in range(K)]
    lines = cells.groupBy("model", "grade").agg(F.sum("n").alias("n"), *[s.alias(c) for s, c in zip(shares, SHARE_COLUMNS)])
    return lines.select("model", "grade", grade_name("grade").alias("actual"), "n", *SHARE_COLUMNS)


def confusion_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts as shares of each true grade."""
    return M.confusion_normalized(Project(spark, root).predictions(), BY, K)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of exactly right predictions per model, dataset and split."""
    return M.accuracy(Project(spark, root).predictions(), BY)


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support, predicted, correct, sensitivity and precision per grade on the fixed grid."""
    return M.per_class_metrics(Project(spark, root).predictions(), BY, K)


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision, recall and F1 over the labels seen in each group."""
    return M.macro_metrics(Project(spark, root).predictions(), BY, K)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-label and summary rows of precision, recall, F1 and support."""
    return M.classification_report(Project(spark, root).predictions(), BY, K)


def quadratic_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa per model, dataset and split."""
    return M.quadratic_kappa(Project(spark, root).predictions(), BY, K)


def error_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per absolute grade error, zero-filled."""
    return M.error_distribution(Project(spark, root).predictions(), BY, K)


def within_one_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of predictions within one grade of the truth."""
    return M.within_k_accuracy(Project(spark, root).predictions(), BY, 1, K)


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    """Count and accuracy of softmax predictions by confidence band."""
    return M.confidence_bands(Project(spark, root).predictions(), BY)


def class_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Per true grade: accuracy and mean confidence when right and when wrong."""
    return M.class_confidence(Project(spark, root).predictions(), BY, K)


def confidence_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Density histograms of confidence for right and wrong softmax predictions."""
    preds = Project(spark, root).predictions().where(F.col("confidence").isNotNull())
    return M.density_histogram(preds, "confidence", [*BY, "correct"], bins)


def pick_examples(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """First right and first wrong predictions per model, dataset and split, by id."""
    preds = Project(spark, root).predictions()
    return _pick(preds, n, BY).select(*BY, "id_code", "grade", "pred", "correct", "rank")


# --------------------------------------------------------------------------- #
# Source versus target
# --------------------------------------------------------------------------- #


def _domain_cells(project: Project, source: str, target: str, target_split: str) -> DataFrame:
    preds = domain_predictions(project, source, target, target_split)
    return M.prepared_cells(preds, ["model", "domain"], K)


def _domain_metrics(cells: DataFrame) -> DataFrame:
    grid = M.Grid(K)
    n = grid.total()
    per = cells.select(
        "model",
        "domain",
        n.cast("bigint").alias("n_rows"),
        (grid.trace() / n).alias("accuracy"),
        grid.macro("precision").alias("macro_precision"),
        grid.macro("recall").alias("macro_recall"),
        grid.macro("f1").alias("macro_f1"),
        grid.qwk().alias("qwk"),
        (F.lit(100.0) * grid.within(1) / n).alias("within_one_pct"),
    )
    return per.where(F.col("n_rows") > 0)


def _retention(per: DataFrame) -> DataFrame:
    """Add source and target QWK of the model to each row (the table has two rows per model)."""
    w = Window.partitionBy("model")
    src = F.max(F.when(F.col("domain") == "source", F.col("qwk"))).over(w)
    tgt = F.max(F.when(F.col("domain") == "target", F.col("qwk"))).over(w)
    return per.withColumn("_src", src).withColumn("_tgt", tgt)


def _retention_pct(src: F.Column, tgt: F.Column) -> F.Column:
    return F.when(src.isNotNull() & tgt.isNotNull() & (src != 0), F.lit(100.0) * tgt / src)


def evaluate_domains(
    spark: SparkSession,
    root: str,
    source: str = SOURCE,
    target: str = TARGET,
    target_split: str = TARGET_SPLIT,
    out_dir: str | None = None,
) -> DataFrame:
    """Flagship evaluation: per model and domain, accuracy, macro metrics, QWK, within-one share
    and the share of source QWK kept on the target.

    The source rows are the validation fold rebuilt from the fixed seed. Target
    labels without an image file are written as a report beside the metrics.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "evaluate_domains")
    target_manifest = project.manifest().where((F.col("dataset") == target) & (F.col("split") == target_split))
    missing = unresolved(resolve_image_files(target_manifest, project.table("image_files")))
    result = evaluate_domains_frame(spark, root, source, target, target_split)
    # The two outputs are independent: they are written as concurrent Spark jobs.
    write_all((write_table, missing, f"{out_dir}/target_missing_files"), (write_table, result, f"{out_dir}/metrics"))
    return spark.read.parquet(f"{out_dir}/metrics")


def evaluate_domains_frame(
    spark: SparkSession, root: str, source: str = SOURCE, target: str = TARGET, target_split: str = TARGET_SPLIT
) -> DataFrame:
    """The metrics of :func:`evaluate_domains` as a lazy frame, without writing anything."""
    project = Project(spark, root)
    per = _retention(_domain_metrics(_domain_cells(project, source, target, target_split)))
    return per.select(
        "model",
        "domain",
        "n_rows",
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
        "qwk",
        "within_one_pct",
        _retention_pct(F.col("_src"), F.col("_tgt")).alias("qwk_retention_pct"),
    )


def qwk_retention(
    spark: SparkSession, root: str, source: str = SOURCE, target: str = TARGET, target_split: str = TARGET_SPLIT
) -> DataFrame:
    """Source QWK, target QWK and the percentage kept, per model."""
    cells = _domain_cells(Project(spark, root), source, target, target_split)
    grid = M.Grid(K)
    per = cells.select("model", "domain", grid.qwk().alias("qwk"))
    agg = per.groupBy("model").agg(
        F.max(F.when(F.col("domain") == "source", F.col("qwk"))).alias("source_qwk"),
        F.max(F.when(F.col("domain") == "target", F.col("qwk"))).alias("target_qwk"),
    )
    return agg.withColumn("retention_pct", _retention_pct(F.col("source_qwk"), F.col("target_qwk")))


def _per_grade_by_domain(cells: DataFrame) -> DataFrame:
    """Per model and grade: sensitivity and precision of each domain, 0 when the domain has no rows."""
    grid = M.Grid(K)
    per = cells.select(
        "model",
        "domain",
        F.posexplode(F.array(*[F.struct(grid.recall(i).alias("sens"), grid.precision(i).alias("prec")) for i in range(K)])).alias(
            "grade", "m"
        ),
    )
    agg = per.groupBy("model", "grade").agg(
        *[
            F.coalesce(F.max(F.when(F.col("domain") == d, F.col(f"m.{m}"))), F.lit(0.0)).alias(f"{d}_{m}")
            for d in ("source", "target")
            for m in ("sens", "prec")
        ]
    )
    return agg.withColumn("grade", F.col("grade").cast("int"))


def compare_domains(
    spark: SparkSession, root: str, source: str = SOURCE, target: str = TARGET, target_split: str = TARGET_SPLIT
) -> DataFrame:
    """Per model and grade: sensitivity and precision on source and target, and the sensitivity drop."""
    cells = _domain_cells(Project(spark, root), source, target, target_split)
    agg = _per_grade_by_domain(cells)
    return agg.select(
        "model",
        "grade",
        "source_sens",
        "source_prec",
        "target_sens",
        "target_prec",
        (F.lit(100.0) * (F.col("source_sens") - F.col("target_sens"))).alias("sens_drop_pp"),
    )


def cross_domain_report(
    spark: SparkSession,
    root: str,
    model: str = "rn50_ord_base",
    source: str = SOURCE,
    target: str = TARGET,
    target_split: str = TARGET_SPLIT,
    out_dir: str | None = None,
) -> DataFrame:
    """Five-row comparison table of one model on source and target, written as one CSV file.

    Overall QWK of each domain and its retention are written beside the table.
    """
    out_dir = out_dir or new_run_dir(spark, "cross_domain_report")
    project = Project(spark, root)
    preds = domain_predictions(project, source, target, target_split).where(F.col("model") == model)
    # The per-domain confusion cells (two rows) are written once; both outputs derive from them.
    write_table(M.prepared_cells(preds, ["model", "domain"], K), f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    grid = M.Grid(K)
    stages = F.array(*[F.lit(s) for s in SHORT_STAGE_NAMES])
    grid_rows = spark.range(K).select(F.col("id").cast("int").alias("grade"), F.lit(model).alias("model"))
    per = _per_grade_by_domain(cells)
    table = grid_rows.join(per, ["model", "grade"], "left").select(
        "grade",
        F.element_at(stages, F.col("grade") + 1).alias("dr_stage"),
        F.coalesce("source_sens", F.lit(0.0)).alias("source_acc"),
        F.coalesce("source_sens", F.lit(0.0)).alias("source_sens"),
        F.coalesce("source_prec", F.lit(0.0)).alias("source_prec"),
        F.coalesce("target_sens", F.lit(0.0)).alias("target_acc"),
        F.coalesce("target_sens", F.lit(0.0)).alias("target_sens"),
        F.coalesce("target_prec", F.lit(0.0)).alias("target_prec"),
    )
    qwk = cells.select("domain", grid.qwk().alias("qwk")).groupBy().agg(
        F.max(F.when(F.col("domain") == "source", F.col("qwk"))).alias("source_qwk"),
        F.max(F.when(F.col("domain") == "target", F.col("qwk"))).alias("target_qwk"),
    )
    qwk = qwk.withColumn("retention_pct", _retention_pct(F.col("source_qwk"), F.col("target_qwk")))
    write_all(
        (write_csv_report, table.orderBy("grade"), f"{out_dir}/comparison_csv"),
        (write_csv_report, qwk, f"{out_dir}/overall_qwk_csv"),
    )
    return table


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) of the reports above
# --------------------------------------------------------------------------- #


BUILD_PREDICTIONS_SQL = (
    "WITH " + PREDICTIONS_SQL + "\nSELECT model, dataset, split, id_code, grade, pred, confidence, correct FROM predictions"
)

PREDICTION_ERRORS_SQL = (
    "WITH " + PREDICTIONS_SQL + "\nSELECT model, dataset, split, id_code, grade, pred, correct, "
    "CAST(abs(grade - pred) AS INTEGER) AS abs_error FROM predictions"
)

ACCURACY_SQL = (
    "WITH " + PREDICTIONS_SQL + """
SELECT model, dataset, split, count(*) AS n_rows, count_if(correct) AS n_correct,
       count_if(correct) / count(*) AS accuracy
FROM predictions GROUP BY model, dataset, split"""
)

# Groups crossed with the grade grid (a 25-cell grid per group; only used as a reference).
_GRID_SQL = """,
groups AS (SELECT DISTINCT model, dataset, split FROM predictions),
grid AS (SELECT g.model, g.dataset, g.split, t.grade, p.pred
         FROM groups g, range(5) t(grade), range(5) p(pred)),
cells AS (SELECT model, dataset, split, grade, pred, count(*) AS n FROM predictions GROUP BY ALL),
grid_cells AS (
  SELECT grid.*, coalesce(cells.n, 0) AS n,
         sum(coalesce(cells.n, 0)) OVER (PARTITION BY grid.model, grid.dataset, grid.split, grid.grade) AS row_total
  FROM grid LEFT JOIN cells USING (model, dataset, split, grade, pred)
)"""

CONFUSION_MATRIX_SQL = "WITH " + PREDICTIONS_SQL + _GRID_SQL + "\nSELECT model, dataset, split, CAST(grade AS INTEGER) AS grade, CAST(pred AS INTEGER) AS pred, n FROM grid_cells"

CONFUSION_NORMALIZED_SQL = (
    "WITH " + PREDICTIONS_SQL + _GRID_SQL + """
SELECT model, dataset, split, CAST(grade AS INTEGER) AS grade, CAST(pred AS INTEGER) AS pred, n,
       CASE WHEN row_total > 0 THEN n / row_total END AS share
FROM grid_cells"""
)

PER_CLASS_METRICS_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
groups AS (SELECT DISTINCT model, dataset, split FROM predictions),
grades AS (SELECT g.*, t.grade FROM groups g, range(5) t(grade)),
per AS (
  SELECT gr.model, gr.dataset, gr.split, gr.grade,
         (SELECT count(*) FROM predictions p WHERE p.model = gr.model AND p.dataset = gr.dataset AND p.split = gr.split AND p.grade = gr.grade) AS support,
         (SELECT count(*) FROM predictions p WHERE p.model = gr.model AND p.dataset = gr.dataset AND p.split = gr.split AND p.pred = gr.grade) AS predicted,
         (SELECT count(*) FROM predictions p WHERE p.model = gr.model AND p.dataset = gr.dataset AND p.split = gr.split AND p.pred = gr.grade AND p.grade = gr.grade) AS n_correct
  FROM grades gr
)
SELECT model, dataset, split, CAST(grade AS INTEGER) AS grade, support, predicted, n_correct,
       CASE WHEN support > 0 THEN n_correct / support ELSE 0 END AS sensitivity,
       CASE WHEN predicted > 0 THEN n_correct / predicted ELSE 0 END AS precision
FROM per"""
)

# Per-label precision, recall and F1 over the labels seen in each group, plus QWK on label positions.
_LABEL_SET_SQL = """,
seen AS (
  SELECT model, dataset, split, grade AS label FROM predictions
  UNION SELECT model, dataset, split, pred AS label FROM predictions
),
label_pos AS (
  SELECT *, dense_rank() OVER (PARTITION BY model, dataset, split ORDER BY label) - 1 AS pos FROM seen
),
label_metrics AS (
  SELECT l.model, l.dataset, l.split, l.label,
         count_if(p.grade = l.label) AS support,
         count_if(p.pred = l.label) AS predicted,
         count_if(p.grade = l.label AND p.pred = l.label) AS tp
  FROM label_pos l JOIN predictions p USING (model, dataset, split)
  GROUP BY ALL
),
label_prf AS (
  SELECT *,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec
  FROM label_metrics
),
label_f1 AS (
  SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM label_prf
),
positioned AS (
  SELECT p.model, p.dataset, p.split, CAST(t.pos AS DOUBLE) AS t, CAST(q.pos AS DOUBLE) AS q
  FROM predictions p
  JOIN label_pos t ON t.model = p.model AND t.dataset = p.dataset AND t.split = p.split AND t.label = p.grade
  JOIN label_pos q ON q.model = p.model AND q.dataset = p.dataset AND q.split = p.split AND q.label = p.pred
),
kappa AS (
  SELECT model, dataset, split, count(*) AS n_rows,
         sum((t - q) * (t - q)) AS num,
         sum(t * t) + sum(q * q) - 2 * sum(t) * sum(q) / count(*) AS den
  FROM positioned GROUP BY ALL
)"""

MACRO_METRICS_SQL = (
    "WITH " + PREDICTIONS_SQL + _LABEL_SET_SQL + """
SELECT model, dataset, split, avg(prec) AS macro_precision, avg(rec) AS macro_recall, avg(f1) AS macro_f1
FROM label_f1 GROUP BY model, dataset, split"""
)

QUADRATIC_KAPPA_SQL = (
    "WITH " + PREDICTIONS_SQL + _LABEL_SET_SQL + """
SELECT model, dataset, split, n_rows, CASE WHEN den <> 0 THEN 1 - num / den END AS qwk FROM kappa"""
)

CLASSIFICATION_REPORT_SQL = (
    "WITH " + PREDICTIONS_SQL + _LABEL_SET_SQL + """,
sizes AS (SELECT model, dataset, split, count(*) AS n, count_if(correct) AS ok FROM predictions GROUP BY ALL)
SELECT model, dataset, split, CAST(label AS VARCHAR) AS row, prec AS precision, rec AS recall, f1, support FROM label_f1
UNION ALL
SELECT model, dataset, split, 'accuracy', NULL, NULL, ok / n, n FROM sizes
UNION ALL
SELECT f.model, f.dataset, f.split, 'macro avg', avg(prec), avg(rec), avg(f1), max(s.n)
FROM label_f1 f JOIN sizes s USING (model, dataset, split) GROUP BY f.model, f.dataset, f.split
UNION ALL
SELECT f.model, f.dataset, f.split, 'weighted avg', sum(prec * support) / max(s.n), sum(rec * support) / max(s.n),
       sum(f1 * support) / max(s.n), max(s.n)
FROM label_f1 f JOIN sizes s USING (model, dataset, split) GROUP BY f.model, f.dataset, f.split"""
)

ERROR_DISTRIBUTION_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
groups AS (SELECT model, dataset, split, count(*) AS total FROM predictions GROUP BY ALL),
errs AS (SELECT model, dataset, split, abs(grade - pred) AS e, count(*) AS n FROM predictions GROUP BY ALL)
SELECT g.model, g.dataset, g.split, CAST(r.e AS INTEGER) AS abs_error, coalesce(errs.n, 0) AS n,
       100.0 * coalesce(errs.n, 0) / g.total AS pct
FROM groups g CROSS JOIN range(5) r(e)
LEFT JOIN errs ON errs.model = g.model AND errs.dataset = g.dataset AND errs.split = g.split AND errs.e = r.e"""
)

WITHIN_ONE_ACCURACY_SQL = (
    "WITH " + PREDICTIONS_SQL + """
SELECT model, dataset, split, count(*) AS n_rows, count_if(abs(grade - pred) <= 1) AS n_within,
       100.0 * count_if(abs(grade - pred) <= 1) / count(*) AS within_pct
FROM predictions GROUP BY ALL"""
)

CONFIDENCE_BANDS_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
conf AS (
  SELECT *, CASE WHEN confidence > 0.8 THEN 'high' WHEN confidence >= 0.5 THEN 'medium' ELSE 'low' END AS band
  FROM predictions WHERE confidence IS NOT NULL
),
groups AS (SELECT model, dataset, split, count(*) AS n_total FROM conf GROUP BY ALL),
bands AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) b(band)),
per AS (SELECT model, dataset, split, band, count(*) AS n, count_if(correct) AS ok FROM conf GROUP BY ALL)
SELECT g.model, g.dataset, g.split, b.band, coalesce(per.n, 0) AS n, g.n_total,
       CASE WHEN coalesce(per.n, 0) > 0 THEN per.ok / per.n END AS accuracy
FROM groups g CROSS JOIN bands b
LEFT JOIN per ON per.model = g.model AND per.dataset = g.dataset AND per.split = g.split AND per.band = b.band"""
)

CLASS_CONFIDENCE_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
conf AS (SELECT * FROM predictions WHERE confidence IS NOT NULL),
groups AS (SELECT DISTINCT model, dataset, split FROM conf),
per AS (
  SELECT model, dataset, split, grade, count(*) AS n, count_if(correct) AS n_correct,
         avg(CASE WHEN correct THEN confidence END) AS cc, avg(CASE WHEN NOT correct THEN confidence END) AS cw
  FROM conf GROUP BY ALL
)
SELECT g.model, g.dataset, g.split, CAST(r.grade AS INTEGER) AS grade, coalesce(per.n, 0) AS n,
       coalesce(per.n_correct, 0) AS n_correct,
       CASE WHEN coalesce(per.n, 0) > 0 THEN 100.0 * per.n_correct / per.n ELSE 0 END AS accuracy_pct,
       coalesce(per.cc, 0) AS conf_correct, coalesce(per.cw, 0) AS conf_wrong
FROM groups g CROSS JOIN range(5) r(grade)
LEFT JOIN per ON per.model = g.model AND per.dataset = g.dataset AND per.split = g.split AND per.grade = r.grade"""
)

CONFIDENCE_HISTOGRAM_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
vals AS (SELECT model, dataset, split, correct, confidence AS v FROM predictions WHERE confidence IS NOT NULL),
stats AS (
  SELECT model, dataset, split, correct, count(*) AS total,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals GROUP BY ALL
),
binned AS (
  SELECT s.model, s.dataset, s.split, s.correct, least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER), 29) AS bin, count(*) AS n
  FROM vals JOIN stats s USING (model, dataset, split, correct) GROUP BY ALL
)
SELECT s.model, s.dataset, s.split, s.correct, CAST(b.bin AS INTEGER) AS bin,
       s.lo + b.bin * (s.hi - s.lo) / 30 AS bin_lo, s.lo + (b.bin + 1) * (s.hi - s.lo) / 30 AS bin_hi,
       coalesce(binned.n, 0) AS n, coalesce(binned.n, 0) / (s.total * (s.hi - s.lo) / 30) AS density
FROM stats s CROSS JOIN range(30) b(bin)
LEFT JOIN binned ON binned.model = s.model AND binned.dataset = s.dataset AND binned.split = s.split
  AND binned.correct = s.correct AND binned.bin = b.bin"""
)

PICK_EXAMPLES_SQL = (
    "WITH " + PREDICTIONS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, dataset, split, correct ORDER BY id_code) AS rank FROM predictions
)
SELECT model, dataset, split, id_code, grade, pred, correct, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3"""
)

# Source validation fold and target test split of the default datasets.
DOMAIN_SQL = (
    SPLIT_SQL
    + """,
domain_preds AS (
  SELECT p.*, 'source' AS domain FROM predictions p
  JOIN source_split s ON s.dataset = p.dataset AND s.split = p.split AND s.id_code = p.id_code AND s.fold = 'val'
  UNION ALL
  SELECT p.*, 'target' AS domain FROM predictions p WHERE p.dataset = 'clinic_b' AND p.split = 'test'
),
d_seen AS (
  SELECT model, domain, grade AS label FROM domain_preds UNION SELECT model, domain, pred FROM domain_preds
),
d_pos AS (SELECT *, dense_rank() OVER (PARTITION BY model, domain ORDER BY label) - 1 AS pos FROM d_seen),
d_labels AS (
  SELECT l.model, l.domain, l.label, count_if(p.grade = l.label) AS support, count_if(p.pred = l.label) AS predicted,
         count_if(p.grade = l.label AND p.pred = l.label) AS tp
  FROM d_pos l JOIN domain_preds p USING (model, domain) GROUP BY ALL
),
d_prf AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec FROM d_labels
),
d_macro AS (
  SELECT model, domain, avg(prec) AS mp, avg(rec) AS mr,
         avg(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) AS mf
  FROM d_prf GROUP BY ALL
),
d_positioned AS (
  SELECT p.model, p.domain, p.grade, p.pred, CAST(t.pos AS DOUBLE) AS t, CAST(q.pos AS DOUBLE) AS q
  FROM domain_preds p
  JOIN d_pos t ON t.model = p.model AND t.domain = p.domain AND t.label = p.grade
  JOIN d_pos q ON q.model = p.model AND q.domain = p.domain AND q.label = p.pred
),
d_kappa AS (
  SELECT model, domain, count(*) AS n_rows, count_if(grade = pred) / count(*) AS accuracy,
         100.0 * count_if(abs(grade - pred) <= 1) / count(*) AS within_one_pct,
         CASE WHEN sum(t * t) + sum(q * q) - 2 * sum(t) * sum(q) / count(*) <> 0
              THEN 1 - sum((t - q) * (t - q)) / (sum(t * t) + sum(q * q) - 2 * sum(t) * sum(q) / count(*)) END AS qwk
  FROM d_positioned GROUP BY ALL
),
d_metrics AS (SELECT k.*, m.mp, m.mr, m.mf FROM d_kappa k JOIN d_macro m USING (model, domain)),
d_retention AS (
  SELECT model, max(CASE WHEN domain = 'source' THEN qwk END) AS sq, max(CASE WHEN domain = 'target' THEN qwk END) AS tq
  FROM d_metrics GROUP BY model
)"""
)

EVALUATE_DOMAINS_SQL = (
    "WITH " + DOMAIN_SQL + """
SELECT m.model, m.domain, m.n_rows, m.accuracy, m.mp AS macro_precision, m.mr AS macro_recall, m.mf AS macro_f1,
       m.qwk, m.within_one_pct,
       CASE WHEN r.sq IS NOT NULL AND r.tq IS NOT NULL AND r.sq <> 0 THEN 100.0 * r.tq / r.sq END AS qwk_retention_pct
FROM d_metrics m JOIN d_retention r USING (model)"""
)

QWK_RETENTION_SQL = (
    "WITH " + DOMAIN_SQL + """
SELECT model, sq AS source_qwk, tq AS target_qwk,
       CASE WHEN sq IS NOT NULL AND tq IS NOT NULL AND sq <> 0 THEN 100.0 * tq / sq END AS retention_pct
FROM d_retention"""
)

_DOMAIN_GRADES_SQL = """,
d_models AS (SELECT DISTINCT model FROM domain_preds),
d_grades AS (SELECT m.model, CAST(g.grade AS INTEGER) AS grade FROM d_models m CROSS JOIN range(5) g(grade)),
d_per AS (
  SELECT dg.model, dg.grade,
    coalesce((SELECT count_if(p.grade = dg.grade AND p.pred = dg.grade) / nullif(count_if(p.grade = dg.grade), 0)
              FROM domain_preds p WHERE p.model = dg.model AND p.domain = 'source'), 0) AS source_sens,
    coalesce((SELECT count_if(p.grade = dg.grade AND p.pred = dg.grade) / nullif(count_if(p.pred = dg.grade), 0)
              FROM domain_preds p WHERE p.model = dg.model AND p.domain = 'source'), 0) AS source_prec,
    coalesce((SELECT count_if(p.grade = dg.grade AND p.pred = dg.grade) / nullif(count_if(p.grade = dg.grade), 0)
              FROM domain_preds p WHERE p.model = dg.model AND p.domain = 'target'), 0) AS target_sens,
    coalesce((SELECT count_if(p.grade = dg.grade AND p.pred = dg.grade) / nullif(count_if(p.pred = dg.grade), 0)
              FROM domain_preds p WHERE p.model = dg.model AND p.domain = 'target'), 0) AS target_prec
  FROM d_grades dg
)"""

COMPARE_DOMAINS_SQL = (
    "WITH " + DOMAIN_SQL + _DOMAIN_GRADES_SQL + """
SELECT model, grade, source_sens, source_prec, target_sens, target_prec, 100.0 * (source_sens - target_sens) AS sens_drop_pp
FROM d_per"""
)

CROSS_DOMAIN_REPORT_SQL = (
    "WITH " + DOMAIN_SQL + _DOMAIN_GRADES_SQL + """,
stages AS (SELECT * FROM (VALUES (0, '0 (Normal)'), (1, '1 (Mild)'), (2, '2 (Moderate)'), (3, '3 (Severe)'), (4, '4 (Prolif)')) s(grade, dr_stage))
SELECT CAST(s.grade AS INTEGER) AS grade, s.dr_stage,
       coalesce(d.source_sens, 0) AS source_acc, coalesce(d.source_sens, 0) AS source_sens, coalesce(d.source_prec, 0) AS source_prec,
       coalesce(d.target_sens, 0) AS target_acc, coalesce(d.target_sens, 0) AS target_sens, coalesce(d.target_prec, 0) AS target_prec
FROM stages s LEFT JOIN d_per d ON d.grade = s.grade AND d.model = 'rn50_ord_base'"""
)


# Shares of each true grade's rows by predicted grade, per model over the whole target.
PER_MODEL_CONFUSION_SHARES_SQL = f"""
WITH {PREDICTIONS_SQL},
target AS (SELECT * FROM predictions WHERE dataset = 'clinic_b' AND split IN ('train', 'test')),
grades AS (
  SELECT * FROM (VALUES (0, 'No DR'), (1, 'Mild'), (2, 'Moderate'), (3, 'Severe'), (4, 'Proliferative')) g(grade, actual)
),
lines AS (SELECT m.model, g.grade, g.actual FROM (SELECT DISTINCT model FROM target) m CROSS JOIN grades g)
SELECT l.model, CAST(l.grade AS INTEGER) AS grade, l.actual, count(t.pred) AS n,
       avg(CASE WHEN t.pred = 0 THEN 1.0 WHEN t.pred IS NOT NULL THEN 0.0 END) AS no_dr,
       avg(CASE WHEN t.pred = 1 THEN 1.0 WHEN t.pred IS NOT NULL THEN 0.0 END) AS mild,
       avg(CASE WHEN t.pred = 2 THEN 1.0 WHEN t.pred IS NOT NULL THEN 0.0 END) AS moderate,
       avg(CASE WHEN t.pred = 3 THEN 1.0 WHEN t.pred IS NOT NULL THEN 0.0 END) AS severe,
       avg(CASE WHEN t.pred = 4 THEN 1.0 WHEN t.pred IS NOT NULL THEN 0.0 END) AS proliferative
FROM lines l LEFT JOIN target t ON t.model = l.model AND t.grade = l.grade
GROUP BY l.model, l.grade, l.actual"""
