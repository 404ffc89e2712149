"""Label and file jobs: clean manifests, quarantine, encodings, counts and file matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.operators import files as FL
from retigrade.operators import manifest as MF
from retigrade.operators.sampling import sample_rows as _sample_rows, take_rows as _take_rows
from retigrade.plans.common import KEY, MANIFEST_SQL, SOURCE, TARGET, TARGET_SPLIT, Project
from retigrade.session import new_run_dir
from retigrade.sources.sinks import read_written, write_all, write_table


def clean_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate every label row into one grade manifest.

    Writes the manifest partitioned by dataset and split and the quarantined rows
    with their reasons, then returns the written manifest.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "clean_manifest")
    labels = project.table("grade_labels")
    manifest = MF.clean_manifest(labels)
    write_all(
        (write_table, MF.label_quarantine(labels), f"{out_dir}/quarantine"),
        (write_table, manifest, f"{out_dir}/manifest", ["dataset", "split"]),
    )
    return read_written(manifest, f"{out_dir}/manifest").select(*KEY, "grade")


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw label rows that cannot enter the manifest, with the reason."""
    return MF.label_quarantine(Project(spark, root).table("grade_labels"))


def normalize_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every raw label row with a stripped id and an integer grade (null when not a number)."""
    return MF.normalize_manifest(Project(spark, root).table("grade_labels"))


def grade_names(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows with the display name of their grade."""
    return MF.grade_names(Project(spark, root).manifest())


def ordinal_encode(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Manifest rows with cumulative threshold labels."""
    return MF.ordinal_encode(Project(spark, root).manifest(), k)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images per grade in each dataset and split."""
    return MF.class_counts(Project(spark, root).manifest())


def image_paths(spark: SparkSession, root: str, folder: str = "/mnt/fundus share", ext: Mapping[str, str] | None = None) -> DataFrame:
    """The file path that each dataset's naming rule gives every labelled image; ``ext`` maps datasets to extensions."""
    ext = {SOURCE: ".png"} if ext is None else ext
    chosen = F.lit(".jpg")
    for name, own in ext.items():
        chosen = F.when(F.col("dataset") == name, F.lit(own)).otherwise(chosen)
    place = F.concat_ws("/", F.lit(folder), "dataset", F.concat("split", F.lit(" images")), F.concat("id_code", chosen))
    return Project(spark, root).manifest().select("dataset", "split", "id_code", "grade", place.alias("path"))


def combined_target_manifest(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """The target's train and test manifests in one table; an image in both splits keeps both rows."""
    rows = Project(spark, root).manifest().where((F.col("dataset") == target) & F.col("split").isin("train", "test"))
    return rows.select("dataset", "split", "id_code", "grade")


def dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images per split, per dataset and in total."""
    return MF.dataset_sizes(Project(spark, root).manifest())


def take_rows(spark: SparkSession, root: str, positions: tuple[int, ...] = tuple(range(8))) -> DataFrame:
    """Manifest rows at fixed positions of each dataset ordered by split and id."""
    rows = _take_rows(Project(spark, root).manifest(), positions, ["dataset"], ["split", "id_code"])
    return rows.select("dataset", "position", "split", "id_code", "grade")


def sample_rows(
    spark: SparkSession, root: str, n: int = 3, seed: int = 78, dataset: str = TARGET, split: str = TARGET_SPLIT
) -> DataFrame:
    """``n`` manifest rows of one dataset and split drawn uniformly without replacement."""
    manifest = Project(spark, root).manifest().where((F.col("dataset") == dataset) & (F.col("split") == split))
    return _sample_rows(manifest, n, seed).select(*KEY, "grade")


def list_image_files(spark: SparkSession, root: str, ext: str = ".png") -> DataFrame:
    """Image files with the given extension, size in MiB and modification time."""
    return FL.list_image_files(Project(spark, root).table("image_files"), ext)


def filter_existing_images(spark: SparkSession, root: str, ext: str = ".png") -> DataFrame:
    """Manifest rows whose image file exists under ``id + ext``."""
    project = Project(spark, root)
    return FL.filter_existing(project.manifest(), project.table("image_files"), ext)


def missing_images(spark: SparkSession, root: str, ext: str = ".png") -> DataFrame:
    """Per dataset and split: labelled images without a file and the first ten missing ids."""
    project = Project(spark, root)
    return FL.missing_images(project.manifest(), project.table("image_files"), ext)


def resolve_image_files(spark: SparkSession, root: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Each manifest row with its file found by the '.png', '.jpg', bare-id fallback.

    Rows with no file are written as a report; in strict mode they fail the job.
    """
    project = Project(spark, root)
    out_dir = out_dir or new_run_dir(spark, "resolve_image_files")
    resolved = FL.resolve_image_files(project.manifest(), project.table("image_files"))
    write_table(resolved, f"{out_dir}/resolved")
    written = spark.read.parquet(f"{out_dir}/resolved")
    write_table(FL.unresolved(written), f"{out_dir}/missing")
    if strict:
        FL.require_resolved(written).write.format("noop").mode("overwrite").save()
    return written.select(*KEY, "grade", "path")


def image_decode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per image folder: files listed, decoded, undecodable, grey and with alpha."""
    project = Project(spark, root)
    return FL.image_decode_audit(project.table("image_files"), project.table("fundus_images"))


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) of the jobs above
# --------------------------------------------------------------------------- #

CLEAN_MANIFEST_SQL = "WITH " + MANIFEST_SQL + "\nSELECT dataset, split, id_code, grade FROM manifest"

LABEL_QUARANTINE_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """,
reasons AS (
  SELECT *, CASE WHEN id_code IS NULL OR id_code = '' THEN 'empty_id'
                 WHEN grade_text IS NULL OR grade_text NOT IN ('0', '1', '2', '3', '4') THEN 'bad_grade' END AS reason
  FROM labels_checked
),
conflicted AS (
  SELECT dataset, split, id_code FROM labels_valid GROUP BY ALL HAVING min(grade) <> max(grade)
)
SELECT label_id, dataset, split, source_file, line_no, id_code, reason FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT r.label_id, r.dataset, r.split, r.source_file, r.line_no, r.id_code, 'conflict'
FROM reasons r JOIN conflicted c ON r.dataset = c.dataset AND r.split = c.split AND r.id_code = c.id_code
WHERE r.reason IS NULL"""
)

NORMALIZE_MANIFEST_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """
SELECT label_id, dataset, split, id_code,
       CASE WHEN regexp_full_match(grade_text, '-?[0-9]+') THEN TRY_CAST(grade_text AS INTEGER) END AS grade
FROM labels_checked"""
)

GRADE_NAMES_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """
SELECT dataset, split, id_code, grade,
       ['No DR', 'Mild', 'Moderate', 'Severe', 'Proliferative'][grade + 1] AS grade_name
FROM manifest"""
)

ORDINAL_ENCODE_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """
SELECT dataset, split, id_code, grade,
       [CAST(grade >= 1 AS INTEGER), CAST(grade >= 2 AS INTEGER), CAST(grade >= 3 AS INTEGER), CAST(grade >= 4 AS INTEGER)] AS thresholds
FROM manifest"""
)

CLASS_COUNTS_SQL = "WITH " + MANIFEST_SQL + "\nSELECT dataset, split, grade, count(*) AS n FROM manifest GROUP BY ALL"

DATASET_SIZES_SQL = (
    "WITH " + MANIFEST_SQL + "\nSELECT dataset, split, count(*) AS n FROM manifest GROUP BY ROLLUP (dataset, split)"
)

TAKE_ROWS_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY split, id_code) - 1 AS position FROM manifest)
SELECT dataset, CAST(position AS INTEGER) AS position, split, id_code, grade FROM ranked WHERE position < 8"""
)

LIST_IMAGE_FILES_SQL = """
SELECT path, dataset, split, file_name, length / 1048576.0 AS size_mib, modified_at
FROM image_files WHERE suffix(file_name, '.png')"""

FILTER_EXISTING_IMAGES_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """
SELECT mf.dataset, mf.split, mf.id_code, mf.grade FROM manifest mf
WHERE EXISTS (SELECT 1 FROM image_files f
              WHERE f.dataset = mf.dataset AND f.split = mf.split AND f.file_name = mf.id_code || '.png')"""
)

MISSING_IMAGES_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """,
missing AS (
  SELECT mf.* FROM manifest mf
  WHERE NOT EXISTS (SELECT 1 FROM image_files f
                    WHERE f.dataset = mf.dataset AND f.split = mf.split AND f.file_name = mf.id_code || '.png')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY id_code) AS rn FROM missing),
groups AS (SELECT DISTINCT dataset, split FROM manifest)
SELECT g.dataset, g.split,
       (SELECT count(*) FROM missing m WHERE m.dataset = g.dataset AND m.split = g.split) AS n_missing,
       coalesce((SELECT list(id_code ORDER BY id_code) FROM ranked r
                 WHERE r.dataset = g.dataset AND r.split = g.split AND r.rn <= 10), []) AS first_missing
FROM groups g"""
)

RESOLVE_IMAGE_FILES_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """,
candidates AS (
  SELECT mf.dataset, mf.split, mf.id_code, c.priority, c.name
  FROM manifest mf, (VALUES (0, '.png'), (1, '.jpg'), (2, '')) c0(priority, ext),
       LATERAL (SELECT c0.priority, mf.id_code || c0.ext AS name) c
),
found AS (
  SELECT c.dataset, c.split, c.id_code, arg_min(f.path, c.priority * 1 ) AS path
  FROM candidates c JOIN image_files f ON f.dataset = c.dataset AND f.split = c.split AND f.file_name = c.name
  GROUP BY ALL
)
SELECT mf.dataset, mf.split, mf.id_code, mf.grade, found.path
FROM manifest mf LEFT JOIN found USING (dataset, split, id_code)"""
)

IMAGE_DECODE_AUDIT_SQL = """
WITH img AS (
  SELECT path, image.nChannels AS c,
         coalesce(image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
                  AND octet_length(image.data) = image.height * image.width * image.nChannels, false) AS valid
  FROM fundus_images
)
SELECT f.dataset, f.split, count(*) AS n_files, count_if(img.valid) AS n_decoded,
       count_if(img.path IS NOT NULL AND NOT img.valid) AS n_invalid,
       count_if(img.valid AND img.c = 1) AS n_grey, count_if(img.valid AND img.c = 4) AS n_alpha
FROM image_files f LEFT JOIN img ON img.path = f.path GROUP BY ALL"""

SAMPLE_ROWS_SQL = (
    "WITH "
    + MANIFEST_SQL
    + """
SELECT dataset, split, id_code, grade FROM manifest
WHERE dataset = 'clinic_b' AND split = 'test'
ORDER BY CAST(('0x' || substr(md5('78:sample:' || id_code), 1, 13)) AS BIGINT), id_code
LIMIT 3"""
)


# Paths by naming rule: root, dataset, folder of the split, id and extension.
IMAGE_PATHS_SQL = f"""
WITH {MANIFEST_SQL}
SELECT dataset, split, id_code, grade,
       '/mnt/fundus share/' || dataset || '/' || split || ' images/' || id_code
         || CASE WHEN dataset = 'screen_a' THEN '.png' ELSE '.jpg' END AS path
FROM manifest"""

# The target's rows of both splits.
COMBINED_TARGET_MANIFEST_SQL = f"""
WITH {MANIFEST_SQL}
SELECT dataset, split, id_code, grade FROM manifest WHERE dataset = 'clinic_b' AND split IN ('train', 'test')"""
