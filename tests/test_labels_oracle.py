"""Label and file jobs against their reference SQL at sf0.01."""

import pytest

from retigrade.plans import labels as L
from tests.oracle import assert_frames_match, duck

KEY = ["dataset", "split", "id_code"]

CASES = [
    ("clean_manifest", L.clean_manifest, L.CLEAN_MANIFEST_SQL, KEY),
    ("image_paths", L.image_paths, L.IMAGE_PATHS_SQL, KEY),
    ("combined_target_manifest", L.combined_target_manifest, L.COMBINED_TARGET_MANIFEST_SQL, KEY),
    ("label_quarantine", L.label_quarantine, L.LABEL_QUARANTINE_SQL, ["label_id"]),
    ("normalize_manifest", L.normalize_manifest, L.NORMALIZE_MANIFEST_SQL, ["label_id"]),
    ("grade_names", L.grade_names, L.GRADE_NAMES_SQL, KEY),
    ("ordinal_encode", L.ordinal_encode, L.ORDINAL_ENCODE_SQL, KEY),
    ("class_counts", L.class_counts, L.CLASS_COUNTS_SQL, ["dataset", "split", "grade"]),
    ("dataset_sizes", L.dataset_sizes, L.DATASET_SIZES_SQL, ["dataset", "split"]),
    ("take_rows", L.take_rows, L.TAKE_ROWS_SQL, ["dataset", "position"]),
    ("sample_rows", L.sample_rows, L.SAMPLE_ROWS_SQL, KEY),
    ("list_image_files", L.list_image_files, L.LIST_IMAGE_FILES_SQL, ["path"]),
    ("filter_existing_images", L.filter_existing_images, L.FILTER_EXISTING_IMAGES_SQL, KEY),
    ("missing_images", L.missing_images, L.MISSING_IMAGES_SQL, ["dataset", "split"]),
    ("resolve_image_files", L.resolve_image_files, L.RESOLVE_IMAGE_FILES_SQL, KEY),
    ("image_decode_audit", L.image_decode_audit, L.IMAGE_DECODE_AUDIT_SQL, ["dataset", "split"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql, keys):
    assert_frames_match(fn(spark, sf001), duck(sf001, sql), keys)
