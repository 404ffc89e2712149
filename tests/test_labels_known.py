"""Label, score, sampling and history operators on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from retigrade.functions import keyed_hash
from retigrade.operators import manifest as MF
from retigrade.operators import sampling as S
from retigrade.operators import scores as SC


def approx(x):
    return pytest.approx(x, abs=1e-6)


LABEL_SCHEMA = "label_id bigint, dataset string, split string, image_name string, grade string, edema_risk string, source_file string, line_no int"


def test_clean_manifest_and_quarantine_account_for_every_row(spark):
    nbsp = "\u00a0"
    # Label rows made up for the test: padded ids, repeats, a conflict and bad grades.
    rows = [
        (1, "a", "train", f" id1{nbsp}", " 3", None, "f", 2),
        (2, "a", "train", "id1\t", "3 ", None, "f", 3),  # repeat with the same grade
        (3, "a", "train", "id2", "1", None, "f", 4),
        (4, "a", "train", "id2", "2", None, "f", 5),  # conflicting grade
        (5, "a", "train", "  ", "1", None, "f", 6),  # empty id
        (6, "a", "train", "id3", "n/a", None, "f", 7),
        (7, "a", "train", "id4", "5", None, "f", 8),
        (8, "a", "train", "id5", None, None, "f", 9),
        (9, "a", "test", "id1", "0", None, "f", 10),  # same id in another split
        (10, "a", "train", "ID1", "4", None, "f", 11),  # case matters
    ]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    manifest = {(r["split"], r["id_code"]): r["grade"] for r in MF.clean_manifest(labels).collect()}
    assert manifest == {("train", "id1"): 3, ("test", "id1"): 0, ("train", "ID1"): 4}
    reasons = {r["label_id"]: r["reason"] for r in MF.label_quarantine(labels).collect()}
    assert reasons == {3: "conflict", 4: "conflict", 5: "empty_id", 6: "bad_grade", 7: "bad_grade", 8: "bad_grade"}
    normal = {r["label_id"]: r["grade"] for r in MF.normalize_manifest(labels).collect()}
    assert normal[1] == 3 and normal[6] is None and normal[7] == 5 and normal[8] is None


def test_ordinal_encode_and_back(spark):
    df = spark.createDataFrame([(g,) for g in range(5)], "grade int")
    enc = {r["grade"]: r["thresholds"] for r in MF.ordinal_encode(df).collect()}
    assert enc[0] == [0, 0, 0, 0] and enc[2] == [1, 1, 0, 0] and enc[4] == [1, 1, 1, 1]
    back = MF.thresholds_to_grade(MF.ordinal_encode(df)).collect()
    assert all(r["grade_hard"] == r["grade"] for r in back)


def test_decoders(spark):
    models = spark.createDataFrame([("o", "ordinal", 4), ("s", "softmax", 5)], "model string, head string, n_outputs int")
    rows = [
        (1, "o", "d", "t", "a", [2.0, -1.0, 0.5, 0.0]),
        (2, "s", "d", "t", "a", [1.0, 3.0, 3.0, 0.0, -1.0]),
        (3, "o", "d", "t", "b", [1000.0, -1000.0, 1000.0, 1000.0]),
        (4, "s", "d", "t", "b", [1000.0, -1000.0, 0.0, 0.0, 0.0]),
        (5, "o", "d", "t", "c", [1.0, 2.0, 3.0]),  # truncated
        (6, "o", "d", "t", "e", None),
        (7, "o", "d", "t", "f", [1.0, float("nan"), 0.0, 0.0]),
    ]
    scores = spark.createDataFrame(rows, "score_id bigint, model string, dataset string, split string, id_code string, logits array<double>")
    od = {r["score_id"]: r for r in SC.ordinal_decode(scores, models).collect()}
    assert set(od) == {1, 3}
    assert od[1]["pred"] == 2 and od[1]["non_monotone"] and od[3]["pred"] == 3
    sm = {r["score_id"]: r for r in SC.softmax_confidence_table(scores, models).collect()}
    assert sm[2]["pred"] == 1 and sm[2]["confidence"] == approx(0.453836)
    assert sum(sm[2]["probs"]) == approx(1.0) and sm[4]["confidence"] == approx(1.0)


def test_split_quotas_and_weights(spark):
    assert S.split_quotas([(0, 11), (1, 3), (2, 5), (3, 2), (4, 2)], 0.2) == {0: 2, 1: 1, 2: 1, 3: 1, 4: 0}
    with pytest.raises(ValueError):
        S.split_quotas([(0, 5), (1, 1)], 0.2)
    rows = [(g, f"{g}-{i}") for g, n in zip(range(5), (50, 10, 25, 5, 10)) for i in range(n)]
    train = spark.createDataFrame(rows, "grade int, id_code string")
    cw = {r["grade"]: r["norm_weight"] for r in S.class_weights(train).collect()}
    assert [cw[g] for g in range(5)] == [approx(v) for v in (0.043478, 0.217391, 0.086957, 0.434783, 0.217391)]
    pw = {r["threshold"]: r["pos_weight"] for r in S.threshold_weights(train).collect()}
    assert [pw[t] for t in range(1, 5)] == [approx(v) for v in (0.956522, 0.739130, 0.652174, 0.217391)]
    sw = S.sample_weights(train).groupBy("grade").agg(F.sum("sample_weight").alias("s")).collect()
    assert all(r["s"] == approx(1.0) for r in sw)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    rows = [("d", "train", f"id{i:04d}", g) for i, g in enumerate([0] * 300 + [1] * 40 + [2] * 90 + [3] * 17 + [4] * 23)]
    df = spark.createDataFrame(rows, "dataset string, split string, id_code string, grade int")
    a = S.stratified_split(df, bucket_bits=3)
    b = S.stratified_split(df.repartition(5), bucket_bits=6)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["grade"]: r["n"] for r in a.where("fold = 'val'").groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = S.split_quotas([(0, 300), (1, 40), (2, 90), (3, 17), (4, 23)], 0.2)
    assert counts == quotas
    val = {r["id_code"] for r in a.where("fold = 'val'").collect()}
    h = {r["id_code"]: (r["h"], r["id_code"]) for r in df.withColumn("h", keyed_hash(78, "split", "id_code")).collect()}
    for g, q in quotas.items():
        ids = sorted((h[i], i) for (_, _, i, gg) in rows if gg == g for i in [i])
        assert {i for _, i in ids[:q]} == {i for i in val if any(r[2] == i and r[3] == g for r in rows)}


def test_keyed_hash_known_value(spark):
    got = spark.range(1).select(keyed_hash(78, "split", F.lit("a")).alias("h")).first()["h"]
    assert got == 3025462080657528


def test_balanced_resample_draws(spark):
    rows = [("d", "train", f"id{i:04d}", g) for i, g in enumerate([0] * 400 + [1] * 30 + [2] * 8)]
    df = spark.createDataFrame(rows, "dataset string, split string, id_code string, grade int")
    draws = S.balanced_resample(df, epoch=0, seed=7, n=3000)
    assert draws.count() == 3000 and draws.select("draw_id").distinct().count() == 3000
    shares = {r["grade"]: r["n"] / 3000 for r in draws.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    bound = 4 * ((1 / 3) * (2 / 3) / 3000) ** 0.5
    assert all(abs(s - 1 / 3) <= bound for s in shares.values())
    again = S.balanced_resample(df.repartition(3), epoch=0, seed=7, n=3000)
    assert sorted(draws.collect()) == sorted(again.collect())
    batches = S.assign_batches(draws, 32).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = sorted(r["n"] for r in batches)
    assert sizes[0] == 3000 % 32 and all(s == 32 for s in sizes[1:])


def test_resolve_priority_case_and_strict_mode(spark):
    from pyspark.errors import PySparkException

    from retigrade.operators import files as FL

    # File listing made up for the test: both extensions, a bare name, an upper-case extension.
    files = spark.createDataFrame(
        [
            ("/r/a.png", "d", "s", "a.png"),
            ("/r/a.jpg", "d", "s", "a.jpg"),
            ("/r/b.jpg", "d", "s", "b.jpg"),
            ("/r/c", "d", "s", "c"),
            ("/r/e.PNG", "d", "s", "e.PNG"),
            ("/r/x.png", "other", "s", "x.png"),
        ],
        "path string, dataset string, split string, file_name string",
    )
    manifest = spark.createDataFrame(
        [("d", "s", i, 1) for i in ("a", "b", "c", "e", "x")], "dataset string, split string, id_code string, grade int"
    )
    got = {r["id_code"]: r["path"] for r in FL.resolve_image_files(manifest, files).collect()}
    assert got == {"a": "/r/a.png", "b": "/r/b.jpg", "c": "/r/c", "e": None, "x": None}
    kept = {r["id_code"] for r in FL.filter_existing(manifest, files, ".png").collect()}
    assert kept == {"a"}
    miss = FL.missing_images(manifest, files, ".png").first()
    assert miss["n_missing"] == 4 and miss["first_missing"] == ["b", "c", "e", "x"]
    with pytest.raises(PySparkException):
        FL.require_resolved(FL.resolve_image_files(manifest, files)).collect()
    FL.require_resolved(FL.resolve_image_files(manifest.where("id_code = 'a'"), files)).collect()


def test_image_paths_and_union_splits(spark):
    from retigrade.operators.files import image_paths

    train = spark.createDataFrame([("d", "a b", 1)], "dataset string, id_code string, grade int")
    test = spark.createDataFrame([("d", "c", 2), ("d", "c", 2)], "dataset string, id_code string, grade int")
    both = MF.union_splits({"train": train, "test": test})
    assert sorted((r["split"], r["id_code"]) for r in both.collect()) == [("test", "c"), ("test", "c"), ("train", "a b")]
    paths = {r["id_code"]: r["path"] for r in image_paths(both, "/data/imgs/", ".jpg", folder_col="split").collect()}
    assert paths == {"a b": "/data/imgs/train/a b.jpg", "c": "/data/imgs/test/c.jpg"}
