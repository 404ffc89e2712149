"""Page archives by round trip through the files, whitened vectors against NumPy. All pages are made up for the tests."""

import glob
import hashlib
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from retigrade.llm import warc, whitening


def html(seed, n=40):
    draw = random.Random(seed)
    return "<html><body>" + "".join(f"<p class='text'>{draw.choice(['café', 'thé', 'eau'])} {draw.random()}</p>" for _ in range(n)) + "</body></html>"


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(i, f"http://site/{i}?q=é", html(i)) for i in range(300)]
    pages += [(400 + i, "http://mirror/", html(7)) for i in range(50)] + [(500, None, html(500)), (4, "http://site/4", html(4))]
    pages += [(600, "http://odd/\r\nWARC-Type: x", None), (601, "", ""), (602, "x", "short"), (603, "x", "short"), (604, "x", html(9, 60_000)), (None, "x", html(7))]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string").repartition(5)
    folder = f"{tmp_path}/archives"
    warc.write_archives(warc.mark_revisits(table), folder)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(pages)
    contents = {i: (h or "").encode() for i, _, h in pages}
    for r in found:
        page_id = r["page_id"] and int(r["page_id"])
        revisit = page_id is None or 400 <= page_id < 450
        assert (r["record_type"], r["refers_to"]) == (("revisit", "7") if revisit else ("response", None))
        assert r["payload"] == (None if revisit else contents[page_id])
        assert (r["payload_bytes"], r["payload_digest"]) == (len(contents[page_id]), hashlib.sha256(contents[page_id]).hexdigest())

    # Each archive starts with its dictionary, and a plain Zstandard reader that is given it reads on through all frames.
    for path in glob.glob(f"{folder}/part-*"):
        data = open(path, "rb").read()
        assert data[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18])
        size = int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        text = reader.stream_reader(data, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and b"\r\nWARC-Type: x" not in text


def test_no_pages_make_no_records(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(table), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_damaged_payloads_are_noticed():
    record = warc._record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[-1] == b"abc"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))


def test_whitened_vectors_match_a_local_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    values = np.random.default_rng(3).normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5]
    vectors = [*values.tolist(), *[values[0].tolist()] * 200, None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int").repartition(7)
    rows = whitening.whiten(table).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == list(range(600))
    grid = np.floor(256 * np.array(vectors[:600]))
    distinct = np.unique(grid, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((grid - distinct.mean(0)) @ directions / np.sqrt(variances))[:, :1:-1]
    found = np.array([r["whitened"] for r in rows])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(rows[0]["explained"], (variances / variances.sum())[:1:-1])
    assert {(r["n"], r["identity_error"] < 1e-9) for r in rows} == {(400, True)}
    assert [int(r["deviation"]) for r in rows] == ((400 * grid - distinct.sum(0)) ** 2).sum(1).astype(int).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    for rows in (table, table.where("vec_id = 3"), table.limit(0)):
        found = whitening.whiten(rows)
        assert found.count() == 0 and {"whitened", "explained", "n", "deviation", "identity_error"} < set(found.columns)
    line = table.union(table.limit(1).select(F.lit(4), F.array(F.lit(3.0), F.lit(2.0)).cast("array<float>")))
    assert sorted(r["whitened"] for r in whitening.whiten(line).collect()) in ([[-1.0], [-1.0], [1.0]], [[-1.0], [1.0], [1.0]])
