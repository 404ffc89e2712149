"""Web pages as dictionary-compressed WARC archives, written and read by Spark.

An archive is a series of Zstandard frames. The first is a skippable frame that holds the archive's
dictionary, built from its own records; then every record is a frame of its own, so that readers can
start at any record. Archives are written through Spark's text writer, which commits files safely on any
storage that Spark can write: a record's bytes are one "line", and the line separator is an empty
skippable frame, which Zstandard readers pass over. The files are named as Spark names them.

A page with the same content as an earlier one is stored as a revisit record that names the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.llm.rows import BROADCAST_ROWS
from retigrade.operators.common import checked_broadcast
from retigrade.session import ensure_checkpoint_dir

# First four bytes, read as a little-endian number, of skippable frames and of the one that holds a dictionary.
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
SEPARATOR = SKIPPABLE[0].to_bytes(4, "little") + bytes(4)

# Bytes of an archive's dictionary, and of the records at its start from which the dictionary is built.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
# Bytes handed to Spark at once.
BATCH_BYTES = 8 << 20

URN = "urn:page:"


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, url, html) with ``payload``, its ``digest`` and ``refers_to``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of ``min_bytes`` or more, those with
    the smallest id keep their content; the others get that id as ``refers_to``.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    named = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_ones = named.where(F.octet_length("payload") >= min_bytes)
    first = long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    found = named.join(checked_broadcast(first, BROADCAST_ROWS), "digest", "left")
    return found.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _urn(page_id) -> str:
    return f"<{URN}{'' if page_id is None else quote(str(page_id), safe='')}>"


def _page_id(urn: str | None) -> str | None:
    return unquote(urn[len(URN) + 1 : -1]) or None if urn else None


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record: the page as an HTTP response, or only that response's headers for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        # Line ends and other control characters would end the field.
        "WARC-Target-URI": _urn(page_id)[1:-1] if url is None else "".join(c if c > " " else quote(c) for c in url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _urn(refers_to)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict:
    """A dictionary of what ``records`` have in common; the last of them as they are where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:])


def compress_records(records: Iterator[bytes], level: int = 3) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then each record. Holds only the dictionary's sample in memory."""
    sample: list[bytes] = []
    size = 0
    while size < SAMPLE_BYTES and (record := next(records, None)) is not None:
        sample.append(record)
        size += len(record)
    if not sample:
        return
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes()
    yield DICTIONARY.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(sample, records))


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``pages`` (as :func:`mark_revisits` returns them) as archives in the new folder ``path``, one a partition.

    ``date`` is the capture time in the records, now by default.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(_values(column) for column in batch.columns)))
        yield from _batches(((frame,) for frame in compress_records(_record(*row, date) for row in rows)), FRAMES)

    frames = pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "frame binary")
    separator = SEPARATOR.decode("ascii")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", separator).option("maxRecordsPerFile", 0).text(path)


FRAMES = pa.schema([("frame", pa.binary())])


def _values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about ``BATCH_BYTES`` or a thousand rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= BATCH_BYTES or len(held) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), schema.types)], schema=schema)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends: after its header come blocks that state their size, then perhaps a checksum."""
    head = data[start : start + 18]
    at = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_records(data: bytes) -> Iterator[bytes]:
    """The records of one archive, decompressed one at a time."""
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at : at + 4], "little")
        if magic in SKIPPABLE:
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if magic == DICTIONARY:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : end])))
        else:
            end = _frame_end(view, at)
            yield decompressor.decompress(view[at:end])
        at = end


def parse_record(record: bytes) -> tuple:
    """(type, page id, url, id referred to, digest, bytes of the full payload, payload or None) of a record.

    Raises ValueError where a payload isn't the one whose digest the record states.
    """
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return kind, _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], _page_id(fields.get("WARC-Refers-To")), digest, size, payload


RECORDS = pa.schema(
    [(c, pa.string()) for c in ("record_type", "page_id", "url", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``path``; ids are strings. ``payloads=False`` leaves the payloads null.

    Every payload is checked against its digest. A task holds the compressed bytes of one archive.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (content.as_py() for batch in batches for content in batch.column(0))
        rows = (parse_record(record) for archive in archives for record in read_records(archive))
        yield from _batches((row if payloads else (*row[:-1], None) for row in rows), RECORDS)

    files = spark.read.format("binaryFile").load(path).select("content")
    columns = "record_type string, page_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return files.mapInArrow(run, columns)
