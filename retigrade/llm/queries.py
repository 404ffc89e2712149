"""Corpus jobs over a folder of tables: each applies one operator to the whole document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.llm import decontamination, language_model, licenses, mixing, near_duplicates, quality, secrets, sharding, toxicity, warc, whitening
from retigrade.session import ensure_checkpoint_dir, new_run_dir
from retigrade.sources.tables import read_table


def held_out(parts: int) -> Column:
    """True for the documents, one in ``parts`` by a checksum of their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == 0


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 40 shards along a Hilbert curve through source, language and size."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    light = sizes.withColumn("log_size", F.log("size")).checkpoint()
    found = sharding.hilbert_shards(light, ["source", "lang", "log_size"], ["doc_id", "text_crc32", "size"], 40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


# Bands of text sizes in characters, by which readers pick documents.
SIZE_BANDS = [("under 1000", 0, 999), ("1000 to 9999", 1000, 9999), ("10000 or more", 10_000, (1 << 63) - 1)]


def measure_shard_pruning(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as 40 shards and tell what share of the files a filter on source, language or size can skip."""
    folder = new_run_dir(spark, "document_shards")
    sharding.write_shards(read_table(spark, root, "documents"), 40, folder)
    return sharding.measure_pruning(spark, folder, SIZE_BANDS)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Take each source's words to its weighted target by repeating or leaving out whole documents."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    light = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.mix_sources(light, "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts, likeness to trusted documents and the verdict for every document."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return quality.judge_quality(docs, labels, keep=["doc_id"])


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of ten words from which benchmark items, and how many words they cover."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = decontamination.find_leaks(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def scan_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are widely copied examples.

    Sources stand in for owners. As a copied document takes its credentials along, a value in two sources still looks live.
    """
    found = secrets.scan_secrets(read_table(spark, root, "documents"), max_owners=2)
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{k.name}") for i, k in enumerate(secrets.BASE_KINDS)],
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"), "n_live", "n_example",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a neural model and under word counts of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    return language_model.score_texts(docs, docs.where(~F.col("held_out")), ["doc_id", "held_out"])


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of one document in five."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    found = toxicity.score_toxicity(docs, labels.where(~held_out(5)), ["doc_id"])
    return found.select("doc_id", held_out(5).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def group_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents")).drop("_row")


def find_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with the words they span."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the four whitened directions of largest variance, one row each."""
    found = whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    parts = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    # A deviation too large for a whole number of 64 bits is null.
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error",
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and report the records that are read back from them."""
    pages, folder = read_table(spark, root, "pages"), new_run_dir(spark, "page_archives")
    warc.write_archives(warc.mark_revisits(pages), folder)
    ids = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast(ids), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(ids)
    )
