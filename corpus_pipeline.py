"""Turn a raw document table into a training corpus, stage by stage.

Each stage takes all that the one before kept and is written as Parquet before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retigrade.llm import decontamination, mixing, near_duplicates, quality, sharding
from retigrade.session import new_run_dir
from retigrade.sources.tables import read_table

N_SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and resemble trusted ones."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until each source has its share of the words."""
    return mixing.repeat_documents(docs)


def shard_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in equal shards whose files can be pruned by source, language and size."""
    return sharding.lay_out_documents(docs, N_SHARDS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the sharded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
