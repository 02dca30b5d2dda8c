"""From raw documents to shuffled training shards in five written stages.

Each stage reads what the one before kept and writes Parquet below the shared
folder, so a run survives lost executors.  ``run`` applies all of them to the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm import decontamination, mixing, near_duplicates, quality, sharding
from pagewright.sources.tables import materialize, read_table

N_SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, then documents that failed or lost too much."""
    judged = quality.judge_documents(docs).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return judged.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards tempered shares of sources, languages and topics."""
    return mixing.sample_mixture(spark, docs, keep=0.9)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a place in it."""
    return sharding.shuffle_into_shards(spark, docs, N_SHARDS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixture", mix_sources),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "_"))
    return docs
