"""The operators applied to whole tables: each function takes
``(spark, tables_dir)`` and returns one compact row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm import near_duplicates as near
from pagewright.llm import (alignment, decontamination, language, licenses, line_dedup, mixing, quality, sharding,
                            similarity_join, token_files, url_filter)
from pagewright.sources.tables import read_table


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether line-first cleaning
    keeps it."""
    judged = quality.judge_documents(read_table(spark, tables_dir, "documents"), keep=["doc_id"], with_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lines", "n_bad_lines", "lost_chars")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, linked at 85 % of shared
    5-word shingles."""
    return near.near_duplicates(spark, read_table(spark, tables_dir, "documents"), percent=85)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after removing those that at least
    three documents share."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.remove_repeated_lines(spark, docs, keep=["doc_id"], with_text=False)


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the
    whole table; the tokenizer is found by the environment's TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(spark, docs, tokenizer))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(spark, read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model fitted on three quarters of
    the labelled ones; the rest, marked ``held_out``, measures its accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit_from_table(spark, docs, ~F.coalesce(held_out, F.lit(True)))
    found = language.predict(spark, docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_mixed")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages, and whose they are."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        decontamination.covered(F.col("spans")).cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(spark, read_table(spark, tables_dir, "pages"), keep=["page_id"])


def exact_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it after a uniform shuffle into 40
    shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(spark, docs, 40).withColumn("grown_shard", F.lit(None).cast("int"))


def mixture_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight, sampling probability and fate of every document in a
    mixture of sources, languages and topics."""
    return mixing.mix_documents(spark, read_table(spark, tables_dir, "documents")).drop("text_hash")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of 80 % shared 5-word shingles,
    by an exact similarity join."""
    return similarity_join.similar_documents(spark, read_table(spark, tables_dir, "documents"), percent=80)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model
    line up in every document; both lie in the environment's TOKENIZER_DIR."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(spark, read_table(spark, tables_dir, "documents"), a, b)
