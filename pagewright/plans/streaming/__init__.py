"""Streaming queries: each reads its input table as a file stream, runs the
incremental job until every available file is processed, and returns the
table the job keeps current.

Output and checkpoint live below the shared work area, keyed by the input
folder, so calling a query again resumes from its checkpoint: nothing is
read twice and the result is unchanged.  Each query is
``f(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import service_desk as sd
from pagewright.sources.tables import read_table, stream_path, work_location
from pagewright.streaming import jobs
from pagewright.streaming.versioned import read_latest


# Part of every checkpoint location: raise it when a job's state or output
# layout changes, so a new layout never resumes from an old checkpoint.
STATE_LAYOUT = "4"


def _dirs(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    key = hashlib.sha1(f"{tables_dir}|{STATE_LAYOUT}".encode()).hexdigest()[:12]
    root = work_location(spark, job, key)
    return posixpath.join(root, "out"), posixpath.join(root, "checkpoint")


def _source(spark: SparkSession, tables_dir: str, name: str):
    return stream_path(spark, tables_dir, name), read_table(spark, tables_dir, name).schema


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word counts per corpus, kept current as lines arrive."""
    out, ck = _dirs(spark, "streaming_word_counts", tables_dir)
    source, schema = _source(spark, tables_dir, "text_lines")
    table = posixpath.join(out, "word_counts")
    jobs.run_word_counts(spark, source, schema, read_table(spark, tables_dir, "stop_words"),
                         table, ck)
    return read_latest(spark, table, ["corpus", "word"])


def streaming_incident_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated record per incident request as requests arrive."""
    out, ck = _dirs(spark, "streaming_incident_intake", tables_dir)
    source, schema = _source(spark, tables_dir, "incidents")
    jobs.run_incident_intake(spark, source, schema, out, ck)
    return read_latest(spark, posixpath.join(out, "intake"), ["request_id"])


def streaming_callback_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned record and payload per callback request."""
    out, ck = _dirs(spark, "streaming_callback_intake", tables_dir)
    source, schema = _source(spark, tables_dir, "callbacks")
    table = posixpath.join(out, "callbacks")
    jobs.run_callback_intake(spark, source, schema, table, ck)
    return spark.read.parquet(table)


def streaming_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every known request, kept current as replies arrive."""
    out, ck = _dirs(spark, "streaming_request_outcomes", tables_dir)
    source, schema = _source(spark, tables_dir, "replies")
    requests = sd.known_requests(read_table(spark, tables_dir, "incidents").select("request_id"),
                                 read_table(spark, tables_dir, "callbacks").select("request_id"))
    table = posixpath.join(out, "outcomes")
    jobs.run_request_outcomes(spark, source, schema, table, ck)
    return jobs.current_outcomes(spark, table, requests)


def incremental_pdf_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze catalogue merged from arriving files (latest version wins)."""
    out, ck = _dirs(spark, "incremental_pdf_ingest", tables_dir)
    source, schema = _source(spark, tables_dir, "doc_files")
    jobs.run_pdf_ingest(spark, source, schema, out, ck)
    return read_latest(spark, posixpath.join(out, "bronze_pdf_bin"), ["doc_id"]).select(
        "path", "file_name", "modification_time", "length", "doc_id")
