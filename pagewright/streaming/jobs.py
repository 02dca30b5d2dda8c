"""The streaming jobs.

Each ``run_*`` function starts a query over a file source (a folder or a
glob of Parquet files that keeps receiving new files), waits until every
available file is processed (``availableNow``) and returns; running it again
with the same checkpoint picks up only files it has not seen.  ``max_files``
bounds the files per micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import documents as dc
from pagewright.operators import extraction as ex
from pagewright.operators import frequency as fq
from pagewright.operators import service_desk as sd
from pagewright.operators.common import bounded_broadcast
from pagewright.sources.tables import rebalance
from pagewright.streaming.versioned import ROW, append, read_latest, upsert


def _stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def word_count_stream(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Running non-stop word counts per corpus of a stream of lines."""
    stops = bounded_broadcast(fq.normalized_stop_words(stop_words))
    tokens = fq.tokenize(lines.select("corpus", "line"), ["corpus"])
    return tokens.join(stops, "word", "left_anti").groupBy("corpus", "word").agg(
        F.count(F.lit(1)).alias("frequency"))


def run_word_counts(spark: SparkSession, source: str, schema, stop_words: DataFrame,
                    table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the ``(corpus, word, frequency)`` table at ``table`` current."""
    counts = word_count_stream(_stream(spark, source, schema, max_files), stop_words)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, batch, batch_id, table, ["corpus", "word"])

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def run_incident_intake(spark: SparkSession, source: str, schema, out_dir: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """One validated record per request (first received copy wins, late
    copies included) in ``intake``; invalid ones also in ``quarantine``."""
    incidents = _stream(spark, source, schema, max_files)
    others = [c for c in incidents.columns if c != "request_id"]
    first = incidents.groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_first"))
    intake_dir = posixpath.join(out_dir, "intake")
    quarantine_dir = posixpath.join(out_dir, "quarantine")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", *[F.col("_first")[c].alias(c) for c in others])
        checked = sd.validate_incidents(rows)
        intake = checked.select("request_id", "received_at", "valid", "errors",
                                F.when(F.col("valid"), sd.incident_payload()).alias("payload"))
        intake.persist()
        upsert(spark, intake, batch_id, intake_dir, ["request_id"])
        upsert(spark, intake.where(~F.col("valid")).select("request_id", "received_at", "errors"),
               batch_id, quarantine_dir, ["request_id"])
        intake.unpersist()

    _run(first.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def run_callback_intake(spark: SparkSession, source: str, schema, table: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """Append each callback request once, cleaned, to the table at ``table``
    (the file sink commits each batch exactly once)."""
    callbacks = _stream(spark, source, schema, max_files)
    cleaned = sd.prepare_callbacks(callbacks.dropDuplicates(["request_id"]))
    _run(cleaned.writeStream.outputMode("append").format("parquet").option("path", table),
         checkpoint)


def run_request_outcomes(spark: SparkSession, source: str, schema, table: str,
                         checkpoint: str, max_files: int | None = None) -> None:
    """Keep one outcome row per answered request current as replies arrive.

    Replies are classified, repeated log rows dropped, and per request the
    number of attempts and the reply of the highest attempt are kept in
    state; every batch upserts the requests it changed.  Replies to requests
    that aren't known yet are kept too: ``current_outcomes`` joins the
    requests when the table is read.
    """
    replies = _stream(spark, source, schema, max_files)
    classified = sd.classify_replies(replies).dropDuplicates(["request_id", "kind", "attempt"])
    state = classified.groupBy("request_id", "kind").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct(F.col("status_code").cast("int").alias("status_code"), "success",
                          "error"), F.col("attempt")).alias("_final"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "request_id", "kind", "attempts",
            F.col("_final.status_code").alias("final_status_code"),
            F.col("_final.success").alias("final_success"),
            F.col("_final.error").alias("final_error"))
        upsert(spark, rows, batch_id, table, ["request_id", "kind"])

    _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def current_outcomes(spark: SparkSession, table: str, requests: DataFrame) -> DataFrame:
    """The outcome of every request in ``requests``: 0 attempts and nulls for
    those without a reply so far."""
    known = requests.select("request_id", "kind").distinct()
    outcomes = read_latest(spark, table, ["request_id", "kind"])
    if outcomes is None:
        outcomes = spark.createDataFrame(
            [], "request_id long, kind string, attempts int, final_status_code int, "
                "final_success boolean, final_error string")
    return known.join(outcomes, ["request_id", "kind"], "left").fillna(0, ["attempts"])


def run_pdf_ingest(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                   max_files: int | None = None, image_backend=None) -> None:
    """Merge arriving files into ``bronze_pdf_bin`` by ``doc_id`` (latest
    modification time wins) and extract pages and images only of new or
    changed documents into ``bronze_pdf_pages`` and ``bronze_pdf_images``
    (their old rows are replaced).  ``image_backend`` decodes images from
    the bytes (default: the plain-text page renderer).

    Bytes are written once, to ``file_bytes`` and ``image_bytes``; the tables
    point to them (see ``versioned.attach``)."""
    backend = image_backend if image_backend is not None else ex.TextPageBackend()
    files = _stream(spark, source, schema, max_files)
    catalog = dc.catalog_documents(files, with_content=True)
    bin_dir = posixpath.join(out_dir, "bronze_pdf_bin")
    pages_dir = posixpath.join(out_dir, "bronze_pdf_pages")
    errors_dir = posixpath.join(out_dir, "bronze_pdf_errors")
    images_dir = posixpath.join(out_dir, "bronze_pdf_images")

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = append(spark, batch, batch_id, posixpath.join(out_dir, "file_bytes"))
        # The newest version of each document is picked without its bytes.
        newest = arrived.drop("content").groupBy("doc_id").agg(F.max_by(
            F.struct(*[c for c in arrived.columns if c not in ("doc_id", "content")]),
            F.struct("modification_time", ROW)).alias("_r")).select("doc_id", "_r.*")
        prev = read_latest(spark, bin_dir, ["doc_id"], before=batch_id)
        if prev is not None:
            seen = prev.select("doc_id", F.col("modification_time").alias("_prev_time"))
            newest = newest.join(seen, "doc_id", "left").where(
                F.col("_prev_time").isNull()
                | (F.col("modification_time") > F.col("_prev_time"))).drop("_prev_time")
        newest = newest.persist()
        upsert(spark, newest, batch_id, bin_dir, ["doc_id"])
        ids = newest.select("doc_id")
        latest = arrived.join(bounded_broadcast(newest.select(ROW)), ROW, "left_semi").select(*batch.columns)
        upsert(spark, dc.extract_pages(latest), batch_id, pages_dir, ["doc_id"], replaced=ids)
        upsert(spark, dc.extraction_errors(latest), batch_id, errors_dir, ["doc_id"], replaced=ids)
        # Decoding and rendering are CPU-heavy: use every core even when the
        # micro-batch arrived as a single split.
        if isinstance(backend, ex.TextPageBackend):
            pages = rebalance(spark, dc.extract_pages(latest, keep=["path"]), "path", "page_num")
            raw = ex.render_text_pages(pages, backend)
        else:
            raw = ex.extract_images(rebalance(spark, latest, "doc_id"), backend)
        images = append(spark, dc.describe_images(raw, keep_bytes=True), batch_id,
                        posixpath.join(out_dir, "image_bytes"))
        upsert(spark, images.drop("image_bytes"), batch_id, images_dir, ["doc_id"], replaced=ids)
        newest.unpersist()

    _run(catalog.writeStream.foreachBatch(merge), checkpoint)
