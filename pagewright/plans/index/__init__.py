"""Index-building queries: vectors, image rows, the whole index job and its
incremental refresh, over ``doc_files``, ``raw_images``, ``search_queries``
and ``search_index``.

Each query is ``f(spark, tables_dir) -> DataFrame``.  The jobs write their
tables below the shared work area, each run as a new version beside the older
ones, and return them.
"""

from __future__ import annotations

import hashlib
import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.ids import sha256_hex
from pagewright.functions.vectors import is_usable
from pagewright.operators import documents as dc
from pagewright.operators import index as ix
from pagewright.operators import joint_space
from pagewright.operators import word_files as wf
from pagewright.operators.embedding import image_embedding, text_embedding
from pagewright.sources.blobs import describe_files, write_files
from pagewright.sources.tables import (load_version, materialize, newest_version, read_table, save_version,
                                       work_location)


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return work_location(spark, job, key)


def _catalog(spark: SparkSession, tables_dir: str, with_content: bool = False) -> DataFrame:
    return dc.catalog_documents(read_table(spark, tables_dir, "doc_files", spread=True), with_content=with_content)


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per index text chunk of the documents and per query
    string, from the same encoder: ``source`` is ``chunk`` or ``query``."""
    text = dc.whole_document_text(_catalog(spark, tables_dir, with_content=True))
    chunks = dc.chunk_text(text, "text", *dc.INDEX_CHUNK, keep=["doc_id"]).select(
        F.lit("chunk").alias("source"),
        F.concat_ws(":", "doc_id", F.col("chunk_index").cast("string")).alias("item_id"),
        F.col("content").alias("text"))
    queries = read_table(spark, tables_dir, "search_queries").select(
        F.lit("query").alias("source"), F.col("query_id").cast("string").alias("item_id"),
        F.col("query_text").alias("text"))
    both = chunks.unionByName(queries)
    return both.select("source", "item_id", text_embedding("text").alias("embedding"))


def embed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per extracted image (null when it has no bytes)."""
    images = dc.describe_images(read_table(spark, tables_dir, "raw_images", spread=True), keep_bytes=True)
    return images.select("image_id", "doc_id", image_embedding("image_bytes").alias("embedding"))


def picture_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pictures that best fit each caption of ``captioned_pictures``,
    by vectors that texts and pictures share."""
    return joint_space.picture_search(read_table(spark, tables_dir, "captioned_pictures", spread=True))


def shape_image_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image index rows: stored-image path and nested page location."""
    images = dc.describe_images(read_table(spark, tables_dir, "raw_images", spread=True))
    return ix.shape_image_metadata(images, _catalog(spark, tables_dir))


def _publish(spark: SparkSession, rows: DataFrame, failed: DataFrame, sources: DataFrame,
             out_dir: str) -> DataFrame:
    """Write a version of the index: its failures and sources first, the index
    last, since the newest complete index names the current version."""
    version = time.time_ns()
    save_version(failed, out_dir, "index_failures", version)
    save_version(ix.fingerprints(sources), out_dir, "index_sources", version)
    save_version(rows, out_dir, "search_index", version)
    return load_version(spark, out_dir, "search_index", version)


def current_index(spark: SparkSession, out_dir: str, part: str = "search_index") -> DataFrame | None:
    """The newest complete index in ``out_dir``, or its ``index_failures`` or
    ``index_sources``; null when none was built there."""
    version = newest_version(spark, out_dir, "search_index")
    return None if version is None else load_version(spark, out_dir, part, version)


def _index_rows(spark: SparkSession, files: DataFrame, raw_images: DataFrame, encoder,
                mounts: dict[str, str] | None) -> tuple[DataFrame, DataFrame]:
    """Usable and failed index rows.  The usable rows' images are stored at
    their ``content_path`` first, so an index never names a missing file."""
    staged = materialize(ix.build_index(files, raw_images, encoder), spark, "index_staging")
    ok, failed = ix.split_failures(staged)
    store_files(spark, ok.where("image_bytes IS NOT NULL"), "content_path", "image_bytes", mounts)
    return ok.select(*ix.INDEX_COLUMNS), failed


def run_build_index(spark: SparkSession, files: DataFrame, raw_images: DataFrame,
                    out_dir: str, encoder=None, mounts: dict[str, str] | None = None) -> DataFrame:
    """Store the indexed images and write a version of ``search_index`` (usable
    rows), ``index_failures`` and ``index_sources`` (fingerprints of the
    indexed documents); return the index."""
    ok, failed = _index_rows(spark, files, raw_images, encoder, mounts)
    return _publish(spark, ok, failed, dc.catalog_documents(files), out_dir)


def store_files(spark: SparkSession, rows: DataFrame, path: str, content: str,
                mounts: dict[str, str] | None = None) -> DataFrame:
    """Write ``content`` of each row to ``path`` once and list what was written;
    a failed write stops the job with its error."""
    status = materialize(write_files(rows.select(path, content), path, content, mounts), spark, "stored_files")
    failed = status.where(~F.col("written")).limit(1).collect()
    if failed:
        raise OSError(f"storing {failed[0][path]} failed: {failed[0]['error']}")
    return status.select(path).distinct()


def run_image_store(spark: SparkSession, files: DataFrame, raw_images: DataFrame,
                    mounts: dict[str, str] | None = None, encoder=None) -> DataFrame:
    """Write every image that the index holds to its ``content_path`` and
    return the stored files as read back."""
    images = ix.shape_image_metadata(dc.describe_images(raw_images, keep_bytes=True), dc.catalog_documents(files))
    indexed = images.where(is_usable(image_embedding("image_bytes", encoder)))
    return describe_files(store_files(spark, indexed, "content_path", "image_bytes", mounts), "content_path", mounts)


def index_image_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index's image store; files land below the shared work area."""
    return run_image_store(spark, read_table(spark, tables_dir, "doc_files"),
                           read_table(spark, tables_dir, "raw_images", spread=True),
                           {ix.INDEX_IMAGE_ROOT: _out(spark, "build_index", tables_dir) + "/images/"})


WORD_ROOT = "abfss://wordfiles@docstore01.dfs.example.net/incoming/"


def run_word_index(spark: SparkSession, files: DataFrame, root: str, out_dir: str,
                   mounts: dict[str, str] | None = None) -> DataFrame:
    """Write a version of ``word_items`` and of ``word_errors`` (unreadable
    files), store every picture as a file of its own, and return the items."""
    documents = materialize(wf.extract_word_files(files, root), spark, "word_documents")
    store_files(spark, wf.picture_files(documents), "picture_path", "picture", mounts)
    version = time.time_ns()
    save_version(documents.where("error IS NOT NULL").select("doc_id", "path", "error"), out_dir, "word_errors", version)
    save_version(wf.index_items(documents), out_dir, "word_items", version)
    return load_version(spark, out_dir, "word_items", version)


def index_word_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text chunks and pictures of the Word files in the office-file container."""
    out = _out(spark, "index_word_documents", tables_dir)
    return run_word_index(spark, read_table(spark, tables_dir, "word_files", spread=True), WORD_ROOT, out,
                          {wf.PICTURE_ROOT: out + "/pictures/"})


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole indexing job over the container's documents and images."""
    out = _out(spark, "build_index", tables_dir)
    return run_build_index(spark, read_table(spark, tables_dir, "doc_files", spread=True),
                           read_table(spark, tables_dir, "raw_images", spread=True), out,
                           mounts={ix.INDEX_IMAGE_ROOT: out + "/images/"})


def _to_index(plan: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The rows of tables with a ``path`` whose documents ``plan`` adds or replaces."""
    todo = plan.where(F.col("action").isin("add", "replace")).select("doc_id")
    return [t.join(todo, sha256_hex(t["path"]) == todo["doc_id"], "left_semi") for t in tables]


def run_content_refresh(spark: SparkSession, index: DataFrame, files: DataFrame, raw_images: DataFrame, out_dir: str,
                        encoder=None, mounts: dict[str, str] | None = None) -> DataFrame:
    """Refresh an index whose rows keep the hash of their document's bytes.

    Rows of unchanged documents stay as they are.  Changed documents and those
    that an earlier refresh left half done are indexed anew, with the hash of what
    was read.  The result is a new version of ``document_index`` in ``out_dir``,
    beside the rows that could not be embedded; until it is complete, readers see
    the one before, and a refresh that breaks off can simply run again."""
    plan = materialize(ix.content_changes(index, files), spark, "refresh_plan")
    files, raw_images = _to_index(plan, files, raw_images)
    ok, failed = _index_rows(spark, files, raw_images, encoder, mounts)
    hashes = files.select(sha256_hex("path").alias("doc_id"), F.sha2("content", 256).alias("source_sha256"))
    fresh = ok.withColumn("doc_id", F.coalesce("text_document_id", "image_document_id")).join(hashes, "doc_id").drop("doc_id")
    gone = plan.where("action != 'keep'").select("doc_id")
    kept = index.join(gone, F.coalesce("text_document_id", "image_document_id") == gone["doc_id"], "left_anti")
    version = time.time_ns()
    save_version(failed, out_dir, "index_failures", version)
    save_version(kept.unionByName(fresh.select(*kept.columns)), out_dir, "document_index", version)
    return load_version(spark, out_dir, "document_index", version)


def document_index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh of ``document_index`` does with each document, and why."""
    return ix.content_changes(read_table(spark, tables_dir, "document_index"), read_table(spark, tables_dir, "doc_files", spread=True))


def refresh_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``document_index`` brought up to date with the files of the container."""
    out = _out(spark, "refresh_document_index", tables_dir)
    return run_content_refresh(spark, read_table(spark, tables_dir, "document_index"),
                               read_table(spark, tables_dir, "doc_files", spread=True),
                               read_table(spark, tables_dir, "raw_images", spread=True), out,
                               mounts={ix.INDEX_IMAGE_ROOT: out + "/images/"})


def run_index_refresh(spark: SparkSession, index: DataFrame, files: DataFrame,
                      raw_images: DataFrame, out_dir: str,
                      recorded: DataFrame | None = None, encoder=None,
                      mounts: dict[str, str] | None = None) -> DataFrame:
    """Refresh ``index`` against the current files: only added or changed
    documents are extracted and embedded.  ``recorded`` are the fingerprints
    the index reflects, by default those of the newest index in ``out_dir``.
    Writes a new version there, with the rows that could not be embedded, and
    returns it; a failed refresh leaves the older versions readable."""
    if recorded is None:
        recorded = current_index(spark, out_dir, "index_sources")
    current = dc.catalog_documents(files)
    plan = materialize(ix.refresh_plan(index, current, recorded), spark, "refresh_plan")
    ok, failed = _index_rows(spark, *_to_index(plan, files, raw_images), encoder, mounts)
    return _publish(spark, ix.refresh_index(index, plan, ok), failed, current, out_dir)


def incremental_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the given ``search_index`` against ``doc_files`` and
    ``raw_images``: rows of removed documents go, new or changed documents
    are re-indexed, the rest is kept as it is."""
    out = _out(spark, "incremental_index_refresh", tables_dir)
    return run_index_refresh(spark, read_table(spark, tables_dir, "search_index"),
                             read_table(spark, tables_dir, "doc_files", spread=True),
                             read_table(spark, tables_dir, "raw_images", spread=True),
                             posixpath.join(out, "refreshed"),
                             mounts={ix.INDEX_IMAGE_ROOT: out + "/images/"})
