"""PDF container queries over ``doc_files`` and ``raw_images``: the bronze,
silver and gold layers, their checks, and the image export jobs.

Each query is ``f(spark, tables_dir) -> DataFrame``.  Queries that publish a
layer write it (overwriting) below the shared work area and return the
written table, so a rerun replaces rather than appends.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.paths import storage_url
from pagewright.operators import documents as dc
from pagewright.operators import extraction as ex
from pagewright.sources.blobs import describe_files, write_files
from pagewright.sources.tables import (load_saved, read_table, rebalance, save_catalog_table,
                                       save_table, work_location)

PAGE_META = ["doc_id", "path", "file_name"]


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return work_location(spark, job, key)


def _catalog(spark: SparkSession, tables_dir: str, with_content: bool = False) -> DataFrame:
    return dc.catalog_documents(read_table(spark, tables_dir, "doc_files"), with_content=with_content)


def _raw_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_images")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dc.extract_pages(_catalog(spark, tables_dir, with_content=True), keep=PAGE_META)


def _publish(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    save_table(df, out_dir, name)
    return load_saved(spark, out_dir, name)


def ingest_pdf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue of the ``.pdf`` files (bytes stored in ``bronze_pdf_bin``)."""
    bronze = _publish(spark, _catalog(spark, tables_dir, with_content=True),
                      _out(spark, "document_layers", tables_dir), "bronze_pdf_bin")
    return bronze.select("path", "file_name", "modification_time", "length", "doc_id")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of every readable catalogued document (``bronze_pdf_pages``);
    unreadable files go to ``bronze_pdf_errors`` instead of failing."""
    out = _out(spark, "document_layers", tables_dir)
    catalog = _catalog(spark, tables_dir, with_content=True)
    save_table(dc.extraction_errors(catalog), out, "bronze_pdf_errors")
    return _publish(spark, dc.extract_pages(catalog), out, "bronze_pdf_pages")


def extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued documents whose bytes are not valid UTF-8."""
    return dc.extraction_errors(_catalog(spark, tables_dir, with_content=True))


def whole_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full text of each readable document, pages joined with LF."""
    return dc.whole_document_text(_catalog(spark, tables_dir, with_content=True))


def describe_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze images (``bronze_pdf_images`` keeps the bytes)."""
    bronze = _publish(spark, dc.describe_images(_raw_images(spark, tables_dir), keep_bytes=True),
                      _out(spark, "document_layers", tables_dir), "bronze_pdf_images")
    return bronze.drop("image_bytes")


def enrich_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pages (``silver_pdf_pages`` keeps the raw text)."""
    silver = _publish(spark, dc.enrich_pages(_pages(spark, tables_dir)),
                      _out(spark, "document_layers", tables_dir), "silver_pdf_pages")
    return silver.drop("page_text_raw")


def _silver_images(spark: SparkSession, tables_dir: str, keep_bytes: bool) -> DataFrame:
    images = dc.describe_images(_raw_images(spark, tables_dir), keep_bytes=keep_bytes)
    return dc.enrich_images(images, _catalog(spark, tables_dir))


def enrich_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver images (``silver_pdf_images`` keeps the bytes)."""
    silver = _publish(spark, _silver_images(spark, tables_dir, keep_bytes=True),
                      _out(spark, "document_layers", tables_dir), "silver_pdf_images")
    return silver.select("image_id", "doc_id", "page_num", "image_kind", "path", "pdf_url",
                         "image_abfss_path", "image_url")


def text_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold 1200/150 chunks of every page (``gold_pdf_text_chunks``)."""
    chunks = dc.text_chunks(dc.enrich_pages(_pages(spark, tables_dir)))
    return _publish(spark, chunks, _out(spark, "document_layers", tables_dir),
                    "gold_pdf_text_chunks")


def image_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold image items without bytes (``gold_pdf_image_items``)."""
    items = dc.image_items(_silver_images(spark, tables_dir, keep_bytes=False))
    return _publish(spark, items, _out(spark, "document_layers", tables_dir),
                    "gold_pdf_image_items")


def orphan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose document is not a catalogued PDF."""
    return dc.orphan_images(_raw_images(spark, tables_dir), _catalog(spark, tables_dir))


def duplicate_pdf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical catalogued files with one keeper each."""
    return dc.duplicate_files(_catalog(spark, tables_dir, with_content=True))


def index_text_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2000/200 windows of each readable document's whole text."""
    text = dc.whole_document_text(_catalog(spark, tables_dir, with_content=True))
    return dc.chunk_text(text, "text", *dc.INDEX_CHUNK, keep=["doc_id"])


def documents_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1200/150 chunks of each row of the shared ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents", spread=True).select("doc_id", "text")
    return dc.chunk_text(docs, "text", *dc.GOLD_CHUNK, keep=["doc_id"])


def image_export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images seen, written and skipped for null bytes by an export run."""
    return dc.export_summary(_raw_images(spark, tables_dir).select("image_bytes"))


def run_document_layers(spark: SparkSession, files: DataFrame, raw_images: DataFrame,
                        out_dir: str | None = None, schema: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The whole PDF job, layer by layer.

    Every layer is written (overwriting) and the next one reads the written
    table, so a lost executor costs one stage, not the whole lineage, and
    each document's bytes are decoded once.  Layers go to folders below
    ``out_dir``, or, with ``schema``, to catalogue tables ``schema.<layer>``
    in format ``fmt`` (the schema is created when missing).  Returns the
    unified items.
    """
    if (out_dir is None) == (schema is None):
        raise ValueError("give exactly one of out_dir and schema")

    def save(df: DataFrame, name: str) -> None:
        if schema is not None:
            save_catalog_table(df, f"{schema}.{name}", fmt)
        else:
            save_table(df, out_dir, name, fmt)

    def load(name: str) -> DataFrame:
        if schema is not None:
            return spark.table(f"{schema}.{name}")
        return load_saved(spark, out_dir, name, fmt)

    save(dc.catalog_documents(files, with_content=True), "bronze_pdf_bin")
    bronze_bin = load("bronze_pdf_bin")
    save(dc.extract_pages(bronze_bin, keep=PAGE_META), "bronze_pdf_pages")
    save(dc.extraction_errors(bronze_bin), "bronze_pdf_errors")
    save(dc.describe_images(raw_images, keep_bytes=True), "bronze_pdf_images")
    catalog = bronze_bin.drop("content")

    save(dc.enrich_pages(load("bronze_pdf_pages")), "silver_pdf_pages")
    save(dc.enrich_images(load("bronze_pdf_images"), catalog), "silver_pdf_images")

    save(dc.text_chunks(load("silver_pdf_pages")), "gold_pdf_text_chunks")
    save(dc.image_items(load("silver_pdf_images")), "gold_pdf_image_items")

    save(dc.unify_items(load("gold_pdf_text_chunks"), load("gold_pdf_image_items")),
         "gold_pdf_items_unified")
    return load("gold_pdf_items_unified")


def document_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold tables of the container; unified items."""
    return run_document_layers(
        spark, read_table(spark, tables_dir, "doc_files"), _raw_images(spark, tables_dir),
        _out(spark, "document_layers_job", tables_dir))


def _image_mounts(spark: SparkSession, tables_dir: str, job: str) -> dict[str, str]:
    root = _out(spark, job, tables_dir)
    return {dc.IMAGE_ROOT: root + "/images/", dc.UPLOAD_ROOT: root + "/uploads/"}


def run_export_images(spark: SparkSession, silver_images: DataFrame, out_dir: str,
                      mounts: dict[str, str] | None = None) -> DataFrame:
    """Write each image with bytes to its ``image_abfss_path`` and list the
    written files, read back: path, byte length and SHA-256.

    The write status is stored once, so the files are written by exactly one
    evaluation; a failed write stops the job with its error.
    """
    status = write_files(silver_images.where(F.col("image_bytes").isNotNull())
                         .select("image_abfss_path", "image_bytes"),
                         "image_abfss_path", "image_bytes", mounts)
    status = _publish(spark, status, out_dir, "export_status")
    failed = status.where(~F.col("written")).limit(1).collect()
    if failed:
        raise OSError(f"image export failed: {failed[0]['error']}")
    return describe_files(status, "image_abfss_path", mounts)


def export_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver image export; files land below the shared work area."""
    mounts = _image_mounts(spark, tables_dir, "export_images")
    return run_export_images(spark, _silver_images(spark, tables_dir, keep_bytes=True),
                             _out(spark, "export_images", tables_dir), mounts)


def run_upload_images(spark: SparkSession, images: DataFrame, out_dir: str,
                      mounts: dict[str, str] | None = None) -> DataFrame:
    """Upload each described image (with bytes) to the upload layout and
    return one status row per image; the status table is written once, so
    summaries never upload again."""
    key = dc.upload_key()
    staged = images.select(
        "doc_id", "page_num", "image_id", "image_kind", "image_name", "image_mime", "width",
        "height", F.concat(F.lit(dc.UPLOAD_ROOT), key).alias("target"), "image_bytes")
    status = write_files(staged, "target", "image_bytes", mounts)
    url = storage_url("target")
    result = status.select(
        "doc_id", "page_num", "image_id", "image_kind", "image_name", "image_mime", "width",
        "height", F.when(F.col("written"), url).alias("image_url"),
        F.col("written").alias("upload_ok"), "error")
    return _publish(spark, result, out_dir, "upload_status")


def upload_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload job over ``raw_images``; files land below the shared work area."""
    mounts = _image_mounts(spark, tables_dir, "upload_images")
    images = dc.describe_images(_raw_images(spark, tables_dir), keep_bytes=True)
    return run_upload_images(spark, images, _out(spark, "upload_images", tables_dir), mounts)


def extract_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PNG render per page decoded from the bytes of every catalogued
    document (the plain-text form holds no embedded pictures), named and
    identified like the bronze image table and carrying the image bytes.
    Pages are split natively and rendered page by page, so work spreads
    evenly however many pages one document has.  For PDF files use
    ``operators.extraction.extract_images`` with ``PdfBackend``."""
    pages = dc.extract_pages(_catalog(spark, tables_dir, with_content=True), keep=["path"])
    raw = ex.render_text_pages(rebalance(spark, pages, "path", "page_num"))
    return dc.describe_images(raw, keep_bytes=True)


def page_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, blank pages and text lengths of every readable document."""
    return dc.page_statistics(dc.extract_pages(_catalog(spark, tables_dir, with_content=True)))
