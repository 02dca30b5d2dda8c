"""Conversion-planning queries over ``file_listing``, the recursive listing
of the office-file container (Word sources under ``incoming/``, converted
PDFs under ``converted/``).

Each query is ``f(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import conversion as cv
from pagewright.sources.blobs import list_files
from pagewright.sources.tables import load_saved, read_table, save_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_listing")


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.plan_conversions(cv.list_documents(_listing(spark, tables_dir)))


def list_office_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word files under the source root, suffix matched in any case."""
    return cv.list_documents(_listing(spark, tables_dir))


def plan_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Word source with its mirrored PDF destination."""
    return _plan(spark, tables_dir).select("src", "dst")


def pending_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending or skipped (``exists`` / ``duplicate``) per source."""
    return cv.pending_conversions(_plan(spark, tables_dir), _listing(spark, tables_dir))


def conversion_plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found, skipped and pending totals before converting."""
    return cv.plan_summary(pending_conversions(spark, tables_dir))


def orphan_conversion_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted PDFs without a source, or older than their source."""
    return cv.orphan_outputs(_listing(spark, tables_dir), _plan(spark, tables_dir))


def converted_files_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 25 entries of the converted-output folder, one level deep."""
    return cv.folder_preview(_listing(spark, tables_dir))


def run_office_conversion(spark: SparkSession, listing: DataFrame, converter, out_dir: str,
                          mounts: dict[str, str] | None = None,
                          src_root: str = cv.SOURCE_ROOT, dst_root: str = cv.OUTPUT_ROOT,
                          partitions: int | None = None) -> DataFrame:
    """The whole conversion job.

    Lists the Word sources, plans mirrored destinations, skips those whose
    PDF exists (in ``listing`` or among the files now under ``dst_root``) and
    duplicates, converts the rest in parallel on executors, and writes
    ``conversion_decisions``, ``conversion_status`` and
    ``conversion_summary`` below ``out_dir``.  A rerun after a stop skips
    everything already converted.  Returns the status table.
    """
    plan = cv.plan_conversions(cv.list_documents(listing, src_root), dst_root)
    existing = listing.select("path").unionByName(
        list_files(spark, dst_root, mounts).select("path"))
    save_table(cv.pending_conversions(plan, existing), out_dir, "conversion_decisions")
    decisions = load_saved(spark, out_dir, "conversion_decisions")
    save_table(cv.convert_pending(decisions, converter, mounts, partitions), out_dir,
               "conversion_status")
    status = load_saved(spark, out_dir, "conversion_status")
    save_table(cv.run_summary(status), out_dir, "conversion_summary")
    return status
