"""Building and refreshing the text-and-vector index as a table.

Text rows are the whole-document chunks (2000/200) of readable documents;
image rows are the images the decoder found, shaped with a stored-image path
and nested location.  Both carry the parent id, the document title (file
name) and a vector.  Keys are ``stable_id(parent, kind, ordinal)``.  Items
that cannot be embedded are not indexed but written to a failure list, so
one bad item never stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.ids import stable_id
from pagewright.functions.vectors import is_usable
from pagewright.operators import documents as dc
from pagewright.operators.common import bounded_broadcast
from pagewright.operators.embedding import image_embedding, text_embedding
from pagewright.sources.tables import rebalance

# Container of the images the index stores.
INDEX_IMAGE_ROOT = "abfss://indeximages@docstore01.dfs.example.net/"

# Outline of a whole page in normalised coordinates (a render covers it).
FULL_PAGE_POLYGON = '[[{"x":0.0,"y":0.0},{"x":1.0,"y":0.0},{"x":1.0,"y":1.0},{"x":0.0,"y":1.0}]]'

INDEX_COLUMNS = ["content_id", "text_document_id", "image_document_id", "document_title",
                 "content_text", "content_path", "content_embedding", "location_metadata"]


def shape_image_metadata(images: DataFrame, catalog: DataFrame,
                         container: str = INDEX_IMAGE_ROOT) -> DataFrame:
    """Image index rows without vectors: ``content_path`` below the image
    container and ``location_metadata`` (1-based page number; a render's
    polygon is the whole page, an embedded image's position is unknown).
    Images of documents outside the catalogue are not indexed."""
    meta = bounded_broadcast(catalog.select("doc_id", "file_name"))
    joined = images.join(meta, "doc_id")
    polygon = F.when(F.col("image_kind") == "page_render", F.lit(FULL_PAGE_POLYGON))
    return joined.select(
        stable_id("doc_id", F.lit("image"), "image_id").alias("content_id"),
        F.col("doc_id").alias("image_document_id"),
        F.col("file_name").alias("document_title"),
        F.concat(F.lit(container), F.col("doc_id"), F.lit("/"), F.col("image_name")).alias("content_path"),
        F.struct((F.col("page_num") + 1).cast("int").alias("page_number"),
                 polygon.alias("bounding_polygons")).alias("location_metadata"),
        *[c for c in ("image_bytes",) if c in images.columns],
    )


def text_rows(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Text index rows without vectors from ``(doc_id, chunk_index, content)``."""
    meta = bounded_broadcast(catalog.select("doc_id", "file_name"))
    return chunks.join(meta, "doc_id").select(
        stable_id("doc_id", F.lit("text"), "chunk_index").alias("content_id"),
        F.col("doc_id").alias("text_document_id"),
        F.col("file_name").alias("document_title"),
        F.col("content").alias("content_text"))


def embed_text_rows(rows: DataFrame, encoder=None) -> DataFrame:
    return rows.withColumn("content_embedding", text_embedding("content_text", encoder))


def embed_image_rows(rows: DataFrame, encoder=None) -> DataFrame:
    return rows.withColumn("content_embedding", image_embedding("image_bytes", encoder))


def assemble_index(text: DataFrame, images: DataFrame) -> DataFrame:
    """Stack text and image rows into the index schema (missing columns are
    null) and keep the images' bytes beside it, to be stored as files."""
    both = text.unionByName(images, allowMissingColumns=True)
    return both.select(*INDEX_COLUMNS, "image_bytes")


def split_failures(index_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a usable vector, and the others with the reason."""
    ok = is_usable("content_embedding")
    failed = index_rows.where(~ok).select(
        "content_id", F.coalesce("text_document_id", "image_document_id").alias("parent_id"),
        F.lit("no usable vector").alias("error"))
    return index_rows.where(ok), failed


def build_index(files: DataFrame, raw_images: DataFrame, encoder=None) -> DataFrame:
    """Whole indexing plan: text chunks and images of the catalogued
    documents, embedded and projected into index rows with ``image_bytes``."""
    catalog = dc.catalog_documents(files, with_content=True)
    text = dc.whole_document_text(catalog)
    chunks = dc.chunk_text(text, "text", *dc.INDEX_CHUNK, keep=["doc_id"])
    meta = catalog.drop("content")
    spark = files.sparkSession
    # Chunks and images of one large document arrive together; spread them
    # before the embedding model so no task embeds a whole huge document.
    text_part = embed_text_rows(rebalance(spark, text_rows(chunks, meta), "content_id"), encoder)
    images = dc.describe_images(raw_images, keep_bytes=True)
    image_part = embed_image_rows(
        rebalance(spark, shape_image_metadata(images, meta), "content_id"), encoder)
    return assemble_index(text_part, image_part)


def fingerprints(catalog: DataFrame) -> DataFrame:
    """What identifies one version of a document: its modification time
    and length."""
    return catalog.select("doc_id", "modification_time", "length")


def refresh_plan(index: DataFrame, current: DataFrame, recorded: DataFrame | None) -> DataFrame:
    """``(doc_id, action)`` for every parent of the index or the current
    catalogue: ``keep``, ``add`` (new), ``replace`` (changed) or ``delete``
    (removed).  Without recorded fingerprints an indexed document still
    present counts as unchanged."""
    indexed = index.select(F.coalesce("text_document_id", "image_document_id").alias("doc_id")) \
        .where(F.col("doc_id").isNotNull()).distinct().withColumn("_in_index", F.lit(True))
    cur = current.select("doc_id", "modification_time", "length").withColumn("_current", F.lit(True))
    plan = indexed.join(cur, "doc_id", "full")
    if recorded is not None:
        rec = recorded.select("doc_id", F.col("modification_time").alias("_rec_time"),
                              F.col("length").alias("_rec_len"))
        plan = plan.join(rec, "doc_id", "left")
        # An indexed document without a record is re-indexed to be safe.
        changed = (F.col("_rec_time").isNull()
                   | (F.col("_rec_time") != F.col("modification_time"))
                   | (F.col("_rec_len") != F.col("length")))
    else:
        changed = F.lit(False)
    action = (F.when(F.col("_current").isNull(), F.lit("delete"))
              .when(F.col("_in_index").isNull(), F.lit("add"))
              .when(F.coalesce(changed, F.lit(False)), F.lit("replace"))
              .otherwise(F.lit("keep")))
    return plan.select("doc_id", action.alias("action"))


def content_changes(index: DataFrame, files: DataFrame) -> DataFrame:
    """``(doc_id, action, reason, stored_rows)`` for every document that ``index``
    or the catalogued ``files`` hold, from the hashes that index rows keep of
    their document's bytes (``source_sha256``).

    ``keep``: all rows carry the hash of the current bytes.  ``replace``: none of
    them does (``changed``), or a refresh broke off, so that they carry different
    hashes or none (``incomplete``).  ``add``: ``new``.  ``delete``: ``removed``.
    Rows without a parent belong to no document.
    """
    own = F.col("source_sha256")
    stored = (index.select(F.coalesce("text_document_id", "image_document_id").alias("doc_id"), own)
              .where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.count("*").alias("stored_rows"), F.min(own).alias("low"), F.max(own).alias("high"), F.count(own).alias("hashed")))
    current = dc.catalog_documents(files, with_content=True).select("doc_id", F.sha2("content", 256).alias("sha256"))
    both = stored.join(current, "doc_id", "full")
    reason = (F.when(F.col("sha256").isNull(), "removed")
              .when(F.col("stored_rows").isNull(), "new")
              .when((F.col("hashed") < F.col("stored_rows")) | (F.col("low") != F.col("high")), "incomplete")
              .when(F.col("low") != F.col("sha256"), "changed")
              .otherwise("unchanged"))
    action = F.element_at(F.create_map(*map(F.lit, (
        "removed", "delete", "new", "add", "incomplete", "replace", "changed", "replace", "unchanged", "keep"))), reason)
    return both.select("doc_id", action.alias("action"), reason.alias("reason"),
                       F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))


def refresh_index(index: DataFrame, plan: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Index rows of kept documents plus fresh rows of added or replaced
    ones; rows of deleted documents are dropped, rows without a parent kept."""
    gone = plan.where(F.col("action") != "keep").select("doc_id")
    parent = F.coalesce("text_document_id", "image_document_id")
    kept = index.withColumn("doc_id", parent).join(gone, "doc_id", "left_anti").drop("doc_id")
    todo = plan.where(F.col("action").isin("add", "replace")).select("doc_id")
    fresh = new_rows.withColumn("doc_id", parent).join(todo, "doc_id", "left_semi").drop("doc_id")
    return kept.select(*INDEX_COLUMNS).unionByName(fresh.select(*INDEX_COLUMNS))
