"""Document layers: files -> catalogue -> pages and images -> chunks and items.

Bronze, silver and gold tables of a PDF container, built from native
expressions.  Readable documents are UTF-8 text whose pages are separated by
form feed (U+000C), so page extraction is a validity check, a split and a
``posexplode``: no Python worker and no shuffle.  The only joins attach the
one-row-per-file catalogue to images; the catalogue carries no bytes and is
broadcast only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.functions.ids import item_id, sha256_hex, stable_id
from pagewright.functions.paths import file_extension, file_name, pad4, storage_url
from pagewright.functions.text import collapse_java_whitespace, normalize_whitespace
from pagewright.operators.common import bounded_broadcast
from pagewright.sources.tables import materialize

# Form feed separates the pages of a readable document.
PAGE_BREAK = "\f"

# Chunk windows: (max_len, overlap) of the gold text chunks and of the index.
GOLD_CHUNK = (1200, 150)
INDEX_CHUNK = (2000, 200)

# Where silver images are exported and where images are uploaded.
IMAGE_ROOT = "abfss://images@docstore01.dfs.example.net/"
UPLOAD_ROOT = "abfss://uploads@docstore01.dfs.example.net/"
UPLOAD_PREFIX = "pdf_extracted_images/"


def catalog_documents(files: DataFrame, suffix: str = ".pdf", with_content: bool = False) -> DataFrame:
    """Files whose path ends in ``suffix`` (case-sensitive, like a file glob),
    with ``file_name`` and ``doc_id`` = SHA-256 of the path.

    The path, not the bytes, identifies a document, so byte-identical copies
    get different ids.  ``content`` is carried only on request, so a listing
    never reads the bytes.
    """
    cols = [
        "path", file_name("path").alias("file_name"), "modification_time", "length",
        sha256_hex("path").alias("doc_id"),
    ]
    if with_content:
        cols.append("content")
    return files.where(F.col("path").endswith(suffix)).select(*cols)


def _decoded(content: Column) -> Column:
    return content.cast("string")


def readable(content: Column | str = "content") -> Column:
    """True when the bytes are non-empty valid UTF-8."""
    c = F.col(content) if isinstance(content, str) else content
    return (F.octet_length(c) > 0) & F.is_valid_utf8(_decoded(c))


def unreadable(content: Column | str = "content") -> Column:
    """True when the bytes are non-empty but not valid UTF-8; empty files
    are not errors, they simply have no pages."""
    c = F.col(content) if isinstance(content, str) else content
    return (F.octet_length(c) > 0) & ~F.is_valid_utf8(_decoded(c))


def extract_pages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per page of each readable document: ``keep`` columns (default
    ``doc_id``), ``page_num`` from 0, ``page_text_raw`` and ``page_text_len``
    in code points.  A trailing form feed adds an empty last page; blank pages
    keep their rows."""
    keep = keep or ["doc_id"]
    pages = F.split(_decoded(F.col("content")), PAGE_BREAK, -1)
    return (
        docs.where(readable("content"))
        .select(*keep, F.posexplode(pages).alias("page_num", "page_text_raw"))
        .select(*keep, F.col("page_num").cast("int").alias("page_num"), "page_text_raw",
                F.length("page_text_raw").cast("int").alias("page_text_len"))
    )


def extraction_errors(docs: DataFrame) -> DataFrame:
    """One row per document whose non-empty bytes are not valid UTF-8."""
    return docs.where(unreadable("content")).select(
        "doc_id", "path", F.lit("not a readable document: content is not valid UTF-8").alias("error"))


def whole_document_text(docs: DataFrame) -> DataFrame:
    """Full text of each readable document: pages joined with LF in order.

    Joining the form-feed pieces with LF is replacing each form feed by LF,
    so the whole text is one native rewrite of the decoded bytes.
    """
    text = _decoded(F.col("content"))
    return docs.where(readable("content")).select(
        "doc_id",
        (F.size(F.split(text, PAGE_BREAK, -1))).cast("int").alias("pages"),
        F.length(text).cast("bigint").alias("text_len"),
        F.translate(text, PAGE_BREAK, "\n").alias("text"),
    )


def chunk_text(df: DataFrame, text_col: str, max_len: int, overlap: int,
               keep: list[str]) -> DataFrame:
    """Overlapping character windows of whitespace-normalised text.

    For ``n`` code points and ``step = max_len - overlap`` there are
    ``max(1, ceil((n - overlap) / step))`` chunks; chunk ``i`` is
    ``trim(substr(text, i * step + 1, max_len))``.  Null or blank text gives
    none.  Normalised text has single spaces only, so with ``max_len >= 2`` no
    window is blank and numbering needs no second pass.

    One regular expression cuts all windows in a single pass: it consumes
    ``step`` characters at a time and captures ``max_len`` ahead.  Taking each
    window by its position would read the text from its start every time.
    """
    if not 0 <= overlap < max_len or max_len < 2:
        raise ValueError("need 0 <= overlap < max_len and max_len >= 2")
    step = max_len - overlap
    norm = df.select(*keep, normalize_whitespace(text_col).alias("_t")).where(F.length("_t") > 0)
    n_chunks = F.greatest(F.lit(1), F.ceil((F.length("_t") - overlap) / F.lit(step)).cast("int"))
    windows = F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{1,{max_len}}})).{{1,{step}}}"), F.lit(1))
    return norm.select(
        *keep, F.posexplode(F.slice(windows, F.lit(1), n_chunks)).alias("chunk_index", "_w")
    ).select(*keep, "chunk_index", F.trim("_w").alias("content"))


def enrich_pages(pages: DataFrame) -> DataFrame:
    """Silver pages: ``pdf_url`` and ``page_text_clean`` (runs of space, tab,
    LF, VT, FF and CR collapsed; other whitespace kept).  ``pages`` carries
    its document's ``path`` and ``file_name``."""
    return pages.select(
        "doc_id", "page_num", "page_text_len", "path", "file_name",
        storage_url("path").alias("pdf_url"),
        collapse_java_whitespace("page_text_raw").alias("page_text_clean"),
        "page_text_raw",
    )


def attach_catalog(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of pages (or any rows keyed by ``doc_id``) with the
    catalogue's path and file name; rows without a document keep nulls."""
    meta = bounded_broadcast(catalog.select("doc_id", "path", "file_name"))
    return pages.join(meta, "doc_id", "left")


def text_chunks(silver_pages: DataFrame, max_len: int = GOLD_CHUNK[0],
                overlap: int = GOLD_CHUNK[1]) -> DataFrame:
    """Gold text chunks of each page with lineage and item id
    ``sha256(doc_id||page_num||text||chunk_index)``."""
    chunks = chunk_text(silver_pages, "page_text_raw", max_len, overlap,
                        ["doc_id", "page_num", "file_name", "pdf_url"])
    return chunks.select(
        item_id("doc_id", "page_num", F.lit("text"), "chunk_index").alias("id"),
        "doc_id", "page_num", "file_name", "pdf_url", "chunk_index", "content",
    )


def image_mime(ext: Column) -> Column:
    return (F.when(ext == "png", "image/png")
            .when(ext.isin("jpg", "jpeg"), "image/jpeg")
            .otherwise("application/octet-stream"))


def describe_images(raw: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Bronze images: name, MIME type, size and id of each decoder image.

    Embedded images are named ``pPPPP_embedded_{index}.{ext}`` and hashed
    with their xref; renders are ``page_PPPP.png``.  Null sizes become 0.
    """
    ext = F.coalesce(F.nullif(F.lower("ext"), F.lit("")), F.lit("bin"))
    embedded = F.col("image_kind") == "embedded"
    p4 = pad4("page_num")
    name = F.when(embedded, F.concat(F.lit("p"), p4, F.lit("_embedded_"),
                                     F.coalesce(F.col("image_index").cast("string"), F.lit("")),
                                     F.lit("."), ext)) \
        .otherwise(F.concat(F.lit("page_"), p4, F.lit(".png")))
    byte_length = F.coalesce(F.octet_length("image_bytes").cast("bigint"), F.lit(0).cast("bigint"))
    doc_id = sha256_hex("path")
    with_name = raw.select(
        "*", doc_id.alias("doc_id"), name.alias("image_name"), byte_length.alias("byte_length"),
        F.when(embedded, image_mime(ext)).otherwise(F.lit("image/png")).alias("image_mime"),
    )
    image_id = F.when(
        embedded,
        stable_id("doc_id", "page_num", F.lit("embedded"), "xref", "image_name", "byte_length"),
    ).otherwise(stable_id("doc_id", "page_num", F.lit("page_render"), "image_name", "byte_length"))
    cols = [
        image_id.alias("image_id"), "doc_id", F.col("page_num").cast("int").alias("page_num"),
        "image_kind", "image_name", "image_mime",
        F.coalesce(F.col("width"), F.lit(0)).cast("int").alias("width"),
        F.coalesce(F.col("height"), F.lit(0)).cast("int").alias("height"),
        "byte_length",
    ]
    if keep_bytes:
        cols.append("image_bytes")
    return with_name.select(*cols)


def silver_image_path(root: str = IMAGE_ROOT) -> Column:
    """Export path of an image: renders at ``{root}{doc_id}/page_PPPP.png``,
    any other image at ``{root}{doc_id}/embedded/pPPPP_{image_id}.{ext}``."""
    p4 = pad4("page_num")
    return F.when(
        F.col("image_kind") == "page_render",
        F.concat(F.lit(root), F.col("doc_id"), F.lit("/page_"), p4, F.lit(".png")),
    ).otherwise(F.concat(
        F.lit(root), F.col("doc_id"), F.lit("/embedded/p"), p4, F.lit("_"), F.col("image_id"),
        F.lit("."), file_extension("image_name", "png")))


def upload_key() -> Column:
    """Key of an image in the upload layout."""
    return F.concat(F.lit(UPLOAD_PREFIX), F.col("doc_id"), F.lit("/"), F.col("image_kind"),
                    F.lit("/"), F.col("image_name"))


def enrich_images(images: DataFrame, catalog: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """Silver images: the document's path (null for orphans), its public URL,
    the export path and the image's public URL.  Extra columns of
    ``images`` (such as the bytes) are carried through."""
    meta = bounded_broadcast(catalog.select("doc_id", "path"))
    joined = images.join(meta, "doc_id", "left")
    path_col = silver_image_path(root)
    return joined.select(
        *images.columns, "path", storage_url("path").alias("pdf_url"),
        path_col.alias("image_abfss_path"), storage_url(path_col).alias("image_url"),
    )


def image_items(silver_images: DataFrame) -> DataFrame:
    """Gold image items: metadata without bytes, item id
    ``sha256(doc_id||page_num||image||image_id)``."""
    return silver_images.select(
        item_id("doc_id", "page_num", F.lit("image"), "image_id").alias("id"),
        "doc_id", "page_num", "image_id", "image_kind", "image_name", "image_mime",
        "image_url", "pdf_url",
    )


def unify_items(chunks: DataFrame, images: DataFrame) -> DataFrame:
    """One table of text and image items (a bag union, no shuffle)."""
    text = chunks.select("id", "doc_id", "page_num", F.lit("text").alias("item_type"), "content",
                         F.lit(None).cast("string").alias("image_url"), "pdf_url")
    image = images.select("id", "doc_id", "page_num", F.lit("image").alias("item_type"),
                          F.lit(None).cast("string").alias("content"), "image_url", "pdf_url")
    return text.unionByName(image)


def orphan_images(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Images whose path is not a catalogued document (anti join on path)."""
    return raw.join(bounded_broadcast(catalog.select("path")), "path", "left_anti").select(
        "path", "page_num", "image_kind", "image_index")


def duplicate_files(catalog_with_content: DataFrame) -> DataFrame:
    """Catalogued non-empty files whose bytes equal another's.

    Group sizes and keepers come from one aggregate over ``(hash, path)``
    (partial aggregation absorbs a hot hash before the shuffle), joined back
    on the hash; no group is ever gathered into one task.
    """
    hashed = catalog_with_content.where(F.col("length") > 0).select(
        sha256_hex("content").alias("content_hash"), "path")
    # Written once, so that the bytes are read and hashed once.
    hashed = materialize(hashed, hashed.sparkSession, "file_hashes")
    groups = hashed.groupBy("content_hash").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.min("path").alias("first_path")
    ).where(F.col("copies") > 1)
    # At run time AQE broadcasts the (small) group table or splits a hot
    # hash's partition of ``hashed``.
    return hashed.join(groups, "content_hash").select(
        "content_hash", "path", "copies", (F.col("path") == F.col("first_path")).alias("keeper"))


def export_summary(raw: DataFrame) -> DataFrame:
    """Images seen, images with bytes and images skipped for null bytes."""
    return raw.agg(
        F.count(F.lit(1)).alias("images"),
        F.count("image_bytes").alias("written"),
        F.count_if(F.col("image_bytes").isNull()).alias("skipped_null_bytes"),
    )


def page_statistics(pages: DataFrame) -> DataFrame:
    """Per document: pages, blank pages (nothing but whitespace), total and
    longest page length in code points -- a check of extraction before
    chunking."""
    blank = F.length(normalize_whitespace("page_text_raw")) == 0
    return pages.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.count_if(blank).cast("int").alias("blank_pages"),
        F.sum("page_text_len").cast("bigint").alias("text_len"),
        F.max("page_text_len").cast("int").alias("longest_page"))
