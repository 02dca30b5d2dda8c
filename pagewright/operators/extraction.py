"""Images of documents: embedded pictures and one render per page.

The job is a ``mapInArrow`` over the catalogue: each task hands the bytes
of one document at a time to a backend and yields one row per image, so
memory holds one document, not a batch of renders.  Rows have the decoder
layout (``path, page_num, image_kind, image_index, xref, ext, image_bytes,
width, height``) that ``describe_images`` names and identifies.  A document
the backend cannot read yields no rows here; its error is reported by
``extraction_errors``.

Backends:

* ``PdfBackend`` -- PDF files through PyMuPDF (imported on the executors
  when first used; not installed in every environment).
* ``TextPageBackend`` -- the plain-text document form (UTF-8 pages separated
  by form feed): no embedded pictures, and a page render drawn as greeked
  text, each visible character a grey cell of a monospace grid on a white
  page.  It needs nothing but NumPy and zlib.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RAW_IMAGE_SCHEMA = ("path string, page_num int, image_kind string, image_index int, xref bigint, "
                    "ext string, image_bytes binary, width int, height int")

# Page renders are letter-sized pages at this resolution.
DEFAULT_DPI = 150


def png_gray(pixels: np.ndarray, filtered: bool = False) -> bytes:
    """8-bit greyscale PNG of a 2-D uint8 array (no alpha).  With
    ``filtered`` the array already starts every row with its filter byte."""
    h, w = pixels.shape[0], pixels.shape[1] - (1 if filtered else 0)

    def chunk(kind: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    if not filtered:
        pixels = np.hstack([np.zeros((h, 1), np.uint8), pixels.astype(np.uint8)])
    raw = np.ascontiguousarray(pixels, dtype=np.uint8).tobytes()
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw, 1)) + chunk(b"IEND", b""))


class TextPageBackend:
    """Renders of the pages of a plain-text document (see module docs)."""

    def __init__(self, dpi: int = DEFAULT_DPI):
        self.dpi = dpi
        self.width, self.height = int(8.5 * dpi), int(11 * dpi)
        self.margin = dpi
        self.cell_w, self.cell_h = max(2, dpi * 7 // 150), max(4, dpi * 14 // 150)
        self.cols = (self.width - 2 * self.margin) // self.cell_w
        self.rows = (self.height - 2 * self.margin) // self.cell_h

    def layout(self, text: str) -> np.ndarray:
        """Boolean grid (rows x cols) of the cells holding a visible
        character; lines wrap at the page width and overflow is cut at the
        bottom margin, as on paper."""
        grid = np.zeros((self.rows, self.cols), dtype=bool)
        r = 0
        for line in text.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            pieces = [line[i:i + self.cols] for i in range(0, max(len(line), 1), self.cols)]
            for piece in pieces:
                if r >= self.rows:
                    return grid
                grid[r, :len(piece)] = [not ch.isspace() for ch in piece]
                r += 1
        return grid

    def render(self, text: str) -> bytes:
        # Column 0 of each row is the PNG filter byte (0, none).
        page = np.full((self.height, self.width + 1), 255, dtype=np.uint8)
        page[:, 0] = 0
        grid = self.layout(text)
        top, left = self.margin, self.margin + 1
        ink_rows = range(self.cell_h // 4, self.cell_h - self.cell_h // 6)
        ink_cols = np.repeat(grid, self.cell_w, axis=1)
        ink_cols[:, (np.arange(ink_cols.shape[1]) % self.cell_w) >= max(1, self.cell_w - 2)] = False
        band = np.where(ink_cols, np.uint8(96), np.uint8(255))
        for dy in ink_rows:
            page[top + dy: top + self.rows * self.cell_h: self.cell_h,
                 left: left + band.shape[1]] = band
        return png_gray(page, filtered=True)

    def pages(self, data: bytes) -> list[str]:
        """Page texts: the UTF-8 text split at form feeds."""
        return data.decode("utf-8").split("\f")

    def images(self, data: bytes) -> Iterator[tuple]:
        text = data.decode("utf-8")
        for page_num, page in enumerate(text.split("\f")):
            yield (page_num, "page_render", None, None, "png", self.render(page),
                   self.width, self.height)


class PdfBackend:
    """Embedded pictures and renders of PDF pages through PyMuPDF."""

    def __init__(self, dpi: int = DEFAULT_DPI, max_size: int | None = None):
        self.dpi, self.max_size = dpi, max_size

    def pages(self, data: bytes) -> list[str]:
        """Text of every page, in order (a page without text gives '')."""
        import fitz

        with fitz.open(stream=data, filetype="pdf") as doc:
            return [page.get_text() for page in doc]

    def images(self, data: bytes) -> Iterator[tuple]:
        import fitz

        doc = fitz.open(stream=data, filetype="pdf")
        try:
            for page_num, page in enumerate(doc):
                for index, info in enumerate(page.get_images(full=True)):
                    xref = info[0]
                    img = doc.extract_image(xref)
                    yield (page_num, "embedded", index, xref, img.get("ext"), img.get("image"),
                           img.get("width"), img.get("height"))
                pix = page.get_pixmap(dpi=self.dpi, alpha=False)
                if self.max_size and max(pix.width, pix.height) > self.max_size:
                    scale = self.max_size / max(pix.width, pix.height)
                    pix = page.get_pixmap(matrix=fitz.Matrix(scale * self.dpi / 72,
                                                             scale * self.dpi / 72), alpha=False)
                yield (page_num, "page_render", None, None, "png", pix.tobytes("png"),
                       pix.width, pix.height)
        finally:
            doc.close()


def extract_images(docs: DataFrame, backend) -> DataFrame:
    """One row per image the backend finds in each document's ``content``
    (documents it cannot read give none)."""
    names = ["path", "page_num", "image_kind", "image_index", "xref", "ext", "image_bytes",
             "width", "height"]
    types = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.string(),
             pa.binary(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                data = contents[i].as_py()
                rows = []
                try:
                    if data:
                        rows = [(path, *img) for img in backend.images(data)]
                except Exception:
                    rows = []
                if rows:
                    cols = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(cols, types)], names=names)

    return docs.select("path", "content").mapInArrow(run, RAW_IMAGE_SCHEMA)


PAGE_SCHEMA = "doc_id string, page_num int, page_text_raw string, page_text_len int, error string"


def extract_page_text(docs: DataFrame, backend) -> DataFrame:
    """Pages of each document decoded by ``backend``: one row per page with
    null ``error``, or one row with null page fields and the error message
    for a document the backend cannot read.  Empty files give no rows.
    ``docs`` needs ``doc_id`` and ``content``; each task holds one document's
    pages at a time.  (The plain-text form has a native equivalent,
    ``operators.documents.extract_pages``, that needs no Python.)"""
    names = ["doc_id", "page_num", "page_text_raw", "page_text_len", "error"]
    types = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            contents = batch.column("content")
            for i, doc_id in enumerate(ids):
                data = contents[i].as_py()
                if not data:
                    continue
                try:
                    texts = backend.pages(data)
                    rows = [(doc_id, n, t, len(t), None) for n, t in enumerate(texts)]
                except Exception as exc:
                    rows = [(doc_id, None, None, None, f"{type(exc).__name__}: {exc}")]
                if rows:
                    cols = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(cols, types)], names=names)

    return docs.select("doc_id", "content").mapInArrow(run, PAGE_SCHEMA)


def render_text_pages(pages: DataFrame, backend: TextPageBackend | None = None) -> DataFrame:
    """Page renders of plain-text documents, one task input row per page.

    ``pages`` has ``path``, ``page_num`` and ``page_text_raw`` (as from
    ``operators.documents.extract_pages``).  Rendering page rows rather
    than whole documents keeps a document with very many pages from
    becoming one long task: pages of one document spread over all tasks.
    """
    backend = backend or TextPageBackend()
    names = ["path", "page_num", "image_kind", "image_index", "xref", "ext", "image_bytes",
             "width", "height"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            texts = batch.column("page_text_raw").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("path"), batch.column("page_num").cast(pa.int32()),
                pa.array(["page_render"] * n, pa.string()), pa.nulls(n, pa.int32()),
                pa.nulls(n, pa.int64()), pa.array(["png"] * n, pa.string()),
                pa.array([backend.render(t) for t in texts], pa.binary()),
                pa.array([backend.width] * n, pa.int32()),
                pa.array([backend.height] * n, pa.int32()),
            ], names=names)

    return pages.select("path", "page_num", "page_text_raw").mapInArrow(run, RAW_IMAGE_SCHEMA)
