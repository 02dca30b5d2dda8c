"""Text, pictures and index items of Word documents (Office Open XML).

Spark spreads the files over tasks; a small parser reads one package at a time
and keeps its pictures as they are stored.  A file that is empty, cut off or no
Word document becomes a row with an error.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.ids import sha256_hex, stable_id
from pagewright.functions.paths import file_name
from pagewright.operators.documents import INDEX_CHUNK, chunk_text

_WORD = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_PICTURE = "{http://schemas.openxmlformats.org/drawingml/2006/main}blip"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}embed"

PICTURE_ROOT = "abfss://indeximages@docstore01.dfs.example.net/word/"


def parse_word_file(data: bytes) -> tuple[str, list[bytes]]:
    """The paragraphs of a document, one a line, and the pictures placed in it,
    both in reading order."""
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        body = ElementTree.fromstring(package.read("word/document.xml"))
        targets = {}
        if "word/_rels/document.xml.rels" in package.namelist():
            links = ElementTree.fromstring(package.read("word/_rels/document.xml.rels"))
            targets = {x.get("Id"): posixpath.join("/word", x.get("Target")).lstrip("/")
                       for x in links if x.get("TargetMode") != "External"}
        paragraphs, pictures = [], []
        for node in body.iter():
            if node.tag == _WORD + "p":
                paragraphs.append([])
            elif node.tag == _WORD + "t" and paragraphs:
                paragraphs[-1].append(node.text or "")
            elif node.tag in (_WORD + "tab", _WORD + "br", _WORD + "cr") and paragraphs:
                paragraphs[-1].append(" ")
            elif node.tag == _PICTURE and node.get(_LINK) in targets:
                pictures.append(package.read(targets[node.get(_LINK)]))
    return "\n".join(map("".join, paragraphs)), pictures


def extract_word_files(files: DataFrame, root: str = "") -> DataFrame:
    """``(doc_id, path, document_title, text, pictures, error)`` of the Word
    files (``.doc`` and ``.docx`` in any case) below ``root``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for data in batch.pop("content"):
                try:
                    found.append((*parse_word_file(data or b""), None))
                except Exception as problem:  # whatever is wrong with one file, the others go on
                    found.append((None, None, f"{type(problem).__name__}: {problem}"))
            yield batch.assign(**dict(zip(("text", "pictures", "error"), map(list, zip(*found)))))

    named = files.where(F.col("path").startswith(root) & F.lower("path").rlike(r"\.docx?\z")).select(
        sha256_hex("path").alias("doc_id"), "path", file_name("path").alias("document_title"), "content")
    return named.mapInPandas(run, "doc_id string, path string, document_title string, text string, "
                                  "pictures array<binary>, error string")


def picture_files(documents: DataFrame, root: str = PICTURE_ROOT) -> DataFrame:
    """``(doc_id, document_title, ordinal, picture, picture_path)``: every
    picture and where it is stored."""
    return documents.select("doc_id", "document_title", F.posexplode("pictures").alias("ordinal", "picture")).withColumn(
        "picture_path", F.concat(F.lit(root), "doc_id", F.lit("/"), F.col("ordinal").cast("string")))


def index_items(documents: DataFrame) -> DataFrame:
    """Text chunks and pictures of extracted documents as items to index."""
    chunks = chunk_text(documents, "text", *INDEX_CHUNK, keep=["doc_id", "document_title"]).select(
        "doc_id", F.lit("text").alias("item_type"), F.col("chunk_index").alias("ordinal"), "document_title",
        F.col("content").alias("content_text"), F.lit(None).cast("string").alias("image_sha256"))
    pictures = picture_files(documents).select(
        "doc_id", F.lit("image").alias("item_type"), "ordinal", "document_title",
        F.lit(None).cast("string").alias("content_text"), sha256_hex("picture").alias("image_sha256"))
    return chunks.unionByName(pictures).select(stable_id("doc_id", "item_type", "ordinal").alias("content_id"), "*")
