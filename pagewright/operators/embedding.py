"""Vectors for text chunks, query strings and images.

The model is pluggable: an encoder is any picklable object with
``text_vectors(pd.Series[str]) -> list[np.ndarray]`` and
``image_vectors(pd.Series[bytes]) -> list[np.ndarray]``, called on some
hundred values at a time inside an Arrow UDF, so a hosted or local multimodal
model slots in without changing the jobs.  Vectors take far more room than most
texts, so a task never holds those of a whole Arrow batch.

``HashingEncoder`` is the built-in encoder: signed feature hashing
(Weinberger et al. 2009) of word terms for text and of byte trigrams for
images, L2-normalised.  It is deterministic and needs no model, which makes
indexes reproducible in tests; it is lexical, not semantic, and its text and
image vectors share a dimension but not a meaning.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from pagewright.functions.vectors import DIMENSION

_TERM = re.compile(r"[a-z0-9]+")

#: Values that are turned into vectors at a time.
ROWS_AT_ONCE = 256


class HashingEncoder:
    """Signed feature hashing into ``dim`` floats (see module docstring)."""

    def __init__(self, dim: int = DIMENSION):
        self.dim = dim

    def _finish(self, v: np.ndarray) -> np.ndarray:
        norm = np.linalg.norm(v)
        return (v / norm if norm > 0 else v).astype(np.float32)

    def text_vector(self, text: str | None) -> np.ndarray:
        terms = _TERM.findall(text.lower()) if text else []
        if not terms:
            return self._finish(np.zeros(self.dim))
        h = np.fromiter((zlib.crc32(t.encode()) for t in terms), dtype=np.uint64, count=len(terms))
        sign = np.where(h & np.uint64(0x80000000), -1.0, 1.0)
        idx = (h % np.uint64(self.dim)).astype(np.int64)
        return self._finish(np.bincount(idx, weights=sign, minlength=self.dim))

    def image_vector(self, data: bytes | None) -> np.ndarray | None:
        if data is None:
            return None
        b = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
        if len(b) < 3:
            return self._finish(np.zeros(self.dim))
        grams = (b[:-2] << np.uint64(16)) | (b[1:-1] << np.uint64(8)) | b[2:]
        h = (grams * np.uint64(2654435761)) & np.uint64(0xFFFFFFFF)
        idx = (h % np.uint64(self.dim)).astype(np.int64)
        sign = np.where(h & np.uint64(0x80000000), -1.0, 1.0)
        return self._finish(np.bincount(idx, weights=sign, minlength=self.dim))

    def text_vectors(self, texts: pd.Series) -> list:
        return [self.text_vector(t) for t in texts]

    def image_vectors(self, blobs: pd.Series) -> list:
        return [self.image_vector(b) for b in blobs]


def vector_column(encode: Callable[[pd.Series], list], col: Column | str) -> Column:
    """Column of ``array<float>`` vectors that ``encode`` makes of ``col``."""

    @F.arrow_udf(ArrayType(FloatType()))
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                vectors = encode(batch.slice(at, ROWS_AT_ONCE).to_pandas())
                yield pa.array(vectors, pa.list_(pa.float32()), from_pandas=True)

    return embed(F.col(col) if isinstance(col, str) else col)


def text_embedding(col: Column | str, encoder=None) -> Column:
    """Column of ``array<float>`` vectors of a text column."""
    return vector_column((encoder or HashingEncoder()).text_vectors, col)


def image_embedding(col: Column | str, encoder=None) -> Column:
    """Column of ``array<float>`` vectors of an image-bytes column; null
    bytes give a null vector."""
    return vector_column((encoder or HashingEncoder()).image_vectors, col)
