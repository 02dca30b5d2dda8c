"""One vector space for texts and pictures, learned from captioned pictures.

A text's vector holds its hashed words and word pairs, so word order counts.  A
picture is described by the colour of its edge, the colour of what stands out
from it and the spectrum of that figure's outline, which doesn't depend on where
the figure lies.  A ridge regression maps descriptions to the vectors of the
captions, so a picture lands near the texts that pictures like it carry.

Fitting takes one pass: every task adds up its products of descriptions and
vectors, two matrices of fixed size, and only those are merged.

A captioned picture must not be found by its own caption.  Its vector is
therefore the one that a regression without it would give, which follows exactly
from the fitted one and the picture's leverage.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.functions.text import normalize_whitespace
from pagewright.functions.vectors import DIMENSION
from pagewright.operators import search
from pagewright.operators.embedding import ROWS_AT_ONCE, text_embedding, vector_column
from pagewright.sources.tables import materialize

SIDE = 32
_BINS = 4
_WAVES = 6
#: Numbers that describe a picture: two colours, a spectrum and a constant.
FEATURES = 2 * _BINS ** 3 + _WAVES * (2 * _WAVES - 1) + 1
RIDGE = 0.3

_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def caption_text(caption: Column | str) -> Column:
    """A caption in lower case with single spaces; null when blank."""
    text = normalize_whitespace(F.lower(caption))
    return F.when(text != "", text)


def decode_png(data: bytes) -> np.ndarray | None:
    """Red, green and blue of an 8-bit PNG without palette or interlacing, from
    0 to 1; null for anything else."""
    try:
        width, height, depth, kind, _, _, interlaced = struct.unpack(">IIBBBBB", data[16:29])
        if data[:8] != b"\x89PNG\r\n\x1a\n" or depth != 8 or kind not in _CHANNELS or interlaced:
            return None
        at, parts = 8, []
        while at < len(data):
            size, name = struct.unpack(">I4s", data[at: at + 8])
            parts += [data[at + 8: at + 8 + size]] if name == b"IDAT" else []
            at += size + 12
        n = _CHANNELS[kind]
        rows = np.frombuffer(zlib.decompress(b"".join(parts)), np.uint8).reshape(height, 1 + width * n)
    except (struct.error, zlib.error, ValueError):
        return None
    pixels, above = np.zeros((height, width, n), np.uint8), np.zeros((width, n), np.int64)
    for y in range(height):
        rule, line = rows[y, 0], rows[y, 1:].reshape(width, n).astype(np.int64)
        if rule == 1:
            line = np.cumsum(line, axis=0)
        elif rule == 2:
            line = line + above
        elif rule > 2:
            left = corner = np.zeros(n, np.int64)
            for x in range(width):
                if rule == 3:
                    guess = (left + above[x]) // 2
                else:
                    far = [np.abs(above[x] - corner), np.abs(left - corner), np.abs(left + above[x] - 2 * corner)]
                    guess = np.choose(np.argmin(far, axis=0), [left, above[x], corner])
                left, corner = (line[x] + guess) % 256, above[x]
                line[x] = left
        above = line % 256
        pixels[y] = above
    return np.broadcast_to(pixels[:, :, : n - (n % 2 == 0)] / 255, (height, width, 3))


def _colour(rgb: np.ndarray) -> np.ndarray:
    """A colour as weights of the cells around it in a coarse colour cube."""
    at = rgb * (_BINS - 1)
    weights = np.maximum(0, 1 - np.abs(at[:, None] - np.arange(_BINS)))
    return np.einsum("i,j,k->ijk", *weights).ravel()


def describe_picture(data: bytes | None) -> np.ndarray | None:
    """``FEATURES`` numbers for a picture, null when it can't be decoded."""
    pixels = decode_png(data) if data else None
    if pixels is None or not pixels.size:
        return None
    height, width, _ = pixels.shape
    pixels = pixels[np.arange(SIDE) * height // SIDE][:, np.arange(SIDE) * width // SIDE]
    edge = np.median(np.concatenate([pixels[0], pixels[-1], pixels[:, 0], pixels[:, -1]]), axis=0)
    figure = np.abs(pixels - edge).sum(axis=2) > 0.2
    colour = np.median(pixels[figure], axis=0) if figure.any() else edge
    waves = np.roll(np.abs(np.fft.fft2(figure)), _WAVES - 1, axis=1)[:_WAVES, : 2 * _WAVES - 1]
    return np.concatenate([_colour(edge), _colour(colour), waves.ravel() / max(1.0, np.linalg.norm(waves)), [1.0]])


def describe_text(text: str | None, dim: int = DIMENSION) -> np.ndarray | None:
    """The words and neighbouring pairs of a text, its ends included, hashed
    into a vector of length one; null without words."""
    words = text.lower().split() if text else []
    if not words:
        return None
    ends = ["", *words, ""]
    places = [zlib.crc32(t.encode()) for t in [*words, *map("\n".join, zip(ends, ends[1:]))]]
    vector = np.bincount([p % dim for p in places], [1 - 2 * (p >> 31) for p in places], dim)
    size = np.linalg.norm(vector)
    return vector / size if size else None


@dataclass
class JointSpace:
    """A fitted space, usable as the encoder of the index jobs."""

    weights: np.ndarray
    inverse: np.ndarray

    def text_vectors(self, texts: pd.Series) -> list:
        return [describe_text(t, self.weights.shape[1]) for t in texts]

    def image_vectors(self, blobs: pd.Series) -> list:
        return [None if d is None else d @ self.weights for d in map(describe_picture, blobs)]

    def unseen_vector(self, data: bytes | None, caption: str | None) -> np.ndarray | None:
        """A picture's vector by all captioned pictures but itself."""
        own, taught = describe_picture(data), describe_text(caption, self.weights.shape[1])
        if own is None or taught is None:
            return None if own is None else own @ self.weights
        leverage = own @ self.inverse @ own
        return (own @ self.weights - leverage * taught) / (1 - leverage)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``b`` divided from the left by the positive definite ``a``, by elimination.
    It is small, and the matrix library's threads, which compete with those of a
    local Spark session, can take minutes over it."""
    both = np.concatenate([a, b], axis=1)
    for i in range(len(a)):
        both[i] /= both[i, i]
        others = both[:, i].copy()
        others[i] = 0
        both -= others[:, None] * both[i]
    return both[:, len(a):]


def fit_joint_space(pictures: DataFrame, dim: int = DIMENSION, ridge: float = RIDGE) -> JointSpace:
    """Learn from ``(image_bytes, caption)``; rows without either teach nothing."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + dim))
        for part in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            pairs = [(describe_picture(b), describe_text(t, dim)) for b, t in zip(*(c.to_pylist() for c in part.columns))]
            pairs = [p for p in pairs if p[0] is not None and p[1] is not None]
            if pairs:
                x, y = map(np.stack, zip(*pairs))
                total += x.T @ np.concatenate([x, y], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = pictures.select("image_bytes", "caption").mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    total = sums.treeReduce(np.add).reshape(FEATURES, FEATURES + dim) if sums.getNumPartitions() else np.zeros((FEATURES, FEATURES + dim))
    one = np.eye(FEATURES)
    solved = _solve(total[:, :FEATURES] + ridge * one, np.concatenate([total[:, FEATURES:], one], axis=1))
    return JointSpace(solved[:, :dim], solved[:, dim:])


def picture_search(pictures: DataFrame, k: int = 5) -> DataFrame:
    """``(caption, rank, picture_id, score)``: for every distinct caption the ``k``
    pictures whose vectors have the highest cosine similarity to it, whether they
    have a caption or not.  A picture's own caption has no part in its vector.
    Pictures that can't be decoded are never found."""
    pictures = pictures.select("picture_id", caption_text("caption").alias("caption"), "image_bytes")
    space = fit_joint_space(pictures)

    def unseen_vectors(rows: pd.Series) -> list:
        return [space.unseen_vector(r["image_bytes"], r["caption"]) for r in rows]

    captions = pictures.where("caption IS NOT NULL").select("caption").distinct().withColumn("query_id", F.xxhash64("caption"))
    index = pictures.select(F.col("picture_id").alias("content_id"), vector_column(unseen_vectors, F.struct("image_bytes", "caption")).alias("content_embedding"))
    queries = captions.select("query_id", text_embedding("caption", space).alias("query_embedding"))
    # Written once, since the search looks at every vector several times.
    spark = pictures.sparkSession
    found = search.vector_search(materialize(index, spark, "picture_vectors"), materialize(queries, spark, "caption_vectors"), k)
    return found.join(captions, "query_id").select("caption", "rank", F.col("content_id").alias("picture_id"), "score")
