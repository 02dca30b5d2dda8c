"""Vectorised scans of UTF-8 text inside Arrow batches.

The scanners find words and lines and hash them with NumPy over the raw bytes
of many documents at once, so no Python object is made per word.  Word
characters and separators are given as byte classes: every separator used here
is ASCII, and ASCII bytes never occur inside a longer UTF-8 character.

A hash of a byte range is read off prefix sums of ``value[byte] * P**position``
(modulo 2**64) and then mixed, so any range costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
#: Two independent hashes of a byte.
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**64 - 1, (2, 256), dtype=np.uint64)

_ascii = np.arange(256)
LOWER = np.where((_ascii >= 65) & (_ascii <= 90), _ascii + 32, _ascii).astype(np.uint8)
SPACE = (_ascii == 32) | ((_ascii >= 9) & (_ascii <= 13))
#: Everything but white space.
VISIBLE = ~SPACE
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = ((_ascii >= 48) & (_ascii <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_ascii >= 128)


class _Powers:
    """Powers of P and of its inverse, grown to the longest piece seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, PIECE_BYTES + 1)
            for name, base in (("up", _P), ("down", _P_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Spans:
    """Byte ranges in document order; those of document ``i`` are
    ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class Piece:
    """Consecutive documents of a batch: ``rows`` ``first:last``, their bytes
    and the offsets of each document in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int) -> None:
        self.data, self.offsets, self.first = data, offsets, first
        self.last = first + len(offsets) - 1
        self.rows: pa.RecordBatch | None = None  # the documents' other columns

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _edges(self, inside: np.ndarray) -> Spans:
        """Maximal runs of true bytes that don't cross documents."""
        filled = np.diff(self.offsets) > 0
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        start[heads] = inside[heads]
        end[tails] = inside[tails]
        starts = np.flatnonzero(start)
        return Spans(starts, np.flatnonzero(end) + 1, np.searchsorted(starts, self.offsets))

    def words(self, letters: np.ndarray = VISIBLE) -> Spans:
        return self._edges(letters[self.data])

    def lines(self) -> Spans:
        """Lines split at LF; an empty document has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        docs = np.searchsorted(self.offsets, breaks, side="right") - 1
        counts = np.bincount(docs, minlength=len(self)) + 1
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts = np.empty(bounds[-1], np.int64)
        ends = np.empty(bounds[-1], np.int64)
        inner = np.ones(bounds[-1], bool)
        inner[bounds[:-1]] = False
        starts[bounds[:-1]] = self.offsets[:-1]
        starts[inner] = breaks + 1
        inner[:] = True
        inner[bounds[1:] - 1] = False
        ends[bounds[1:] - 1] = self.offsets[1:]
        ends[inner] = breaks
        return Spans(starts, ends, bounds)

    def hasher(self, lower: bool = True, kind: int = 0):
        """A function hashing byte ranges, with A-Z lowered when asked; the
        two ``kind``s are independent."""
        up, down = _powers.upto(len(self.data))
        values = _BYTE_VALUES[kind][LOWER] if lower else _BYTE_VALUES[kind]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[: len(self.data)], out=sums[1:])
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])

    def counter(self, kind: np.ndarray):
        """A function counting the bytes of a class within ranges."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(kind[self.data], out=sums[1:])
        return lambda starts, ends: sums[ends] - sums[starts]

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


#: Bytes that begin a character: counting them counts code points.
CHARACTER = (_ascii & 0xC0) != 0x80


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``size`` bytes; a longer document
    is a piece of its own.  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield Piece(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], first)
        first = last


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a document, and
    the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k: n + k]
    counts = np.diff(bounds)
    limit = np.repeat(bounds[1:], counts)[:n]
    first = np.flatnonzero(np.arange(n) + size <= limit)
    return mix(total[first]), first


def short_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For documents with fewer than ``size`` words, but some: their index and
    one hash of the whole sequence."""
    counts = np.diff(bounds)
    docs = np.flatnonzero((counts > 0) & (counts < size))
    total = np.zeros(len(docs), np.uint64)
    for k in range(size - 1):
        live = counts[docs] > k
        total[live] = total[live] * np.uint64(0xD6E8FEB86659FD93) + words[bounds[docs[live]] + k]
    return docs, mix(total + counts[docs].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
