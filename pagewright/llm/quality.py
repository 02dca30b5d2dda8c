"""Line-first cleaning: judge every line, drop the failures, then reject
documents that lost too much of their text.

Web text mixes prose with menus, shouting, symbol noise and boilerplate.  A
line is dropped when it

* shouts: at least three exclamation marks and one for every four words,
* is noise: at least three symbols of ``#*$%&|<>`` and one for ten other characters,
* is a menu: at least three words that are only a separator, and a fifth of all,
* repeats: at least eight words, half of them equal to the word before,
* runs on: at least thirty words without any of ``. , ; : ! ?`` or the like
  marks of other scripts,
* is boilerplate: at most twenty words, with one of the given phrases.

A document is rejected when it keeps less than half of its word characters, or
when it fails the base rules: fewer than 20 words, or over 30 % of its words
inside 8-word passages that occur twice or more in it.

Null and empty texts have no words and are rejected; their cleaned text is
empty.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from pagewright.llm.common import annotate
from pagewright.llm.textscan import ALPHANUMERIC, CHARACTER, Piece, VISIBLE, pieces, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STOPS = np.isin(np.arange(256), list(b".,;:!?"))
#: Stops of Greek, Armenian, Hebrew, Arabic, Syriac, Devanagari, Tibetan, Burmese,
#: Ethiopic, Khmer, Mongolian and East Asian texts, full and half width.
OTHER_STOPS = re.compile("[\u037e\u0387\u055b-\u055e\u0589\u05c3\u060c\u061b\u061f\u06d4\u0700-\u070a\u0964\u0965\u0f0d-\u0f11"
                         "\u104a\u104b\u1361-\u1368\u17d4\u17d5\u1802-\u1805\u1808\u1809\u3001\u3002"
                         "\uff01\uff0c\uff0e\uff1a\uff1b\uff1f\uff61\uff64]")
EXCLAMATION = np.arange(256) == ord("!")
SEPARATORS = np.isin(np.arange(256), list(b"|<>/*-#&"))

#: Phrases of page furniture.
BOILERPLATE = (
    "all rights reserved",
    "accept all cookies",
    "click here to subscribe",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of use",
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_bad_lines", "lost_chars")


def _phrase_hashes(phrases: Sequence[str]) -> dict[int, np.ndarray]:
    """Window hashes of the phrases by their number of words."""
    out: dict[int, list] = {}
    for phrase in phrases:
        piece = next(pieces(pa.array([phrase])))
        words = piece.words(ALPHANUMERIC)
        n = len(words.starts)
        if n:
            out.setdefault(n, []).extend(
                windows(piece.hasher()(words.starts, words.ends), words.bounds, n)[0])
    return {n: np.unique(np.array(h, np.uint64)) for n, h in out.items()}


def _per(index: np.ndarray, flags: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(index[flags], minlength=n)


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (owner, hash) pairs occur more than once, and which of them come
    after an equal one."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later = np.zeros(len(order), bool)
    later[1:] = same
    both = later.copy()
    both[:-1] |= same
    again, seen = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order], seen[order] = both, later
    return again, seen


def _scan(piece: Piece, phrases: dict[int, np.ndarray], min_kept: float, with_text: bool) -> dict:
    n = len(piece)
    words, lines = piece.words(VISIBLE), piece.lines()
    exact = piece.hasher(lower=False)
    chars, symbols = piece.counter(CHARACTER), piece.counter(SYMBOLS)
    doc = words.doc
    hashes = exact(words.starts, words.ends)
    size = chars(words.starts, words.ends)

    # Words inside repeated 8-word windows.
    runs, first = windows(hashes, words.bounds, 8)
    again, _ = _repeats(doc[first], runs)
    cover = np.zeros(len(doc) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + 8, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    # Lines and the words in them.
    line = np.searchsorted(lines.starts, words.starts, side="right") - 1
    n_lines = len(lines.starts)
    in_line = np.bincount(line, minlength=n_lines)
    line_chars = np.bincount(line, size, n_lines)
    worded = np.flatnonzero(in_line)
    _, seen = _repeats(lines.doc[worded], exact(lines.starts, lines.ends)[worded])

    line_symbols = symbols(lines.starts, lines.ends)
    shouts = piece.counter(EXCLAMATION)(lines.starts, lines.ends)
    stops = piece.counter(STOPS)(lines.starts, lines.ends)
    marks = _per(line, piece.counter(SEPARATORS)(words.starts, words.ends) == words.ends - words.starts, n_lines)
    echo = np.zeros(len(doc), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    bad = (shouts >= 3) & (4 * shouts >= in_line)
    bad |= (line_symbols >= 3) & (10 * line_symbols >= line_chars - line_symbols)
    bad |= (marks >= 3) & (5 * marks >= in_line)
    bad |= (in_line >= 8) & (2 * _per(line, echo, n_lines) >= in_line)
    for k in np.flatnonzero((in_line >= 30) & (stops == 0) & ~bad):
        bad[k] = not OTHER_STOPS.search(piece.text(lines.starts[k], lines.ends[k]))
    plain = piece.words(ALPHANUMERIC)
    plain_hashes = piece.hasher()(plain.starts, plain.ends)
    for length, wanted in phrases.items():
        found, at = windows(plain_hashes, plain.bounds, length)
        hit = np.isin(found, wanted)
        a = np.searchsorted(lines.starts, plain.starts[at[hit]], side="right") - 1
        b = np.searchsorted(lines.starts, plain.starts[at[hit] + length - 1], side="right") - 1
        bad[a[(a == b) & (in_line[a] <= 20)]] = True

    n_words = words.counts
    word_chars = np.bincount(doc, size, n).astype(np.int64)
    lost = np.bincount(lines.doc[bad], line_chars[bad], n).astype(np.int64)
    n_repeat = _per(doc, repeated, n)
    base_failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    out = {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": symbols(piece.offsets[:-1], piece.offsets[1:]),
        "n_dup_lines": _per(lines.doc[worded], seen, n), "n_repeat_words": n_repeat,
        "n_lines": lines.counts, "n_bad_lines": _per(lines.doc, bad, n), "lost_chars": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (word_chars - lost >= min_kept * word_chars),
    }
    out = {k: v if v.dtype == bool else v.astype(np.int64) for k, v in out.items()}
    if with_text:
        touched = set(np.flatnonzero(out["n_bad_lines"]).tolist())
        texts = []
        for i in range(n):
            if i in touched:
                own = range(lines.bounds[i], lines.bounds[i + 1])
                texts.append("\n".join(piece.text(lines.starts[k], lines.ends[k]) for k in own if not bad[k]))
            else:
                texts.append(piece.text(piece.offsets[i], piece.offsets[i + 1]))
        out["clean_text"] = pa.array(texts, pa.string())
    return out


def judge_documents(docs: DataFrame, keep: Sequence[str] | None = None, with_text: bool = True,
                    boilerplate: Sequence[str] = BOILERPLATE, min_kept: float = 0.5) -> DataFrame:
    """Every row of ``docs`` (columns ``keep``, default all) with its measures,
    ``base_failed``, ``kept`` and, unless switched off, ``clean_text``: the
    text without the lines that failed."""
    phrases = _phrase_hashes(boilerplate)
    fields = [StructField(m, LongType()) for m in MEASURES]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    fields += [StructField("clean_text", StringType())] * with_text
    return annotate(docs, fields, lambda piece: _scan(piece, phrases, min_kept, with_text), keep)
