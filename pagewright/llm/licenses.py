"""Licence notices found through a positional index of rare words.

Each licence is a template of key phrases.  The index keeps, for every phrase,
its two rarest words with their place in it; rarity is the inverse document
frequency over the scanned corpus.  A document is probed only where such words
occur: the start of a phrase that both words imply must agree, and then all
words of the phrase are compared.  A licence is named when all mandatory
phrases of one of its templates stand in the text; the short names in
``NAMES`` are templates of one phrase each, and all their places are counted.

Words are runs of ASCII letters and digits (A-Z lowered) and characters beyond
ASCII.  Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from pagewright.llm.common import annotate
from pagewright.llm.textscan import ALPHANUMERIC, Piece, pieces

#: Licence label and phrase; every place of these is reported.
NAMES = (
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit", "mit license"),
)

#: Licence label and the mandatory phrases of a notice.
TEMPLATES = (
    ("apache", ("licensed under the apache license", "you may not use this file except in compliance")),
    ("bsd", ("redistribution and use in source and binary forms", "redistributions of source code must retain")),
    ("cc-by", ("creative commons attribution",)),
    ("gpl", ("this program is free software you can redistribute it", "gnu general public license")),
    ("isc", ("permission to use copy modify and or distribute this software",)),
    ("lgpl", ("gnu lesser general public license",)),
    ("mit", ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    ("mpl", ("mozilla public license",)),
    ("unlicense", ("free and unencumbered software released into the public domain",)),
)


def _hash_words(text: str) -> np.ndarray:
    piece = next(pieces(pa.array([text])))
    words = piece.words(ALPHANUMERIC)
    return piece.hasher()(words.starts, words.ends)


class PhraseIndex:
    """Postings of the two rarest words of each phrase."""

    def __init__(self, phrases: Sequence[str], n_docs: dict[int, int], total: int) -> None:
        self.phrases = [_hash_words(p) for p in phrases]
        idf = lambda h: float(np.log((1 + total) / (1 + n_docs.get(int(h), 0))))
        self.weight = np.array([sum(map(idf, p)) + 1e-9 for p in self.phrases])
        self.rare = [sorted(range(len(p)), key=lambda k, p=p: (-idf(p[k]), k))[:2] for p in self.phrases]
        self.words = np.unique([p[k] for p, r in zip(self.phrases, self.rare) for k in r])

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each phrase with the indexes of the words it starts at."""
        slot = np.searchsorted(self.words, hashes)
        slot[slot == len(self.words)] = 0
        places = np.flatnonzero(self.words[slot] == hashes)
        if not len(places):
            return
        slot = slot[places]
        doc_end = bounds[np.searchsorted(bounds, places, side="right")]
        for k, (phrase, rare) in enumerate(zip(self.phrases, self.rare)):
            starts = None
            for place in rare:
                own = self.words[slot] == phrase[place]
                at = places[own] - place
                fits = (at >= 0) & (at + len(phrase) <= doc_end[own])
                starts = at[fits] if starts is None else np.intersect1d(starts, at[fits])
            for place, word in enumerate(phrase):
                starts = starts[hashes[starts + place] == word]
            # A phrase that began in the document before isn't one.
            same = np.searchsorted(bounds, starts, side="right") == np.searchsorted(bounds, starts + len(phrase) - 1, side="right")
            if same.any():
                yield k, starts[same]


def document_frequencies(docs: DataFrame, hashes: np.ndarray) -> dict[int, int]:
    """In how many texts each of a few given words occurs."""
    known = np.unique(hashes)

    def scan(piece: Piece) -> dict:
        words = piece.words(ALPHANUMERIC)
        found = piece.hasher()(words.starts, words.ends)
        slot = np.searchsorted(known, found)
        slot[slot == len(known)] = 0
        own = np.flatnonzero(known[slot] == found)
        pairs = np.unique(words.doc[own] * len(known) + slot[own])
        bounds = np.searchsorted(pairs, np.arange(len(piece) + 1) * len(known)).astype(np.int32)
        return {"slots": pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs % len(known)))}

    rows = (annotate(docs.select("text"), [StructField("slots", ArrayType(LongType()))], scan, keep=[])
            .select(F.explode("slots").alias("slot")).groupBy("slot").count().collect())
    return {int(known[r["slot"]]): r["count"] for r in rows}


def scan_licenses(spark: SparkSession, docs: DataFrame, keep: Sequence[str] | None = None,
                  names: Sequence[tuple[str, str]] = NAMES,
                  templates: Sequence[tuple[str, Sequence[str]]] = TEMPLATES) -> DataFrame:
    """``docs`` (columns ``keep``, default all) with ``n_words``; the number,
    first and last word of the places of ``names`` (``n_base``,
    ``first_word``, ``last_word``) and their ``base_labels``; all ``labels``;
    and ``score``, the share of a template found, weighted by rarity, for the
    template found best (1 when a licence is named)."""
    phrases = [p for _, p in names] + [p for _, ps in templates for p in ps]
    vocabulary = np.concatenate([_hash_words(p) for p in phrases])
    index = PhraseIndex(phrases, document_frequencies(docs, vocabulary), docs.count())
    groups, at = [], len(names)
    for label, own in templates:
        groups.append((label, range(at, at + len(own))))
        at += len(own)

    def scan(piece: Piece) -> dict:
        n = len(piece)
        words = piece.words(ALPHANUMERIC)
        n_base = np.zeros(n, np.int64)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        found: dict[int, set] = {}
        for k, starts in index.find(piece.hasher()(words.starts, words.ends), words.bounds):
            doc = np.searchsorted(words.bounds, starts, side="right") - 1
            for d in np.unique(doc).tolist():
                found.setdefault(d, set()).add(k)
            if k < len(names):
                np.add.at(n_base, doc, 1)
                np.minimum.at(first, doc, starts - words.bounds[doc])
                np.maximum.at(last, doc, starts - words.bounds[doc])
        base, labels, score = [""] * n, [""] * n, np.zeros(n)
        for d, hit in found.items():
            named = {names[k][0] for k in hit if k < len(names)}
            share = {label: 0.0 for label, _ in groups}
            for label, own in groups:
                got = [k for k in own if k in hit]
                share[label] = max(share[label], float(index.weight[got].sum() / index.weight[list(own)].sum()) if got else 0)
            more = named | {label for label, own in groups if all(k in hit for k in own)}
            base[d], labels[d] = ",".join(sorted(named)), ",".join(sorted(more))
            score[d] = 1.0 if more else min(1.0, max(share.values(), default=0.0))
        none = n_base == 0
        return {"n_words": words.counts, "n_base": n_base, "first_word": pa.array(first, mask=none),
                "last_word": pa.array(last, mask=none), "base_labels": base, "labels": labels, "score": score}

    fields = [StructField(c, LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
    fields += [StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType())]
    return annotate(docs, fields, scan, keep)
