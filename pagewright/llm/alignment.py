"""Alignment of two tokenizers' tokens over the same texts.

A is a byte-level BPE vocabulary of the ``tokenizers`` library, B a sentencepiece
model; both encode a text with a space before it.  Their tokens are byte ranges.
Places where tokens of both end cut a text into groups, found by interval
coalescing: the tokens of A and B are sorted by their start, the running maximum
of their ends is taken, and a group ends where the next start reaches it.  Within
a group every A token links to the B tokens that it overlaps.

No token of either kind reaches across a single space before a visible
character, so texts are aligned in stretches between such spaces, and a worker
remembers the stretches it has seen.

How often two ids are linked is counted over the whole corpus.  Documents are
handled in chunks of bounded size; the counts that a chunk asks for are joined to
it, so neither all counts nor a whole corpus meet in one task.

Null and empty texts, and texts that the tokens do not spell exactly (such as
those with the character that stands for a space in B), have no tokens.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.textscan import Piece, Spans, pieces
from pagewright.sources.tables import materialize

#: Stretches of text remembered by a Python worker.
CACHE_STRETCHES = 250_000
#: Bytes of text whose link counts are looked up together.
CHUNK_BYTES = 3 << 20
#: A link is the number ``A id << ID_BITS | B id``.
ID_BITS = 20

_byte = np.arange(256)
#: Bytes that surely begin a visible character: printable ASCII and the lead byte of U+00C0 to U+00FF.
_VISIBLE_START = ((_byte > 32) & (_byte < 127)) | (_byte == 0xC3)


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes for U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coalesce two gapless rows of tokens, given by their ends, over one text.

    Returns the group of each A and of each B token and, for every overlapping
    pair, the index of its A and of its B token."""
    starts = [np.concatenate([[0], ends[:-1]])[: len(ends)].astype(np.int64) for ends in (a_ends, b_ends)]
    n, start, end = len(a_ends), np.concatenate(starts), np.concatenate([a_ends, b_ends])
    order = np.lexsort((np.arange(len(start)), start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(start[order][1:] >= reach[:-1])])[: len(start)]
    low = np.searchsorted(b_ends, starts[0], side="right")
    count = np.searchsorted(starts[1], a_ends, side="left") - low
    a = np.repeat(np.arange(n), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count - low, count)
    return group[:n], group[n:], a, b


class Aligner:
    """Aligned stretches of text, remembered by their hash."""

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        spelled = {i: bytes(alphabet.get(c, 63) for c in token) for token, i in self.a.get_vocab().items()}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        pieces_ = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces_):
            raise ValueError(f"{b_path} has tokens that go on after a space")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        number = lambda ids, after: np.array([f"{i}{after}" for i in range(ids)], object)
        self.names = {after: number(max(len(self.a_bytes), len(self.b_bytes)), after) for after in ",|;"}
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        #: Per stretch: tokens of A and of B, groups, links, and whether it is spelled exactly.
        self.facts = np.empty((0, 5), np.int64)
        self.texts: list[str] = []
        self.links = np.empty(0, np.int64)
        self.bounds = np.zeros(1, np.int64)

    def learn(self, stretches: list[str], keys: list[int]) -> None:
        """Align stretches that begin with a space, all laid end to end."""
        a = [e.ids for e in self.a.encode_batch(stretches, add_special_tokens=False)]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        spell = lambda ids, table: b"".join([table[i] for i in ids])
        good = np.array([spell(x, self.a_bytes) == spell(y, self.b_bytes) == s.encode() for x, y, s in zip(a, b, stretches)])
        a, b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (a, b))
        counts = [np.array([len(x) for x in ids]) for ids in (a, b)]
        a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (a, b))
        a_group, b_group, i, j = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        own_a, own_b = (np.repeat(np.arange(len(good)), n) for n in counts)
        n_links = np.bincount(own_a[i], minlength=len(good))
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        names = np.concatenate([np.where(last(a_group), self.names["|"][a], self.names[","][a]),
                                np.where(last(b_group), self.names[";"][b], self.names[","][b])])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        names, ends = names[order].tolist(), np.cumsum(counts[0] + counts[1])
        self.texts += ["".join(names[x:y]) for x, y in zip([0, *ends[:-1]], ends)]
        n_groups = np.bincount(own_b[last(b_group)], minlength=len(good))
        self.facts = np.concatenate([self.facts, np.stack([*counts, n_groups, n_links, good], axis=1)])
        self.links = np.concatenate([self.links, a[i] << ID_BITS | b[j]])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(n_links)])
        self.places.update(zip(keys, range(len(self.places), len(self.texts))))

    def stretches(self, piece: Piece) -> Spans:
        """The texts cut before single spaces that a visible character follows;
        all but a text's first stretch begin with that space."""
        data = piece.data
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & _VISIBLE_START[data[2:]]
        filled = np.diff(piece.offsets) > 0
        cut[piece.offsets[1:][filled] - 1] = False
        cut[piece.offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        return Spans(starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, piece.offsets))

    def align(self, piece: Piece) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per document its facts and groups, and the sorted distinct
        ``document << 2 * ID_BITS | link`` with how often each occurs."""
        if len(self.places) > CACHE_STRETCHES:
            self.clear()
        spans = self.stretches(piece)
        first = np.zeros(len(spans.starts), np.uint64)
        first[spans.bounds[:-1][spans.counts > 0]] = 1  # the space before a text isn't among its bytes
        keys = piece.hasher(lower=False)(spans.starts, spans.ends) + first
        unique, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        unique = unique.tolist()
        new = [k for k, key in enumerate(unique) if key not in self.places]
        for low in range(0, len(new), 20_000):
            some = new[low: low + 20_000]
            self.learn([" " * int(first[at[k]]) + piece.text(spans.starts[at[k]], spans.ends[at[k]]) for k in some], [unique[k] for k in some])
        place = np.fromiter(map(self.places.__getitem__, unique), np.int64, len(unique))[inverse]
        total = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.facts[place], axis=0)])
        facts = np.diff(total[spans.bounds], axis=0)
        good = (facts[:, 4] == spans.counts) & (spans.counts > 0)
        facts[~good] = 0
        texts = [self.texts[p] for p in place.tolist()]
        groups = ["".join(texts[x:y])[:-1] if ok else "" for x, y, ok in zip(spans.bounds[:-1], spans.bounds[1:], good)]
        doc = np.repeat(np.arange(len(piece)), spans.counts)
        place, doc = place[good[doc]], doc[good[doc]]
        size = self.bounds[place + 1] - self.bounds[place]
        source = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - self.bounds[place], size)
        found, times = np.unique(np.repeat(doc, size) << 2 * ID_BITS | self.links[source], return_counts=True)
        return facts, groups, found, times


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(a_path: str, b_path: str) -> Aligner:
    if (a_path, b_path) not in _aligners:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


_FACTS = ["n_a", "n_b", "n_groups", "n_links"]


def _encode(a_path: str, b_path: str):
    """Rows with a document's facts and its distinct links, as places in the
    links of its chunk, which the chunk's first row lists in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch.column("text"), CHUNK_BYTES):
                facts, groups, found, times = aligner.align(piece)
                bounds = np.searchsorted(found, np.arange(len(piece) + 1) << 2 * ID_BITS).astype(np.int32)
                links, at = np.unique(found & ((1 << 2 * ID_BITS) - 1), return_inverse=True)
                uses = np.bincount(at, times, len(links)).astype(np.int64)
                listed = np.full(len(piece) + 1, len(links), np.int32)
                listed[0] = 0
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                lists = [(bounds, at.astype(np.int32)), (bounds, times.astype(np.int32)), (listed, links), (listed, uses)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, len(piece)), pa.array(np.full(len(piece), chunk)),
                     *[pa.array(facts[:, k]) for k in range(4)], pa.array(digests, pa.string()),
                     *[pa.ListArray.from_arrays(pa.array(ends), pa.array(values)) for ends, values in lists]],
                    names=["doc_id", "chunk", *_FACTS, "groups_sha256", "places", "times", "links", "uses"])
                chunk += 1
    return run


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each document's links, from the counts of its chunk's links."""
    counts = counts.sort_by("link")
    places, times = (docs[c].combine_chunks() for c in ("places", "times"))
    doc = np.repeat(np.arange(len(docs)), places.value_lengths().to_numpy(zero_copy_only=False))
    places, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    out = docs.select(["doc_id", *_FACTS])
    for name, column in (("n_best", "is_best"), ("count_sum", "count")):
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, doc, times * counts[column].to_numpy()[places])
        out = out.append_column(name, pa.array(total))
    return out.append_column("groups_sha256", docs["groups_sha256"])


def align_tokenizers(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its tokens in A and B, groups and links,
    ``n_best`` (links whose count is the highest of their B id), ``count_sum``
    (counts summed over links) and ``groups_sha256``, a digest of the ids in
    groups (``a1,a2|b1;a3|b2,b3``); the last is empty without tokens."""
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    facts = ", ".join(f"{c} long" for c in _FACTS)
    found = docs.select("doc_id", "text").mapInArrow(
        _encode(a_path, b_path),
        f"{doc_id}, chunk long, {facts}, groups_sha256 string, places array<int>, times array<int>, links array<long>, uses array<long>")
    found = materialize(found, spark, "aligned")
    asked = found.select("chunk", F.explode(F.arrays_zip("links", "uses")).alias("own")).select(
        "chunk", F.col("own.links").alias("link"), F.col("own.uses").alias("uses"))
    counts = asked.groupBy("link").agg(F.sum("uses").alias("count")).withColumn("b", F.col("link").bitwiseAND((1 << ID_BITS) - 1))
    counts = materialize(counts, spark, "link_counts")
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    scored = counts.join(best, "b").select("link", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    answers = asked.select("chunk", "link").join(scored, "link").select(F.col("chunk").alias("asker"), "link", "count", "is_best")
    return found.drop("links", "uses").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(
        _score, f"{doc_id}, {facts}, n_best long, count_sum long, groups_sha256 string")
