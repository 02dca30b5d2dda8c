"""Reversible removal of lines that many documents repeat.

The state is a folder of exact references, one row per (line key, document),
from which reference counts follow.  Adding documents adds references,
deleting a document removes its own, and every decision is recomputed from the
counts, so a deletion undoes an insertion completely.

Sharded cuckoo filters stand in front of the exact tables.  They hold the keys
that at least ``min_docs`` documents share, a few bytes each, and let a task
skip nearly all other references before anything is shuffled.  A filter can
err only by letting a key through; the exact counts decide.

A line's key is its text without white space at both ends and with A-Z
lowered, as 128 bits of hash.  Lines of fewer than ``MIN_CHARS`` characters
have no key.  Null and empty texts are one empty line.  Rows without
``doc_id`` are neither counted nor changed; rows that share one count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField

from pagewright.llm.common import annotate, free_name
from pagewright.llm.textscan import CHARACTER, Piece, Spans, VISIBLE, mix
from pagewright.sources.tables import materialize

MIN_CHARS = 20
MIN_DOCS = 3
#: Keys per filter shard, and the most bytes of filters sent to every executor.
SHARD_KEYS = 100_000
FILTER_BYTES = 64 << 20
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes in ``SLOTS`` 16-bit fingerprints per bucket, with
    deletion.  It doubles when an insertion finds no room, which needs the
    stored hashes again, so the caller passes them all."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        hashes = np.unique(hashes)
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(hashes)) / SLOTS / 0.85))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.insert(hashes):
                return made
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, hashes: np.ndarray, rounds: int = 500) -> bool:
        """Add hashes; false if some found no room (the filter is then void)."""
        prints, bucket = self._places(hashes)
        for turn in range(rounds):
            if not len(prints):
                return True
            # One newcomer per bucket and round; the others wait.
            _, now = np.unique(bucket, return_index=True)
            wait = np.ones(len(prints), bool)
            wait[now] = False
            p, b = prints[now], bucket[now]
            free = self.table[b] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (turn + b) % SLOTS)
            evicted = self.table[b, slot].copy()
            self.table[b, slot] = p
            out = evicted > 0
            moved = self._other(evicted[out], b[out])
            prints, bucket = np.concatenate([prints[wait], evicted[out]]), np.concatenate([bucket[wait], moved])
        return not len(prints)

    def remove(self, hashes: np.ndarray) -> None:
        """Delete hashes that were inserted."""
        prints, bucket = self._places(hashes)
        for p, b, c in zip(prints, bucket, self._other(prints, bucket)):
            for place in (b, c):
                found = np.flatnonzero(self.table[place] == p)
                if len(found):
                    self.table[place, found[0]] = 0
                    break

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(hashes)
        other = self._other(prints, bucket)
        return ((self.table[bucket] == prints[:, None]) | (self.table[other] == prints[:, None])).any(axis=1)


def _line_keys(piece: Piece) -> tuple[Spans, np.ndarray, np.ndarray]:
    """All lines, the indexes of those with a key, and the keys' bytes."""
    lines, words = piece.lines(), piece.words(VISIBLE)
    head = np.searchsorted(words.starts, lines.starts)
    tail = np.searchsorted(words.starts, lines.ends)
    worded = np.flatnonzero(tail > head)
    start, end = words.starts[head[worded]], words.ends[tail[worded] - 1]
    long = piece.counter(CHARACTER)(start, end) >= MIN_CHARS
    start, end = start[long], end[long]
    keys = np.stack([piece.hasher(kind=k)(start, end) for k in (0, 1)], axis=1)
    return lines, worded[long], keys


def _binary(keys: np.ndarray) -> pa.Array:
    offsets = np.arange(0, 16 * len(keys) + 1, 16, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys))])


def _hashes(column: pa.Array) -> np.ndarray:
    """The first 64 bits of 16-byte keys."""
    if not len(column):
        return np.empty(0, np.uint64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)[:, 0]


def line_references(docs: DataFrame) -> DataFrame:
    """``(line_key, doc_id)``: once for each document and line key in it."""
    def scan(piece: Piece) -> dict:
        lines, keyed, keys = _line_keys(piece)
        bounds = np.searchsorted(keyed, lines.bounds).astype(np.int32)
        return {"keys": pa.ListArray.from_arrays(pa.array(bounds), _binary(keys))}

    found = annotate(docs.where("doc_id IS NOT NULL"), [StructField("keys", ArrayType(BinaryType()))], scan, ["doc_id"])
    return found.select(F.explode(F.array_distinct("keys")).alias("line_key"), "doc_id")


def add_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """The references with those of new documents."""
    return references.unionByName(line_references(docs)).distinct()


def delete_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The references without those of the documents in ``doc_ids``."""
    return references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("line_key", "doc_id")


def repeated_lines(references: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(line_key, n_docs, last_doc)`` of the keys that many documents share."""
    counts = references.groupBy("line_key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counts.where(F.col("n_docs") >= min_docs)


def build_filters(repeated: DataFrame) -> DataFrame:
    """``(shard, n_shards, slots)``: a cuckoo filter for each shard of keys."""
    n_shards = max(1, -(-repeated.count() // SHARD_KEYS))

    def make(group: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter.of(_hashes(pa.array(group["line_key"]))).table
        return pd.DataFrame({"shard": group["shard"][:1], "n_shards": group["n_shards"][:1], "slots": [table.tobytes()]})

    return (repeated.select("line_key", F.lit(n_shards).alias("n_shards"))
            .withColumn("shard", F.pmod(F.xxhash64("line_key"), "n_shards").cast("int"))
            .groupBy("shard").applyInPandas(make, "shard int, n_shards int, slots binary"))


def maybe_repeated(references: DataFrame, filters: DataFrame) -> DataFrame:
    """The references whose key may be repeated.  Filters too large to send to
    every executor are skipped; the exact join that follows needs none."""
    total = filters.agg(F.sum(F.length("slots")), F.count("*")).first()
    if not total[1] or total[0] > FILTER_BYTES:
        return references
    rows = filters.collect()
    n = rows[0]["n_shards"]
    tables = references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["slots"]) for r in rows})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {k: CuckooFilter(np.frombuffer(v, np.uint16).reshape(-1, SLOTS)) for k, v in tables.value.items()}
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            hashes = _hashes(batch.column("line_key"))
            hit = np.zeros(len(shard), bool)
            for k, held in shards.items():
                own = np.flatnonzero(shard == k)
                hit[own] = held.contains(hashes[own])
            yield batch.select(["line_key", "doc_id"]).filter(pa.array(hit))

    keyed = references.withColumn("shard", F.pmod(F.xxhash64("line_key"), F.lit(n)).cast("int"))
    return keyed.mapInArrow(run, references.schema)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, references: DataFrame | None = None,
                          min_docs: int = MIN_DOCS, keep: list[str] | None = None,
                          with_text: bool = True) -> DataFrame:
    """``docs`` (columns ``keep``, default all) with ``n_lines``, ``n_dropped``,
    ``kept_sha256`` and the remaining ``kept_text``.

    A key that at least ``min_docs`` documents hold loses its lines everywhere
    but in the document with the largest ``doc_id`` that holds it.
    ``references`` defaults to those of ``docs`` itself.
    """
    if references is None:
        references = materialize(line_references(docs), spark, "line_references")
    repeated = materialize(repeated_lines(references, min_docs), spark, "repeated_lines")
    filters = materialize(build_filters(repeated), spark, "line_filters")
    drop_id, drop_keys = free_name(docs, "drop_id"), free_name(docs, "drop_keys")
    drops = (maybe_repeated(references, filters).join(repeated, "line_key").where("doc_id < last_doc")
             .groupBy(F.col("doc_id").alias(drop_id)).agg(F.collect_list("line_key").alias(drop_keys)))

    def scan(piece: Piece) -> dict:
        lines, keyed, keys = _line_keys(piece)
        bounds = np.searchsorted(keyed, lines.bounds)
        dropped, digests, texts = np.zeros(len(piece), np.int64), [], []
        for i, gone in enumerate(piece.rows.column(drop_keys).to_pylist()):
            start, end = piece.offsets[i], piece.offsets[i + 1]
            left = piece.data[start:end].tobytes()
            if gone:
                own, gone = slice(bounds[i], bounds[i + 1]), set(gone)
                hit = {k for k, key in zip(keyed[own].tolist(), keys[own]) if key.tobytes() in gone}
                dropped[i] = len(hit)
                left = b"\n".join(piece.data[lines.starts[k]:lines.ends[k]].tobytes()
                                  for k in range(lines.bounds[i], lines.bounds[i + 1]) if k not in hit)
            digests.append(hashlib.sha256(left).hexdigest())
            if with_text:
                texts.append(left.decode())
        return {"n_lines": lines.counts, "n_dropped": dropped, "kept_sha256": digests, "kept_text": texts}

    keep = docs.columns if keep is None else keep
    fields = [StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
              StructField("kept_sha256", StringType())] + [StructField("kept_text", StringType())] * with_text
    joined = docs.select(*dict.fromkeys([*keep, "doc_id", "text"])).join(drops, F.col("doc_id") == F.col(drop_id), "left")
    return annotate(joined, fields, scan, keep=keep, needs=[drop_keys])
