"""Token ids in Arrow files of equal-length sequences.

The documents, in ascending ``doc_id`` order and each closed by an end id,
form one stream of ids.  Every task writes its stretch of the stream as an
Arrow file (the random-access IPC format) whose columns are fixed-size lists:
``ids`` and ``mask``, uncompressed, so a reader maps the file and takes any
sequence without copying or decoding.  Only a file's last sequence is padded;
the mask tells ids from padding.  A second file beside it holds ``doc_id`` and
``n_tokens`` of the documents in it, and a manifest lists the files with their
place in the stream.

Texts are encoded word by word with a cache: this kind of tokenizer never
joins characters across white space, so the ids of a text are those of its
words in order.  Null texts are empty and hold only the end id; rows without
``doc_id`` come first; rows with equal ``doc_id`` are ordered by their text.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.llm.textscan import LOWER, Piece, VISIBLE, mix, pieces
from pagewright.sources.blobs import open_store
from pagewright.sources.tables import materialize, work_location

SEQUENCE = 2048
END_ID = 2
#: Sequences per record batch: the unit of a write, and what memory a task needs.
BATCH = 256
#: Words remembered by a Python worker.
CACHE_WORDS = 1_000_000

_byte = np.arange(256)
_PLAIN = ((_byte >= 48) & (_byte <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids of texts from the ids of their words."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.empty(1 << 16, self.kind)
        self.bounds = np.zeros(1 << 16, np.int64)
        self._learn(["", ".", ","], [0, 1, 2])

    def _learn(self, words: list[str], keys: list[int]) -> None:
        n = len(self.places)
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        ends = self.bounds[n] + np.cumsum([len(f) for f in found])
        if n + len(words) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros(max(len(words), len(self.bounds)), np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(int(ends[-1]), len(self.ids)), self.kind)])
        self.ids[self.bounds[n]: ends[-1]] = [i for f in found for i in f]
        self.bounds[n + 1: n + 1 + len(words)] = ends
        self.places.update(zip(keys, range(n, n + len(words))))

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents and the number of each."""
        words = piece.words(VISIBLE)
        starts, ends = words.starts, words.ends.copy()
        # A full stop or comma after a plain letter is always a token of its own.
        last = piece.data[ends - 1] if len(ends) else np.empty(0, np.uint8)
        cut = ((last == 46) | (last == 44)) & (ends - starts > 1)
        cut[cut] = _PLAIN[piece.data[ends[cut] - 2]]
        tail = np.where(cut, np.where(last == 46, 1, 2), 0)
        ends -= cut
        keys = piece.hasher()(starts, ends)
        # Words with "<" may spell a special token, for which case matters.
        special = np.flatnonzero(piece.counter(_byte == 60)(starts, ends))
        if len(special):
            keys[special] = mix(piece.hasher(lower=False)(starts[special], ends[special]) + np.uint64(1))
        unique, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.places) > CACHE_WORDS:
            self.clear()
        unique = unique.tolist()
        new = [k for k, key in enumerate(unique) if key not in self.places]
        for low in range(0, len(new), 20_000):
            some = new[low: low + 20_000]
            self._learn([piece.text(starts[at[k]], ends[at[k]]) for k in some], [unique[k] for k in some])
        place = np.fromiter(map(self.places.__getitem__, unique), np.int64, len(unique))[inverse]
        both = np.stack([place, tail], axis=1).ravel()
        size = self.bounds[both + 1] - self.bounds[both]
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.bounds[both] - total[:-1], size) + np.arange(total[-1])
        return self.ids[source], np.diff(total[2 * words.bounds])


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class SequenceWriter:
    """Write a stream of ids as batches of fixed-size lists."""

    def __init__(self, sink, kind, length: int) -> None:
        self.length, self.rest, self.kind = length, np.empty(0, kind), kind
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _put(self, ids: np.ndarray, valid: int) -> None:
        mask = np.arange(len(ids)) < valid
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids])
        step = self.length * BATCH
        full = len(self.rest) // step * step
        for at in range(0, full, step):
            self._put(self.rest[at: at + step], step)
        self.rest = self.rest[full:]

    def close(self) -> None:
        if len(self.rest):
            padded = np.zeros(-(-len(self.rest) // self.length) * self.length, self.kind)
            padded[: len(self.rest)] = self.rest
            self._put(padded, len(self.rest))
        self.file.close()


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str | None = None,
                      length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into files below ``folder`` (default: a new one in the
    shared work area) and return the manifest: ``part``, ``file``, ``n_docs``,
    ``n_tokens`` and ``start``, the ids in all files before it.

    A repeated task writes files of its own; the manifest names one per part,
    so a lost executor costs a rewrite of its parts and nothing else.
    """
    folder = folder or work_location(spark, "token_files", fresh=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        part, encoder = TaskContext.get().partitionId(), _encoder(tokenizer)
        name = posixpath.join(folder, f"part-{part:06d}-{uuid.uuid4().hex}")
        store, path = open_store({}, name)
        store.create_dir(posixpath.dirname(path), recursive=True)
        kind = np.promote_types(encoder.kind, np.min_scalar_type(end_id))
        n_docs = n_tokens = 0
        index = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        with store.open_output_stream(path + ".arrow") as data, store.open_output_stream(path + ".docs.arrow") as side:
            tokens, rows = SequenceWriter(data, kind, length), pa.ipc.new_file(side, index)
            batch = first
            while batch is not None:
                for piece in pieces(batch.column("text")):
                    ids, counts = encoder.encode(piece)
                    tokens.write(np.insert(ids.astype(kind), np.cumsum(counts), end_id))
                    doc_ids = batch.column("doc_id").slice(piece.first, len(piece)).cast(pa.int64())
                    rows.write_batch(pa.record_batch([doc_ids, pa.array(counts + 1)], schema=index))
                    n_docs, n_tokens = n_docs + len(piece), n_tokens + len(ids) + len(piece)
                batch = next(batches, None)
            tokens.close()
            rows.close()
        yield pa.record_batch([[part], [name], [n_docs], [n_tokens]], names=["part", "file", "n_docs", "n_tokens"])

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    manifest = ordered.mapInArrow(run, "part long, file string, n_docs long, n_tokens long")
    manifest = materialize(manifest, spark, "token_manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the
    files: its place in the stream and a checksum of its ids as little-endian
    unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                store, path = open_store({}, name)
                with store.open_input_file(path + ".docs.arrow") as side, store.open_input_file(path + ".arrow") as data:
                    rows, tokens = pa.ipc.open_file(side).read_all(), pa.ipc.open_file(data)
                    counts = rows["n_tokens"].to_numpy()
                    held, batch_no, sums = np.empty(0, np.uint32), 0, []
                    for n in counts.tolist():
                        stock = [held]
                        have = len(held)
                        while have < n:
                            got = tokens.get_batch(batch_no)
                            mask = got.column("mask").flatten().to_numpy(zero_copy_only=False)
                            stock.append(got.column("ids").flatten().to_numpy()[mask])
                            have, batch_no = have + len(stock[-1]), batch_no + 1
                        held = np.concatenate(stock).astype("<u4") if len(stock) > 1 else held
                        sums.append(zlib.crc32(held[:n].tobytes()))
                        held = held[n:]
                starts = start + np.cumsum(counts) - counts
                yield pa.record_batch([rows["doc_id"].combine_chunks(), pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return manifest.select("part", "file", "start").repartition(n, "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
