"""Similarity join of documents on their word n-grams by prefix filtering.

A document's set holds its distinct 5-word shingles; a shorter document has its
whole word sequence as only member, one without words has no set and no links.
Two sets link when 100 * intersection >= percent * union.

1. **Rare first.**  A frequency sketch of fixed size counts the shingles of the
   whole corpus.  Every shingle becomes a number made of its frequency class and
   its hash, so plain numeric order is one order for all documents, rarest
   first.  The sketch may overrate a shingle; that costs time, never a link.
2. **Prefixes.**  Linked sets of n and more members share one of the first
   n - ceil(n * percent / 100) + 1 numbers.  Only these are joined, and only
   where two different sets hold them.
3. **Hubs.**  Each list of holders is led by its member with the most lists.
   Everyone is compared with its leaders, so m near copies of one text cost
   about m comparisons.
4. **The rest.**  Holders that lie in another component than their leader are
   paired with the other holders.  What is known of both against the leader
   bounds their distance, which rules out most pairs of two families of copies.

Pairs pass a length filter and a positional filter (what can still be shared
after the number that brought them together) where they are made, and a
parity filter before their full sets are fetched and compared, once per pair:
every member flips one bit, so two sets differ by at least as many members as
their bits.

Rows without ``doc_id`` take the component of a copy that has one, else null.
Texts under one ``doc_id`` are one document, linked by any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from pagewright.llm.common import annotate
from pagewright.llm.near_duplicates import connected_components
from pagewright.llm.textscan import Piece, VISIBLE, pieces, short_runs, windows
from pagewright.operators.common import DEFAULT_BROADCAST_ROWS
from pagewright.sources.tables import materialize

SHINGLE = 5
#: Counters of the frequency sketch, addressed by the leading bits of a hash.
SKETCH_BITS = 20
#: Bits of the places in the map of wanted documents, which takes up to 4 MB.
MARK_BITS = 25


def _shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and each document's bounds."""
    words = piece.words(VISIBLE)
    hashes = piece.hasher()(words.starts, words.ends)
    runs, first = windows(hashes, words.bounds, SHINGLE)
    bounds = np.searchsorted(first, words.bounds)
    few, whole = short_runs(hashes, words.bounds, SHINGLE)
    bounds[1:] += np.cumsum(np.bincount(few, minlength=len(piece)))
    return np.insert(runs, bounds[few] - np.arange(len(few)), whole), bounds


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def frequency_classes(docs: DataFrame) -> np.ndarray:
    """A class from 0 (rare) to 255 for each counter of the sketch, eight to a
    doubling of its count.  One megabyte, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                total += np.bincount(_slots(_shingles(piece)[0]), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    counts = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.int64))
    total = counts.treeReduce(np.add, depth=4) if counts.getNumPartitions() else np.zeros(1 << SKETCH_BITS)
    return np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)


def _sets(piece: Piece, classes: np.ndarray) -> Iterator[np.ndarray]:
    """Each document's distinct shingles as numbers, rarest first."""
    hashes, bounds = _shingles(piece)
    numbers = (classes[_slots(hashes)].astype(np.uint64) << np.uint64(55)) | (hashes >> np.uint64(9))
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = np.sort(numbers[low:high])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _digest(members: np.ndarray) -> bytes | None:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))


def _parity(members: np.ndarray) -> np.ndarray:
    """One to two bits a member, in words of 64: whether an odd number of members
    falls on the bit.  XOR of its halves gives the bits of half the length."""
    bits = max(64, 1 << (len(members) - 1).bit_length()) if len(members) else 64
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _differing(x: str, y: str) -> Column:
    """Members by which two sets differ at least, from their parity bits."""
    def folded(own: str, other: str) -> Column:
        half = (F.size(own) / 2).cast("int")
        halves = F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(own) > F.size(other), halves).otherwise(F.col(own))

    bits = F.zip_with(folded(x, y), folded(y, x), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    # Null where the lengths still differ: then nothing is known.
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))


def _prefixes(percent: int, classes: np.ndarray):
    def scan(piece: Piece) -> dict:
        sets = list(_sets(piece, classes))
        sizes = np.array([len(s) for s in sets])
        kept = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
        return {"n_shingles": sizes, "set_key": pa.array(map(_digest, sets), pa.binary()),
                "prefix": _lists([s[:k].astype(np.int64) for s, k in zip(sets, kept)], pa.int64()),
                "parity": _lists([_parity(s) for s in sets], pa.int64())}
    return scan


def _full_sets(classes: np.ndarray):
    return lambda piece: {"members": _lists([s.astype(np.int64) for s in _sets(piece, classes)], pa.int64())}


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` members with ``common`` shared ones link."""
    return (100 + percent) * common >= percent * (n + m)


def _may_link(n: Column, at: Column, m: Column, other_at: Column, percent: int) -> Column:
    """Length and positional filter: at most the rest of the shorter set from the
    shared number on.  More can be common only if an earlier number is shared,
    and then the pair also meets there."""
    return _enough(F.least(n - at, m - other_at), n, m, percent)


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not in ``ids``: each
    id marks one bit of a map of fixed size, so that a join that must shuffle
    moves few other texts."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == marks["bucket"]).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _compare(spark: SparkSession, docs: DataFrame, classes: np.ndarray, found: DataFrame, pairs: DataFrame,
             percent: int) -> DataFrame:
    """``(a, b, distance, linked)`` of the pairs ``(a, b)`` that pass the parity
    filter; the distance is 1 - Jaccard similarity.  Only their documents' full
    sets are built.  Each knows where it is compared, so that it is sent to its
    ``b`` at once."""
    side = lambda end: found.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("n_shingles", "parity")])
    n, m = F.col("a_n_shingles"), F.col("b_n_shingles")
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_enough((n + m - _differing("a_parity", "b_parity")) / 2, n, m, percent)).select("a", "b").distinct())
    near = materialize(near, spark, "near")
    ends = near.select(F.col("a").alias("doc_id"), F.col("b").alias("to")).union(
        near.select("b", F.lit(None).cast("long"))).groupBy("doc_id").agg(
        F.collect_set("to").alias("to"), F.max(F.col("to").isNull()).alias("awaits"))
    ends = materialize(ends, spark, "ends")
    texts = _marked(docs, ends).join(F.broadcast(ends) if near.count() <= DEFAULT_BROADCAST_ROWS else ends, "doc_id")
    sets = annotate(texts, [StructField("members", ArrayType(LongType()))],
                    _full_sets(classes), keep=["doc_id", "to", "awaits"])
    sets = materialize(sets, spark, "members")
    if sets.count() > ends.count():  # repeated rows
        sets = materialize(sets.distinct(), spark, "members")
    both = sets.select(F.col("doc_id").alias("a"), F.explode("to").alias("b"), F.col("members").alias("a_members")).join(
        sets.where("awaits").select(F.col("doc_id").alias("b"), F.col("members").alias("b_members")), "b")
    common = F.size(F.array_intersect("a_members", "b_members"))
    union = F.size("a_members") + F.size("b_members") - common
    # Whole numbers decide the link; the distance only serves as a bound.
    return both.select("a", "b", (1 - common / union).alias("distance"), (100 * common >= percent * union).alias("linked")) \
        .groupBy("a", "b").agg(F.min("distance").alias("distance"), F.max("linked").alias("linked"))


def _led_lists(spark: SparkSession, found: DataFrame, sets: DataFrame) -> DataFrame:
    """``(number, node, n, at, holders, hub, hub_n, hub_at)``: the prefix numbers
    that documents with different sets share, with the place of the number among
    the ``n`` of the set and the leader of its holders."""
    postings = found.where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "number"))
    # Most numbers have one holder.  Counting them in place sends each only once.
    by_number, by_node = Window.partitionBy("number"), Window.partitionBy("node")
    shared = lambda rows: rows.withColumn("holders", F.count("*").over(by_number)).where("holders > 1")
    lists = materialize(shared(postings).drop("holders"), spark, "lists")
    # Exact copies share all their numbers; one of them stands for all.
    lists = lists.join(sets.select("node").distinct(), "node", "left_semi").withColumn("weight", F.count("*").over(by_node))
    first = F.min(F.struct(-F.col("weight"), "node", "n", "at")).over(by_number)
    return shared(lists).withColumn("first", first).select(
        "number", "node", "n", "at", "holders", F.col("first.node").alias("hub"), F.col("first.n").alias("hub_n"),
        F.col("first.at").alias("hub_at"))


def similar_documents(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``:
    ``component_id`` is the smallest ``doc_id`` reachable over links."""
    docs = docs.select("doc_id", "text")
    classes = frequency_classes(docs)
    found = annotate(docs, [StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                            StructField("prefix", ArrayType(LongType())), StructField("parity", ArrayType(LongType()))],
                     _prefixes(percent, classes), keep=["doc_id"])
    found = materialize(found, spark, "prefixes")
    sets = materialize(found.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
                       .agg(F.min("doc_id").alias("node")), spark, "distinct_sets")

    # Everyone against the leaders of its lists.
    led = materialize(_led_lists(spark, found, sets), spark, "led")
    may = _may_link(F.col("n"), F.col("at"), F.col("hub_n"), F.col("hub_at"), percent)
    first = led.where("node != hub").where(may).select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    checked = materialize(_compare(spark, docs, classes, found, first, percent), spark, "compared")
    links = checked.where("linked").select("a", "b")
    components = connected_components(spark, links)

    # Holders outside their leader's component against the other holders.  A list
    # of two is done: its one pair has been compared.
    label = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    # What is known of a holder and its leader is put together once for all their lists.
    others = led.where("holders > 2 AND node != hub").select("number", "node", "n", "at", "hub")
    known = (others.select("node", "hub").distinct().join(label("node"), "node", "left").join(label("hub"), "hub", "left")
             .join(checked.select(F.col("a").alias("node"), F.col("b").alias("hub"), "distance"), ["node", "hub"], "left")
             .select("node", "hub", F.coalesce("node_component", "node").alias("component"), "distance",
                     (F.coalesce("node_component", "node") != F.coalesce("hub_component", "hub")).alias("apart")))
    known = others.join(known, ["node", "hub"]).drop("hub")
    known = materialize(known, spark, "known")
    x, y, col = known.where("apart").alias("x"), known.alias("y"), F.col
    bound = F.coalesce(F.abs(col("x.distance") - col("y.distance")), F.lit(0.0))
    rest = x.join(y, col("x.number") == col("y.number")).where(
        (col("x.component") != col("y.component")) & (~col("y.apart") | (col("x.node") < col("y.node")))
        & (bound <= 1 - percent / 100 + 1e-9)
        & _may_link(col("x.n"), col("x.at"), col("y.n"), col("y.at"), percent))
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    done = checked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = materialize(rest.join(done, ["a", "b"], "left_anti"), spark, "rest")
    if not rest.isEmpty():
        more = _compare(spark, docs, classes, found, rest, percent).where("linked").select("a", "b")
        components = connected_components(spark, links.union(more))

    grouped = sets.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return found.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
