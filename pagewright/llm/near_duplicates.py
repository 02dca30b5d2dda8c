"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct 5-word shingles (hashed to 64 bits); a
shorter one has its whole word sequence as only member, one without words has
no set and no links.  Documents with the same set form a class, so exact
copies cost one row.  The steps over classes:

1. **Signatures.**  One permutation spreads the shingles over a ring of 2**20
   places, a second one ranks the places, and its circular shifts give all
   coordinates: the minimum rank of the set under each shift.
2. **Banding.**  Classes that agree on all coordinates of a band share a
   bucket.  With 24 bands of 4, a pair at similarity 0.85 shares none with a
   probability of 2e-8.
3. **Hubs.**  Each bucket is represented by its best connected member.  Every
   class is compared with its hubs on the full sets, so a group of m copies
   of one original costs m comparisons, not m * m.
4. **Leftovers.**  Members that aren't linked to their hub are compared with
   all other members of the hub's buckets, in blocks of bounded size, so no
   link is lost.  This is the only step whose work can exceed a group's size:
   it is (unlinked members) x (members).
5. **Components** of the links by minimum labels with pointer jumping.

Rows without ``doc_id`` take the component of their copies that have one and
are never the one kept there.  Repeated rows fall into one class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from pagewright.llm.common import annotate, free_name
from pagewright.llm.textscan import Piece, VISIBLE, mix, short_runs, windows
from pagewright.sources.tables import materialize

SHINGLE = 5
BANDS, ROWS = 24, 4
RING = 1 << 20
#: Sets compared with each other in one step of the last comparison.
BLOCK = 256


class Signer:
    """All signature coordinates from two permutations."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 7) -> None:
        self.bands, self.rows, k = bands, rows, bands * rows
        ranks = np.random.default_rng(seed).permutation(RING).astype(np.int32)
        ring = np.concatenate([ranks, ranks[:k]])
        self.shifts = np.lib.stride_tricks.sliding_window_view(ring, k)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        places = (mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(44)).astype(np.int64)
        low = self.shifts[places[:4096]].min(axis=0)
        for at in range(4096, len(places), 4096):
            np.minimum(low, self.shifts[places[at: at + 4096]].min(axis=0), out=low)
        return low

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """A 64-bit bucket key per band; bands never share keys."""
        parts = signatures.reshape(len(signatures), self.bands, self.rows).astype(np.uint64)
        total = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), parts.shape[:2])
        for r in range(self.rows):
            total = mix(total * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, r])
        return total.astype(np.int64)


def _sets(piece: Piece) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    words = piece.words(VISIBLE)
    hashes = piece.hasher()(words.starts, words.ends)
    runs, first = windows(hashes, words.bounds, SHINGLE)
    bounds = np.searchsorted(first, words.bounds)
    few, whole = short_runs(hashes, words.bounds, SHINGLE)
    short = dict(zip(few.tolist(), whole))
    for i in range(len(piece)):
        if i in short:
            yield np.array([short[i]], np.uint64)
        else:
            own = np.sort(runs[bounds[i]: bounds[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _signatures(piece: Piece, signer: Signer) -> dict:
    sizes, digests = np.zeros(len(piece), np.int64), []
    signatures = np.zeros((len(piece), signer.bands * signer.rows), np.int32)
    for i, members in enumerate(_sets(piece)):
        sizes[i] = len(members)
        digests.append(_digest(members) if len(members) else None)
        if len(members):
            signatures[i] = signer.sign(members)
    keys = signer.keys(signatures)
    offsets = np.arange(0, keys.size + 1, signer.bands, dtype=np.int32)
    return {"n_shingles": sizes, "set_key": pa.array(digests, pa.binary()),
            "buckets": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))}


def _full_sets(piece: Piece) -> dict:
    found = list(_sets(piece))
    return {"set_key": pa.array([_digest(s) if len(s) else None for s in found], pa.binary()),
            "members": pa.array([s.tobytes() for s in found], pa.binary())}


def similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int):
    return 100 * common >= percent * (a + b - common)


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, from products of
    0/1 matrices over a few thousand shingles at a time."""
    total = np.zeros((len(left), len(right)), np.float32)
    values = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    for low in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        grid = np.zeros((len(left) + len(right), 4096), np.float32)
        grid[owner[a:b], column[a:b] - low] = 1
        total += grid[: len(left)] @ grid[len(left):].T
    return total


def _against_hub(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(m, np.uint64) for m in group["members"]]
        is_hub = (group["node"] == group["hub"]).to_numpy()
        hub = sets[int(np.argmax(is_hub))]
        linked = [len(s) > 0 and similar(len(np.intersect1d(hub, s, assume_unique=True)), len(hub), len(s), percent)
                  for s in sets]
        out = pd.DataFrame({"node": group["node"], "hub": group["hub"], "linked": linked})
        return out[~is_hub]
    return run


def _leftovers(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        nodes = group["node"].to_numpy()
        sets = [np.frombuffer(m, np.uint64) for m in group["members"]]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(left) or not len(right):
            return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
        a, b = [sets[i] for i in left], [sets[i] for i in right]
        size = lambda x: np.array([len(s) for s in x])
        hit = similar(_common(a, b), size(a)[:, None], size(b)[None, :], percent)
        i, j = np.nonzero(hit)
        found = pd.DataFrame({"a": nodes[left[i]], "b": nodes[right[j]]})
        return found[found["a"] != found["b"]]
    return run


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` of the links ``(a, b)``: the smallest node of each
    component.

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so the rounds grow with the logarithm of the
    longest chain.  Each round is written to the shared folder.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), spark, "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component"))
    labels = materialize(labels, spark, "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        up = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        step = materialize(step.join(up, "next").select("node", "old", F.least("next", "jump").alias("component")),
                           spark, "labels")
        labels = step.select("node", "component")
        if step.where("old != component").isEmpty():
            return labels


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets have a Jaccard similarity of at
    least ``percent`` per cent.  ``component_id`` is the smallest ``doc_id``
    reachable over links; its document is kept.
    """
    signed = annotate(docs, [StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                             StructField("buckets", ArrayType(LongType()))],
                      _signatures, keep=["doc_id"], setup=Signer)
    signed = materialize(signed, spark, "signatures")
    classes = (signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
               .groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
                                       F.first("buckets").alias("buckets")))
    classes = materialize(classes, spark, "classes")

    # Buckets with company, and the best connected member of each.
    places = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    places = materialize(places.join(shared, "bucket"), spark, "buckets")
    weight = places.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = (places.join(weight, "node").groupBy("bucket")
            .agg(F.min(F.struct(-F.col("weight"), "node")).getField("node").alias("hub")))
    pairs = places.join(hubs, "bucket").select("node", "hub").distinct()
    pairs = materialize(pairs, spark, "hubs")

    # The full sets of those members only.
    wanted = classes.join(pairs.select("node").distinct(), "node").select(
        F.col("node").alias("doc_id"), F.col("set_key").alias("wanted_key"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    sets = annotate(texts, [StructField("set_key", BinaryType()), StructField("members", BinaryType())],
                    lambda piece: _full_sets(piece), keep=["doc_id", "wanted_key"])
    sets = materialize(sets.where("set_key = wanted_key").select(F.col("doc_id").alias("node"), "members"),
                       spark, "sets")

    # Everyone against its hub, the hub's set going to each block of members.
    sizes = pairs.groupBy("hub").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = pairs.join(sizes, "hub").select("node", "hub", F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), blocks).cast("int"))).alias("block"))
    dealt = dealt.select("node", "hub", F.explode("block").alias("block"))
    checked = (dealt.join(sets, "node").groupBy("hub", "block")
               .applyInPandas(_against_hub(percent), "node long, hub long, linked boolean"))
    checked = materialize(checked, spark, "checked")

    # Members that don't match their hub against all others around it.
    open_hubs = checked.groupBy("hub").agg(
        F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("asking")).where("size > 1 AND asking > 0")
    around = checked.join(open_hubs, "hub")
    asking, answering = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("asking", "size"))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    asks = around.where("NOT linked").select(
        "node", "hub", F.lit(True).alias("asks"), own(asking).alias("x"),
        F.explode(F.sequence(F.lit(0), answering - 1)).alias("y"))
    answers = around.select(
        "node", "hub", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), asking - 1)).alias("x"),
        own(answering).alias("y"))
    more = (asks.unionByName(answers).join(sets, "node").groupBy("hub", "x", "y")
            .applyInPandas(_leftovers(percent), "a long, b long"))

    links = checked.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")).union(more)
    components = connected_components(spark, links)
    grouped = (classes.join(components, "node", "left").where("copies > 1 OR component IS NOT NULL")
               .select("set_key", F.coalesce("component", "node").alias("component")))
    found = signed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"))


def _with_keys(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a number in column ``key`` that only rows of the same
    ``doc_id`` and text share: the ``doc_id`` where it has one text, else a
    hash.  Hashes are higher, those of rows without ``doc_id`` highest, so the
    smallest key of a group is the document to keep."""
    text = F.xxhash64(docs["text"])
    shared = (docs.select("doc_id", text.alias("text_hash")).where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low != high"))
    shared = materialize(shared.select(F.col("doc_id").alias("shared_id")), spark, "shared_ids")
    hashed = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 61))
    number = F.when(docs["doc_id"].isNull(), hashed + F.lit(3 << 61))
    if shared.isEmpty():
        return docs.withColumn(key, number.otherwise(docs["doc_id"]))
    number = number.when(shared["shared_id"].isNotNull(), hashed + F.lit(1 << 62)).otherwise(docs["doc_id"])
    return docs.join(shared, docs["doc_id"] == shared["shared_id"], "left").select(*[docs[c] for c in docs.columns], number.alias(key))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; a row that is
    repeated exactly stays once.  Different texts under one ``doc_id`` are
    different documents, and so are those of rows without ``doc_id``, which stay
    only where no other document of their group has one."""
    key = free_name(docs, "near_duplicate_key")
    docs = _with_keys(spark, docs, key)
    verdicts = near_duplicates(spark, docs.select(F.col(key).alias("doc_id"), "text"), percent)
    verdicts = materialize(verdicts.select(F.col("doc_id").alias(key), "kept"), spark, "verdicts")
    dropped = materialize(verdicts.where("NOT kept").select(key).distinct(), spark, "dropped")
    left = docs.join(dropped, key, "left_anti")
    repeated = materialize(verdicts.where("kept").groupBy(key).count().where("count > 1").select(key), spark, "repeated")
    if repeated.isEmpty():
        return left.drop(key)
    again = left.join(repeated, key, "left_semi").dropDuplicates([key])
    return left.join(repeated, key, "left_anti").unionByName(again).drop(key)
