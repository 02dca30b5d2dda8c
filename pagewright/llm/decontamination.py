"""Finding and removing benchmark passages in training text.

Every benchmark item is cut into windows of ``WINDOW`` words (an item with
fewer words is one window).  The windows' 8-byte hashes are broadcast while
training texts are scanned: each run of words of a window's length looks its hash
up there.  Only runs that are found carry their words on to the table of windows,
and a hit counts only if the words themselves agree.  All work is done by
built-in functions.

A scan looks for at most ``HASHES_PER_SCAN`` windows, so the broadcast stays
bounded; a benchmark with more is looked for in several scans.

Words are runs of ASCII letters and digits (A-Z lowered) and of characters
beyond ASCII.  Null and empty texts have no words and no hits, and items
without words match nothing.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import functools
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.operators.common import bounded_broadcast
from pagewright.sources.tables import materialize

WINDOW = 10
HASHES_PER_SCAN = 4_000_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normal_words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _runs(words: Column, length: int) -> Column:
    """``(place, length, key)`` of all runs of ``length`` words; words are taken
    one by one, since a slice would copy the whole text each time.  The key
    equals that of the run as an array."""
    places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda p: F.struct(
        p.alias("place"), F.lit(length).alias("length"),
        F.xxhash64(*[F.get(words, p + k) for k in range(length)]).alias("key")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(gram, gram_key, items)``: every distinct window and who has it."""
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    grams = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda p: F.slice("words", p, size))).alias("gram"))
    return (grams.groupBy("gram").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
            .withColumn("gram_key", F.xxhash64("gram")))


def _runs_found(docs: DataFrame, benchmark: DataFrame, window: int, hashes_per_scan: int) -> DataFrame:
    """``(doc_id, text_hash, n_words, place, length, items)``: the runs of words
    that are windows, and for every row of ``docs`` one more with place -1."""
    grams = materialize(benchmark_windows(benchmark, window), docs.sparkSession, "benchmark_windows")
    lengths, n = grams.agg(F.collect_set(F.size("gram")), F.count("*")).first()
    longest, scans = max(lengths, default=1), max(1, math.ceil(n / hashes_per_scan))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    itself = F.array(F.struct(F.lit(-1).alias("place"), F.lit(0).alias("length"), F.lit(None).cast("long").alias("key")))

    def scan(part: int) -> DataFrame:
        every = F.transform(F.array("words"), lambda w: F.concat(*[itself] * (part == 0), *[_runs(w, n) for n in sorted(lengths)]))[0]
        # The runs are a column before they are exploded: the explosion and the join
        # then share generated code, in which a run refers to its text's words
        # instead of copying them.
        runs = words.withColumn("runs", every).select(
            "doc_id", "text_hash", F.size("words").alias("n_words"), "words", F.explode("runs").alias("run"))
        runs = runs.select("*", "run.place", "run.length", "run.key").drop("run")
        hashes = grams.where(F.pmod("gram_key", F.lit(scans)) == part).select(F.col("gram_key").alias("known")).distinct()
        own = F.transform(F.sequence(F.lit(1), F.col("length")), lambda k: F.get("words", F.col("place") + k - 1))
        # A row's own entry gets a key too, so that those of all rows don't meet in one task.
        return runs.join(F.broadcast(hashes), F.col("key") == F.col("known"), "left").where("known IS NOT NULL OR place < 0").select(
            "doc_id", "text_hash", "n_words", "place", "length", F.coalesce("key", "text_hash").alias("key"),
            F.when(F.col("place") >= 0, own).otherwise(F.array().cast("array<string>")).alias("own"))

    found = functools.reduce(DataFrame.unionAll, map(scan, range(scans if lengths else 1)))
    return found.join(grams, (F.col("key") == F.col("gram_key")) & (F.col("own") == F.col("gram")), "left").where(
        "items IS NOT NULL OR place < 0").select("doc_id", "text_hash", "n_words", "place", "length", "items")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  hashes_per_scan: int = HASHES_PER_SCAN) -> DataFrame:
    """``(doc_id, text_hash, n_words, spans, items)`` for every row of
    ``docs``: ``spans`` are the hit windows as ``(start, stop)`` in words,
    ``items`` the benchmark items found."""
    judged = (_runs_found(docs, benchmark, window, hashes_per_scan).groupBy("doc_id", "text_hash", "n_words")
              .agg(_spans(), F.collect_set("items").alias("items"), F.count_if(F.col("place") < 0).alias("copies")))
    # Repeated rows were judged together and part again, a million at a time.
    many, part = 1_000_000, F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / 1_000_000)))
    judged = judged.withColumn("part", part).withColumn("copy", F.explode(F.array_repeat(
        F.lit(0), F.least(F.lit(many), F.col("copies") - F.col("part") * many).cast("int"))))
    return judged.select("doc_id", "text_hash", "n_words", "spans", F.array_distinct(F.flatten("items")).alias("items"))


def _spans() -> Column:
    span = F.struct(F.col("place").alias("start"), (F.col("place") + F.col("length")).alias("stop"))
    return F.array_sort(F.collect_set(F.when(F.col("place") >= 0, span))).alias("spans")


def merged(spans: Column) -> Column:
    """Sorted spans joined where they touch or overlap."""
    last = lambda done: F.element_at(done, -1)
    return F.aggregate(spans, F.slice(spans, 1, 1), lambda done, s: F.when(
        s["start"] <= last(done)["stop"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["stop"], s["stop"]).alias("stop"))))
    ).otherwise(F.concat(done, F.array(s))))


def covered(spans: Column) -> Column:
    """How many words sorted spans cover."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["stop"], s["stop"]).alias("stop"),
        (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["stop"], s["start"]))).alias("n")), lambda a: a["n"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages: ``remove`` names what goes, whole
    ``"documents"`` or only the ``"spans"`` of words that were hit, each with
    what follows it up to the next word.  Other columns may have any name."""
    hits = _runs_found(docs, benchmark, window, HASHES_PER_SCAN).where("items IS NOT NULL")
    found = materialize(hits.groupBy("doc_id", "text_hash").agg(_spans()), docs.sparkSession, "benchmark_hits")
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash"))
    if remove == "documents":
        # Few documents are hit as a rule; their keys then go to the texts, not the texts to them.
        return rows.join(bounded_broadcast(found.drop("spans")), same, "left_anti").select("doc.*")
    between = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]*"
    parts = F.regexp_extract_all(text, F.lit(rf"([0-9A-Za-z\x{{80}}-\x{{10FFFF}}]+{between})"))
    # What stays are the stretches between spans, each copied once.
    left = F.transform(F.array(F.struct(parts.alias("parts"), merged(F.col("spans")).alias("gone"))), lambda x: F.array_join(F.flatten(
        F.zip_with(F.concat(F.array(F.lit(0)), x["gone"]["stop"]), F.concat(x["gone"]["start"], F.array(F.size(x["parts"]))),
                   lambda start, stop: F.slice(x["parts"], start + 1, stop - start))), ""))[0]
    left = F.when(F.col("text_hash").isNull(), text).otherwise(F.concat(F.regexp_extract(text, "^" + between, 0), left))
    return rows.join(found, same, "left").select(*[
        left.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
