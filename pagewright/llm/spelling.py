"""Spelling variants: words one edit apart, found with a variable-length gram index.

1. **Dictionary.**  Strings of one or two characters that hold a large share of
   all places in the vocabulary are too frequent to tell words apart.  As each
   holds at least that share, their number is bounded, whatever the corpus.
2. **Decomposition.**  A word is cut into grams from the left, each growing while
   it is in the dictionary, and once more from the right.  Where a gram ends
   depends on its own characters only.
3. **Bounds.**  One edit spoils only the grams that touch it.  For each place of
   an edit the grams before it (cut from the left) and after it (cut from the
   right) bound what is affected; a partner must hold all others.  The lists of
   these grams are merged by joining on all of them at once.
4. **Verification** of each candidate pair by its edit distance.

An edit is one inserted, deleted or replaced code point.  Null and empty texts
have no words; words without a near one are returned with null and zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A gram is in the dictionary if it holds this share of the places in all words.
FREQUENT_SHARE = 1 / 100
LONGEST_GRAM = 3
#: Words compared have at least so many code points and occurrences.
MIN_LENGTH, MIN_COUNT = 7, 2
#: A form must be this many times as frequent as the word it stands for.
FORM_RATIO = 10


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters, with A-Z in lower case."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("([a-z\\u00C0-\\u00FF]+)"))).alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words long and frequent enough to be compared."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame, share: float = FREQUENT_SHARE, longest: int = LONGEST_GRAM) -> frozenset[str]:
    """Grams shorter than ``longest`` that hold at least ``share`` of all places
    in the distinct words: at most ``(longest - 1) / share`` strings."""
    n = F.char_length("word")
    total = words.agg(F.sum(n)).first()[0] or 0
    places = words.select("word", n.alias("n"), F.explode(F.sequence(F.lit(1), n)).alias("at"))
    grams = places.select("*", F.explode(F.sequence(F.lit(1), F.lit(longest - 1))).alias("size")).where("at + size <= n + 1")
    found = (grams.groupBy(F.substring("word", F.col("at"), F.col("size")).alias("gram")).count()
             .where(F.col("count") >= max(1.0, share * total)))
    return frozenset(r["gram"] for r in found.collect())


def _cuts(word: str, frequent: frozenset[str], longest: int) -> list[tuple[int, int]]:
    """Places where grams of ``word`` end, each with a checksum of all before it.
    Beyond 64 grams ever fewer places are named, so that a very long word has some
    hundred keys; which ones depends on the grams before them alone."""
    cuts, at, end, total, n = [(0, 0)], 0, 1, 0, 0
    while end <= len(word):
        gram = word[at:end]
        if end - at == longest or gram not in frequent:
            total = zlib.crc32(gram.encode(), total)
            at, n = end, n + 1
            if n % (1 << max(0, n.bit_length() - 6)) == 0:
                cuts.append((end, total))
        end += 1
    return cuts


def surviving_grams(word: str, frequent: frozenset[str], backward: frozenset[str],
                    longest: int = LONGEST_GRAM) -> Iterator[tuple[bool, int, int, int]]:
    """``(gap, key, low, high)``: the grams that ``key`` stands for survive an
    edit at the places ``low`` to ``high``.  With ``gap`` a character is inserted
    there, else the one there is lost.  ``backward`` has ``frequent`` reversed."""
    before, after = _cuts(word, frequent, longest), _cuts(word[::-1], backward, longest)
    for gap in (False, True):
        last = len(word) - (not gap)
        # The last place for which each gram cut from the right still survives.
        x, y, low = 0, len(after) - 1, 0
        while low <= last:
            while x + 1 < len(before) and before[x + 1][0] <= low:
                x += 1
            while after[y][0] > last - low:
                y -= 1
            high = min(last - after[y][0], before[x + 1][0] - 1 if x + 1 < len(before) else last)
            yield gap, (before[x][1] << 32 | after[y][1]) - (1 << 63), low, high
            low = high + 1


def near_words(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for all pairs of words in ``(word, n)`` that are
    one edit apart, each pair in both directions."""
    frequent = gram_dictionary(counts)
    backward = frozenset(g[::-1] for g in frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            found = [(k, *row) for k, word in enumerate(words) for row in surviving_grams(word, frequent, backward)]
            if found:
                row, gap, key, low, high = zip(*found)
                own = batch.take(pa.array(row, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [own.column("word"), own.column("n"), pa.array(gap, pa.bool_()), pa.array(key, pa.int64()),
                     pa.array(low, pa.int32()), pa.array(high, pa.int32())], names=["word", "n", "gap", "key", "low", "high"])

    grams = counts.select("word", "n").mapInArrow(index, "word string, n long, gap boolean, key long, low int, high int")
    grams = materialize(grams.withColumn("size", F.char_length("word")), spark, "gram_index")
    x = grams.select("key", (F.col("size") + F.col("gap").cast("int")).alias("size"), F.col("word").alias("a"),
                     F.col("n").alias("a_n"), "gap", "low", "high")
    y = grams.where("NOT gap").select("key", "size", F.col("word").alias("b"), F.col("n").alias("b_n"))
    start = lambda word, n: F.substring(F.col(word), F.lit(1), n)
    # A pair can share several keys; it counts at the place where the words part.
    parts_here = (start("a", F.col("low")) == start("b", F.col("low"))) & (start("a", F.col("high") + 1) != start("b", F.col("high") + 1))
    pairs = x.join(y, ["key", "size"]).where(
        (F.col("gap") | (F.col("a") < F.col("b"))) & parts_here & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms that starts at a word ends.
    Every pass doubles the steps taken, and counts bound a chain to 19 steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), spark, "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = materialize(step, spark, "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``(word, n)``.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ten times as frequent, ``root`` the end
    of the chain of forms, or the word itself.
    """
    counts = materialize(counts.select("word", "n"), spark, "word_counts")
    best = near_words(spark, counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"))
    found = materialize(found, spark, "forms")
    roots = _roots(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
