"""Mixing documents to target shares of sources, languages and topics.

Token counts are summed into cells of (source, language, topic).  Iterative
proportional fitting then rakes the cells: their weights are scaled to meet the
target share of each source, then of each language, then of each topic, and
again until all three hold.  A document is expected in the sample a number of
times in proportion to its cell's weight, scaled so that the sample holds the
wanted share of all tokens.  Where that number exceeds 1 the document is
repeated: 2.3 stands for two copies and a third one with a chance of 0.3.  So
the sample meets the targets also where a group has too few tokens of its own.

By default targets temper the corpus: a group with share ``s`` of the tokens
gets a share in proportion to ``s ** alpha``, so small groups gain and large
ones lose.  A missing source or language is a group of its own.  Cells without
tokens weigh 1.  How often a document of a cell is taken depends on its
``doc_id`` and text alone, so repeated rows share their fate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.operators.common import bounded_broadcast
from pagewright.sources.tables import materialize

GROUPS = ("source", "lang", "topic")
ALPHA = 0.7
KEEP = 0.6

#: Topic and words that mark it; the first that fits names the topic.
TOPICS = (
    ("licensing", ("license", "copyright")),
    ("contact", ("@", "phone")),
    ("tables", (" | ",)),
)


def topic(text: Column, topics: Sequence[tuple[str, Sequence[str]]] = TOPICS) -> Column:
    low = F.lower(text)
    found = F.lit("general")
    for name, marks in reversed(topics):
        hit = F.lit(False)
        for mark in marks:
            hit = hit | low.contains(mark)
        found = F.when(hit, F.lit(name)).otherwise(found)
    return found


def rake(spark: SparkSession, cells: DataFrame, groups: Sequence[str] = GROUPS, alpha: float = ALPHA,
         tolerance: float = 1e-3, rounds: int = 25) -> DataFrame:
    """``cells`` (the groups and their ``tokens``) with ``weight``, so that
    weighted token shares meet the tempered targets within ``tolerance``; a warning
    is logged where ``rounds`` rounds don't get there."""
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    for g in groups:
        targets = cells.groupBy(g).agg((F.sum("tokens") / whole).alias("share"))
        norm = targets.agg(F.sum(F.pow("share", F.lit(alpha)))).first()[0] or 1.0
        targets = targets.select(F.col(g).alias("name"), (F.pow("share", F.lit(alpha)) / norm).alias(f"{g}_target"))
        cells = cells.join(targets, F.col(g).eqNullSafe(F.col("name"))).drop("name")
    cells = cells.withColumn("weight", F.lit(1.0))
    held = lambda g: F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(g)) / whole
    for _ in range(rounds):
        for g in groups:
            cells = cells.withColumn("held", held(g)).withColumn(
                "weight", F.when(F.col("held") > 0, F.col("weight") * F.col(f"{g}_target") / F.col("held")).otherwise(F.col("weight"))).drop("held")
        cells = materialize(cells, spark, "raked_cells")
        off = cells.select(*[F.when(held(g) > 0, F.abs(held(g) / F.col(f"{g}_target") - 1)).otherwise(0.0).alias(g) for g in groups])
        if (off.agg(F.max(F.array_max(F.array(*groups)))).first()[0] or 0.0) <= tolerance:
            break
    else:
        logging.getLogger(__name__).warning("the weights miss their targets by more than %s after %d rounds", tolerance, rounds)
    return cells.select(*groups, "tokens", F.when(F.col("tokens") > 0, F.col("weight")).otherwise(1.0).alias("weight"))


def _cell(docs: DataFrame) -> dict[str, Column]:
    """The groups of each row of ``docs``."""
    return {"source": docs["source"], "lang": docs["lang"], "topic": F.coalesce(topic(docs["text"]), F.lit("general"))}


def _draw(spark: SparkSession, rows: DataFrame, counts: DataFrame, keep: float, alpha: float, seed: int) -> DataFrame:
    """``rows`` (with ``doc_id``, ``text_hash`` and the groups) with ``weight``,
    ``probability`` and ``copies``, by the ``n_tokens`` of ``counts``."""
    cells = rake(spark, counts.groupBy(*GROUPS).agg(F.sum("n_tokens").alias("tokens")), alpha=alpha)
    sums = cells.agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("weight")).alias("weighted")).first()
    scale = keep * sums["all"] / sums["weighted"] if sums["weighted"] else keep
    # Cells are of very uneven size, so rows stay where they are while cells are few.
    weights = bounded_broadcast(cells.select(*[F.col(g).alias(f"cell_{g}") for g in GROUPS], "weight"))
    same = F.lit(True)
    for g in GROUPS:
        same = same & F.col(g).eqNullSafe(F.col(f"cell_{g}"))
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(weights, same).drop(*[f"cell_{g}" for g in GROUPS])
            .withColumn("probability", F.col("weight") * scale)
            .withColumn("copies", F.ceil(F.col("probability") - draw)))


def count_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, source, lang, topic, n_tokens)`` of every row;
    tokens are words between white space."""
    words = F.coalesce(F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")), F.lit(0))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *[c.alias(g) for g, c in _cell(docs).items()],
                       F.greatest(words, F.lit(0)).cast("long").alias("n_tokens"))
    return materialize(rows, spark, "token_counts")


def mix_documents(spark: SparkSession, docs: DataFrame, keep: float = KEEP, alpha: float = ALPHA, seed: int = 11) -> DataFrame:
    """``(doc_id, text_hash, source, lang, topic, n_tokens, weight,
    probability, copies, selected)`` for every row of ``docs``.

    ``copies`` says how often the sample holds the row and ``probability`` how
    often it is expected to, which is above 1 for rows that are repeated."""
    rows = count_tokens(spark, docs)
    return _draw(spark, rows, rows, keep, alpha, seed).withColumn("selected", F.col("copies") > 0)


def sample_mixture(spark: SparkSession, docs: DataFrame, keep: float = KEEP, alpha: float = ALPHA, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it does."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"],
                       F.xxhash64(docs["text"]).alias("text_hash"), *[c.alias(g) for g, c in _cell(docs).items()])
    taken = _draw(spark, rows, count_tokens(spark, docs), keep, alpha, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
