"""Word-frequency operators: lines -> tokens -> counts -> summaries.

The pipeline stays in native expressions: cleaning is two regex rewrites,
tokens come from ``posexplode``, counting is a hash aggregate whose partial
(map-side) step absorbs hot words before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.ids import keyed_sample_filter
from pagewright.functions.text import clean_text, split_lines, split_tokens
from pagewright.operators.common import bounded_broadcast, running_total, top_k
from pagewright.sources.tables import materialize

#: Lines that a task may count the words of, where it counts them per document.
LINES_PER_TASK = 100_000


def lines_from_documents(docs: DataFrame, text_col: str = "text", corpus_col: str = "lang",
                         key_col: str = "doc_id") -> DataFrame:
    """Split multi-line texts at CR LF, CR or LF into ``(corpus, key, line_no,
    line)``; a null text gives no lines."""
    return docs.select(
        F.col(corpus_col).alias("corpus"), F.col(key_col),
        F.posexplode(split_lines(text_col)).alias("line_no", "line"))


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_path, line_no, line)`` of UTF-8 text files given with their
    bytes, numbered from 0 in file order.  LF, CR LF and CR end a line; a byte
    order mark is no text, and what follows the last line end is a line only if
    it isn't empty."""
    text = F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", "")
    lines = F.split(F.regexp_replace("text", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    return files.select(F.col("path").alias("file_path"), text.alias("text")).where("text != ''").select(
        "file_path", F.posexplode(lines).alias("line_no", "line")).withColumn("line_no", F.col("line_no").cast("long"))


def deal_lines(lines: DataFrame, per_task: int = LINES_PER_TASK) -> DataFrame:
    """``lines`` over as many tasks as keep each at about ``per_task`` lines.

    For counts per document and word: a task holds one for nearly every other
    word that it reads, and a split of a compressed table can be huge.  Lines of
    one document stay together in long stretches, so its words meet early.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / per_task))
    return lines.repartition(tasks, F.col("file_path"), F.floor(F.col("line_no") / 10_000))


def clean_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``clean_line`` to each line (see ``clean_text``)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    return lines.select(*keep, clean_text("line").alias("clean_line"))


def tokenize(lines: DataFrame, keep: list[str], with_position: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, optional ``position``
    among the line's non-empty tokens, and ``word``."""
    tokens = split_tokens(clean_text("line"))
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("position", "word"))
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_counts(tokens: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each word per group: ``by + [word, frequency]``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("frequency"))


def normalized_stop_words(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop entries trimmed of spaces and lower-cased."""
    return stop_words.select(F.lower(F.trim(F.col(col))).alias("word")).where(
        F.col("word").isNotNull()).distinct()


def remove_stop_words(counts: DataFrame, stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose word is a stop word (anti join; the stop list is
    broadcast only when its size is checked to be small)."""
    stops = bounded_broadcast(normalized_stop_words(stop_words, col))
    return counts.join(stops, on="word", how="left_anti").select(*counts.columns)


def top_words(counts: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """Most frequent words per group, ties by word ascending."""
    ranked = top_k(counts, by, [F.desc("frequency"), F.asc("word")], k)
    return ranked.select(*by, F.col("rank").cast("int"), "word", "frequency")


def line_counts(lines: DataFrame, by: list[str]) -> DataFrame:
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"))


def corpus_stats(counts: DataFrame, corpora: DataFrame, by: str = "corpus") -> DataFrame:
    """Distinct words, total words and their ratio per corpus.

    ``corpora`` lists every corpus to report; one without words gets 0, 0
    and a null ratio.
    """
    agg = counts.groupBy(by).agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("frequency").alias("total_words"))
    out = corpora.select(by).distinct().join(agg, on=by, how="left")
    d = F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("total_words"), F.lit(0)).cast("bigint")
    return out.select(
        by, d.alias("distinct_words"), t.alias("total_words"),
        F.try_divide(t.cast("double"), F.nullif(d, F.lit(0)).cast("double")).alias("mean_frequency"))


def frequency_histogram(counts: DataFrame, by: str = "corpus", bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``log10(frequency)`` per corpus.

    Bins run from the corpus minimum to its maximum (widened by 0.5 on each
    side when they are equal); bin b covers [low, high), the last one also
    holds the maximum.  Empty bins are emitted.
    """
    x = counts.select(by, F.log10(F.col("frequency").cast("double")).alias("x"))
    rng = x.groupBy(by).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).select(
        by,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    binned = (
        x.join(rng, on=by)
        .select(by, F.least(
            F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins).cast("int") + 1,
            F.lit(bins)).alias("bin"))
        .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("words"))
    )
    grid = rng.select(by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return grid.join(binned, on=[by, "bin"], how="left").select(
        by, "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words"))


def rare_word_share(counts: DataFrame, by: str = "corpus", below: int = 5) -> DataFrame:
    """Share of the vocabulary seen fewer than ``below`` times."""
    return counts.groupBy(by).agg(
        F.count_if(F.col("frequency") < below).alias("rare_words"),
        F.count(F.lit(1)).alias("distinct_words"),
    ).select(by, "rare_words", "distinct_words",
             (F.col("rare_words") / F.col("distinct_words")).alias("share"))


def approx_vocabulary_size(tokens: DataFrame, by: str = "corpus", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per corpus.

    With ``rsd = 0.01`` three standard errors are 3%, inside a 5% bound; the
    sketch is merged map-side, so no word list is shuffled.
    """
    return tokens.groupBy(by).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate"))


def tf_idf(tokens: DataFrame, documents: DataFrame, doc: str = "file_path") -> DataFrame:
    """tf = count / tokens in the document, idf = ln(N / df), unsmoothed.

    ``documents`` lists every document (also those without tokens) for N.
    Document totals and document frequencies are aggregates joined back on
    their key, so a hot word or a large document is a skewed join (split by
    AQE) rather than one task holding a whole window partition.
    """
    per_doc_word = tokens.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("n"))
    # Three aggregates read the counts: they are written once.
    per_doc_word = materialize(per_doc_word, tokens.sparkSession, "document_words")
    doc_tokens = per_doc_word.groupBy(doc).agg(F.sum("n").alias("doc_tokens"))
    df_ = per_doc_word.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = documents.select(F.count_distinct(doc)).scalar()
    out = per_doc_word.join(doc_tokens, on=doc).join(df_, on="word")
    tf = F.col("n") / F.col("doc_tokens")
    idf = F.ln(n_docs.cast("double") / F.col("df"))
    return out.select(doc, "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf"))


def sample_rows(df: DataFrame, fraction: float, seed: int, *key: str) -> DataFrame:
    """Keyed sample: keep a row when the hash of (seed, key...) falls below
    ``fraction * 2**32``.  Copies of a row share their fate, and the result
    depends on neither partitioning nor order."""
    if not 0.0 <= fraction <= 1.0 or math.isnan(fraction):
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(keyed_sample_filter(fraction, seed, *key))


def preview(df: DataFrame, by: list[str], order_by: list[str], offset: int, limit: int,
            pos_col: str = "row_pos") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of each group in the given order."""
    ranked = top_k(df, by, [F.asc(c) for c in order_by], offset + limit, pos_col)
    return ranked.where(F.col(pos_col) > offset).withColumn(pos_col, F.col(pos_col).cast("int"))


def distinctive_words(counts: DataFrame, by: str = "corpus", k: int = 10) -> DataFrame:
    """Words most characteristic of each corpus against all the others.

    Dunning's log-likelihood G2 compares a word's count ``a`` in the corpus
    (``n_c`` tokens) with its count ``b`` in the other corpora (``n_o``
    tokens): ``G2 = 2 (a ln(a / E1) + b ln(b / E2))`` with expected counts
    ``E1 = n_c (a + b) / N`` and ``E2 = n_o (a + b) / N``.  Only words
    relatively more frequent in the corpus than elsewhere rank; ties go to
    the word.  With a single corpus there is nothing to compare against and
    no row is returned.
    """
    # One row per corpus; AQE broadcasts it at run time (a size check up
    # front would count every token once more).
    corpus_tokens = counts.groupBy(by).agg(F.sum("frequency").alias("n_c"))
    word_tokens = counts.groupBy("word").agg(F.sum("frequency").alias("n_w"))
    grand = counts.select(F.sum("frequency").cast("double")).scalar()
    a = F.col("frequency").cast("double")
    b = (F.col("n_w") - F.col("frequency")).cast("double")
    n_c = F.col("n_c").cast("double")
    n_o = grand - n_c
    e1 = n_c * (a + b) / grand
    e2 = n_o * (a + b) / grand
    g2 = 2 * (a * F.ln(a / e1) + F.when(b > 0, b * F.ln(b / e2)).otherwise(F.lit(0.0)))
    scored = counts.join(corpus_tokens, by).join(word_tokens, "word").where(
        (n_o > 0) & (a * n_o > b * n_c)).select(
        by, "word", "frequency", b.cast("bigint").alias("other_frequency"), g2.alias("log_likelihood"))
    ranked = top_k(scored, [by], [F.desc("log_likelihood"), F.asc("word")], k)
    return ranked.select(by, F.col("rank").cast("int"), "word", "frequency", "other_frequency",
                         "log_likelihood")


def word_collocations(lines: DataFrame, stop_words: DataFrame, by: str = "corpus", k: int = 10) -> DataFrame:
    """Neighbouring words that stand together more often than chance, best first.

    A pair's score is Dunning's log-likelihood ratio of the table that splits all
    pairs of the group by whether they share its first and its second word.  Pairs
    with a stop word count there but aren't returned.  Everything after the first
    aggregate works on one row per different pair.
    """
    words, one_less = F.col("words"), F.greatest(F.size("words") - 1, F.lit(0))
    pairs = lines.select(by, split_tokens(clean_text("line")).alias("words")).select(by, F.explode(F.arrays_zip(
        F.slice(words, 1, one_less).alias("first_word"), F.slice(words, 2, one_less).alias("second_word"))).alias("pair"))
    counts = materialize(pairs.groupBy(by, "pair.first_word", "pair.second_word").agg(F.count("*").alias("frequency")),
                         lines.sparkSession, "word_pairs")
    shown = counts
    for word in ("first_word", "second_word"):
        shown = remove_stop_words(shown.withColumnRenamed(word, "word"), stop_words).withColumnRenamed("word", word)
    total = lambda name, *keys: counts.groupBy(by, *keys).agg(F.sum("frequency").cast("double").alias(name))
    shown = (shown.join(total("a", "first_word"), [by, "first_word"])
             .join(total("b", "second_word"), [by, "second_word"]).join(total("n"), by))
    f, a, b, n = (F.col(c).cast("double") for c in ("frequency", "a", "b", "n"))
    cells = [(f, a * b), (a - f, a * (n - b)), (b - f, (n - a) * b), (n - a - b + f, (n - a) * (n - b))]
    score = 2 * sum(F.when(seen > 0, seen * F.ln(seen * n / product)).otherwise(0.0) for seen, product in cells)
    scored = shown.where(f * n > a * b).withColumn("score", score)
    ranked = top_k(scored, [by], [F.round("score", 6).desc(), F.asc("first_word"), F.asc("second_word")], k)
    return ranked.select(by, F.col("rank").cast("int"), "first_word", "second_word", "frequency", "score")


def vocabulary_growth(lines: DataFrame, stop_words: DataFrame, step: int = 1000) -> DataFrame:
    """Different non-stop words among the first ``step``, 2 ``step``, ... and all
    words of each corpus, read file by file and line by line.  Copies of a line
    count once.

    Every word gets its place in the corpus; a word is new where it stands first,
    so the curve is a running total of new words per step.
    """
    lines = lines.select("corpus", "file_path", "line_no", "line").dropDuplicates(["file_path", "line_no"])
    words = remove_stop_words(tokenize(lines, ["corpus", "file_path", "line_no"], with_position=True), stop_words)
    words = materialize(words.withColumn("part", F.floor(F.col("line_no") / 1000)), lines.sparkSession, "placed_words")
    placed = running_total(words, ["corpus"], ["file_path", "part"], ["line_no", "position"], F.lit(1), "place")
    at = F.floor((F.col("place") - 1) / step).alias("at")
    first = placed.groupBy("corpus", "word").agg(F.min("place").alias("place"))
    new = first.groupBy("corpus", at).agg(F.count("*").alias("new"))
    steps = placed.groupBy("corpus", at).agg(F.max("place").alias("words")).join(new, ["corpus", "at"], "left")
    steps = steps.withColumn("part", F.floor(F.col("at") / 10_000))
    return running_total(steps, ["corpus"], ["part"], ["at"], F.coalesce("new", F.lit(0)), "distinct_words").select(
        "corpus", "words", "distinct_words")
