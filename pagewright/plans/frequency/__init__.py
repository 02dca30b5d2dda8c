"""Word-frequency queries over ``text_lines`` / ``stop_words`` (and the
``documents`` table for the per-language slice).

Each function is ``f(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import frequency as fq
from pagewright.sources.tables import load_saved, materialize, read_table, save_table, work_location

LINE_KEYS = ["corpus", "file_path", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", spread=True)


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def _all_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir).select("corpus", "line")
    return fq.word_counts(fq.tokenize(lines, ["corpus"]), ["corpus"])


def _content_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.remove_stop_words(_all_counts(spark, tables_dir), _stops(spark, tables_dir))


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per corpus, blank lines and repeated rows included."""
    return fq.line_counts(_lines(spark, tables_dir).select("corpus"), ["corpus"])


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cleaned: ASCII letters, digits and whitespace kept,
    lower-cased, stripped."""
    return fq.clean_lines(_lines(spark, tables_dir), LINE_KEYS)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return fq.tokenize(_lines(spark, tables_dir), LINE_KEYS, with_position=True).select(
        *LINE_KEYS, F.col("position").cast("int"), "word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each cleaned word per corpus, stop words included."""
    return _all_counts(spark, tables_dir)


def top_words_with_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent words per corpus before stop-word removal."""
    return fq.top_words(_all_counts(spark, tables_dir), ["corpus"], 10)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent non-stop words per corpus."""
    return fq.top_words(_content_counts(spark, tables_dir), ["corpus"], 10)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and total non-stop words per corpus and their ratio."""
    return fq.corpus_stats(_content_counts(spark, tables_dir),
                           _lines(spark, tables_dir).select("corpus"))


def frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of log10 non-stop word frequency per corpus."""
    counts = materialize(_content_counts(spark, tables_dir), spark, "word_counts")
    return fq.frequency_histogram(counts, "corpus", 10)


def rare_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each corpus's non-stop vocabulary seen fewer than 5 times."""
    return fq.rare_word_share(_content_counts(spark, tables_dir), "corpus", 5)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-stop words per corpus."""
    lines = _lines(spark, tables_dir).select("corpus", "line")
    stops = fq.normalized_stop_words(_stops(spark, tables_dir))
    from pagewright.operators.common import bounded_broadcast
    tokens = fq.tokenize(lines, ["corpus"]).join(bounded_broadcast(stops), "word", "left_anti")
    return fq.approx_vocabulary_size(tokens, "corpus")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf, idf and tf-idf per text file and word (stop words kept)."""
    lines = read_table(spark, tables_dir, "text_lines")
    return fq.tf_idf(fq.tokenize(fq.deal_lines(lines), ["file_path"]), lines.select("file_path"))


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed sample of lines at fraction 0.0002, seed 80."""
    return fq.sample_rows(_lines(spark, tables_dir), 0.0002, 80, "file_path", "line_no").select(
        "corpus", "file_path", "line_no", "line")


def sample_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed sample of word occurrences at fraction 0.00001, seed 90."""
    toks = line_tokens(spark, tables_dir)
    return fq.sample_rows(toks, 0.00001, 90, "file_path", "line_no", "position")


def preview_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows 42..60 of each corpus's cleaned lines in file order; only those
    rows are cleaned."""
    shown = fq.preview(_lines(spark, tables_dir), ["corpus"], ["file_path", "line_no"], 41, 19)
    return fq.clean_lines(shown, ["corpus", "row_pos", "file_path", "line_no"])


def documents_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent non-stop words per language of ``documents``.

    Lines are split and cleaned where the document rows are read; a document
    is one row of bounded size, so no task holds more than its split of the
    table and no shuffle of the text is needed before the partial counts.
    """
    docs = read_table(spark, tables_dir, "documents", spread=True).select("doc_id", "text", "lang")
    lines = fq.lines_from_documents(docs).select("corpus", "line")
    counts = fq.remove_stop_words(fq.word_counts(fq.tokenize(lines, ["corpus"]), ["corpus"]),
                                  _stops(spark, tables_dir))
    return fq.top_words(counts, ["corpus"], 10).withColumnRenamed("corpus", "lang")


def run_word_frequency_job(spark: SparkSession, lines: DataFrame, stop_words: DataFrame,
                           out_dir: str) -> DataFrame:
    """The whole word-frequency job.

    Counts all words per corpus once and writes them; every summary is
    derived from that written table, so the token scan runs a single time.
    Writes (overwriting) ``word_counts`` (non-stop), ``top_words``,
    ``top_words_with_stop_words``, ``corpus_stats`` and
    ``frequency_histogram`` under ``out_dir`` and returns the written
    non-stop counts.
    """
    all_counts_path = save_table(
        fq.word_counts(fq.tokenize(lines.select("corpus", "line"), ["corpus"]), ["corpus"]),
        out_dir, "word_counts_with_stop_words")
    all_counts = spark.read.parquet(all_counts_path)
    content = fq.remove_stop_words(all_counts, stop_words)
    save_table(content, out_dir, "word_counts")
    content = load_saved(spark, out_dir, "word_counts")
    save_table(fq.top_words(all_counts, ["corpus"], 10), out_dir, "top_words_with_stop_words")
    save_table(fq.top_words(content, ["corpus"], 10), out_dir, "top_words")
    save_table(fq.corpus_stats(content, lines.select("corpus")), out_dir, "corpus_stats")
    save_table(fq.frequency_histogram(content), out_dir, "frequency_histogram")
    return content


def word_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job over ``text_lines``; tables go to the shared work area."""
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    out_dir = work_location(spark, "word_frequency_job", key)
    return run_word_frequency_job(spark, _lines(spark, tables_dir), _stops(spark, tables_dir),
                                  out_dir)


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten non-stop words per corpus most over-represented against the
    other corpora, by log-likelihood."""
    counts = materialize(_content_counts(spark, tables_dir), spark, "word_counts")
    return fq.distinctive_words(counts, "corpus", 10)


def text_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of the text files in the office-file container."""
    files = read_table(spark, tables_dir, "word_files").where(F.lower("path").endswith(".txt"))
    return fq.file_lines(files)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten set phrases of two words per corpus, by log-likelihood."""
    return fq.word_collocations(_lines(spark, tables_dir), _stops(spark, tables_dir))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-stop words met after each thousand words of a corpus."""
    return fq.vocabulary_growth(_lines(spark, tables_dir), _stops(spark, tables_dir))
