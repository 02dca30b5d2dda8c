import pytest
from pyspark.sql import functions as F

from pagewright.functions.text import clean_text, split_tokens
from pagewright.operators import frequency as fq
from pagewright.plans import frequency as plans

QUERIES = [
    "line_counts", "clean_lines", "line_tokens", "word_counts", "top_words_with_stop_words",
    "top_words", "corpus_stats", "frequency_histogram", "rare_word_share", "tf_idf",
    "sample_lines", "sample_words", "preview_clean_lines", "documents_top_words",
    "word_frequency_job", "distinctive_words", "word_collocations", "vocabulary_growth",
]


CLEAN_CASES = [
    ("  Don't STOP, now!  ", "dont stop now", ["dont", "stop", "now"]),
    ("A = 26^1", "a  261", ["a", "261"]),
    ("well-known", "wellknown", ["wellknown"]),
    ("a\tb c", "a\tb c", ["a\tb", "c"]),
    ("Été über", "t ber", ["t", "ber"]),
    ("a\xa0b", "a\xa0b", ["a\xa0b"]),
    ("?!", "", []),
    ("　x ", "x", ["x"]),
    ("line\r", "line", ["line"]),
]


def test_clean_and_tokens(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in CLEAN_CASES], "line string")
    got = df.select(clean_text("line").alias("c"), split_tokens(clean_text("line")).alias("t")).collect()
    for (src, want_c, want_t), row in zip(CLEAN_CASES, got):
        assert row["c"] == want_c, src
        assert list(row["t"]) == want_t, src


def test_statistics_example(spark):
    lines = spark.createDataFrame(
        [("k", "The cat, the dog."), ("k", ""), ("k", "A cat! Bird")], "corpus string, line string")
    stops = spark.createDataFrame([("the",), (" A",)], "word string")
    counts = fq.remove_stop_words(fq.word_counts(fq.tokenize(lines, ["corpus"]), ["corpus"]), stops)
    top = [(r.word, r.frequency) for r in fq.top_words(counts, ["corpus"]).orderBy("rank").collect()]
    assert top == [("cat", 2), ("bird", 1), ("dog", 1)]
    st = fq.corpus_stats(counts, lines).collect()[0]
    assert (st.distinct_words, st.total_words) == (3, 4)
    assert st.mean_frequency == pytest.approx(4 / 3)
    assert fq.line_counts(lines, ["corpus"]).collect()[0].lines == 3


def test_corpus_without_words_reports_zero(spark):
    lines = spark.createDataFrame([("a", "the"), ("b", "cat")], "corpus string, line string")
    stops = spark.createDataFrame([("the",)], "word string")
    counts = fq.remove_stop_words(fq.word_counts(fq.tokenize(lines, ["corpus"]), ["corpus"]), stops)
    rows = {r.corpus: r for r in fq.corpus_stats(counts, lines).collect()}
    assert rows["a"].distinct_words == 0 and rows["a"].mean_frequency is None
    assert rows["b"].total_words == 1


def test_histogram_single_value_and_sums(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("a", "y", 3)], "corpus string, word string, frequency bigint")
    rows = fq.frequency_histogram(counts).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r.words for r in rows) == 2
    assert rows[0].bin_low == pytest.approx(0.47712125471966244 - 0.5)


def test_approx_vocabulary_within_bound(spark, sf001):
    est = {r.corpus: r.distinct_words_estimate for r in plans.approx_vocabulary_size(spark, sf001).collect()}
    exact = {r.corpus: r.distinct_words for r in plans.corpus_stats(spark, sf001).collect()
             if r.distinct_words > 0}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def test_top_k_plan_limits_before_shuffle(spark, sf001):
    plan = plans.top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sample_is_stable_under_repartition(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    a = fq.sample_rows(lines, 0.05, 7, "file_path", "line_no")
    b = fq.sample_rows(lines.repartition(13), 0.05, 7, "file_path", "line_no")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    with pytest.raises(ValueError):
        fq.sample_rows(lines, 1.5, 7, "file_path")


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_vocabulary_estimate_within_five_percent(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    exact = {r.corpus: r.distinct_words for r in plans.corpus_stats(spark, d).collect()}
    est = {r.corpus: r.distinct_words_estimate for r in plans.approx_vocabulary_size(spark, d).collect()}
    assert set(est) == {c for c, n in exact.items() if n > 0}
    for corpus, n in est.items():
        assert abs(n - exact[corpus]) <= 0.05 * exact[corpus], corpus


def test_frequency_laws(spark, sf001):
    tokens = plans.line_tokens(spark, sf001).groupBy("corpus").count()
    counts = plans.word_counts(spark, sf001).groupBy("corpus").agg(F.sum("frequency").alias("n"))
    assert {r.corpus: r["count"] for r in tokens.collect()} == {r.corpus: r.n for r in counts.collect()}
    stats = {r.corpus: r.distinct_words for r in plans.corpus_stats(spark, sf001).collect()}
    bins = plans.frequency_histogram(spark, sf001).groupBy("corpus").agg(F.sum("words").alias("w"))
    assert {r.corpus: r.w for r in bins.collect()} == {c: n for c, n in stats.items() if n > 0}
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").count()
    assert sum(r.lines for r in plans.line_counts(spark, sf001).collect()) == lines


def test_lines_of_text_files(spark):
    # Made-up files for the test.
    texts = {"a": "\ufeffone\r\n\r\ntwo\rthree\n", "b": "", "c": "\n", "d": "x\u2028y\x0bz\n\n", "e": "last"}
    files = spark.createDataFrame([(k, t.encode()) for k, t in texts.items()], "path string, content binary")
    lines = {}
    for r in sorted(fq.file_lines(files).collect()):
        assert r["line_no"] == len(lines.setdefault(r["file_path"], []))
        lines[r["file_path"]].append(r["line"])
    assert lines == {"a": ["one", "", "two", "three"], "c": [""], "d": ["x\u2028y\x0bz", ""], "e": ["last"]}


def test_lines_per_task_are_bounded(spark):
    lines = spark.range(0, 60_000, 1, 1).select(
        F.lit("one.txt").alias("file_path"), F.col("id").alias("line_no"), F.lit("a b").alias("line"))
    tasks = lines.sparkSession.sparkContext.defaultParallelism * 3
    dealt = fq.deal_lines(lines, per_task=60_000 // tasks)
    assert dealt.count() == 60_000 and dealt.rdd.getNumPartitions() >= tasks
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60_000
