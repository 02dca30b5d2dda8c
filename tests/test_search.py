import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagewright.operators import search as se
from pagewright.operators import service_desk as sd
from pagewright.operators import word_files as wf
from pagewright.plans import load_sql, sql_names
from pagewright.plans import search as plans
from pagewright.plans.index import WORD_ROOT

from tests.oracle import assert_same

PKG = "pagewright.plans.search"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), sf001, load_sql(PKG, name))


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, load_sql(PKG, name))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_recall(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    exact = plans.vector_search(spark, d).select("query_id", "content_id").collect()
    approx = plans.approx_vector_search(spark, d).collect()
    want: dict = {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.content_id)
    got: dict = {}
    for r in approx:
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(want)
    recalls = []
    for q, ids in want.items():
        rows = got[q]
        assert [r.rank for r in rows] == sorted(r.rank for r in rows)
        assert len({r.content_id for r in rows}) == len(rows) == len(ids)
        recalls.append(len(ids & {r.content_id for r in rows}) / len(ids))
    assert sum(recalls) / len(recalls) >= 0.9


def test_exact_search_blocks_agree(spark, sf001):
    index = spark.read.parquet(f"{sf001}/search_index.parquet")
    queries = spark.read.parquet(f"{sf001}/search_queries.parquet")
    rows, qs = se.usable_index(index), se.usable_queries(queries)
    one = se._rank(se.scan_candidates(rows, qs, 5), 5).collect()
    many = se._rank(se.scan_candidates(rows, qs, 5, rows_per_group=7, queries_per_block=2), 5).collect()
    key = lambda r: (r.query_id, r.rank)
    one, many = sorted(one, key=key), sorted(many, key=key)
    assert [(r.query_id, r.rank, r.content_id) for r in one] == \
        [(r.query_id, r.rank, r.content_id) for r in many]
    assert all(abs(a.score - b.score) < 1e-12 for a, b in zip(one, many))


def test_keyword_blocks_agree(spark, sf001):
    index = spark.read.parquet(f"{sf001}/search_index.parquet")
    queries = spark.read.parquet(f"{sf001}/search_queries.parquet")
    one = se.keyword_search(index, queries, 10).collect()
    many = se.keyword_search(index, queries, 10, rows_per_group=9, queries_per_block=3).collect()
    key = lambda r: (r.query_id, r.rank)
    one, many = sorted(one, key=key), sorted(many, key=key)
    assert [(r.query_id, r.rank, r.content_id) for r in one] == \
        [(r.query_id, r.rank, r.content_id) for r in many]
    assert all(abs(a.score - b.score) < 1e-9 for a, b in zip(one, many))


@pytest.mark.parametrize("n", [16_000, 131_072])
def test_recall_holds_as_the_index_grows(spark, tmp_path, n):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up vectors in clusters of 40, whose members have a cosine of about 0.6.
    rng, dim = np.random.default_rng(5), 128
    centres = rng.standard_normal((n // 40, dim))
    near = lambda m: (centres[rng.integers(0, len(centres), m)] + 0.8 * rng.standard_normal((m, dim))).astype(np.float32)
    lists = lambda v: pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), dim).cast(pa.list_(pa.float32()))
    pq.write_table(pa.table({"content_id": [f"r{i}" for i in range(n)], "content_embedding": lists(near(n))}),
                   tmp_path / "index.parquet", row_group_size=20_000)
    pq.write_table(pa.table({"query_id": np.arange(100), "query_embedding": lists(near(100))}), tmp_path / "queries.parquet")
    index, queries = (spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("index", "queries"))
    pairs = lambda df: {(r["query_id"], r["content_id"]) for r in df.collect()}
    exact = pairs(se.vector_search(index, queries, 5, dim=dim))
    found = pairs(se.approx_vector_search(index, queries, 5, dim=dim, screen_dims=64))
    assert len(found) == len(exact) == 500
    assert len(found & exact) >= 0.9 * len(exact)


def test_every_query_gets_k_rows_of_a_tightly_clustered_index(spark, tmp_path):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up vectors in 100 tight clusters; queries lie near a cluster, not in it.
    rng, dim = np.random.default_rng(5), 256
    centres = rng.standard_normal((100, dim))
    near = lambda m, far: (centres[rng.integers(0, 100, m)] + far * rng.standard_normal((m, dim))).astype(np.float32)
    lists = lambda v: pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), dim).cast(pa.list_(pa.float32()))
    pq.write_table(pa.table({"content_id": [f"r{i}" for i in range(5000)], "content_embedding": lists(near(5000, 0.02))}),
                   tmp_path / "index.parquet")
    pq.write_table(pa.table({"query_id": np.arange(2000), "query_embedding": lists(near(2000, 0.8))}), tmp_path / "queries.parquet")
    index, queries = (spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("index", "queries"))
    found = se.approx_vector_search(index, queries, 5, dim=dim, screen_dims=64).groupBy("query_id").count().collect()
    assert len(found) == 2000
    assert {r["count"] for r in found} == {5}


def test_index_vectors_are_not_shuffled(spark, sf001):
    plan = plans.vector_search(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and "Join" not in plan and "CoGroup" not in plan


def test_filter_index_by_list_and_table_agree(spark, sf001):
    index = spark.read.parquet(f"{sf001}/search_index.parquet")
    some = index.limit(3).collect()
    ids = [some[0].content_id, some[1].text_document_id or some[1].image_document_id, "no such id",
           some[2].content_id.upper()]
    by_list = se.filter_index(index, ids)
    by_table = se.filter_index(index, spark.createDataFrame([(i,) for i in ids], "id string"))
    assert sorted(by_list.collect()) == sorted(by_table.collect())
    assert se.filter_index(index, []).count() == 0
    plan = by_list._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def bm25(docs, queries, k, digits=12):
    """``(query, rank, row, score)`` by scoring every row for every query."""
    terms = lambda text: "".join(ch for ch in text.lower() if ch.isascii() and ch.isalnum() or ch.isspace()).split()
    docs = {i: collections.Counter(terms(text)) for i, text in docs}
    avgdl = sum(map(collections.Counter.total, docs.values())) / len(docs)
    holders = collections.Counter(t for own in docs.values() for t in own)
    out = []
    for qid, text in queries:
        scored = []
        for i, own in docs.items():
            s = sum(math.log(1 + (len(docs) - holders[t] + 0.5) / (holders[t] + 0.5)) * own[t] * 2.2
                    / (own[t] + 1.2 * (0.25 + 0.75 * own.total() / avgdl)) for t in sorted(set(terms(text))) if t in own)
            if s > 0:
                scored.append((-round(s, digits), i, s))
        out += [(qid, rank, i, s) for rank, (_, i, s) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out)


def assert_ranked(got, want):
    got = sorted(map(tuple, got))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, want))


def test_keyword_search_with_a_hot_term_matches_brute_force(spark):
    # Made-up index rows for the test: every row holds the hot term "the".
    rnd = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "eps"]
    rows = [(f"c{i:04d}", "t", " ".join(["the"] + rnd.choices(words, k=rnd.randint(0, 6))))
            for i in range(1500)]
    queries = [(1, "the"), (2, "The beta!"), (3, "gamma gamma delta"), (4, "?!")]
    index = spark.createDataFrame(rows, "content_id string, document_title string, content_text string")
    qdf = spark.createDataFrame(queries, "query_id long, query_text string")
    got = se.keyword_search(index, qdf, 10, rows_per_group=200, queries_per_block=2).collect()
    assert_ranked(got, bm25([(i, f"{title} {text}") for i, title, text in rows], queries, 10))


def test_keyword_search_skips_groups_without_better_rows(spark):
    # Made-up rows in one task: the first group holds the word often, the others once.
    rows = [(f"c{i:03d}", "", "rare " * (9 if i < 10 else 1) + "filler " * (1 if i < 10 else 9)) for i in range(100)]
    index = spark.createDataFrame(rows, "content_id string, document_title string, content_text string").coalesce(1)
    terms = index.select("content_id", F.split(F.trim("content_text"), " ").alias("terms"))
    queries = spark.createDataFrame([(1, ["rare"], [1.0])], "query_id long, terms array<string>, idfs array<double>")
    found = se._keyword_candidates(terms, queries, 5, 10.0, 10, 10, 12).collect()
    assert [r.content_id for r in found] == ["c000", "c001", "c002", "c003", "c004"]


def test_keyword_search_of_nothing(spark):
    index = spark.createDataFrame([("a", None, None)], "content_id string, document_title string, content_text string")
    queries = spark.createDataFrame([(1, "word"), (2, None)], "query_id long, query_text string")
    assert se.keyword_search(index, queries).count() == 0
    assert se.keyword_search(index.limit(0), queries).count() == 0
    assert se.keyword_search(index, queries.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incident_articles_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    files = spark.read.parquet(f"{tables}/word_files.parquet")
    documents = wf.extract_word_files(files, WORD_ROOT).where("error IS NULL").collect()
    valid = spark.read.parquet(f"{tables}/incidents.parquet").transform(sd.first_received).transform(sd.validate_incidents).where("valid")
    reported = [(r.request_id, f"{r.subject or ''} {r.symptom or ''}") for r in valid.orderBy("request_id").limit(60).collect()]
    titles = {d.doc_id: d.document_title for d in documents}
    found = plans.incident_articles(spark, tables).collect()
    assert all(titles[r.doc_id] == r.document_title for r in found)
    chosen = {i for i, _ in reported}
    assert_ranked([(r.request_id, r["rank"], r.doc_id, r.score) for r in found if r.request_id in chosen],
                  bm25([(d.doc_id, f"{d.document_title} {d.text}") for d in documents], reported, 3, 6))


def test_vector_problems_in_order(spark):
    good = [0.0] * 1023 + [1.0]
    # Made-up vectors for the test, one per problem.
    rows = [("ok", good), ("missing", None), ("short", [1.0] * 768),
            ("nullel", [None] + good[1:]), ("nan", [float("nan")] + good[1:]),
            ("inf", [float("inf")] + good[1:]), ("zero", [0.0] * 1024),
            ("null_and_nan", [None, float("nan")] + good[2:])]
    index = spark.createDataFrame(rows, "content_id string, content_embedding array<float>")
    got = {r.content_id: (r.problem, r.dims) for r in se.index_vector_check(index).collect()}
    assert got == {"missing": ("missing", None), "short": ("wrong_dimension", 768),
                   "nullel": ("null_element", 1024), "nan": ("not_finite", 1024),
                   "inf": ("not_finite", 1024), "zero": ("zero_vector", 1024),
                   "null_and_nan": ("null_element", 1024)}
    queries = spark.createDataFrame(
        [(1, "fine", good), (2, "   ", good), (3, None, None), (4, "x", [0.0] * 1024)],
        "query_id long, query_text string, query_embedding array<float>")
    q = {r.query_id: r.problem for r in se.query_vector_check(queries).collect()}
    assert q == {2: "no_text", 3: "missing", 4: "zero_vector"}


def test_vector_scan_makes_no_second_copy_of_the_index(spark, peak_of_task):
    rows = np.random.default_rng(3).standard_normal((4_000, 1024)).astype(np.float32)
    queries = spark.createDataFrame([(i, rows[i].tolist()) for i in range(3)], "query_id long, vec array<float>")
    index = spark.createDataFrame([("a", rows[0].tolist())], "content_id string, vec array<float>")
    batch = pa.RecordBatch.from_pydict({"content_id": [str(i) for i in range(4_000)], "vec": pa.array(list(rows))})
    assert peak_of_task(lambda: se.scan_candidates(index, queries, 5), batch) < rows.nbytes


def test_keyword_scan_unpacks_one_group_at_a_time(spark, peak_of_task):
    index = spark.createDataFrame([("a", "t", "some words")], "content_id string, document_title string, content_text string")
    queries = spark.createDataFrame([(1, "words")], "query_id long, query_text string")
    search = lambda rows: lambda: se.keyword_search(index, queries, 5, rows_per_group=rows)
    batch = pa.RecordBatch.from_pydict({"content_id": [str(i) for i in range(4_000)],
                                        "terms": [[f"w{i}", "words", *map(str, range(50))] for i in range(4_000)]})
    assert peak_of_task(search(250), batch) < peak_of_task(search(4_000), batch) / 4
