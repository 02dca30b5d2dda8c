"""The whole-table queries against plain-Python versions."""

import os
from collections import Counter

import duckdb
import pytest

from pagewright.llm import alignment, licenses, queries
from tests.llm import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(tables):
    return duckdb.sql(f"SELECT doc_id, text FROM '{tables}/documents.parquet'").fetchall()


def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_measures(spark, tables, rows):
    got = found(queries.line_quality(spark, tables), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed")
    assert got == Counter((i, *brute.quality(t)) for i, t in rows)


def test_quality_keeps_good_documents(spark, tables):
    kept = {r["doc_id"]: r["kept"] for r in queries.line_quality(spark, tables).where("NOT base_failed").collect()}
    labels = duckdb.sql(f"SELECT doc_id, quality FROM '{tables}/labels.parquet' WHERE quality IS NOT NULL").fetchall()
    good = [kept[i] for i, q in labels if q == 1 and i in kept]
    assert sum(good) >= 0.99 * len(good)


def test_near_duplicates(spark, tables, rows):
    got = found(queries.near_duplicate_groups(spark, tables), "doc_id", "n_shingles", "component_id", "kept")
    assert got == Counter(brute.near_duplicates(rows, 85))


def test_similar_documents(spark, tables, rows):
    got = found(queries.similar_document_groups(spark, tables), "doc_id", "n_shingles", "component_id")
    assert got == Counter(r[:3] for r in brute.near_duplicates(rows, 80))


def test_tokenizer_alignment(spark, tables, rows):
    a, b = tokenizers()
    got = Counter(map(tuple, queries.tokenizer_alignment(spark, tables).collect()))
    assert got == Counter(brute.alignment(rows, a, b, alignment.byte_level_alphabet()))


def test_contamination(spark, tables, rows):
    items = duckdb.sql(f"SELECT item_id, text FROM '{tables}/benchmark.parquet'").fetchall()
    got = found(queries.benchmark_contamination(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == Counter(brute.contamination(rows, items))


def test_licenses(spark, tables, rows):
    got = found(queries.license_notices(spark, tables), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == Counter((i, *brute.licenses(t, licenses.NAMES)) for i, t in rows)


def test_repeated_lines(spark, tables, rows):
    got = found(queries.repeated_line_removal(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == Counter(brute.without_repeated_lines(rows))


def test_token_files(spark, tables, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = found(queries.token_stream(spark, tables), "doc_id", "start", "n_tokens", "ids_crc32")
    assert got == Counter(brute.token_stream(rows, tokenizer))


def test_languages_of_held_out_documents(spark, tables):
    lang = dict(duckdb.sql(f"SELECT doc_id, lang FROM '{tables}/documents.parquet' WHERE lang IS NOT NULL AND text IS NOT NULL").fetchall())
    got = [r for r in queries.document_languages(spark, tables).where("held_out").collect() if r["doc_id"] in lang]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in got) >= 0.98 * len(got) > 100


def test_shards_are_exact(spark, tables, rows):
    got = queries.exact_shards(spark, tables).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_mixture_keeps_the_wanted_share(spark, tables, rows):
    got = queries.mixture_weights(spark, tables).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    total = sum(r["n_tokens"] for r in got)
    assert sum(r["n_tokens"] * r["probability"] for r in got) == pytest.approx(0.6 * total, rel=0.01)


def test_url_rules(spark, tables):
    got = queries.url_verdicts(spark, tables).collect()
    fits = lambda host, name: host == name or host.endswith("." + name)
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for r in got:
        own = [x for x in rules if fits(r["host"], x.split("/")[0]) and r["path"].startswith(x[x.index("/"):])]
        assert r["rule"] == max(own, key=len, default=None)
        assert r["verdict"] == rules[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")
