"""Defined results for nulls, empty and long texts, ties, repeated rows, empty
tables and clashing columns.  All texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewright.llm import (decontamination, language, licenses, line_dedup, mixing, near_duplicates, quality, sharding,
                            token_files, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, Shard int, n_words string, rule string"
PROSE = " ".join(f"word{k} and thing{k}," for k in range(60)) + " end."


def table(spark, rows):
    return spark.createDataFrame([(i, t, l, s, None, "mine", 3, "x", "r") for i, t, l, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(f"w{k}" for k in range(300_000))
    return table(spark, [(1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, None, None, None),
                         (None, PROSE, None, "b"), (4, "", "en", None), (5, long, "de", "a"), (6, "é", "fr", "b"), (7, " \n\t", None, "b")])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "word7 AND thing7, word8 and thing8"), (2, None), (3, "?!"), (4, "word7 and thing7, word8 and thing8")],
                                 "item_id long, text string")


def operators(spark, benchmark):
    return {
        "quality": quality.judge_documents,
        "near": lambda d: near_duplicates.near_duplicates(spark, d),
        "spans": lambda d: decontamination.find_passages(d, benchmark),
        "licences": lambda d: licenses.scan_licenses(spark, d),
        "lines": lambda d: line_dedup.remove_repeated_lines(spark, d),
        "language": lambda d: language.predict(spark, d, language.fit([], [])),
        "shards": lambda d: sharding.shuffle_into_shards(spark, d, 4),
        "mixture": lambda d: mixing.mix_documents(spark, d),
        "urls": lambda d: url_filter.judge_urls(spark, d.withColumnRenamed("text", "url")),
    }


@pytest.mark.parametrize("name", ["quality", "near", "spans", "licences", "lines", "language", "shards", "mixture", "urls"])
def test_every_row_has_a_result(spark, odd, empty, benchmark, name):
    operator = operators(spark, benchmark)[name]
    assert len(operator(odd).collect()) == odd.count()
    assert operator(empty).collect() == []


def test_one_of_each_group_stays(spark, odd):
    left = near_duplicates.drop_near_duplicates(spark, odd)
    assert left.columns == odd.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()) == [1, 3, 4, 5, 6, 7]


def test_texts_under_one_id_are_documents_of_their_own(spark):
    other, third = PROSE.replace("word", "term"), PROSE.replace("word", "name")
    rows = [(1, PROSE, "en", "a"), (7, PROSE + " more", "en", "a"), (7, other, "en", "a"), (7, other, "en", "a"),
            (8, third, "en", "a"), (8, "", "en", "a")]
    left = near_duplicates.drop_near_duplicates(spark, table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, PROSE), (7, other), (8, ""), (8, third)]


def test_one_copy_without_id_stays_unless_another_has_one(spark):
    other = PROSE.replace("word", "term")
    rows = [(None, PROSE, "en", "a"), (None, PROSE + " more", "en", "b"), (3, PROSE, "en", "a"),
            (None, other, "en", "a"), (None, other, "en", "b"), (None, other + " more", "en", "b")]
    left = near_duplicates.drop_near_duplicates(spark, table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:4]) for r in left) == [(0, "term"), (3, "word")]


@pytest.mark.parametrize("stop", ["\u0964", "\u06d4", "\u061f", "\u3002", "."])
def test_sentence_marks_of_other_scripts_end_a_sentence(spark, stop):
    words = " ".join(f"\u0936\u092c\u094d\u0926{k}" for k in range(40))
    rows = [(1, words + stop, None, "a"), (2, words, None, "a")]
    got = {r["doc_id"]: (r["n_bad_lines"], r["kept"]) for r in quality.judge_documents(table(spark, rows)).collect()}
    assert got == {1: (0, True), 2: (1, False)}


def test_chain_of_links_is_one_group(spark):
    words = [f"w{k}" for k in range(400)]
    rows = [(n, " ".join(words[12 * n: 12 * n + 200]), "en", "a") for n in range(12)]
    got = near_duplicates.near_duplicates(spark, table(spark, rows)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_large_group_around_one_original(spark):
    rng = np.random.default_rng(1)
    words = np.array([f"w{k}" for k in range(200)])
    rows = [(0, " ".join(words), "en", "a")]
    for n in range(1, 700):
        copy = words.copy()
        copy[rng.choice(200, 1 + n % 12, replace=False)] = f"changed{n}"
        rows.append((n, " ".join(copy), "en", "a"))
    from tests.llm import brute

    got = {tuple(r) for r in near_duplicates.near_duplicates(spark, table(spark, rows), 85).collect()}
    assert got == brute.near_duplicates([r[:2] for r in rows], 85)


def test_benchmark_items_in_ties(spark, odd, benchmark):
    got = {r["doc_id"]: r for r in decontamination.find_passages(odd, benchmark).collect()}
    assert sorted(got[1]["items"]) == [1, 4] and len(got[1]["spans"]) == 1 and got[3]["items"] == []
    left = decontamination.decontaminate(odd, benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6, 7]
    cut = decontamination.decontaminate(odd, benchmark, remove="spans")
    texts = [r["text"] for r in cut.where("doc_id < 3").collect()]
    assert len(texts) == 3 and all("thing6, word9 and" in t and "word7 " not in t for t in texts)


def test_several_scans_find_what_one_finds(spark, odd):
    items = spark.createDataFrame([(1, PROSE[:400]), (2, PROSE[300:]), (3, "thing5 word6"), (4, "É é"), (5, None)], "item_id long, text string")
    assert decontamination.benchmark_windows(items).count() > 100
    find = lambda **how: sorted(map(str, decontamination.find_passages(odd, items, **how).collect()))
    assert find(hashes_per_scan=40) == find()


@pytest.mark.parametrize("remove", ["documents", "spans"])
def test_decontamination_keeps_columns_of_any_name(spark, odd, benchmark, remove):
    names = ["hit_id", "hit_hash", "spans", "text_hash", "doc", "place"]
    more = odd.select("*", *[F.lit(n).alias(n) for n in names])
    left = decontamination.decontaminate(more, benchmark, remove=remove)
    assert left.columns == more.columns and left.where("spans != 'spans' OR doc != 'doc'").count() == 0
    plain = decontamination.decontaminate(odd, benchmark, remove=remove)
    assert sorted(map(str, left.drop(*names).collect())) == sorted(map(str, plain.collect()))


def test_line_and_duplicate_removal_keep_columns_of_any_name(spark, odd):
    names = ["drop_id", "drop_keys", "near_duplicate_key"]
    more = odd.select("*", *[F.lit(n).alias(n) for n in names])
    alone = near_duplicates.drop_near_duplicates(spark, more)
    assert alone.columns == more.columns and alone.count() == near_duplicates.drop_near_duplicates(spark, odd).count()
    for left in (alone, line_dedup.remove_repeated_lines(spark, more)):
        assert {tuple(r) for r in left.select(*names).collect()} == {tuple(names)}


def test_raking_reports_targets_it_misses(spark, caplog):
    # Sources and languages that always come together can't meet targets of their own.
    cells = spark.createDataFrame([("a", "en", 90), ("b", "de", 9), ("b", "fr", 1)], "source string, lang string, tokens long")
    mixing.rake(spark, cells, ["source", "lang"], rounds=1)
    assert "miss their targets" in caplog.text
    caplog.clear()
    mixing.rake(spark, cells, ["source"], rounds=2)
    assert not caplog.text


def test_deleting_documents_undoes_adding_them(spark):
    line = "a line that several documents share"
    first = table(spark, [(n, f"{line}\nown {n}", "en", "a") for n in (1, 2)])
    later = table(spark, [(9, line.upper(), "en", "a")])
    before = line_dedup.line_references(first)
    added = line_dedup.add_documents(before, later)
    dropped = lambda refs: {r["doc_id"]: r["n_dropped"] for r in line_dedup.remove_repeated_lines(spark, first, refs).collect()}
    assert dropped(added) == {1: 1, 2: 1}
    assert dropped(line_dedup.delete_documents(added, later)) == dropped(before) == {1: 0, 2: 0}


def test_cuckoo_filter():
    rng = np.random.default_rng(3)
    keys, others = rng.integers(0, 2**64, 50_000, np.uint64), rng.integers(0, 2**64, 50_000, np.uint64)
    held = line_dedup.CuckooFilter.of(keys)
    assert held.contains(keys).all() and held.contains(others).mean() < 0.01
    held.remove(keys[:500])
    assert held.contains(keys[500:]).all() and held.contains(keys[:500]).mean() < 0.05


def test_licence_notices_need_all_phrases(spark):
    mit = "Permission is hereby granted, free of charge, to anyone to deal in the software without restriction."
    rows = [(1, mit, "en", "a"), (2, mit[:50], "en", "a"), (3, "MIT\nLicense MIT license", "en", "a")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark, table(spark, rows)).collect()}
    assert (got[1]["labels"], got[1]["base_labels"], got[1]["n_base"]) == ("mit", "", 0)
    assert got[2]["labels"] == "" and 0 < got[2]["score"] < 1
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["last_word"]) == (2, 0, 2)


def test_words_of_a_mixed_text():
    import pyarrow as pa

    from pagewright.llm.textscan import pieces

    red = ["alora belora celora delora"] * 40
    blue = ["xunti yunti zunti wunti"] * 40
    model = language.fit(red + blue, ["r"] * 40 + ["b"] * 40)
    piece = next(pieces(pa.array([" ".join(red[:5] + blue[:5])])))
    words, post = model.label_words(piece)
    assert [model.labels[k] for k in post.argmax(axis=1)] == ["r"] * 20 + ["b"] * 20


def test_hypergeometric_law():
    rng = np.random.default_rng(4)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert abs(drawn.mean() - 6) < 0.15 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert 0 < sharding.hypergeometric(rng, 10**10, 3 * 10**11, 10**8) < 10**8
    matrix = np.array(sharding.communication_matrix([5, 0, 17], [8, 7, 7], 1))
    assert matrix.sum(axis=0).tolist() == [8, 7, 7] and matrix.sum(axis=1).tolist() == [5, 0, 17]


def test_sequences_are_read_without_copying(spark, odd, tmp_path):
    import os

    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(spark, odd, path, folder=str(tmp_path), length=64).collect()
    assert sum(r["n_docs"] for r in manifest) == odd.count()
    for r in manifest:
        file = pa.ipc.open_file(pa.memory_map(r["file"] + ".arrow"))
        batches = [file.get_batch(k) for k in range(file.num_record_batches)]
        assert sum(b["mask"].flatten().true_count for b in batches) == r["n_tokens"]
        assert all(len(s) == 64 for s in batches[0]["ids"])
    assert token_files.read_token_files(spark.createDataFrame(manifest)).count() == odd.count()


def test_raked_shares_meet_their_targets(spark):
    rows = [(n, "some words here " * (1 + n % 5), "en" if n % 7 else "de", "big" if n % 3 else None) for n in range(400)]
    got = mixing.mix_documents(spark, table(spark, rows), alpha=0.5).collect()
    for group in ("source", "lang"):
        plain, weighted = {}, {}
        for r in got:
            plain[r[group]] = plain.get(r[group], 0) + r["n_tokens"]
            weighted[r[group]] = weighted.get(r[group], 0) + r["n_tokens"] * r["weight"]
        norm, total = sum(v ** 0.5 for v in plain.values()), sum(weighted.values())
        for g, v in plain.items():
            assert weighted[g] / total == pytest.approx(v ** 0.5 / norm, rel=0.01)


def test_sample_meets_the_targets_of_small_groups(spark):
    words = "some words here " * 5
    rows = [(n, words, "de" if n % 50 == 0 else "en", None if n % 20 == 3 else "big") for n in range(20_000)]
    docs = table(spark, rows)
    verdicts = mixing.mix_documents(spark, docs, keep=0.9).collect()
    sample = mixing.sample_mixture(spark, docs, keep=0.9)
    assert sample.columns == docs.columns
    taken = Counter(r["doc_id"] for r in sample.select("doc_id").collect())
    assert taken == Counter({r["doc_id"]: r["copies"] for r in verdicts if r["selected"]})
    assert taken.total() == pytest.approx(0.9 * len(rows), rel=0.01)
    for group in ("source", "lang"):
        plain = Counter(r[group] for r in verdicts)
        expected, held = Counter(), Counter()
        for r in verdicts:
            expected[r[group]] += r["probability"]
            held[r[group]] += taken[r["doc_id"]]
        norm = sum(v ** mixing.ALPHA for v in plain.values())
        for g, v in plain.items():
            assert expected[g] / expected.total() == pytest.approx(v ** mixing.ALPHA / norm, rel=0.01)
            assert held[g] / held.total() == pytest.approx(v ** mixing.ALPHA / norm, rel=0.05)
