"""Similarity join, spelling variants and tokenizer alignment on small rows made
up for the tests: nulls, repeats, clashing columns, long texts, large families."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from pagewright.llm import alignment, similarity_join, spelling
from tests.llm import brute
from tests.llm.test_whole_tables import tokenizers

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def table(spark, rows):
    """Texts beside columns that have the operators' own names."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], "doc_id long, text string, node string, chunk int, word string")


def groups(spark, rows, percent=80):
    return Counter(map(tuple, similarity_join.similar_documents(spark, table(spark, rows), percent).collect()))


def test_two_families_of_copies(spark):
    """Templates that share most words but don't link, with many copies each."""
    rng, words = np.random.default_rng(5), np.array([f"w{k}" for k in range(240)])
    other, rows = words.copy(), []
    other[::28] = "other"
    for n in range(600):
        copy = (words, other)[n % 2].copy()
        copy[rng.integers(240)] = f"own{n}"
        rows.append((n, " ".join(copy)))
    got = groups(spark, rows)
    assert got == Counter(r[:3] for r in brute.near_duplicates(rows, 80))
    assert {c for _, _, c in got} == {0, 1}


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_random_families(spark, percent):
    rng, rows = random.Random(percent), []
    for family in range(30):
        text = [f"f{family}w{k}" for k in range(rng.choice([3, 5, 8, 40, 90]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows), " ".join(copy[: rng.randint(max(1, len(copy) - 9), len(copy))])))
    assert groups(spark, rows, percent) == Counter(r[:3] for r in brute.near_duplicates(rows, percent))


def test_full_sets_only_of_pairs_that_may_link(spark, monkeypatch):
    """Long texts that have one passage in common, and two near copies."""
    made, write = {}, similarity_join.materialize

    def kept(df, spark, name):
        made.setdefault(name, []).append(write(df, spark, name))
        return made[name][-1]

    monkeypatch.setattr(similarity_join, "materialize", kept)
    monkeypatch.setattr(similarity_join, "DEFAULT_BROADCAST_ROWS", 0)
    passage = [f"p{k}" for k in range(150)]
    # What a text repeats is more frequent than the passage, which comes first.
    rows = [(n, " ".join(passage + [f"d{n}w{k}" for k in range(1000)] * 12)) for n in range(6)]
    rows.append((9, rows[5][1] + " end"))
    assert groups(spark, rows) == Counter(r[:3] for r in brute.near_duplicates(rows, 80))
    assert {r["doc_id"] for df in made["members"] for r in df.collect()} == {5, 9}


def test_marked_rows(spark):
    docs = table(spark, [(n, "text") for n in range(-500, 500)] + [(None, "text")])
    got = {r["doc_id"] for r in similarity_join._marked(docs, docs.where("doc_id % 7 = 0")).collect()}
    assert {n for n in range(-500, 500) if n % 7 == 0} <= got and len(got) < 200


def test_documents_without_text_or_id(spark):
    text = " ".join(f"w{k}" for k in range(50))
    got = groups(spark, [(5, text), (5, text), (None, text), (2, text + " more"), (7, None), (8, " \n"), (None, "")])
    assert got == Counter({(5, 46, 2): 2, (None, 46, 2): 1, (2, 47, 2): 1, (7, 0, 7): 1, (8, 0, 8): 1, (None, 0, None): 1})
    assert not groups(spark, [])


def test_words_one_edit_apart(spark):
    rng, counts = random.Random(3), {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11)))
        counts[word] = 2000
        for _ in range(12):
            at, new = rng.randrange(len(word) + 1), rng.choice(["", "a", "b", "é", "ab"])
            counts.setdefault(word[:at] + new + word[at + 1:], rng.choice([2, 15, 150]))
    counts["a" * 30_000] = counts["a" * 30_001] = 3
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = Counter(map(tuple, spelling.spelling_variants(spark, frame).collect()))
    assert got == Counter(brute.spelling_variants(counts))
    assert spelling.spelling_variants(spark, frame.limit(0)).collect() == []


def test_letter_runs(spark):
    docs = table(spark, [(1, "Études and STUDIES, studïes2"), (2, None), (3, "")])
    assert [r["word"] for r in spelling.letter_runs(docs).collect()] == ["Études", "and", "studies", "studïes"]


def test_aligned_odd_texts(spark):
    rng = random.Random(1)
    parts = [*"ab's.,12\n\t é× 　ñ漢\U0001f642▁\0\x85", "<|endoftext|>", "<s>", " the", " don't", "\r\n", "  ", "<0x41>"]
    rows = [(n, "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for n in range(3000)]
    rows += [(None, "no id"), (-1, None), (-2, ""), (-2, " "), (-3, "a" * 50_000)]
    got = Counter(map(tuple, alignment.align_tokenizers(spark, table(spark, rows), *TOKENIZERS).collect()))
    assert got == Counter(brute.alignment(rows, *tokenizers(), alignment.byte_level_alphabet()))
    assert alignment.align_tokenizers(spark, table(spark, []), *TOKENIZERS).collect() == []
