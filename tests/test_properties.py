"""Property tests: Spark expressions against plain-Python versions of the
same rules, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagewright.functions.text import clean_text, split_tokens
from pagewright.operators import documents as dc

WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]
ALPHABET = st.sampled_from(
    list("aBz09 -',.!?") + WHITESPACE + ["é", "Ü", "ß", "ø", "😀", "–", "“", "\x00"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(line: str) -> tuple[str, list[str]]:
    kept = re.sub(r"[^A-Za-z0-9\s]", "", line).lower().strip()
    return kept, [t for t in kept.split(" ") if t]


def python_chunks(text: str, max_len: int, overlap: int) -> list[str]:
    norm = re.sub(r"\s+", " ", text).strip()
    out, start = [], 0
    while norm and start < len(norm):
        end = min(start + max_len, len(norm))
        piece = norm[start:end].strip()
        if piece:
            out.append(piece)
        if end == len(norm):
            break
        start = end - overlap
    return out


@SETTINGS
@given(TEXTS)
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", clean_text("line").alias("c"),
                    split_tokens(clean_text("line")).alias("t")).collect()
    for row in got:
        want_clean, want_tokens = python_tokens(lines[row.i])
        assert row.c == want_clean
        assert list(row.t) == want_tokens


@SETTINGS
@given(TEXTS, st.sampled_from([(12, 3), (5, 0), (7, 6), (2, 1)]))
def test_chunks_match_python(spark, texts, window):
    max_len, overlap = window
    texts = [t * 3 for t in texts]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, text string")
    got = {}
    for r in dc.chunk_text(df, "text", max_len, overlap, ["i"]).collect():
        got.setdefault(r.i, []).append((r.chunk_index, r.content))
    for i, t in enumerate(texts):
        want = python_chunks(t, max_len, overlap)
        assert [c for _, c in sorted(got.get(i, []))] == want
        assert [n for n, _ in sorted(got.get(i, []))] == list(range(len(want)))
