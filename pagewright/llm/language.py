"""Language of every word and document by a linear-chain conditional random field.

A word's score for each language is the sum of learned weights of its affixes
(first and last one to three bytes), its inner three-byte sequences and the
word itself (the lexicon); learned transitions tie neighbouring words.  The
forward-backward algorithm turns both into a probability per word, so a text
that changes its language mid-way is labelled word by word.  A document's
language is the one with the highest mean probability.

Words are runs of letters; texts are cut into chains of ``CHAIN`` words and all
words of a text are labelled.  The model is fitted on the Spark driver from a
sample bounded by ``SAMPLE_DOCS`` expected documents per language and
``SAMPLE_WORDS`` words in all; to learn transitions, part of its chains are
joined from two languages.  Texts that are null or have no letter get ``und``
with score 0, as does everything if no labelled text was given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from pagewright.llm.common import annotate
from pagewright.llm.textscan import LOWER, Piece, mix, pieces

CHAIN = 32
SAMPLE_DOCS = 200
SAMPLE_WORDS = 60_000
TABLE = 1 << 17

_byte = np.arange(256)
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_byte >= 128)


def _features(piece: Piece, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table places of the word-level features (words x 7), of the inner
    sequence at every byte, and the end of each word's sequences."""
    hasher, s, e = piece.hasher(), words.starts, words.ends
    ranges = [(s, e)] + [(s, np.minimum(s + k, e)) for k in (1, 2, 3)] + [(np.maximum(e - k, s), e) for k in (1, 2, 3)]
    whole = np.stack([mix(hasher(a, b) + np.uint64(k + 1)) % np.uint64(TABLE) for k, (a, b) in enumerate(ranges)], axis=1)
    low = LOWER[piece.data].astype(np.uint32)
    inner = np.zeros(len(low), np.uint32)
    inner[:-2] = (low[:-2] * 0x9E3779B1 ^ low[1:-1] * 0x85EBCA6B ^ low[2:] * 0xC2B2AE35) >> 15
    return whole.astype(np.int64), inner.astype(np.int64) % TABLE, np.maximum(e - 2, s)


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the chains of all documents."""
    counts = np.diff(bounds)
    n = -(-counts // CHAIN)
    doc = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    first = bounds[doc] + place * CHAIN
    return first, np.minimum(CHAIN, bounds[doc + 1] - first)


def forward_backward(scores: np.ndarray, steps: np.ndarray, first: np.ndarray,
                     length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, all chains side by side, and
    the summed expectation of each pair of neighbouring labels."""
    labels = scores.shape[1]
    force = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, back = np.zeros_like(force), np.ones_like(force)
    link = np.exp(steps)
    live = first
    ahead[live] = force[live] / force[live].sum(axis=1, keepdims=True)
    longest = int(length.max(initial=0))
    for t in range(1, longest):
        at = first[length > t] + t
        now = (ahead[at - 1] @ link) * force[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(longest - 2, -1, -1):
        at = first[length > t + 1] + t
        after = force[at + 1] * back[at + 1]
        joint = ahead[at][:, :, None] * link * after[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = after @ link.T
        back[at] = now / now.sum(axis=1, keepdims=True)
    post = ahead * back
    return post / post.sum(axis=1, keepdims=True), pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def word_scores(self, piece: Piece, words) -> np.ndarray:
        whole, inner, stop = _features(piece, words)
        scores = np.zeros((len(whole), len(self.labels)), np.float32)
        for k in range(whole.shape[1]):
            scores += self.weights[whole[:, k]]
        for k in range(len(self.labels)):
            sums = np.zeros(len(inner) + 1)
            np.cumsum(self.weights[inner, k], out=sums[1:])
            scores[:, k] += sums[stop] - sums[words.starts]
        return scores

    def label_words(self, piece: Piece):
        """The words of a piece and the probability of each language."""
        words = piece.words(LETTERS)
        if not len(words.starts) or not self.labels:
            return words, np.zeros((len(words.starts), len(self.labels)))
        return words, forward_backward(self.word_scores(piece, words), self.steps, *_chains(words.bounds))[0]


def fit(texts: list[str], langs: list[str], max_words: int = SAMPLE_WORDS, rounds: int = 60, seed: int = 5) -> LanguageModel:
    """Fit weights and transitions by gradient ascent on the likelihood."""
    labels, rng = sorted(set(langs)), np.random.default_rng(seed)
    model = LanguageModel(labels, np.zeros((TABLE, max(1, len(labels))), np.float32), np.zeros((len(labels), len(labels))))
    if len(labels) < 2:
        return model
    whole, grams, owner, truth = [], [], [], []
    share, taken = max(CHAIN, max_words // len(labels)), dict.fromkeys(labels, 0)
    for k in rng.permutation(len(texts)):
        room = share - taken[langs[k]]
        piece = next(pieces(pa.array([texts[k]])))
        words = piece.words(LETTERS)
        if room <= 0 or not len(words.starts):
            continue
        f, inner, stop = _features(piece, words)
        base, n = sum(map(len, truth)), min(room, len(f))
        size = (stop - words.starts)[:n]
        at = np.repeat(words.starts[:n] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        whole.append(f[:n]); grams.append(inner[at]); owner.append(np.repeat(np.arange(n), size) + base)
        truth.append(np.full(n, labels.index(langs[k])))
        taken[langs[k]] += n
    whole, grams, owner, truth = map(np.concatenate, (whole, grams, owner, truth))
    # Reorder half-chains at random: about half of the chains change language.
    half = CHAIN // 2
    blocks = np.array_split(np.arange(len(truth)), max(1, len(truth) // half))
    together = rng.random(len(blocks)) < 0.5
    order = [b for k, b in enumerate(blocks) if together[k]] + [blocks[k] for k in rng.permutation(np.flatnonzero(~together))]
    order = np.concatenate(order)
    first = np.arange(0, len(order), CHAIN)
    length = np.minimum(CHAIN, len(order) - first)
    goal = np.zeros((len(truth), len(labels)), np.float32)
    goal[np.arange(len(truth)), truth] = 1
    inner_steps = np.ones(len(order), bool)
    inner_steps[first] = False
    after = np.flatnonzero(inner_steps)
    seen = np.zeros_like(model.steps)
    np.add.at(seen, (truth[order[after - 1]], truth[order[after]]), 1)
    w, squares = model.weights, np.full_like(model.weights, 1e-6)
    for _ in range(rounds):
        scores = w[whole].sum(axis=1)
        for k in range(len(labels)):
            scores[:, k] += np.bincount(owner, w[grams, k], len(truth))
        post, pairs = forward_backward(scores[order], model.steps, first, length)
        miss = goal.copy()
        miss[order] -= post.astype(np.float32)
        for k in range(len(labels)):
            slope = np.bincount(whole.ravel(), np.repeat(miss[:, k], whole.shape[1]), TABLE)
            slope += np.bincount(grams, miss[owner, k], TABLE)
            slope -= 0.1 * w[:, k]
            squares[:, k] += slope ** 2
            w[:, k] += 0.3 * slope / np.sqrt(squares[:, k])
        model.steps += 2.0 * (seen - pairs) / max(1, len(after))
    return model


def fit_from_table(spark: SparkSession, docs: DataFrame, labelled: Column, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` documents of each ``lang`` among the rows
    where ``labelled`` holds, drawn by a hash of ``doc_id``."""
    # One rate per language, as the model has one column of weights for each.
    known = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = known.groupBy("lang").agg(F.least(F.lit(1.0), sample_docs / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(rates), "lang").where(draw < F.col("rate")).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (columns ``keep``, default all) with ``lang_pred``, ``score``
    (its mean probability) and ``lang_mixed``: the language with the second
    highest mean, if a tenth of the words are in it."""
    shared = spark.sparkContext.broadcast(model)

    def scan(piece: Piece) -> dict:
        model = shared.value
        words, post = model.label_words(piece)
        n = len(piece)
        counts, total = words.counts, np.zeros((n, max(1, len(model.labels))))
        for k in range(post.shape[1]):
            total[:, k] = np.bincount(words.doc, post[:, k], n)
        mean = total / np.maximum(1, counts)[:, None]
        order = np.argsort(-mean, axis=1, kind="stable")
        plain = piece.counter(LETTERS & (_byte < 128))(piece.offsets[:-1], piece.offsets[1:])
        pred, score, other = ["und"] * n, np.zeros(n), [None] * n
        for i in np.flatnonzero(counts > 0).tolist() if model.labels else ():
            if plain[i] or any(map(str.isalpha, piece.text(piece.offsets[i], piece.offsets[i + 1]))):
                pred[i], score[i] = model.labels[order[i, 0]], min(1.0, mean[i, order[i, 0]])
                if len(model.labels) > 1 and mean[i, order[i, 1]] >= 0.1:
                    other[i] = model.labels[order[i, 1]]
        return {"lang_pred": pred, "score": score, "lang_mixed": pa.array(other, pa.string())}

    return annotate(docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                           StructField("lang_mixed", StringType())], scan, keep)
