"""Batch search over a text-and-vector index: vector checks, exact and
approximate cosine top-k, BM25 keyword ranking and rank fusion.

Vector search scans the index where it lies.  The usable queries are written
once, in blocks of bounded size, to the shared folder; each scanning task scores
its groups of index rows against every block with NumPy, and only the top ``k``
rows per query and group leave it.  No pair is ever a row, and no index vector
crosses a shuffle.

Approximate search scans the same way but screens each group first: queries and
rows are compared in a random subspace, whose error is known, and exact cosines
are taken only of rows that may reach the top ``k`` by that estimate.  The share
of hits it may miss is set by a margin and not by the size of the index, so
recall holds as the index grows.

Keyword search is BM25 (Robertson and Zaragoza 2009) and scans the same way:
term statistics are aggregates, and each group of rows is scored from a posting
list, or skipped by queries that can't find a better row there.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pagewright.functions.text import split_terms
from pagewright.functions.vectors import DIMENSION, is_usable, vector_problem
from pagewright.operators.common import top_k
from pagewright.sources.blobs import open_store
from pagewright.sources.tables import work_location

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

# Reciprocal-rank-fusion constant.
RRF_K = 60

# Bounds on the rows one scoring task holds at a time.
INDEX_ROWS_PER_GROUP = 10_000
KEYWORD_ROWS_PER_GROUP = 2_000
QUERIES_PER_BLOCK = 1_024


def index_vector_check(index: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Index rows whose vector cannot be used for cosine search."""
    v = F.col("content_embedding")
    return index.select(
        "content_id", vector_problem(v, dim).alias("problem"),
        F.when(v.isNotNull(), F.size(v)).cast("int").alias("dims"),
    ).where(F.col("problem").isNotNull())


def query_vector_check(queries: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Queries whose vector or text cannot be searched."""
    v = F.col("query_embedding")
    no_text = F.col("query_text").isNull() | (F.length(F.regexp_replace(
        "query_text", r"^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                      r"\x{202f}\x{205f}\x{3000}]+", "")) == 0)
    problem = F.coalesce(vector_problem(v, dim), F.when(no_text, F.lit("no_text")))
    return queries.select("query_id", problem.alias("problem"),
                          F.when(v.isNotNull(), F.size(v)).cast("int").alias("dims")).where(
        F.col("problem").isNotNull())


def index_coverage(index: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Text, image and unsearchable row counts per parent document."""
    parent = F.coalesce(F.col("text_document_id"), F.col("image_document_id"))
    return index.where(parent.isNotNull()).groupBy(parent.alias("parent_id")).agg(
        F.count("text_document_id").alias("text_items"),
        F.count("image_document_id").alias("image_items"),
        F.count_if(~is_usable("content_embedding", dim)).alias("unsearchable_items"))


def filter_index(index: DataFrame, ids, id_col: str = "id") -> DataFrame:
    """Index rows whose key or either parent id is in ``ids``, once each.

    ``ids`` is a DataFrame (column ``id_col``) or a collection of strings.
    A DataFrame of ids is matched with three semi joins (one per key
    column), unioned and de-duplicated on the row key, so only matching rows
    are shuffled.  A collection becomes an ``IN`` filter that reaches the
    Parquet scan.  Matching is exact: case and spaces count.
    """
    cols = ("content_id", "text_document_id", "image_document_id")
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
        parts = [index.join(keys, index[c] == keys["_id"], "left_semi") for c in cols]
        hits = parts[0].unionByName(parts[1]).unionByName(parts[2]).dropDuplicates(["content_id"])
    else:
        wanted = sorted({str(i) for i in ids if i is not None})
        cond = F.lit(False)
        if wanted:
            for c in cols:
                cond = cond | F.col(c).isin(*wanted)
        hits = index.where(cond)
    return hits.select(
        "content_id", "text_document_id", "image_document_id", "document_title", "content_text",
        "content_path", F.col("location_metadata.page_number").cast("int").alias("page_number"))


# ---------------------------------------------------------------------------
# Exact and approximate cosine search
# ---------------------------------------------------------------------------

_CANDIDATES = StructType([StructField("query_id", LongType()), StructField("content_id", StringType()),
                          StructField("score", DoubleType())])

# Dimensions of the screening subspace, and how many standard deviations its
# estimate may lie below the true cosine: at 2, one hit in 44 is missed.
SCREEN_DIMS = 256
MARGIN = 2.0


def _vectors(column: pa.Array) -> np.ndarray:
    """The rows of a list column (all of one length), not copied."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(m: np.ndarray) -> np.ndarray:
    """The rows of ``m`` in double precision, scaled to unit length."""
    m = m.astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _parts(m: np.ndarray) -> Iterator[slice]:
    """Stretches of rows few enough to be held in double precision."""
    return (slice(at, at + 512) for at in range(0, len(m), 512))


def _products(q: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The cosines of the unit vectors ``q`` with the rows of ``m``."""
    out = np.empty((len(q), len(m)))
    for part in _parts(m):
        rows = m[part].astype(np.float64)
        out[:, part] = q @ rows.T
        out[:, part] /= np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[int]:
    """Places of the ``k`` highest scores, ties by id."""
    pick = np.arange(len(scores))
    if len(scores) > k:
        pick = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return sorted(pick, key=lambda j: (-scores[j], ids[j]))[:k]


def usable_index(index: DataFrame, dim: int = DIMENSION) -> DataFrame:
    return index.where(is_usable("content_embedding", dim)).select(
        "content_id", F.col("content_embedding").alias("vec"))


def usable_queries(queries: DataFrame, dim: int = DIMENSION) -> DataFrame:
    return queries.where(is_usable("query_embedding", dim)).select(
        F.col("query_id").cast("long").alias("query_id"), F.col("query_embedding").alias("vec"))


def _blocks(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def _rank(cands: DataFrame, k: int, digits: int | None = None) -> DataFrame:
    score = F.col("score") if digits is None else F.round("score", digits)
    ranked = top_k(cands, ["query_id"], [score.desc(), F.asc("content_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int"), "content_id", "score")


def _cosines(m: np.ndarray, q: np.ndarray, k: int, low_m: np.ndarray | None, low_q: np.ndarray | None,
             margin: float) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
    """For each query the places of the rows scored, and their cosines: all
    rows, or those the subspace vectors ``low_m`` and ``low_q`` leave."""
    if low_m is None or len(m) <= k:
        yield from ((slice(None), s) for s in _products(q, m))
        return
    close, near = low_q @ low_m.T, []
    spread = margin * (1 / low_m.shape[1] - 1 / m.shape[1]) ** 0.5
    for vec, s in zip(q, close):
        top = np.argpartition(s, len(s) - k)[len(s) - k:]
        floor = _products(vec[None], m[top]).min()
        # Rows of a tight cluster share one error, so all may lie below the floor they set.
        near.append(np.flatnonzero(s >= min(s[top].min(), floor - spread * (1 - floor ** 2) - 1e-6)))
    # Where the screen leaves many rows, one product over all is faster.
    many = np.array([len(n) > len(m) // 16 for n in near])
    whole = iter(_products(q[many], m))
    for vec, own, full in zip(q, near, many):
        yield (slice(None), next(whole)) if full else (own, _products(vec[None], m[own])[0])


def scan_candidates(rows: DataFrame, qs: DataFrame, k: int, rows_per_group: int = INDEX_ROWS_PER_GROUP,
                    queries_per_block: int = QUERIES_PER_BLOCK, screen: np.ndarray | None = None,
                    margin: float = MARGIN) -> DataFrame:
    """Top ``k`` of ``rows`` per query and group of at most ``rows_per_group``
    rows, by exact cosine.  With ``screen``, a projection to fewer dimensions,
    rows unlikely to be among them are left out unscored."""
    folder = work_location(rows.sparkSession, "query_blocks", fresh=True)
    qs.repartition(_blocks(qs.count(), queries_per_block)).write.parquet(folder)

    def project(vectors: np.ndarray) -> np.ndarray | None:
        if screen is None:
            return None
        low = np.concatenate([(_unit(vectors[part]) @ screen).astype(np.float32) for part in _parts(vectors)])
        return low / np.maximum(np.linalg.norm(low, axis=1, keepdims=True), 1e-30)

    def score(ids: np.ndarray, m: np.ndarray, low: np.ndarray | None, qids: np.ndarray, q: np.ndarray):
        for start in range(0, len(q), 256):
            some = q[start:start + 256]
            for qid, (near, s) in zip(qids[start:start + 256], _cosines(m, some, k, low, project(some), margin)):
                own = ids[near]
                best = _best(s, own, k)
                yield np.full(len(best), qid), own[best], s[best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store({}, folder)
        files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]

        @functools.lru_cache(maxsize=1)
        def block(file: str) -> tuple[np.ndarray, np.ndarray]:
            table = pq.read_table(file, filesystem=store).combine_chunks()
            if not len(table):
                return np.empty(0, np.int64), np.empty((0, 0))
            return table["query_id"].to_numpy(), _unit(_vectors(table["vec"].combine_chunks()))

        for batch in batches:
            for at in range(0, len(batch), rows_per_group):
                group = batch.slice(at, rows_per_group)
                ids = np.array(group.column("content_id").to_pylist(), dtype=object)
                m = _vectors(group.column("vec"))
                low = project(m)
                for file in files:
                    found = list(score(ids, m, low, *block(file)))
                    if found:
                        kinds = (pa.int64(), group.column("content_id").type, pa.float64())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), kinds)],
                            names=_CANDIDATES.names)

    return rows.mapInArrow(run, StructType([_CANDIDATES["query_id"], rows.schema["content_id"], _CANDIDATES["score"]]))


def vector_search(index: DataFrame, queries: DataFrame, k: int = 5, dim: int = DIMENSION) -> DataFrame:
    """Exact top-``k`` index rows per query by cosine similarity; rows and
    queries with unusable vectors are left out; ties by ``content_id``."""
    return _rank(scan_candidates(usable_index(index, dim), usable_queries(queries, dim), k), k)


def approx_vector_search(index: DataFrame, queries: DataFrame, k: int = 5, dim: int = DIMENSION,
                         screen_dims: int = SCREEN_DIMS, margin: float = MARGIN, seed: int = 17) -> DataFrame:
    """Approximate top-``k`` cosine search: a scan screened in a random
    subspace of ``screen_dims`` dimensions.  Scores are exact cosines; every
    query gets ``k`` rows if the index has as many.  Vectors of no more than
    ``screen_dims`` dimensions need no screen and are searched exactly."""
    screen = None
    if dim > screen_dims:
        screen = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, screen_dims)))[0]
    return _rank(scan_candidates(usable_index(index, dim), usable_queries(queries, dim), k,
                                 screen=screen, margin=margin), k)


# ---------------------------------------------------------------------------
# Keyword search
# ---------------------------------------------------------------------------

def _postings(rows: pd.DataFrame, avgdl: float) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """The places of terms in a group's posting list, where each one's rows
    start there, and all rows and their weights, term by term."""
    lengths = rows["terms"].str.len().to_numpy(np.int64)
    codes, terms = pd.factorize(np.concatenate([[], *rows["terms"]]).astype(object))
    pairs, f = np.unique(codes * len(rows) + np.repeat(np.arange(len(rows)), lengths), return_counts=True)
    code, row = np.divmod(pairs, len(rows))
    weights = f * (BM25_K1 + 1) / (f + BM25_K1 * (1 - BM25_B + BM25_B * lengths[row] / avgdl))
    return dict(zip(terms, range(len(terms)))), np.searchsorted(code, np.arange(len(terms) + 1)), row, weights


def _keyword_candidates(rows: DataFrame, queries: DataFrame, k: int, avgdl: float, rows_per_group: int,
                        queries_per_block: int, digits: int) -> DataFrame:
    """Top ``k`` of ``rows`` (``content_id, terms``) per query and group of rows.

    A group's best weight of each term bounds the score that a query can reach
    there.  Where that is below the ``k``-th score of an earlier group of the same
    task, no row of the group is scored.  A task remembers one number per query.
    """
    folder = work_location(rows.sparkSession, "query_terms", fresh=True)
    queries.repartition(_blocks(queries.count(), queries_per_block)).write.parquet(folder)

    def score(group: pd.DataFrame, block: pd.DataFrame, floors: np.ndarray) -> Iterator[tuple]:
        ids = group["content_id"].to_numpy()
        places, starts, row, weights = group.attrs["postings"]
        best = np.maximum.reduceat(weights, starts[:-1]) if len(places) else weights
        for i, (qid, terms, idfs) in enumerate(zip(block["query_id"], block["terms"], block["idfs"])):
            found = [(places[t], idf) for t, idf in zip(terms, idfs) if t in places]
            if not found or sum(idf * best[t] for t, idf in found) < floors[i] - 10.0 ** -digits:
                continue
            scores = np.zeros(len(ids))
            for t, idf in found:
                scores[row[starts[t]:starts[t + 1]]] += idf * weights[starts[t]:starts[t + 1]]
            some = np.flatnonzero(scores)
            top = some[_best(scores[some].round(digits), ids[some], k)]
            if len(top) == k:
                floors[i] = max(floors[i], scores[top].min())
            yield from zip([qid] * len(top), ids[top], scores[top])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store({}, folder)
        files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
        read = functools.lru_cache(maxsize=1)(lambda file: pq.read_table(file, filesystem=store).to_pandas())
        floors: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), rows_per_group):
                group = batch.slice(at, rows_per_group).to_pandas()
                group.attrs["postings"] = _postings(group, avgdl)
                for file in files:
                    block = read(file)
                    found = list(score(group, block, floors.setdefault(file, np.zeros(len(block)))))
                    if found:
                        kinds = (pa.int64(), batch.column("content_id").type, pa.float64())
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), kinds)), names=_CANDIDATES.names)

    return rows.mapInArrow(run, StructType([_CANDIDATES["query_id"], rows.schema["content_id"], _CANDIDATES["score"]]))


def keyword_search(index: DataFrame, queries: DataFrame, k: int = 10,
                   rows_per_group: int = KEYWORD_ROWS_PER_GROUP,
                   queries_per_block: int = QUERIES_PER_BLOCK, digits: int = 12) -> DataFrame:
    """Top-``k`` rows per query by BM25 of the query's distinct terms.

    Collection statistics (N, average length) and document frequencies are
    aggregates.  Rows are scored where they are scanned, against queries read in
    blocks from the shared folder, so neither side is copied in a shuffle and a
    term found in most rows and most queries never makes a row per match.  Only
    rows with score > 0 rank, by the score rounded to ``digits`` decimals; ties
    go to ``content_id``.
    """
    text = F.concat(F.coalesce(F.col("document_title"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("content_text"), F.lit("")))
    rows = index.select("content_id", split_terms(text).alias("terms"))
    n_rows, avgdl = rows.agg(F.count("*"), F.avg(F.size("terms"))).first()
    q_terms = queries.select(F.col("query_id").cast("long").alias("query_id"),
                             F.explode(F.array_distinct(split_terms("query_text"))).alias("term"))
    df_t = rows.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("n_t"))
    idf = F.ln(1 + (F.lit(float(n_rows)) - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5))
    q = q_terms.join(df_t, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("t"))
    q = q.select("query_id", F.col("t.term").alias("terms"), F.col("t.idf").alias("idfs"))
    found = _keyword_candidates(rows, q, k, float(avgdl or 1) or 1.0, rows_per_group, queries_per_block, digits)
    return _rank(found, k, digits)


def hybrid_search(vector_ranked: DataFrame, keyword_ranked: DataFrame, k: int = 5,
                  rrf_k: int = RRF_K) -> DataFrame:
    """Reciprocal-rank fusion of two ranked lists per query."""
    both = vector_ranked.select("query_id", "content_id", "rank").unionByName(
        keyword_ranked.select("query_id", "content_id", "rank"))
    fused = both.groupBy("query_id", "content_id").agg(
        F.sum(1.0 / (rrf_k + F.col("rank"))).alias("score"))
    return _rank(fused, k)
