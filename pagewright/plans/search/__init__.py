"""Search queries over ``search_index`` and ``search_queries``, and the job that
looks up knowledge-base documents for incidents.

Each query is ``f(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import search as se
from pagewright.operators import service_desk as sd
from pagewright.operators import word_files as wf
from pagewright.plans.index import WORD_ROOT
from pagewright.sources.tables import materialize, read_table

VECTOR_K = 5
KEYWORD_K = 10
HYBRID_DEPTH = 50


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_index")


def _queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_queries")


def index_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows whose vector is missing, mis-sized or unusable."""
    return se.index_vector_check(_index(spark, tables_dir))


def query_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries whose vector or text cannot be searched."""
    return se.query_vector_check(_queries(spark, tables_dir))


def index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, image and unsearchable rows per parent document."""
    return se.index_coverage(_index(spark, tables_dir))


def filter_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every index row related to a row with an unusable vector.

    The id set is the key and the parent id of each row that fails the
    vector check; looking them up returns those rows together with every
    sibling of their documents -- the work list for re-embedding them.
    """
    index = _index(spark, tables_dir)
    broken = se.index_vector_check(index).select("content_id").join(index, "content_id")
    ids = broken.select(F.explode(F.array(
        "content_id", "text_document_id", "image_document_id")).alias("id"))
    return se.filter_index(index, ids)


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-5 rows per query by cosine similarity."""
    return se.vector_search(_index(spark, tables_dir), _queries(spark, tables_dir), VECTOR_K)


def approx_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top-5 rows per query (screened scan)."""
    return se.approx_vector_search(_index(spark, tables_dir), _queries(spark, tables_dir), VECTOR_K)


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 rows per query by BM25 over title and chunk text."""
    return se.keyword_search(_index(spark, tables_dir), _queries(spark, tables_dir), KEYWORD_K)


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 rows per query by reciprocal-rank fusion of the exact vector
    ranking and the keyword ranking, each 50 deep."""
    index, queries = _index(spark, tables_dir), _queries(spark, tables_dir)
    return se.hybrid_search(se.vector_search(index, queries, HYBRID_DEPTH),
                            se.keyword_search(index, queries, HYBRID_DEPTH), VECTOR_K)


def run_incident_articles(incidents: DataFrame, files: DataFrame, root: str = "", k: int = 3) -> DataFrame:
    """``(request_id, rank, doc_id, document_title, score)``: for every valid
    incident the ``k`` Word files below ``root`` that best match its subject and
    symptom.  Unreadable files are never found."""
    spark = incidents.sparkSession
    reported = sd.validate_incidents(sd.first_received(incidents)).where("valid").select(
        F.col("request_id").alias("query_id"), F.concat_ws(" ", "subject", "symptom").alias("query_text"))
    # Written once, since the search reads the texts three times.
    documents = materialize(wf.extract_word_files(files, root).where("error IS NULL").select(
        F.col("doc_id").alias("content_id"), "document_title", F.col("text").alias("content_text")), spark, "word_texts")
    found = se.keyword_search(documents, reported, k, digits=6)
    return found.join(documents.select("content_id", "document_title"), "content_id").select(
        F.col("query_id").alias("request_id"), "rank", F.col("content_id").alias("doc_id"), "document_title", "score")


def incident_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three Word documents that best match each valid incident."""
    return run_incident_articles(read_table(spark, tables_dir, "incidents"),
                                 read_table(spark, tables_dir, "word_files", spread=True), WORD_ROOT)
