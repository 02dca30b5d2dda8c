"""Physical-plan checks: native queries never leave the JVM, listings never
read file bytes, and filters and projections reach the Parquet scan."""

import pytest

from pagewright.plans import conversion, documents, frequency, search, service_desk

NATIVE = [
    (frequency, "top_words"), (frequency, "tf_idf"), (frequency, "preview_clean_lines"),
    (frequency, "documents_top_words"), (documents, "text_chunks"), (documents, "enrich_images"),
    (documents, "whole_document_text"), (documents, "duplicate_pdf_files"),
    (service_desk, "classify_responses"), (service_desk, "request_outcomes"),
    (conversion, "pending_conversions"), (search, "index_coverage"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", NATIVE)
def test_native_queries_stay_in_the_jvm(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" not in plan and "FlatMapCoGroupsInPandas" not in plan


def test_catalogue_without_bytes_never_reads_them(spark, sf001):
    from pagewright.operators import documents as dc

    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    plan = _plan(dc.catalog_documents(files))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_suffix_filter_reaches_the_scan(spark, sf001):
    plan = _plan(conversion.list_office_documents(spark, sf001))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path," in plan
