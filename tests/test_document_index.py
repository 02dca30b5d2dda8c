import os

import pytest
from pyspark.sql import functions as F

from pagewright.plans import index, load_sql
from tests.oracle import assert_same

TABLES = ("document_index", "doc_files", "raw_images")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_changes_match_sql(spark, tables_dir):
    assert_same(index.document_index_changes(spark, tables_dir), tables_dir, load_sql("pagewright.plans.index", "document_index_changes"))


def test_refresh_rebuilds_only_what_changed(spark, tables_dir, tmp_path):
    old, files, images = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in TABLES)
    mounts = {index.ix.INDEX_IMAGE_ROOT: f"{tmp_path}/images/"}
    new = index.run_content_refresh(spark, old, files, images, f"{tmp_path}/index", mounts=mounts)
    parent = F.coalesce("text_document_id", "image_document_id").alias("doc_id")
    rows = lambda df: {r["content_id"]: r for r in df.select("*", parent).collect()}
    before, after = rows(old), rows(new)
    plan = {r["doc_id"]: r["action"] for r in index.ix.content_changes(old, files).collect()}
    assert set(plan.values()) == {"keep", "add", "replace", "delete"}
    untouched = {k: r for k, r in before.items() if r["doc_id"] is None or plan[r["doc_id"]] == "keep"}
    assert untouched and {k: after.get(k) for k in untouched} == untouched
    fresh = [r for k, r in after.items() if k not in untouched]
    assert fresh and all(plan[r["doc_id"]] in ("add", "replace") and r["source_sha256"] for r in fresh)
    # Documents without any readable item stay new; all others are now unchanged.
    again = {r["doc_id"]: r["action"] for r in index.ix.content_changes(new, files).collect()}
    assert {again[r["doc_id"]] for r in after.values() if r["doc_id"]} == {"keep"}
    assert set(again.values()) <= {"keep", "add"}
