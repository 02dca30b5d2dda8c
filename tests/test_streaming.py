import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pagewright.plans import load_sql, sql_names
from pagewright.plans import streaming as plans
from pagewright.streaming import jobs
from pagewright.streaming.versioned import attach, read_latest

from tests.oracle import assert_same, rows_of_spark

PKG = "pagewright.plans.streaming"
JSON_COLS = ("payload",)


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), sf001, load_sql(PKG, name), json_cols=JSON_COLS)


@pytest.mark.parametrize("name", sql_names(PKG))
def test_rerun_changes_nothing(spark, odd, name):
    first = rows_of_spark(getattr(plans, name)(spark, odd), JSON_COLS)
    again = rows_of_spark(getattr(plans, name)(spark, odd), JSON_COLS)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(first[1], key=key) == sorted(again[1], key=key)
    assert_same(getattr(plans, name)(spark, odd), odd, load_sql(PKG, name), json_cols=JSON_COLS)


def _split(spark, df, order, parts):
    """Write ``df`` as ``parts`` files in ``order``; returns the folder and
    the file names in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order))).persist()
    names = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        names.append(path)
    return folder, names


def _arrive(names, landing, upto):
    """Move the first ``upto`` staged parts into the landing folder."""
    for path in names[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(path) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def test_pdf_ingest_reextracts_only_changed_files(spark):
    from pagewright.operators import documents as dc

    # Made-up files for the test.
    schema = "path string, modification_time timestamp, length bigint, content binary"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    ck, out = os.path.join(work, "ck"), os.path.join(work, "out")

    def land(name, rows):
        df = spark.createDataFrame(
            [(p, __import__("datetime").datetime(2026, 1, d), len(c), c) for p, d, c in rows], schema)
        df.coalesce(1).write.parquet(os.path.join(landing, name))

    land("b1", [("s://a.pdf", 1, b"one\ftwo"), ("s://b.pdf", 1, b"keep"), ("s://c.PDF", 1, b"x")])
    jobs.run_pdf_ingest(spark, os.path.join(landing, "*"), schema, out, ck)
    land("b2", [("s://a.pdf", 2, b"only one page"), ("s://b.pdf", 1, b"keep")])
    jobs.run_pdf_ingest(spark, os.path.join(landing, "*"), schema, out, ck)
    bronze = {r.path: r.length for r in read_latest(spark, os.path.join(out, "bronze_pdf_bin"), ["doc_id"]).collect()}
    assert bronze == {"s://a.pdf": 13, "s://b.pdf": 4}
    current = read_latest(spark, os.path.join(out, "bronze_pdf_bin"), ["doc_id"])
    assert "content" not in current.columns
    held = attach(spark, current, os.path.join(out, "file_bytes"), "content").collect()
    assert {r.path: bytes(r.content) for r in held} == {"s://a.pdf": b"only one page", "s://b.pdf": b"keep"}
    pages = read_latest(spark, os.path.join(out, "bronze_pdf_pages"), ["doc_id"])
    got = sorted((r.page_num, r.page_text_raw) for r in
                 pages.join(dc.catalog_documents(spark.createDataFrame(
                     [("s://a.pdf", None, 0, b"")], schema)).select("doc_id"), "doc_id").collect())
    assert got == [(0, "only one page")]
    images = read_latest(spark, os.path.join(out, "bronze_pdf_images"), ["doc_id"])
    assert images.count() == 2
