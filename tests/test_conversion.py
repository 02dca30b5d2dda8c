import pytest

from pagewright.operators import conversion as cv
from pagewright.plans import conversion as plans
from pagewright.plans import load_sql, sql_names

from tests.oracle import assert_same

PKG = "pagewright.plans.conversion"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), sf001, load_sql(PKG, name))


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, load_sql(PKG, name))


@pytest.mark.parametrize("rel,dst", [
    ("a/b.v2.DOCX", "a/b.v2.pdf"), ("a/.docx", "a/.docx.pdf"), ("x.doc", "x.pdf"),
    ("..docx", "..docx.pdf"), ("d.e/f.Doc", "d.e/f.pdf"), ("my file (1).docx", "my file (1).pdf"),
])
def test_destination(spark, rel, dst):
    df = spark.createDataFrame([(rel,)], "r string")
    got = df.select(cv.destination(df.r, "").alias("d")).collect()[0].d
    assert got == dst


def test_many_small_names_make_many_tasks(spark):
    # Made-up names for the test, all in one partition.
    pending = spark.range(2000).coalesce(1).selectExpr(
        "concat('s', id) AS src", "concat('d', id) AS dst", "'pending' AS status", "CAST(NULL AS string) AS reason")
    plan = cv.convert_pending(pending, lambda data, name: data)._jdf.queryExecution().toString()
    assert "hashpartitioning(src#" in plan and "REPARTITION_BY_NUM" in plan


def test_duplicates_and_existing(spark):
    root, out = cv.SOURCE_ROOT, cv.OUTPUT_ROOT
    # A made-up listing for the test.
    listing = spark.createDataFrame(
        [(root + "a.doc",), (root + "a.docx",), (root + "b.docx",), (out + "b.pdf",), (root + "c.txt",)],
        "path string").selectExpr("path", "timestamp'2026-01-01' AS modification_time", "1L AS length")
    pend = cv.pending_conversions(cv.plan_conversions(cv.list_documents(listing)), listing)
    got = {r.src[len(root):]: (r.status, r.reason) for r in pend.collect()}
    assert got == {"a.doc": ("pending", None), "a.docx": ("skipped", "duplicate"),
                   "b.docx": ("skipped", "exists")}
