import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagewright.operators import documents as dc
from pagewright.plans import documents as plans
from pagewright.plans import load_sql, sql_names

from tests.oracle import assert_same

PKG = "pagewright.plans.documents"
QUERIES = sql_names(PKG)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, load_sql(PKG, name))


def _files(spark, rows):
    return spark.createDataFrame(
        [(p, None, len(c), c) for p, c in rows],
        "path string, modification_time timestamp, length bigint, content binary")


def test_pages_and_errors(spark):
    # Made-up files for the test; z.pdf is deliberately not valid UTF-8.
    files = _files(spark, [
        ("s://a/x.pdf", "one\fTWO\r\nlines\f".encode()),
        ("s://a/y.pdf", b""),
        ("s://a/z.pdf", b"\xff\xfe broken"),
        ("s://a/w.PDF", b"upper case suffix is not catalogued"),
    ])
    cat = dc.catalog_documents(files, with_content=True)
    pages = dc.extract_pages(cat).orderBy("page_num").collect()
    assert [(r.page_num, r.page_text_raw, r.page_text_len) for r in pages] == [
        (0, "one", 3), (1, "TWO\r\nlines", 10), (2, "", 0)]
    errors = dc.extraction_errors(cat).collect()
    assert [r.path for r in errors] == ["s://a/z.pdf"]
    whole = dc.whole_document_text(cat).collect()
    assert [(r.pages, r.text) for r in whole] == [(3, "one\nTWO\r\nlines\n")]
    assert cat.count() == 3


@pytest.mark.parametrize("n,lengths", [(1, [1]), (1200, [1200]), (1201, [1200, 151]),
                                       (2251, [1200, 1200, 151])])
def test_chunk_lengths(spark, n, lengths):
    df = spark.createDataFrame([(1, "x" * n)], "id int, text string")
    got = dc.chunk_text(df, "text", 1200, 150, ["id"]).orderBy("chunk_index").collect()
    assert [len(r.content) for r in got] == lengths
    assert [r.chunk_index for r in got] == list(range(len(lengths)))


def test_chunk_normalises_and_skips_blank(spark):
    df = spark.createDataFrame([(1, " a\t\u00a0 b\u3000"), (2, " \n "), (3, None)], "id int, text string")
    got = dc.chunk_text(df, "text", 1200, 150, ["id"]).collect()
    assert [(r.id, r.content) for r in got] == [(1, "a b")]


def test_chunk_rejects_bad_overlap(spark):
    df = spark.createDataFrame([(1, "abc")], "id int, text string")
    with pytest.raises(ValueError):
        dc.chunk_text(df, "text", 10, 10, ["id"])


def test_export_round_trip(spark):
    # Made-up image bytes for the test.
    rows = [("abfss://images@docstore01.dfs.example.net/d1/page_0001.png", b"\x89PNGfake"),
            ("abfss://images@docstore01.dfs.example.net/d1/embedded/p0001_x.jpg", b""),
            ("abfss://images@docstore01.dfs.example.net/d2/page_0000.png", None)]
    df = spark.createDataFrame(rows, "image_abfss_path string, image_bytes binary")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mounts = {dc.IMAGE_ROOT: os.path.join(root, "images") + "/"}
    for _ in range(2):  # a rerun overwrites with the same files
        got = plans.run_export_images(spark, df, os.path.join(root, "status"), mounts)
        got = got.orderBy("image_abfss_path").collect()
        assert [(r.image_abfss_path, r.byte_length, r.content_sha256) for r in got] == [
            (rows[1][0], 0, hashlib.sha256(b"").hexdigest()),
            (rows[0][0], 8, hashlib.sha256(b"\x89PNGfake").hexdigest())]
    leftovers = [f for _, _, fs in os.walk(root) for f in fs if f.startswith(".tmp-")]
    assert leftovers == []


def test_duplicates_have_one_keeper(spark):
    # Made-up files for the test.
    files = _files(spark, [("s://b.pdf", b"same"), ("s://a.pdf", b"same"), ("s://c.pdf", b"other"),
                           ("s://e.pdf", b"")])
    got = dc.duplicate_files(dc.catalog_documents(files, with_content=True)).orderBy("path").collect()
    assert [(r.path, r.copies, r.keeper) for r in got] == [("s://a.pdf", 2, True), ("s://b.pdf", 2, False)]


def test_page_renders_round_trip(spark, sf001):
    import struct
    import zlib

    import numpy as np

    from pagewright.operators import extraction as ex

    backend = ex.TextPageBackend()
    renders = plans.extract_images(spark, sf001)
    pages = plans.extract_pages(spark, sf001)
    assert renders.count() == pages.count()
    assert renders.where("image_kind <> 'page_render' OR image_mime <> 'image/png'").count() == 0
    joined = renders.join(pages, ["doc_id", "page_num"]).limit(12).collect()
    for r in joined:
        data = bytes(r.image_bytes)
        assert data[:8] == b"\x89PNG\r\n\x1a\n" and r.byte_length == len(data)
        w, h = struct.unpack(">II", data[16:24])
        assert (w, h) == (r.width, r.height) == (backend.width, backend.height)
        idat, pos = b"", 8
        while pos < len(data):
            n = struct.unpack(">I", data[pos:pos + 4])[0]
            if data[pos + 4:pos + 8] == b"IDAT":
                idat += data[pos + 8:pos + 8 + n]
            pos += 12 + n
        px = np.frombuffer(zlib.decompress(idat), np.uint8).reshape(h, w + 1)[:, 1:]
        m = backend.margin
        cells = px[m:m + backend.rows * backend.cell_h, m:m + backend.cols * backend.cell_w]
        grey = cells.reshape(backend.rows, backend.cell_h, backend.cols, backend.cell_w).min(axis=(1, 3)) < 255
        assert (grey == backend.layout(r.page_text_raw)).all()


def test_backend_pages_agree_with_native_split(spark, sf001):
    from pagewright.operators import extraction as ex

    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    cat = dc.catalog_documents(files, with_content=True)
    decoded = ex.extract_page_text(cat, ex.TextPageBackend())
    pages = decoded.where("error IS NULL").select("doc_id", "page_num", "page_text_raw", "page_text_len")
    native = dc.extract_pages(cat)
    assert sorted(pages.collect()) == sorted(native.collect())
    errors = {r.doc_id for r in decoded.where("error IS NOT NULL").collect()}
    assert errors == {r.doc_id for r in dc.extraction_errors(cat).collect()}


def test_page_rows_render_like_documents(spark, sf001):
    from pagewright.operators import extraction as ex

    cat = dc.catalog_documents(spark.read.parquet(f"{sf001}/doc_files.parquet"), with_content=True)
    by_doc = ex.extract_images(cat, ex.TextPageBackend())
    by_page = ex.render_text_pages(dc.extract_pages(cat, keep=["path"]))
    key = lambda r: (r.path, r.page_num)
    assert sorted(by_doc.collect(), key=key) == sorted(by_page.collect(), key=key)


def test_blob_paths_with_file_scheme(spark):
    from pagewright.sources.blobs import describe_files, write_files

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("file:" + root + "/x/a.bin", b"abc"), (root + "/b.bin", b"")],
                               "p string, b binary")
    status = write_files(df, "p", "b").collect()
    assert all(r.written for r in status)
    got = {r.p: (r.byte_length, r.content_sha256) for r in describe_files(df, "p").collect()}
    assert got["file:" + root + "/x/a.bin"] == (3, hashlib.sha256(b"abc").hexdigest())
    assert got[root + "/b.bin"] == (0, hashlib.sha256(b"").hexdigest())


def test_layers_into_catalogue_tables(spark, sf001):
    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    images = spark.read.parquet(f"{sf001}/raw_images.parquet")
    schema = "pagewright_test_pdf"
    try:
        by_name = plans.run_document_layers(spark, files, images, schema=schema)
        by_path = plans.run_document_layers(spark, files, images,
                                            out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        assert sorted(by_name.collect()) == sorted(by_path.collect())
        assert spark.table(f"{schema}.silver_pdf_pages").count() > 0
    finally:
        for t in ["bronze_pdf_bin", "bronze_pdf_pages", "bronze_pdf_errors", "bronze_pdf_images",
                  "silver_pdf_pages", "silver_pdf_images", "gold_pdf_text_chunks",
                  "gold_pdf_image_items", "gold_pdf_items_unified"]:
            spark.sql(f"DROP TABLE IF EXISTS {schema}.{t}")
        spark.sql(f"DROP SCHEMA IF EXISTS {schema}")


def test_upload_reports_failed_and_missing_bytes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    blocker = os.path.join(root, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    # Made-up decoder rows for the test: one with bytes, one without.
    raw = spark.createDataFrame(
        [("s://d/a.pdf", 0, "page_render", None, None, "png", b"\x89PNG", 10, None),
         ("s://d/a.pdf", 1, "page_render", None, None, "png", None, None, None)],
        "path string, page_num int, image_kind string, image_index int, xref bigint, ext string, "
        "image_bytes binary, width int, height int")
    images = dc.describe_images(raw, keep_bytes=True)
    ok = plans.run_upload_images(spark, images, os.path.join(root, "t1"),
                                 {dc.UPLOAD_ROOT: os.path.join(root, "up") + "/"})
    got = {r.page_num: r for r in ok.collect()}
    assert got[0].upload_ok and got[0].image_url.startswith(
        "https://docstore01.blob.example.net/uploads/pdf_extracted_images/")
    assert (got[1].upload_ok, got[1].error, got[1].image_url) == (False, "image_bytes is null", None)
    assert got[0].height == 0 and got[1].width == 0
    bad = plans.run_upload_images(spark, images, os.path.join(root, "t2"),
                                  {dc.UPLOAD_ROOT: blocker + "/"})
    failed = {r.page_num: r for r in bad.collect()}[0]
    assert not failed.upload_ok and failed.image_url is None and ": " in failed.error


def test_item_ids_unique_and_stable_under_repartitioning(spark, sf001):
    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    images = spark.read.parquet(f"{sf001}/raw_images.parquet")
    first = plans.run_document_layers(spark, files, images,
                                      out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    again = plans.run_document_layers(spark, files.repartition(5), images.repartition(3),
                                      out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ids = [r.id for r in first.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(first.collect()) == sorted(again.collect())


def test_hot_duplicate_group_has_one_keeper(spark):
    # Made-up files for the test: 3,000 copies of one file and one unique file.
    rows = [(f"s://c/{i:05d}.pdf", b"same bytes") for i in range(3000)] + [("s://c/u.pdf", b"unique")]
    files = _files(spark, rows).repartition(8)
    got = dc.duplicate_files(dc.catalog_documents(files, with_content=True))
    rows_ = got.collect()
    assert len({r.content_hash for r in rows_}) == 1
    assert len(rows_) == 3000 and {r.copies for r in rows_} == {3000}
    keepers = got.where("keeper").collect()
    assert [r.path for r in keepers] == ["s://c/00000.pdf"]


def test_one_very_long_text_is_cut_in_one_pass(spark):
    import time

    df = spark.range(1).select("id", F.repeat(F.lit("some words "), 400_000).alias("text"))
    began = time.time()
    assert dc.chunk_text(df, "text", 1200, 150, ["id"]).count() == -(-(4_400_000 - 1 - 150) // 1050)
    assert time.time() - began < 30
