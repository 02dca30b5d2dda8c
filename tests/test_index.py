import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagewright.operators import documents as dc
from pagewright.operators import index as ix
from pagewright.operators import search as se
from pagewright.operators.embedding import HashingEncoder, text_embedding
from pagewright.plans import documents as doc_plans
from pagewright.plans import index as plans
from pagewright.sources.blobs import describe_files, write_files


def _mounts(out):
    return {ix.INDEX_IMAGE_ROOT: f"{out}/images/"}


@pytest.fixture(scope="module")
def built(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    images = spark.read.parquet(f"{sf001}/raw_images.parquet")
    return plans.run_build_index(spark, files, images, out, mounts=_mounts(out)), out


def test_image_rows_name_files_that_exist(spark, built):
    index, out = built
    paths = index.where("content_path IS NOT NULL").select("content_path")
    found = describe_files(paths, "content_path", _mounts(out))
    assert found.count() > 0 and found.where("byte_length IS NULL OR byte_length = 0").isEmpty()


def test_index_rows_cover_chunks_and_images(spark, sf001, built):
    index, out = built
    chunks = doc_plans.index_text_chunks(spark, sf001)
    text = index.where(F.col("text_document_id").isNotNull())
    assert text.count() == chunks.count()
    failures = plans.current_index(spark, out, "index_failures").count()
    images = dc.describe_images(spark.read.parquet(f"{sf001}/raw_images.parquet"))
    catalog = dc.catalog_documents(spark.read.parquet(f"{sf001}/doc_files.parquet"))
    indexed_images = images.join(catalog.select("doc_id"), "doc_id", "left_semi").count()
    assert index.where(F.col("image_document_id").isNotNull()).count() + failures == indexed_images
    assert index.select("content_id").distinct().count() == index.count()
    assert se.index_vector_check(index).count() == 0


def test_chunks_find_themselves(spark, built):
    index, _ = built
    text = index.where(F.col("text_document_id").isNotNull())
    queries = text.select(F.xxhash64("content_id").alias("query_id"),
                          F.col("content_text").alias("query_text"),
                          F.col("content_embedding").alias("query_embedding"))
    hits = se.vector_search(index, queries, 1).join(
        queries.select("query_id", F.xxhash64(F.lit(None)).alias("_")), "query_id")
    got = hits.join(text.select(F.xxhash64("content_id").alias("query_id"),
                                F.col("content_id").alias("want")), "query_id")
    mismatched = got.where(F.col("want") != F.col("content_id")).count()
    # Identical chunk texts embed identically; ties go to the lowest key.
    dup = text.groupBy("content_text").count().where("count > 1").count()
    assert mismatched <= dup


def test_encoder_is_deterministic_and_unit_length():
    enc = HashingEncoder()
    a, b = enc.text_vector("Printer offline again"), enc.text_vector("printer OFFLINE again!")
    assert np.allclose(a, b) and abs(np.linalg.norm(a) - 1) < 1e-6
    assert enc.image_vector(None) is None
    assert abs(np.linalg.norm(enc.image_vector(b"\x89PNG\r\n\x1a\n")) - 1) < 1e-6


def test_refresh_keeps_unchanged_and_reindexes_changed(spark, sf001, built):
    index, out = built
    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    images = spark.read.parquet(f"{sf001}/raw_images.parquet")
    orphan = index.limit(1).select(*[F.lit(None).cast(index.schema[c].dataType).alias(c) if c.endswith("_document_id")
                                     else F.col(c) for c in index.columns]).withColumn("content_id", F.lit("orphan"))
    catalog = dc.catalog_documents(files).orderBy("path").collect()
    readable = [r for r in catalog if r.length > 0]
    removed, changed = readable[0].path, readable[1].path
    now = files.where(F.col("path") != removed).withColumn(
        "modification_time",
        F.when(F.col("path") == changed, F.col("modification_time") + F.expr("INTERVAL 1 DAY"))
        .otherwise(F.col("modification_time")))
    plan = {r.doc_id: r.action for r in ix.refresh_plan(
        index, dc.catalog_documents(now), plans.current_index(spark, out, "index_sources")).collect()}
    assert plan[readable[0].doc_id] == "delete" and plan[readable[1].doc_id] == "replace"
    others = {d: a for d, a in plan.items() if d not in (readable[0].doc_id, readable[1].doc_id)}
    # Documents without index rows (empty or unreadable) are retried as new.
    assert set(others.values()) <= {"keep", "add"}
    indexed = {r.p for r in index.select(F.coalesce("text_document_id", "image_document_id")
                                         .alias("p")).distinct().collect()}
    assert all(a == "keep" for d, a in others.items() if d in indexed)
    # Refreshing where the index was built: a failure leaves it readable, and a
    # second refresh starts from the first.
    def broken(_):
        raise ValueError("no encoder")
    with pytest.raises(Exception):
        plans.run_index_refresh(spark, index, now.withColumn("path", F.concat("path", F.lit(".pdf"))), images, out,
                                encoder=broken, mounts=_mounts(out))
    assert plans.current_index(spark, out).count() == index.count()
    fresh = plans.run_index_refresh(spark, index.unionByName(orphan), now, images, out, mounts=_mounts(out))
    again = plans.run_index_refresh(spark, plans.current_index(spark, out), now, images, out, mounts=_mounts(out))
    assert again.count() == fresh.count() and again.where("content_id = 'orphan'").count() == 1
    fresh = again.where("content_id != 'orphan'")
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rebuilt = plans.run_build_index(spark, now, images, other, mounts=_mounts(other))
    cols = ["content_id", "content_text", "content_path"]
    assert sorted(fresh.select(*cols).collect()) == sorted(rebuilt.select(*cols).collect())


def test_every_indexed_image_is_stored(spark, sf001, built, tmp_path):
    files, images = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("doc_files", "raw_images"))
    mounts = {ix.INDEX_IMAGE_ROOT: f"{tmp_path}/"}
    stored = plans.run_image_store(spark, files, images, mounts).collect()
    indexed = built[0].where("content_path IS NOT NULL").select("content_path").distinct().collect()
    assert {r["content_path"] for r in stored} == {r["content_path"] for r in indexed}
    assert len(stored) == len(indexed) and all(r["byte_length"] > 0 for r in stored)


def test_word_documents(spark, tmp_path):
    import hashlib
    import io
    import zipfile

    # A made-up document for the test: a split word, a tab, one picture placed twice.
    w = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    a = "http://schemas.openxmlformats.org/drawingml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    blip = '<w:r><w:drawing><a:blip r:embed="p1"/></w:drawing></w:r>'
    body = (f'<w:document xmlns:w="{w}" xmlns:a="{a}" xmlns:r="{r}"><w:body><w:p><w:r><w:t>Hel</w:t></w:r><w:r><w:t>lo</w:t>'
            f'<w:tab/><w:t>there</w:t></w:r></w:p><w:p/><w:p>{blip}<w:r><w:t>end</w:t></w:r>{blip}</w:p></w:body></w:document>')
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("word/document.xml", body)
        package.writestr("word/_rels/document.xml.rels", '<Relationships><Relationship Id="p1" Target="media/x.png"/></Relationships>')
        package.writestr("word/media/x.png", b"picture")
    data = data.getvalue()
    locked = bytearray(data)  # marked as encrypted, in the file's header and in the directory
    locked[6] |= 1
    locked[data.index(b"PK\x01\x02") + 8] |= 1
    files = spark.createDataFrame([("in/a.DOCX", data), ("in/b.doc", data[:-40]), ("in/c.docx", b""), ("in/d.doc.bak", data),
                                   ("in/f.docx", bytes(locked)),
                                   ("out/e.docx", data)], "path string, content binary")
    out = str(tmp_path)
    items = plans.run_word_index(spark, files, "in/", out, {plans.wf.PICTURE_ROOT: f"{out}/pictures/"}).collect()
    digest = hashlib.sha256(b"picture").hexdigest()
    doc_id = hashlib.sha256(b"in/a.DOCX").hexdigest()
    assert sorted((i["item_type"], i["ordinal"], i["document_title"], i["content_text"], i["image_sha256"]) for i in items) == [
        ("image", 0, "a.DOCX", None, digest), ("image", 1, "a.DOCX", None, digest), ("text", 0, "a.DOCX", "Hello there end", None)]
    assert {i["content_id"] for i in items} == {
        hashlib.sha256(f"{doc_id}||{k}".encode()).hexdigest() for k in ("image||0", "image||1", "text||0")}
    assert open(f"{out}/pictures/{doc_id}/1", "rb").read() == b"picture"
    errors = spark.read.parquet(*map(str, tmp_path.glob("word_errors/*"))).collect()
    assert {e["path"] for e in errors} == {"in/b.doc", "in/c.docx", "in/f.docx"}


class CountingEncoder:
    """A text's vector is the number of texts that were encoded with it."""

    def text_vectors(self, texts):
        return [None if t is None else np.array([len(texts)], np.float32) for t in texts]


def test_few_vectors_are_held_at_once(spark):
    texts = spark.range(0, 2_000, 1, 1).select("id", F.when(F.col("id") % 7 != 0, F.col("id").cast("string")).alias("text"))
    rows = texts.select("id", text_embedding("text", CountingEncoder()).alias("v")).collect()
    assert [r.id for r in rows] == list(range(2_000))
    assert all((r.v is None) == (r.id % 7 == 0) for r in rows)
    assert max(r.v[0] for r in rows if r.v) <= 256


def test_one_file_at_a_time_is_copied(spark, peak_of_task, tmp_path):
    frame = spark.createDataFrame([("x", bytearray(b"x"))], "path string, content binary")
    batch = pa.RecordBatch.from_pydict({"path": [f"{tmp_path}/{i}" for i in range(20)], "content": [bytes([i]) * 500_000 for i in range(20)]})
    assert peak_of_task(lambda: write_files(frame, "path", "content"), batch) < 3_000_000
    assert (tmp_path / "7").read_bytes() == b"\x07" * 500_000
