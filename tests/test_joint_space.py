import os
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagewright.operators import joint_space
from pagewright.plans import index


def png(pixels: np.ndarray, rule: int) -> bytes:
    """A PNG whose rows all use one filter, written from the format's rules."""
    height, width, n = pixels.shape
    padded = np.zeros((height + 1, width + 1, n), np.int64)
    padded[1:, 1:] = pixels
    left, up, corner = padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]
    near = np.stack([np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)]).argmin(axis=0)
    guess = [0 * left, left, up, (left + up) // 2, np.choose(near, [left, up, corner])][rule]
    lines = ((pixels - guess) % 256).astype(np.uint8).reshape(height, -1)
    data = b"".join(bytes([rule]) + line.tobytes() for line in lines)
    chunk = lambda name, body: struct.pack(">I4s", len(body), name) + body + struct.pack(">I", zlib.crc32(name + body))
    kind = {1: 0, 2: 4, 3: 2, 4: 6}[n]
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, kind, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("rule", range(5))
@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_decoded_pixels(rule, channels):
    pixels = np.random.default_rng(rule).integers(0, 256, (7, 9, channels))
    want = np.broadcast_to(pixels[:, :, : 3 if channels > 2 else 1] / 255, (7, 9, 3))
    assert np.array_equal(joint_space.decode_png(png(pixels, rule)), want)


def test_unreadable_pictures():
    whole = png(np.zeros((4, 4, 3), np.int64), 0)
    assert all(joint_space.describe_picture(b) is None for b in (None, b"", b"GIF89a", whole[:40], whole[:20]))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pictures(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "captioned_pictures.parquet"))


def share_found(found, pictures):
    """Over captions of five pictures and more, the share of found ones that carry it."""
    own = {r[0]: r[1] for r in pictures.where("image_bytes IS NOT NULL").select("picture_id", joint_space.caption_text("caption")).collect()}
    held, hits = Counter(own.values()), {}
    for r in found.collect():
        assert 1 <= r["rank"] <= 5 and r["picture_id"] in own
        hits.setdefault(r["caption"], []).append(own[r["picture_id"]] == r["caption"])
    assert all(len(h) == 5 for h in hits.values())
    return np.mean([np.mean(h) for c, h in hits.items() if held[c] >= 5])


def test_captions_find_their_pictures(pictures):
    assert share_found(joint_space.picture_search(pictures), pictures) >= 0.9


def test_pictures_without_captions_are_found(pictures):
    hidden = pictures.withColumn("caption", F.when(F.crc32(F.col("picture_id").cast("string").cast("binary")) % 5 != 0, F.col("caption")))
    assert share_found(joint_space.picture_search(hidden), pictures) >= 0.9


def test_own_caption_has_no_part(spark, data_root):
    """The vector equals that of a space fitted without the picture."""
    path = os.path.join(data_root, "sf0.001", "captioned_pictures.parquet")
    rows = duckdb.sql(f"SELECT * FROM '{path}' WHERE image_bytes IS NOT NULL AND caption IS NOT NULL").fetchall()[:60]
    frame = lambda some: spark.createDataFrame([(i, c, bytearray(b)) for i, c, b in some], "picture_id long, caption string, image_bytes binary")
    _, caption, data = rows[0]
    without = joint_space.fit_joint_space(frame(rows[1:])).image_vectors(pd.Series([data]))[0]
    assert np.allclose(joint_space.fit_joint_space(frame(rows)).unseen_vector(data, caption), without, atol=1e-6)


def test_no_pictures(spark, pictures):
    assert joint_space.picture_search(pictures.limit(0)).collect() == []
    assert joint_space.picture_search(pictures.withColumn("caption", F.lit(" "))).collect() == []


def test_query_columns(spark, sf001):
    found = index.picture_search(spark, sf001)
    assert dict(found.dtypes) == {"caption": "string", "rank": "int", "picture_id": "bigint", "score": "double"}


def test_fitting_holds_few_pictures_at_once(spark, peak_of_task):
    picture = png(np.full((4, 4, 3), 200), 0)
    frame = spark.createDataFrame([(bytearray(picture), "red bird")], "image_bytes binary, caption string")
    batch = pa.RecordBatch.from_pydict({"image_bytes": [picture] * 3_000, "caption": ["red bird"] * 3_000})
    vectors = 3_000 * (joint_space.FEATURES + 1024) * 8
    assert peak_of_task(lambda: joint_space.fit_joint_space(frame), batch) < vectors / 2
