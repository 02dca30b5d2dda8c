"""Keyed tables kept current by micro-batches, on plain Parquet.

A table is a log: every micro-batch writes only its own changed rows (plus
tombstones for keys whose rows it replaces), so the cost of a batch grows with
the batch, not with the table.  Readers take, per key, the rows of the newest
batch that holds the key.  Every ``compact_every`` batches the current view is
written once as a snapshot; readers then start from the newest snapshot and
read only the batches after it.

Every write goes to a folder of its own and counts once an empty file of the
same name lies in ``commits``, so one listing finds all that is complete, and
a batch that failed half-way and ran again leaves the same table.  Nothing is
overwritten or deleted here: retention is the owner's choice.

Large columns such as file bytes stay out of the log.  ``append`` stores them
once; the log holds where they are (``STORE`` and ``ROW``), and ``attach``
fetches them.  With a table format that supports ``MERGE`` (Delta, Iceberg) the
same upsert is one statement; this layout needs nothing but Parquet.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
TOMBSTONE = "_tombstone"
#: Where an appended row is: the folder it was written to and its number there.
STORE, ROW = "stored_in", "stored_row"


def _commits(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, "commits"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _complete(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """Batch number and folder name of every complete write of a kind."""
    fs, path, _ = _commits(spark, root)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted((int(n.split(".")[1]), n) for n in names if n.startswith(f"{kind}."))


def _write(df: DataFrame, root: str, kind: str, batch_id: int, name: str | None = None) -> str:
    spark, name = df.sparkSession, name or _name(kind, batch_id)
    df.write.parquet(posixpath.join(root, name))
    fs, path, jvm = _commits(spark, root)
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(path, name))
    return name


def _name(kind: str, batch_id: int) -> str:
    return f"{kind}.{batch_id}.{uuid.uuid4().hex}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return sorted({number for number, _ in _complete(spark, root, "batch")})


def read_latest(spark: SparkSession, root: str, keys: list[str],
                before: int | None = None) -> DataFrame | None:
    """The current rows: per key, the rows of the newest batch holding it
    (tombstones removed), considering only batches older than ``before``."""
    fits = lambda number: before is None or number < before
    # Of a batch that ran twice, either write will do.
    batches = {number: name for number, name in _complete(spark, root, "batch") if fits(number)}
    if not batches:
        return None
    snapshots = [(number, name) for number, name in _complete(spark, root, "snapshot") if fits(number)]
    start, names = (snapshots[-1][0], [snapshots[-1][1]]) if snapshots else (None, [])
    names += [name for number, name in batches.items() if start is None or number > start]
    log = spark.read.parquet(*[posixpath.join(root, name) for name in names])
    newest = log.groupBy(*keys).agg(F.max(BATCH).alias("_newest"))
    current = log.join(newest, keys).where(
        (F.col(BATCH) == F.col("_newest")) & ~F.col(TOMBSTONE))
    return current.drop("_newest", TOMBSTONE, BATCH)


def upsert(spark: SparkSession, rows: DataFrame, batch_id: int, root: str, keys: list[str],
           replaced: DataFrame | None = None, seed: DataFrame | None = None,
           compact_every: int = 50) -> None:
    """Record batch ``batch_id``: ``rows`` replace the current rows of their
    keys; keys listed in ``replaced`` (default: those of ``rows``) lose their
    current rows even when ``rows`` holds none for them.  ``seed`` is the
    starting content of a table that has no batch yet."""
    if seed is not None and not committed_batches(spark, root):
        _write(seed.withColumn(TOMBSTONE, F.lit(False)).withColumn(BATCH, F.lit(-1)), root, "batch", -1)
    out = rows.withColumn(TOMBSTONE, F.lit(False))
    if replaced is not None:
        tombs = replaced.select(*keys).distinct()
        for f in rows.schema.fields:
            if f.name not in keys:
                tombs = tombs.withColumn(f.name, F.lit(None).cast(f.dataType))
        out = out.unionByName(tombs.select(*rows.columns).withColumn(TOMBSTONE, F.lit(True)))
    _write(out.withColumn(BATCH, F.lit(batch_id)), root, "batch", batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        current = read_latest(spark, root, keys, before=batch_id + 1)
        _write(current.withColumn(TOMBSTONE, F.lit(False)).withColumn(BATCH, F.lit(batch_id)),
               root, "snapshot", batch_id)


def append(spark: SparkSession, rows: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store ``rows`` for good and return them as read back, with ``STORE`` and
    ``ROW``, by which ``attach`` finds them again."""
    name = _name("rows", batch_id)
    _write(rows.withColumn(STORE, F.lit(name)).withColumn(ROW, F.monotonically_increasing_id()),
           root, "rows", batch_id, name)
    return spark.read.parquet(posixpath.join(root, name))


def attach(spark: SparkSession, rows: DataFrame, root: str, *columns: str) -> DataFrame:
    """``rows`` with ``columns`` of the appended rows that they point to."""
    names = [posixpath.join(root, name) for _, name in _complete(spark, root, "rows")]
    return rows.join(spark.read.parquet(*names).select(STORE, ROW, *columns), [STORE, ROW])
