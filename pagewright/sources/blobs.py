"""Writing one file per row from executors, and reading files back.

Spark's ``binaryFile`` source cannot write, so blobs are written by a
``mapInArrow`` function: each task opens the file system of each target URI
once (``pyarrow.fs``), writes every row of its Arrow batches to a hidden
temporary name beside the target and renames it into place.  A failed or
repeated task therefore never leaves a partial file visible, and a rerun
overwrites with identical bytes.  Bytes never cross a shuffle.

Logical URIs (``abfss://container@account.dfs.../key``) may be mapped to
another physical root with ``mounts`` -- for tests, or for a store reached
through a different scheme.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def physical(uri: str, mounts: dict[str, str] | None) -> str:
    """The location ``uri`` is written to: the first matching mount prefix
    replaced by its physical root, else ``uri`` itself."""
    for logical, phys in (mounts or {}).items():
        if uri.startswith(logical):
            return phys.rstrip("/") + "/" + uri[len(logical):]
    return uri


def open_store(fs_cache: dict, target: str):
    """``(file system, path)`` of ``target``: a URI with a scheme opens that
    store (once per scheme and authority, cached in ``fs_cache``); a plain
    or ``file:`` path is local."""
    from pyarrow import fs as pafs

    if target.startswith("file:"):
        target = "/" + target[len("file:"):].lstrip("/")
    if "://" not in target:
        if "file" not in fs_cache:
            fs_cache["file"] = pafs.LocalFileSystem()
        return fs_cache["file"], target
    store = "/".join(target.split("/", 3)[:3])
    filesystem, path = pafs.FileSystem.from_uri(target)
    return fs_cache.setdefault(store, filesystem), path


def write_one(fs_cache: dict, target: str, data: bytes) -> None:
    """Write ``data`` to ``target`` through a hidden temporary file and a
    rename, so the target is either absent, the old file or the new one."""
    filesystem, path = open_store(fs_cache, target)
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".tmp-{uuid.uuid4().hex}-{posixpath.basename(path)}")
    try:
        with filesystem.open_output_stream(tmp) as out:
            out.write(data)
        filesystem.move(tmp, path)
    except BaseException:
        try:
            filesystem.delete_file(tmp)
        except Exception:
            pass
        raise


def write_files(df: DataFrame, path_col: str, bytes_col: str,
                mounts: dict[str, str] | None = None) -> DataFrame:
    """Write ``bytes_col`` of each row to ``path_col`` and return every row
    without its bytes plus ``written`` and ``error``.

    A row with null bytes writes nothing (``written`` false, ``error``
    ``'<bytes_col> is null'``); a failed write gives ``'{type}: {message}'``
    and the task goes on.  The result must be consumed once (materialise it
    before summarising) because every evaluation writes again.
    """
    keep = [f for f in df.schema.fields if f.name != bytes_col]
    out_schema = StructType(keep + [StructField("written", BooleanType()),
                                    StructField("error", StringType())])
    mounts = dict(mounts or {})
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache: dict = {}
        for batch in batches:
            written, errors = [], []
            # One file's bytes at a time are copied out of the batch.
            for p, b in ((p.as_py(), b.as_py()) for p, b in zip(batch.column(path_col), batch.column(bytes_col))):
                if b is None:
                    written.append(False)
                    errors.append(f"{bytes_col} is null")
                    continue
                try:
                    write_one(fs_cache, physical(p, mounts), b)
                    written.append(True)
                    errors.append(None)
                except Exception as exc:
                    written.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            cols = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(written, pa.bool_()), pa.array(errors, pa.string())],
                names=names + ["written", "error"])

    return df.mapInArrow(run, out_schema)


def describe_files(df: DataFrame, path_col: str,
                   mounts: dict[str, str] | None = None) -> DataFrame:
    """Read each file named in ``path_col`` back from its store and return
    ``path_col``, ``byte_length`` and ``content_sha256`` (nulls for a file
    that does not exist).  Unlike the ``binaryFile`` source this also sees
    empty files, and it reads only the files listed.  The reads are dealt out
    by path, since a list of names is a small table however much it names."""
    out_schema = StructType([StructField(path_col, StringType()),
                             StructField("byte_length", LongType()),
                             StructField("content_sha256", StringType())])
    mounts = dict(mounts or {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        fs_cache: dict = {}
        for batch in batches:
            paths = batch.column(path_col).to_pylist()
            sizes, digests = [], []
            for p in paths:
                target = physical(p, mounts)
                filesystem, local = open_store(fs_cache, target)
                try:
                    with filesystem.open_input_stream(local) as f:
                        h, n = hashlib.sha256(), 0
                        while chunk := f.read(1 << 20):
                            h.update(chunk)
                            n += len(chunk)
                    sizes.append(n)
                    digests.append(h.hexdigest())
                except FileNotFoundError:
                    sizes.append(None)
                    digests.append(None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.string())], names=[path_col, "byte_length", "content_sha256"])

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(path_col).repartition(tasks, path_col).mapInArrow(run, out_schema)


def list_files(spark, root: str, mounts: dict[str, str] | None = None):
    """Listing of the files under ``root`` (a logical URI): logical ``path``,
    ``modification_time`` and ``length``; the bytes are never read.  Like
    every ``binaryFile`` listing it omits empty and hidden files."""
    from pyspark.sql import functions as F

    target = physical(root, mounts)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = "path string, modification_time timestamp, length bigint"
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target)
             .select("path", F.col("modificationTime").alias("modification_time"), "length"))
    prefix = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    logical = F.concat(F.lit(root.rstrip("/") + "/"), F.substring("path", len(prefix) + 1, 1 << 30))
    return files.select(F.when(F.col("path").startswith(prefix), logical)
                        .otherwise(F.col("path")).alias("path"), "modification_time", "length")


def read_one(fs_cache: dict, target: str) -> bytes:
    """Bytes of one file, opening each store's file system once per task."""
    filesystem, path = open_store(fs_cache, target)
    with filesystem.open_input_stream(path) as f:
        return f.read()
