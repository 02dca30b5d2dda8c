"""Tables by name, scans of text and binary files, and the shared work area.

Tables are Parquet folders or files addressed by a base location and a
name, so the same code reads a local test folder or an object-store prefix.
"""

from __future__ import annotations

import functools
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.operators.common import bounded_broadcast


def table_path(base: str, name: str) -> str:
    return posixpath.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<base>/<name>.parquet``; column pruning and filters reach the scan.

    With ``spread``, a scan that yields fewer splits than the cluster has
    cores (a small table stored as one large row group) is spread over all
    cores before CPU-heavy work; a scan that already has enough splits --
    any table at scale -- is left as it is, so no shuffle is added there.
    """
    df = spark.read.parquet(table_path(base, name))
    return spread_partitions(spark, df) if spread else df


def task_count(spark: SparkSession) -> int:
    """Tasks for work that is heavier than its rows: the configured number of
    shuffle partitions, and at least one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread_partitions(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df``, the scan of a table, over at least ``defaultParallelism``
    partitions.  Counting the splits of a scan runs no job; that of a plan with
    a shuffle would, so use ``rebalance`` there."""
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """Path for reading table ``name`` as a file stream.

    The file source needs a folder or a glob; a table stored as one file is
    addressed by a glob that matches exactly that file.
    """
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def save_table(df: DataFrame, base: str, name: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> str:
    """Overwrite table ``name`` under ``base``; new columns are allowed because
    the whole table is replaced.  Returns the written location."""
    path = posixpath.join(base, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def rebalance(spark: SparkSession, df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over ``task_count`` partitions: before
    per-row CPU-heavy work, so rows that arrive clustered (all pages of one
    huge document in one split) are spread over every task.  ``keys`` must tell
    the rows of one cluster apart (a page or line number); hashing them, unlike
    a round-robin, needs no sort to stay deterministic when a task is retried.
    Use only where the rows are small next to the work done on them."""
    return df.repartition(task_count(spark), *keys)


def save_catalog_table(df: DataFrame, name: str, fmt: str = "parquet",
                       partition_by: list[str] | None = None) -> str:
    """Overwrite catalogue table ``name`` (``schema.table``), creating its
    schema when missing; the table is replaced whole, so new columns are
    allowed.  Returns the name."""
    spark = df.sparkSession
    if "." in name:
        schema = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    writer = df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def load_saved(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(posixpath.join(base, name))


def read_lines(spark: SparkSession, corpora: dict[str, str]) -> DataFrame:
    """One row per text line of each corpus file, blank lines included:
    ``(corpus, file_path, line_no, line)``, numbered from 0 in file order.

    A large file is read by many tasks, each of which knows only where its part
    begins.  Rows of a part have consecutive ids, so a line's number is its place
    in the part plus the lines of the parts before it.  Only one row per part is
    aggregated and joined; the lines themselves aren't moved.
    """
    frames = [spark.read.text(path).select(
        F.lit(corpus).alias("corpus"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")) for corpus, path in corpora.items()]
    return functools.reduce(DataFrame.unionByName, map(_numbered, frames))


def _numbered(rows: DataFrame) -> DataFrame:
    part = ["file_path", "start"]
    parts = rows.groupBy(part).agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(bounded_broadcast(parts), part).select(
        "corpus", "file_path", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_binary_files(spark: SparkSession, root: str, glob: str = "*.pdf",
                      with_content: bool = True) -> DataFrame:
    """Recursive scan of whole files: path, modification_time, length and,
    unless ``with_content`` is false, the bytes.  A listing without content
    never reads the files."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(root)
          .withColumnRenamed("modificationTime", "modification_time"))
    cols = ["path", "modification_time", "length"] + (["content"] if with_content else [])
    return df.select(*cols)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, exported files and streaming checkpoints
    live below it, so that every executor sees them and they survive the loss
    of any one machine.  Only a local-mode session without the setting (one
    machine, nothing to share) gets a fresh temporary folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagewright-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return qualified(spark, root)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store it lies in.  Spark takes a path
    without one for the cluster's default store, while other readers and writers
    on an executor would take it for a file on their own disk."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(where).toString()


def work_location(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A location below the work root; ``fresh`` adds a unique suffix."""
    segs = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return posixpath.join(work_root(spark), *segs)


def save_version(df: DataFrame, base: str, name: str, version: int) -> None:
    """Write ``df`` as version ``version`` of table ``name``; older versions
    stay as they are, so the write may read them and may fail."""
    df.write.parquet(posixpath.join(base, name, f"v{version:020d}"))


def newest_version(spark: SparkSession, base: str, name: str) -> int | None:
    """The newest completely written version of table ``name``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(posixpath.join(base, name))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    folders = [s.getPath() for s in fs.listStatus(root)]
    return max((int(p.getName()[1:]) for p in folders
                if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))), default=None)


def load_version(spark: SparkSession, base: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(posixpath.join(base, name, f"v{version:020d}"))


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the work area and read it back,
    cutting the lineage; used before summarising side-effecting jobs."""
    path = work_location(spark, "materialized", name, fresh=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
