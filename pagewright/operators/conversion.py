"""Office-to-PDF conversion planning as relational operators.

A conversion run mirrors a tree of Word files into a tree of PDFs.  The plan
is pure column arithmetic on a listing; the "already converted?" test is one
join against a single listing of the destination rather than one existence
call per file, and duplicate destinations (``a.doc`` next to ``a.docx``) are
resolved with an aggregate joined back on the destination, so no group is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.sources.tables import task_count

SOURCE_ROOT = "abfss://office@docstore01.dfs.example.net/incoming/"
OUTPUT_ROOT = "abfss://office@docstore01.dfs.example.net/converted/"

# Word suffixes, compared lower-cased.
WORD_SUFFIXES = (".doc", ".docx")

# The last extension of the last path segment, unless its dot only follows
# leading dots (a hidden name such as '.docx' has no extension).
LAST_EXTENSION = r"((?:^|/)\.*[^/.][^/]*)\.[^./]*$"


def list_documents(listing: DataFrame, root: str = SOURCE_ROOT,
                   suffixes: tuple[str, ...] = WORD_SUFFIXES) -> DataFrame:
    """Files under ``root`` whose lower-cased path ends in one of
    ``suffixes``, with ``relative_path``.  Only listing columns are read."""
    lower = F.lower(F.col("path"))
    match = F.lit(False)
    for s in suffixes:
        match = match | lower.endswith(s)
    return listing.where(F.col("path").startswith(root) & match).select(
        "path", F.substring("path", len(root) + 1, 1 << 30).alias("relative_path"),
        "modification_time", "length")


def destination(relative: Column, out_root: str = OUTPUT_ROOT) -> Column:
    """Same relative path under ``out_root`` with the last extension
    replaced by ``.pdf``."""
    stem = F.regexp_replace(relative, LAST_EXTENSION, "$1")
    return F.concat(F.lit(out_root), stem, F.lit(".pdf"))


def plan_conversions(sources: DataFrame, out_root: str = OUTPUT_ROOT) -> DataFrame:
    """``src``, ``dst`` (and the source's ``modification_time``)."""
    return sources.select(F.col("path").alias("src"), destination(F.col("relative_path"), out_root)
                          .alias("dst"), "modification_time")


def pending_conversions(plan: DataFrame, existing: DataFrame) -> DataFrame:
    """Status of each source: skipped ``exists`` when its destination is
    listed in ``existing``; of the rest, one pending source per destination
    (the lowest ``src``) and the others skipped as ``duplicate``."""
    done = existing.select(F.col("path").alias("dst")).distinct().withColumn("_exists", F.lit(True))
    marked = plan.select("src", "dst").join(done, "dst", "left")
    open_ = marked.where(F.col("_exists").isNull())
    winners = open_.groupBy("dst").agg(F.min("src").alias("_first"))
    decided = marked.join(winners, "dst", "left")
    status = F.when(F.col("_exists"), F.lit("skipped")) \
        .when(F.col("src") == F.col("_first"), F.lit("pending")).otherwise(F.lit("skipped"))
    reason = F.when(F.col("_exists"), F.lit("exists")) \
        .when(F.col("src") != F.col("_first"), F.lit("duplicate"))
    return decided.select("src", "dst", status.alias("status"), reason.alias("reason"))


def plan_summary(pending: DataFrame) -> DataFrame:
    """Found, skipped as existing, skipped as duplicate and pending counts."""
    return pending.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("reason") == "exists").alias("skipped_existing"),
        F.count_if(F.col("reason") == "duplicate").alias("skipped_duplicate"),
        F.count_if(F.col("status") == "pending").alias("pending"),
    )


def orphan_outputs(listing: DataFrame, plan: DataFrame, out_root: str = OUTPUT_ROOT) -> DataFrame:
    """Outputs no source maps to (``orphan``) and outputs older than a
    source mapped to them (``stale``), with the newest mapped source
    (ties: lowest ``src``)."""
    outputs = listing.where(F.col("path").startswith(out_root)
                            & F.lower(F.col("path")).endswith(".pdf")).select(
        "path", F.col("modification_time").alias("out_time"))
    newest_first = F.struct((-F.unix_micros("modification_time")).alias("t"), F.col("src"))
    by_dst = plan.groupBy("dst").agg(
        F.max("modification_time").alias("src_time"),
        F.min_by("src", newest_first).alias("src"))
    joined = outputs.join(by_dst, outputs["path"] == by_dst["dst"], "left")
    problem = F.when(F.col("dst").isNull(), F.lit("orphan")) \
        .when(F.col("out_time") < F.col("src_time"), F.lit("stale"))
    return joined.select("path", problem.alias("problem"), "src").where(F.col("problem").isNotNull())


def folder_preview(listing: DataFrame, root: str = OUTPUT_ROOT, limit: int = 25) -> DataFrame:
    """First ``limit`` direct children of ``root`` by name: files with their
    size, sub-folders (name ending in '/') with size 0."""
    rest = F.substring("path", len(root) + 1, 1 << 30)
    under = listing.where(F.col("path").startswith(root)).select("path", "length", rest.alias("rest"))
    is_file = ~F.col("rest").contains("/")
    files = under.where(is_file).select("path", F.col("rest").alias("name"),
                                        F.col("length").cast("bigint").alias("size"))
    folder = F.concat(F.substring_index("rest", "/", 1), F.lit("/"))
    folders = under.where(~is_file).select(folder.alias("name")).distinct().select(
        F.concat(F.lit(root), F.col("name")).alias("path"), "name", F.lit(0).cast("bigint").alias("size"))
    return files.unionByName(folders).orderBy("name").limit(limit)


# ---------------------------------------------------------------------------
# Running the conversion
# ---------------------------------------------------------------------------

STATUS_SCHEMA = "src string, dst string, status string, reason string, error string"


def convert_pending(decisions: DataFrame, converter, mounts: dict[str, str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Convert every ``pending`` source and return one status row per
    source: ``success``, ``failed`` (with ``'{type}: {message}'``) or the
    ``skipped`` row it came with.

    ``converter(data: bytes, name: str) -> bytes`` runs on executors; each
    task reads its sources, converts them one by one and writes each PDF
    through a temporary name and a rename, so a failed or repeated task
    never leaves a partial PDF.  One file's failure does not stop the others.
    The result must be materialised once: every evaluation converts again.
    """
    import pyarrow as pa

    from pagewright.sources.blobs import physical, read_one, write_one

    mounts = dict(mounts or {})
    # A list of names is a small table however much work it names, so the work is
    # dealt out by name.
    todo = decisions.where(F.col("status") == "pending")
    todo = todo.repartition(partitions or task_count(decisions.sparkSession), "src")

    def run(batches):
        fs_cache: dict = {}
        for batch in batches:
            srcs = batch.column("src").to_pylist()
            dsts = batch.column("dst").to_pylist()
            status, errors = [], []
            for src, dst in zip(srcs, dsts):
                try:
                    data = read_one(fs_cache, physical(src, mounts))
                    pdf = converter(data, src.rsplit("/", 1)[-1])
                    if not pdf:
                        raise RuntimeError("converter produced no output")
                    write_one(fs_cache, physical(dst, mounts), pdf)
                    status.append("success")
                    errors.append(None)
                except Exception as exc:
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(srcs, pa.string()), pa.array(dsts, pa.string()),
                 pa.array(status, pa.string()), pa.array([None] * len(srcs), pa.string()),
                 pa.array(errors, pa.string())],
                names=["src", "dst", "status", "reason", "error"])

    converted = todo.select("src", "dst").mapInArrow(run, STATUS_SCHEMA)
    skipped = decisions.where(F.col("status") != "pending").select(
        "src", "dst", "status", "reason", F.lit(None).cast("string").alias("error"))
    return converted.unionByName(skipped)


def run_summary(status: DataFrame) -> DataFrame:
    """Found, succeeded, skipped and failed counts of a conversion run."""
    return status.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def soffice_converter(timeout: int = 300, binary: str = "soffice"):
    """Converter backed by a headless office suite: the file is converted in
    a private scratch folder of the task (own user profile, so parallel
    conversions on one machine never share state), with a time limit; the
    scratch folder is removed afterwards."""

    def convert(data: bytes, name: str) -> bytes:
        import os
        import subprocess
        import tempfile

        with tempfile.TemporaryDirectory(prefix="convert-") as scratch:
            src = os.path.join(scratch, name)
            with open(src, "wb") as f:
                f.write(data)
            profile = "file://" + os.path.join(scratch, "profile")
            subprocess.run(
                [binary, f"-env:UserInstallation={profile}", "--headless", "--convert-to", "pdf",
                 "--outdir", scratch, src],
                check=True, timeout=timeout, capture_output=True)
            stem = name.rsplit(".", 1)[0] if "." in name.lstrip(".") else name
            with open(os.path.join(scratch, stem + ".pdf"), "rb") as f:
                return f.read()

    return convert
