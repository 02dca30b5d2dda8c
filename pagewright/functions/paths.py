"""Names, paths and public URLs of stored files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host suffixes of the object store: the 'dfs' endpoint of abfss:// URIs and
# the 'blob' endpoint of public HTTPS URLs.
DFS_SUFFIX = "dfs.example.net"
BLOB_SUFFIX = "blob.example.net"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(c: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def storage_url(c: Column | str, dfs_suffix: str = DFS_SUFFIX,
                blob_suffix: str = BLOB_SUFFIX) -> Column:
    """``abfss://C@A.<dfs>/K`` -> ``https://A.<blob>/C/K``; otherwise null.

    C holds no '@', A no '.', and K must be non-empty.  The key is not
    percent-encoded.
    """
    pattern = r"^abfss://([^@]+)@([^.]+)\." + dfs_suffix.replace(".", r"\.") + r"/(.+)$"
    col = _col(c)
    return F.when(
        col.rlike(pattern),
        F.concat(
            F.lit("https://"), F.regexp_extract(col, pattern, 2),
            F.lit("." + blob_suffix + "/"), F.regexp_extract(col, pattern, 1),
            F.lit("/"), F.regexp_extract(col, pattern, 3),
        ),
    )


def file_extension(c: Column | str, default: str = "png") -> Column:
    """Lower-cased trailing letters and digits after the last dot, else the
    default."""
    ext = F.lower(F.regexp_extract(_col(c), r"\.([A-Za-z0-9]+)$", 1))
    return F.coalesce(F.nullif(ext, F.lit("")), F.lit(default))


def pad4(c: Column | str) -> Column:
    """A number padded to four digits, never truncated; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string("%04d", col))
