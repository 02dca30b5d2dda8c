"""Stable identifiers: lower-case hex SHA-256 of UTF-8 parts joined by '||'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of a string (as UTF-8) or binary column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col, 256)


def stable_id(*parts: Column | str) -> Column:
    """Null-safe id: every part is read as text, a null part as ''."""
    return F.sha2(
        F.concat_ws(SEPARATOR, *[F.coalesce(_as_text(p), F.lit("")) for p in parts]), 256
    )


def item_id(*parts: Column | str) -> Column:
    """Item id of the gold tables: parts joined with ``concat_ws``, which
    drops a null part together with its separator."""
    return F.sha2(F.concat_ws(SEPARATOR, *[_as_text(p) for p in parts]), 256)


def keyed_hash_fraction(seed: int, *parts: Column | str) -> Column:
    """The first eight hex digits of ``stable_id(seed, *parts)`` as an
    unsigned 32-bit integer, for samples any engine can repeat."""
    digest = stable_id(F.lit(str(seed)), *parts)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_sample_filter(fraction: float, seed: int, *parts: Column | str) -> Column:
    """Predicate keeping a row when its keyed hash lies below
    ``fraction * 2**32``: independent of partitioning and order."""
    return keyed_hash_fraction(seed, *parts) < F.lit(fraction * 4294967296.0)
