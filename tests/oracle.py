"""Compare a Spark query with its SQL statement run by DuckDB."""

from __future__ import annotations

import json
import math
import os

import duckdb

TABLES = [
    "text_lines", "stop_words", "doc_files", "raw_images", "file_listing", "incidents",
    "callbacks", "replies", "search_index", "search_queries", "documents",
    "document_index", "word_files",
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols: bool):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], c in json_cols) for c in cols))
    return cols, out


def assert_same(spark_df, tables_dir: str, sql: str, json_cols=(), float_tol=1e-9):
    scols, srows = rows_of_spark(spark_df, json_cols)
    dcols, drows = duck(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    drows = [tuple(_norm(v, c in json_cols) for v, c in zip(r, dcols)) for r in drows]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    s_sorted = sorted(srows, key=key)
    d_sorted = sorted(drows, key=key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
