"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from pagewright.llm.textscan import Piece, pieces


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(docs: DataFrame, fields: Sequence[StructField],
             scan: Callable[[Piece], dict], keep: Sequence[str] | None = None,
             text: str = "text", setup: Callable[[], object] | None = None,
             needs: Sequence[str] = ()) -> DataFrame:
    """``docs`` with one value per row and field, found by scanning the text.

    ``scan`` gets some hundred documents at a time and returns an array (or
    Arrow array) per field.  ``keep`` names the input columns to carry along
    (default: all); one that has the name of a new field gives way to it.
    ``setup`` runs once per task, its result is passed to ``scan``.  Columns in
    ``needs`` can be read from ``piece.rows`` and aren't returned.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    columns = list(dict.fromkeys([*keep, *needs, text]))
    schema = StructType([docs.schema[c] for c in keep] + list(fields))
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extra = [setup()] if setup else []
        for batch in batches:
            for piece in pieces(batch.column(text)):
                piece.rows = part = batch.slice(piece.first, len(piece))
                found = scan(piece, *extra)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(found[n]) for n in names],
                    names=keep + names)

    return docs.select(*columns).mapInArrow(run, schema)
