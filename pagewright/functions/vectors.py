"""Checks of embedding vectors for cosine search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 1024


def vector_problem(c: Column | str, dim: int = DIMENSION) -> Column:
    """First problem of a vector, or null when it is usable for cosine search:
    'missing', 'wrong_dimension', 'null_element', 'not_finite', 'zero_vector'."""
    v = F.col(c) if isinstance(c, str) else c
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.size(v) != dim, F.lit("wrong_dimension"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))),
              F.lit("not_finite"))
        .when(F.forall(v, lambda x: x == 0), F.lit("zero_vector"))
    )


def is_usable(c: Column | str, dim: int = DIMENSION) -> Column:
    return vector_problem(c, dim).isNull()
