"""Helpers shared by operators: bounded broadcast, per-group top-k and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side is broadcast only when its row count is proven to stay below this.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count is one cheap action over (usually) a small, pruned table.
    Beyond the bound the frame is returned unchanged and the planner keeps
    a shuffle join, with AQE free to convert it at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a huge group sends only k rows per input partition.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_total(df: DataFrame, by: list[str], parts: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the group's rows up to each row.

    ``parts`` cut a group into stretches that follow each other in that order.
    Only their totals are summed over a whole group; rows are sorted one stretch
    at a time, so a group of any size is shared by many tasks.
    """
    before = Window.partitionBy(*by).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*by, *parts).agg(F.sum(value).alias("_sum")).select(
        *by, *parts, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, *parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(totals, by + parts).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_before")
