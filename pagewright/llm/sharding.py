"""A uniform shuffle into shards of exact size.

How many rows each input partition sends to each shard is drawn first, as a
matrix with fixed sums: a row's sum is the partition's size, a column's sum the
shard's, and its cells follow the hypergeometric law that a uniform shuffle of
all rows would give.  Each partition then puts its rows in random order and
deals them out by its row of the matrix; the shards put what they receive in
random order again.  Every arrangement is equally likely, and shard sizes
differ by one row at most, whatever the keys or copies in the data.

The matrix is the only thing the Spark driver holds: at most ``MAX_SOURCES``
rows of ``n_shards`` numbers.  Within a shard the order is made in ranges of
about ``RANGE_ROWS`` rows, so no task holds a whole shard.

All rows are placed, those with nulls and repeated ones too; an empty table
gives an empty result.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.sources.tables import materialize

MAX_SOURCES = 4096
RANGE_ROWS = 200_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good, drawn by
    inverting the distribution around its mode; counts may be of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    spread = (draws * (good / total) * (bad / total) * max(0.0, (total - draws) / max(1, total - 1))) ** 0.5
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = int(12 * spread) + 30
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each source to each shard; row and column sums are the
    given sizes."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for size in sources:
        row, rest = [], sum(left)
        for k, room in enumerate(left):
            rest -= room
            row.append(hypergeometric(rng, room, rest, size))
            size -= row[-1]
            left[k] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(spark: SparkSession, df: DataFrame, n_shards: int, seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards - 1``) and ``slot``, the row's
    gapless place in its shard."""
    df = df.select([c for c in df.columns if c.lower() not in ("shard", "slot")])
    names = df.columns
    mixed = (df.coalesce(MAX_SOURCES).select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                                             F.spark_partition_id().alias("source"), F.rand(seed).alias("draw"))
             .sortWithinPartitions("draw")
             .withColumn("rank", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    mixed = materialize(mixed.drop("draw"), spark, "mixed_rows")
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    total, order = sum(sizes.values()), sorted(sizes)
    shards = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    matrix = communication_matrix([sizes[s] for s in order], shards, seed)
    dealt = [{"source": s, "stops": np.cumsum(row).tolist()} for s, row in zip(order, matrix)]
    table = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(dealt)), "array<struct<source:int,stops:array<bigint>>>")))

    placed = mixed.join(F.broadcast(table), "source").select(
        "row", F.size(F.filter("stops", lambda s: s <= F.col("rank"))).alias("shard"),
        F.xxhash64("source", "rank", F.lit(seed)).alias("again"))
    ranges = max(1, -(-max(shards) // RANGE_ROWS))
    placed = placed.withColumn("range", F.pmod(F.shiftright("again", 20), F.lit(ranges)))
    inside = Window.partitionBy("shard", "range")
    placed = placed.withColumn("slot", F.row_number().over(inside.orderBy("again")) - 1)
    if ranges > 1:
        held = mixed.join(F.broadcast(table), "source").select(
            F.size(F.filter("stops", lambda s: s <= F.col("rank"))).alias("shard"),
            F.pmod(F.shiftright(F.xxhash64("source", "rank", F.lit(seed)), 20), F.lit(ranges)).alias("range"))
        before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = held.groupBy("shard", "range").count().select(
            "shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
        placed = placed.join(offsets, ["shard", "range"]).withColumn("slot", F.col("slot") + F.col("offset"))
    return placed.select("row.*", "shard", F.col("slot").cast("long").alias("slot"))
