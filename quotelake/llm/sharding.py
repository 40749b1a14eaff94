"""Rendezvous hashing of records over weighted shards.

Every shard draws a score from the record's key and its own number, and the
best score wins.  A shard's draws do not depend on the other shards, so
adding one only moves records into it, and removing one only spreads the
records it held.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records numbered by one task at a time in ``number_slots``.
ROWS_PER_BUCKET = 200_000


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard of a key; shard ``i`` receives a share of ``weights[i]``.

    The score is ``-ln(u) / weight`` with ``u`` uniform in (0, 1), and the
    smallest wins.  All null keys share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    scores = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (draw.cast("double") + 0.5) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.log(uniform) / weight).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(records: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """``records`` with ``slot``: 0, 1, 2, ... without gaps in each shard.

    A shard is numbered by many tasks: its records are hashed to buckets,
    numbered within the bucket by ``order``, and shifted by the sizes of the
    buckets before.  Equal records are counted first and expanded last, so
    any number of copies is one row until then.  Meant for narrow tables:
    all columns take part in the comparison.
    """
    columns = records.columns
    buckets = max(1, math.ceil(records.count() / ROWS_PER_BUCKET))
    counted = (records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets))))
    so_far = Window.partitionBy(shard, "_bucket").orderBy(*order, *columns)
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counted.groupBy(shard, "_bucket").agg(F.sum("_copies").alias("_size"))
               .select(F.col(shard).alias("_shard"), F.col("_bucket").alias("_in"),
                       F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    numbered = counted.withColumn("_last", F.sum("_copies").over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = numbered.join(offsets, (F.col(shard).eqNullSafe(F.col("_shard")))
                           & (F.col("_bucket") == F.col("_in")))
    first = F.col("_offset") + F.col("_last") - F.col("_copies")
    # copies are expanded in two steps, so that no array grows with their number
    step = 10_000
    blocks = placed.select(*columns, first.alias("_first"), "_copies", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / step))).alias("_block"))
    within = F.least(F.lit(step), F.col("_copies") - F.col("_block") * step) - 1
    return blocks.select(*columns, F.explode(F.sequence(
        F.col("_first") + F.col("_block") * step,
        F.col("_first") + F.col("_block") * step + within)).alias("slot"))


def write_shards(records: DataFrame, key: str, weights: list[float], path: str,
                 files_per_shard: int = 1) -> None:
    """Writes one folder ``shard=<n>`` per shard, each in several files."""
    placed = records.withColumn("shard", shard_of(F.col(key), weights))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in records.columns]), F.lit(files_per_shard))
    (placed.repartition(len(weights) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))
