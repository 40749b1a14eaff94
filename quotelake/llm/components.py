"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources.workspace import Workspace


def components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    Links every node's neighbours to the smallest of them, in turn the larger
    and the smaller ones, until all links lead straight to the smallest node
    of a component.  The number of links never grows, and the number of
    rounds grows with the logarithm of their number.  Each round is written
    to the shared folder.
    """
    a, b = links.columns
    now = space.persist(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u <> v").distinct(), f"{name}-0")
    before, step = None, 0
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before, step = state, step + 1
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = larger.where("u <> v").distinct()
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        smaller = now.join(least, "u")
        now = space.persist(smaller.select("v", "m").union(least.select("u", "m")).toDF("u", "v")
                            .where("u <> v").distinct(), f"{name}-{step}")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
