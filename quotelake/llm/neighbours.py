"""Pairing every row with the next one in order, over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.sources.workspace import Workspace


def with_previous(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``previous``, a struct of the row before in ``order``; the first
    row's is the last row.

    For narrow tables of different rows.  Each range of the order is one
    task's; only the last row of every range is looked at together.
    """
    columns = rows.columns
    ranges = Workspace.create(rows.sparkSession, "ranges").persist(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "rows")
    row = F.struct(*columns)
    inside = Window.partitionBy("_range").orderBy(*order)
    linked = ranges.withColumn("_before", F.lag(row).over(inside))
    ends = ranges.groupBy("_range").agg(F.max_by(row, F.struct(*order)).alias("_end"))
    everything = Window.orderBy("_range")
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = ends.select("_range", F.coalesce(F.lag("_end").over(everything), F.last("_end").over(whole)).alias("_bound"))
    return linked.join(F.broadcast(bounds), "_range").select(
        *columns, F.coalesce("_before", "_bound").alias("previous"))
