"""Arrival-order analyses of loadable quotes: late quotes and lags.

A quote is *late* when a quote of the same pair that arrived earlier has a
newer ``extracted_at``.  The running maximum of ``extracted_at`` in arrival
order is computed per (pair, delivery window), and the maximum over earlier
windows comes from a per-(pair, window) summary, so a busy pair is spread over
as many tasks as it has windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.silver import ARRIVAL
from quotelake.sources.workspace import Workspace


def with_newest_before(rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Adds ``newest_before``: the newest ``extracted_at`` among earlier
    arrivals of the same pair (and, when given, ``prior`` rows per pair with
    column ``prior_newest``)."""
    within = (Window.partitionBy("pair", "batch_id").orderBy(*ARRIVAL)
              .rowsBetween(Window.unboundedPreceding, -1))
    df = rows.withColumn("_within", F.max("extracted_at").over(within))
    per_window = rows.groupBy("pair", "batch_id").agg(F.max("extracted_at").alias("_wmax"))
    earlier = (Window.partitionBy("pair").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_window.select("pair", "batch_id", F.max("_wmax").over(earlier).alias("_carry"))
    df = df.join(carry, ["pair", "batch_id"], "left")
    parts = [F.col("_within"), F.col("_carry")]
    if prior is not None:
        df = df.join(prior.select("pair", "prior_newest"), "pair", "left")
        parts.append(F.col("prior_newest"))
        df = df.withColumn("newest_before", F.greatest(*parts)).drop("prior_newest")
    else:
        df = df.withColumn("newest_before", F.greatest(*parts))
    return df.drop("_within", "_carry")


def late_rows(rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Rows with ``newest_before`` strictly newer than their own instant."""
    df = with_newest_before(rows, prior)
    return df.withColumn("is_late", F.coalesce(F.col("extracted_at") < F.col("newest_before"),
                                               F.lit(False)))


def in_parts(rows: DataFrame, order: list[str], parts: int, work: Workspace) -> DataFrame:
    """Adds ``part``: row p of N in the given order belongs to part
    ceil(parts * p / N) - 1.

    Rows are sorted over all tasks and numbered within each; only the row
    counts of the tasks come together to number them as a whole.
    """
    numbered = rows.orderBy(*order).withColumn("_number", F.monotonically_increasing_id())
    return numbered_in_parts(work.persist(numbered, "numbered"), "_number", parts, work).drop("_number")


def numbered_in_parts(rows: DataFrame, number: str, parts: int, work: Workspace) -> DataFrame:
    """``in_parts`` for stored rows with a ``number`` of the task that sorted
    them and the position there (the lower 33 bits)."""
    index = F.col(number)
    numbered = rows.withColumns({"_task": F.shiftright(index, 33), "_row": index.bitwiseAND((1 << 33) - 1) + 1})
    sizes = numbered.groupBy("_task").agg(F.count(F.lit(1)).alias("_size"))
    total = numbered.count()
    before = sizes.select("_task", (F.sum("_size").over(Window.orderBy("_task")) - F.col("_size")).alias("_before"))
    last = parts * (F.col("_before") + F.col("_row"))
    part = F.floor((last + total - 1) / total) - 1
    placed = numbered.join(before, "_task").withColumn("part", part.cast("int")).drop("_task", "_row", "_before")
    return work.persist(placed, "parts", by=("part",))
