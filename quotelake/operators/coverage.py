"""Matching extraction attempts to what landed.

An attempt requests a list of pairs.  A requested pair that landed is
``loaded``, one that did not is ``missing``, and a pair that landed under
the attempt without being requested is ``ignored``.  Matching is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.silver import ARRIVAL

LOADED, MISSING, IGNORED = "loaded", "missing", "ignored"


def requested_pairs(runs: DataFrame, *keep: str) -> DataFrame:
    """(run_id, pair) for every distinct name an attempt requested, with the
    columns of the attempt to ``keep``."""
    return (runs.select("run_id", *keep, F.explode(F.array_distinct("requested")).alias("pair"))
            .where(F.col("pair").isNotNull()))


def landed_pairs(landings: DataFrame) -> DataFrame:
    """(run_id, pair) for every pair that landed under a known attempt id."""
    return landings.where(F.col("run_id").isNotNull()).select("run_id", "pair").distinct()


def coverage(runs: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per attempt and pair requested or landed, with its coverage."""
    req = requested_pairs(runs).withColumn("_req", F.lit(True))
    got = landed_pairs(landings).withColumn("_got", F.lit(True))
    both = req.join(got, ["run_id", "pair"], "full_outer")
    status = (F.when(F.col("_req") & F.col("_got"), F.lit(LOADED))
              .when(F.col("_req"), F.lit(MISSING)).otherwise(F.lit(IGNORED)))
    return both.select("run_id", "pair", status.alias("coverage"))


def slot_gaps(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Slots (``scheduled_for``) without a processed quote of a pair that some
    attempt of the slot requested, and the quote that can fill each.

    ``quotes`` are loadable, with ``run_id`` and arrival columns.  A quote is
    processed if its attempt succeeded and had requested its pair.  The newest
    unprocessed one by extraction fills the gap, the last to arrive if several
    are equally new; without any, its columns are null.
    """
    key = ["scheduled_for", "pair"]
    requested = requested_pairs(runs, "scheduled_for", "status")
    # one row per requested pair: many times what the size of the attempts lets expect, so never broadcast
    done = (requested.where("status = 'success'").select("run_id", "pair", F.lit(True).alias("done"))
            .hint("merge"))
    found = (quotes.join(runs.select("run_id", "scheduled_for"), "run_id").join(done, ["run_id", "pair"], "left")
             .groupBy(*key).agg(
                 F.max(F.coalesce("done", F.lit(False))).alias("processed"),
                 F.max_by(F.struct("price", "volume_24h", "extracted_at"), F.struct("extracted_at", *ARRIVAL)).alias("newest")))
    return (requested.select(*key).distinct().join(found, key, "left")
            .where(~F.coalesce("processed", F.lit(False))).select(*key, "newest.*"))


def outages(runs: DataFrame, quotes: DataFrame, least: int = 3) -> DataFrame:
    """Unbroken series of at least ``least`` attempts that requested a pair and
    did not deliver it, by extraction instant and attempt id.

    An attempt delivers a pair if it succeeded and one of ``quotes`` (loadable,
    with ``run_id``) came from it, however late.  Attempts between the same two
    deliveries form a group.  The delivery before an attempt is looked up
    within its day, and for the rest in one summary row a day, so that no
    task holds all attempts of a pair.
    """
    delivered = quotes.where(F.col("run_id").isNotNull()).select("run_id", "pair", F.lit(True).alias("quoted")).distinct()
    at = F.struct("extracted_at", "run_id")
    tries = (requested_pairs(runs, "extracted_at", "status").distinct().join(delivered, ["run_id", "pair"], "left")
             .select("pair", at.alias("at"), F.to_date("extracted_at").alias("day"),
                     (F.coalesce("quoted", F.lit(False)) & (F.col("status") == "success")).alias("ok")))
    delivery = F.when(F.col("ok"), F.col("at"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = tries.groupBy("pair", "day").agg(F.max(delivery).alias("newest")).select(
        "pair", "day", F.max("newest").over(before(Window.partitionBy("pair").orderBy("day"))).alias("carried"))
    since = F.coalesce(F.max(delivery).over(before(Window.partitionBy("pair", "day").orderBy("at"))), F.col("carried"))
    # attempts before the first delivery form a group as well
    grouped = tries.join(days, ["pair", "day"]).select(
        "pair", "at", "ok", F.coalesce(F.to_json(since), F.lit("")).alias("since"))
    series = (grouped.groupBy("pair", "since")
              .agg(F.count_if(~F.col("ok")).alias("missed_attempts"), F.min(delivery)["extracted_at"].alias("recovered_at"))
              .where(F.col("missed_attempts") >= least))
    place = F.row_number().over(Window.partitionBy("pair", "since").orderBy("at"))
    starts = (grouped.where(~F.col("ok")).withColumn("place", place).where(F.col("place") <= least)
              .groupBy("pair", "since").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    return series.join(starts, ["pair", "since"]).select(
        "pair", F.col("first.run_id").alias("first_run_id"), F.col("first.extracted_at").alias("started_at"),
        F.col("last.extracted_at").alias("alerted_at"), "missed_attempts", "recovered_at")


def require_rows(df: DataFrame, stage: str) -> DataFrame:
    """Fail a stage that was given no input instead of writing empty output."""
    if df.isEmpty():
        raise ValueError(f"{stage}: no input rows to process")
    return df
