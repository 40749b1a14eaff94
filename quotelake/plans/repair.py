"""Loading a backlog in bounded runs, and correcting stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import arrival, conform
from quotelake.operators import history as hist
from quotelake.operators.load import CHANGE_COLUMNS, HISTORY_COLUMNS, upsert
from quotelake.plans import jobs
from quotelake.plans.schedule import window_number
from quotelake.sources import silver_store
from quotelake.sources.gold_store import GoldStore
from quotelake.sources.workspace import Workspace


def incremental_load_job(spark: SparkSession, landings: DataFrame, zones: jobs.Zones, store: GoldStore,
                         first_load: dt.datetime, runs: int = 10) -> None:
    """Loads a backlog in ``runs`` equal parts in arrival order, each onto the
    Gold state that the one before left.  Parts may end inside a delivery
    window.  Run k is stamped ``first_load`` plus k - 1 hours."""
    staged = arrival.numbered_in_parts(jobs.stage_landings(zones.work, landings), "arrival_number", runs, zones.work)
    for part in range(runs):
        load_part(spark, staged.where(F.col("part") == part).drop("part"), zones, store,
                  first_load + dt.timedelta(hours=part))


def load_part(spark: SparkSession, staged: DataFrame, zones: jobs.Zones, store: GoldStore, loaded_at) -> None:
    """Silver and Gold for some staged landings.  Those taken before are
    skipped, so running a part again changes nothing."""
    accepted = staged.where("reason IS NULL")
    silver_store.write(spark, zones.silver, accepted, jobs.silver_refusals(staged))
    if not accepted.isEmpty():
        jobs.load_gold_job(spark, accepted.drop("reason"), store, loaded_at, zones.work)


def without_copies(history: DataFrame) -> DataFrame:
    """Of history rows equal in pair, instant, price and volume, the one with
    the smallest ``load_seq``, and how many ``copies`` there were."""
    key = ["pair", "extracted_at", "price", "volume_24h"]
    return (history.groupBy(*key).agg(F.min(F.struct("load_seq", "inserted_at")).alias("_first"),
                                      F.count(F.lit(1)).alias("copies"))
            .select(*key, "_first.*", "copies"))


def repair_history_job(store: GoldStore, calculated_at, work: Workspace) -> int:
    """Removes the copies that retried loads left in the history and computes
    the change rows of their pairs anew; a pair left with fewer than two rows,
    or with a change too large to store, loses its change row.

    Readers see the old tables or the new ones, never a mix.  Returns the
    version that holds the result; without copies, nothing is written.
    """
    kept = work.persist(without_copies(store.history()), "kept")
    touched = kept.where("copies > 1").select("pair").distinct()
    if touched.isEmpty():
        return store.version()
    newest = hist.current_previous(kept.join(touched, "pair", "left_semi"))
    changed = (hist.with_change(newest).where(~F.col("overflow"))
               .withColumn("calculated_at", conform.instant(calculated_at)).select(*CHANGE_COLUMNS))
    untouched = store.change().join(touched, "pair", "left_anti")
    return store.rewrite(history=kept.select(*HISTORY_COLUMNS), change=upsert(untouched, changed, CHANGE_COLUMNS))


def backfill_job(store: GoldStore, gaps: DataFrame, inserted_at, work: Workspace) -> int:
    """Appends the quotes that fill gaps (see ``coverage.slot_gaps``) to the
    history and returns how many.  A gap is filled once: running the job again
    adds nothing."""
    filled = gaps.where("extracted_at IS NOT NULL").select(
        "*", window_number(F.col("scheduled_for")).alias("batch_id"), F.xxhash64(F.lit("gap"), "scheduled_for", "pair").alias("landing_id"))
    fresh = store.not_loaded(filled)
    after = store.max_seq()
    rows = work.persist(fresh.orderBy("scheduled_for", "pair").select(
        "*", (F.monotonically_increasing_id() + after + 1).alias("load_seq"), conform.instant(inserted_at).alias("inserted_at")), "filled")
    added, top = rows.agg(F.count(F.lit(1)), F.max("load_seq")).first()
    if added:
        store.append_history(rows, rows, top)
    return added


def weekly_load_job(spark: SparkSession, landings: DataFrame, zones: jobs.Zones, store: GoldStore,
                    origin: dt.datetime, windows_a_week: int = 7 * 96) -> None:
    """Loads delivery windows week by week, each week stamped with its end, and
    merges what the loads have stored after each.  Versions that were replaced
    go one load later, so that readers of the load before are not disturbed."""
    week = F.floor(F.col("batch_id") / windows_a_week).cast("int")
    staged = jobs.stage_landings(zones.work, landings).where("reason IS NULL").drop("reason")
    staged = zones.work.persist(staged.withColumn("week", week), "weeks", by=("week",))
    for number in sorted(row.week for row in staged.select("week").distinct().collect()):
        before = store.head()
        jobs.load_gold_job(spark, staged.where(F.col("week") == number).drop("week"), store,
                           origin + dt.timedelta(weeks=number + 1), zones.work)
        store.merge()
        store.remove_replaced(before)
