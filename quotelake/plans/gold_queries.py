"""Queries that run the jobs over the landing tables and report what they
wrote: Silver, the three Gold tables, and the quarantine.

Each call works in a fresh folder under the shared checkpoint root, seeded
with the stored Gold state (the ``*_base`` tables).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import conform, coverage, silver
from quotelake.operators.load import last_arrival, upsert
from quotelake.plans import jobs, params, repair
from quotelake.plans.landing_reads import history_records, loadable_rows
from quotelake.schemas import CHANGE, CURRENT, HISTORY, QUARANTINE, SILVER, column_names
from quotelake.session import use_utc
from quotelake.sources import silver_store, tables
from quotelake.sources.gold_store import GoldStore
from quotelake.sources.workspace import Workspace


def _seeded(spark: SparkSession, tables_dir: str, job: str) -> tuple[jobs.Zones, GoldStore]:
    use_utc(spark)
    zones = jobs.Zones.under(Workspace.create(spark, job))
    store = GoldStore(spark, zones.gold)
    store.seed(tables.history_base(spark, tables_dir), tables.current_base(spark, tables_dir),
               tables.change_base(spark, tables_dir))
    return zones, store


def _full_run(spark: SparkSession, tables_dir: str, job: str) -> tuple[jobs.Zones, GoldStore]:
    zones, store = _seeded(spark, tables_dir, job)
    jobs.bronze_to_gold_job(spark, tables.landings(spark, tables_dir), zones, params.LOAD_TIME)
    return zones, store


def transform_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver rows the job writes from the landings, with lineage (the
    staged accepted landings the write was made from)."""
    use_utc(spark)
    zones = jobs.Zones.under(Workspace.create(spark, "transform_silver"))
    staged = jobs.transform_silver_job(spark, tables.landings(spark, tables_dir), zones)
    return staged.where(F.col("reason").isNull()).select(*column_names(SILVER))


def silver_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written twice from the same landings, read back: the second
    write finds every window done and adds nothing."""
    use_utc(spark)
    zones = jobs.Zones.under(Workspace.create(spark, "silver_write"))
    landings = tables.landings(spark, tables_dir)
    staged = jobs.transform_silver_job(spark, landings, zones)
    silver_store.write(spark, zones.silver, staged.where(F.col("reason").isNull()))
    return silver_store.scan(spark, zones.silver)


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver row of every file, typed as declared."""
    use_utc(spark)
    zones = jobs.Zones.under(Workspace.create(spark, "silver_scan"))
    jobs.transform_silver_job(spark, tables.landings(spark, tables_dir), zones)
    return silver_store.scan(spark, zones.silver)


def _gold_run(spark: SparkSession, tables_dir: str, job: str) -> tuple[jobs.Zones, GoldStore]:
    """Decode the landings and load them onto the stored Gold state, without
    writing a Silver zone."""
    zones, store = _seeded(spark, tables_dir, job)
    staged = jobs.stage_landings(zones.work, tables.landings(spark, tables_dir))
    accepted = staged.where(F.col("reason").isNull()).drop("reason")
    jobs.load_gold_job(spark, accepted, store, params.LOAD_TIME, zones.work)
    return zones, store


def load_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final current quotes after loading every landing onto stored Gold."""
    _, store = _gold_run(spark, tables_dir, "load_gold")
    return store.current()


def change_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final percent-change table after the load."""
    _, store = _gold_run(spark, tables_dir, "change_upsert")
    return store.change()


def bronze_to_gold_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver normalization and Gold load in one job; the change table."""
    _, store = _full_run(spark, tables_dir, "bronze_to_gold_run")
    return store.change()


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing refused at any stage, with stage and reason."""
    zones, _ = _full_run(spark, tables_dir, "quarantine_rows")
    return jobs.all_quarantine(spark, zones).select(*column_names(QUARANTINE)[:-1])


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of refused landings by stage and reason."""
    zones, _ = _full_run(spark, tables_dir, "reject_summary")
    q = jobs.all_quarantine(spark, zones)
    return (q.groupBy(F.to_date("landed_at").alias("day"), "stage", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def current_change_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose current price differs from the change table's current
    price after the load (a late quote was loaded last)."""
    _, store = _gold_run(spark, tables_dir, "current_change_disagreement")
    cur = store.current().select("pair", F.col("price").alias("current_price"))
    chg = store.change().select("pair", F.col("price_current").alias("change_price_current"))
    return (cur.join(chg, "pair")
            .where(F.col("current_price") != F.col("change_price_current")))


def gold_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole price history rebuilt in one batch: stored rows plus every
    loadable landing, written with the other Gold tables."""
    _, store = _gold_run(spark, tables_dir, "gold_rebuild")
    return store.history().select(*column_names(HISTORY))


def current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current quotes with each loaded pair's last arrival upserted."""
    use_utc(spark)
    work = Workspace.create(spark, "current_upsert")
    rows = loadable_rows(spark, tables_dir)
    latest = (last_arrival(rows, column_names(CURRENT)[:-1] + silver.ARRIVAL)
              .withColumn("updated_at", conform.instant(params.LOAD_TIME)))
    # one row a pair, written once: the upsert reads them twice
    latest = work.persist(latest.select(*column_names(CURRENT)), "latest")
    result = upsert(tables.current_base(spark, tables_dir), latest, column_names(CURRENT))
    return work.persist(result, "current_quotes")


def history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows one load appends.  The same windows are then offered
    again: windows already committed are skipped, so the second append adds
    nothing."""
    zones, store = _seeded(spark, tables_dir, "history_append")
    base_max = store.max_seq()
    records = zones.work.persist(history_records(spark, tables_dir), "records")
    for attempt in range(2):
        fresh = records.join(store.loaded_windows(), "batch_id", "left_anti")
        fresh = zones.work.persist(fresh, f"append-{attempt}")
        if fresh.isEmpty():
            break
        top = fresh.agg(F.max("load_seq")).first()[0]
        store.append_history(fresh, fresh.select("batch_id"), int(top))
    return store.history().where(F.col("load_seq") > base_max)


def incremental_load(spark: SparkSession, tables_dir: str, runs: int = 10) -> DataFrame:
    """The history rows that a backlog adds when it is loaded in ``runs`` parts,
    each stamped with the time of its run, an hour after the one before."""
    zones, store = _seeded(spark, tables_dir, "incremental_load")
    base_max = store.max_seq()
    first = dt.datetime.fromisoformat(params.LOAD_TIME) + dt.timedelta(hours=1)
    repair.incremental_load_job(spark, tables.landings(spark, tables_dir), zones, store, first, runs)
    return (store.history().where(F.col("load_seq") > base_max)
            .select("pair", "price", "volume_24h", "extracted_at", "inserted_at"))


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The percent-change table once the copies of retried loads are removed
    from the stored history."""
    zones, store = _seeded(spark, tables_dir, "history_repair")
    repair.repair_history_job(store, params.LOAD_TIME, zones.work)
    return store.change()


def slot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot that lacks a requested pair's quote, with the quote recovered
    from landings that the schedule left unprocessed.  Recovered quotes are
    appended to a price history."""
    use_utc(spark)
    work = Workspace.create(spark, "slot_backfill")
    quotes = loadable_rows(spark, tables_dir, keep=("run_id",))
    gaps = work.persist(coverage.slot_gaps(tables.runs(spark, tables_dir), quotes), "gaps")
    store = GoldStore(spark, work.path("gold"))
    store.seed(*(spark.createDataFrame([], schema) for schema in (HISTORY, CURRENT, CHANGE)))
    repair.backfill_job(store, gaps, params.LOAD_TIME, work)
    return gaps.select("scheduled_for", "pair", "price", "volume_24h", "extracted_at")


def gold_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history after weekly loads, each followed by the merging of
    stored versions."""
    zones, store = _seeded(spark, tables_dir, "gold_upkeep")
    repair.weekly_load_job(spark, tables.landings(spark, tables_dir), zones, store,
                           dt.datetime.fromisoformat(params.WINDOW_ORIGIN))
    return store.history().select("pair", "price", "volume_24h", "extracted_at", "inserted_at")
