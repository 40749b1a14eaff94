"""Alerts about pairs that stop delivering quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.operators import conform, coverage, silver
from quotelake.session import use_utc
from quotelake.sources import tables
from quotelake.sources.runs_log import RunsLog, new_run_id
from quotelake.sources.workspace import Workspace

ALERT = (StructType().add("pair", "string").add("first_run_id", "long")
         .add("started_at", "timestamp").add("alerted_at", "timestamp"))
_KEY = ["pair", "first_run_id"]


def sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert written so far."""
    return RunsLog(spark, root).read_live(ALERT)


def alert_job(spark: SparkSession, outages: DataFrame, root: str) -> str | None:
    """Write an alert for each outage that has none yet; returns the run id,
    or nothing if all were known.  A failed run leaves no alert behind."""
    log, run = RunsLog(spark, root), new_run_id()
    path = log.path(f"data/run={run}")
    outages.select(*ALERT.names).join(sent_alerts(spark, root), _KEY, "left_anti").write.parquet(path)
    if spark.read.schema(ALERT).parquet(path).isEmpty():
        return None
    log.commit(run, None)
    return run


def outage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert: a pair that three attempts in a row asked for in
    vain, with the outage's start, length and end so far.  The job runs
    twice, and the second run finds every alert written."""
    use_utc(spark)
    space = Workspace.create(spark, "outage_alerts")
    landings = silver.decode(silver.distinct_landings(tables.landings(spark, tables_dir)))
    quotes = conform.loadable(silver.accepted(landings, ("run_id",)))
    outages = space.persist(coverage.outages(tables.runs(spark, tables_dir), quotes), "outages")
    for _ in range(2):
        alert_job(spark, outages, space.path("alerts"))
    return sent_alerts(spark, space.path("alerts")).join(
        outages.select(*_KEY, "missed_attempts", "recovered_at"), _KEY).select(
        *ALERT.names, "missed_attempts", "recovered_at")
