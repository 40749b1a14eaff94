"""Outage alerts, restated hours, and monitors and stores that meet a landing twice."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from quotelake.operators import coverage
from quotelake.plans import alerts, landing_reads
from quotelake.schemas import EXTRACTION_RUNS
from quotelake.sources import tables
from quotelake.sources.workspace import Workspace
from quotelake.streaming import monitors
from tests import model


def read(folder: str, name: str) -> list[dict]:
    return model.read(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_outages(runs: list[dict], quoted: set) -> Counter:
    tries = defaultdict(set)
    for run in runs:
        for pair in set(run["requested"] or []) - {None}:
            ok = run["status"] == "success" and (run["run_id"], pair) in quoted
            tries[pair].add((run["extracted_at"], run["run_id"], ok))
    found = Counter()
    for pair, rows in tries.items():
        missed = []
        for at, run_id, ok in [*sorted(rows), (None, None, True)]:
            if not ok:
                missed.append((at, run_id))
                continue
            if len(missed) >= 3:
                found[pair, missed[0][1], missed[0][0], missed[2][0], len(missed), at] += 1
            missed = []
    return found


def test_outage_alerts(spark, folder):
    quoted = {(g["run_id"], g["pair"]) for g in model.loadable(read(folder, "ticker_landings"))}
    want = plain_outages(read(folder, "extraction_runs"), quoted)
    assert want and Counter(map(tuple, alerts.outage_alerts(spark, folder).collect())) == want


def test_outages_across_days_and_new_alerts(spark):
    # invented attempts: the second outage of A-B spans midnight, C-D never delivers
    start = dt.datetime(2026, 3, 1, 20)
    good = {0, 4, 12}
    runs = [{"run_id": i, "extracted_at": start + dt.timedelta(hours=i // 2), "status": "failed" if i == 4 else "success",
             "requested": ["A-B", "C-D", "A-B", None]} for i in range(16)]
    table = spark.createDataFrame([(r["run_id"], start, r["extracted_at"], 1, r["requested"], r["status"], None) for r in runs],
                                  EXTRACTION_RUNS)
    quotes = spark.createDataFrame([(i, "A-B") for i in good] + [(None, "C-D")], "run_id long, pair string")
    outages = coverage.outages(table, quotes)
    assert Counter(map(tuple, outages.collect())) == plain_outages(runs, {(i, "A-B") for i in good})
    root = Workspace.create(spark, "alerts").path("alerts")
    assert alerts.alert_job(spark, outages.where("pair = 'A-B'"), root)
    assert alerts.alert_job(spark, outages, root)
    assert alerts.alert_job(spark, outages, root) is None
    assert alerts.sent_alerts(spark, root).count() == outages.count() == 3


def test_hourly_restatements(spark, folder):
    hours = defaultdict(list)
    rows = [(r, r["inserted_at"]) for r in read(folder, "quote_history_base")]
    rows += [(r, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=15 * (r["batch_id"] + 1)))
             for r in model.loadable(read(folder, "ticker_landings"))]
    for row, known in rows:
        hour = row["extracted_at"].replace(minute=0, second=0, microsecond=0)
        hours[row["pair"], hour].append((row["price"], known <= hour + dt.timedelta(minutes=75)))
    average = lambda prices: float(sum(prices, Decimal(0))) / len(prices) if prices else None
    want = {}
    for key, found in hours.items():
        then, now = [p for p, early in found if early], [p for p, _ in found]
        if len(then) < len(now):
            want[key] = (len(then), len(now), average(then), average(now))
    got = {(r.pair, r.hour_start): tuple(r)[2:] for r in landing_reads.hourly_restatements(spark, folder).collect()}
    assert want and got == want


def test_monitors_count_a_landing_once_across_micro_batches(spark, small_dir):
    landings = tables.landings(spark, small_dir).where("batch_id < 3000")
    work = Workspace.create(spark, "monitors")
    halves = [landings.where("pmod(hash(object_key), 3) < 2"), landings.where("pmod(hash(object_key), 3) > 0")]
    tables_of = []
    for name, batches in (("whole", [landings]), ("halves", halves)):
        hourly, rejects = monitors.HourlyPrices(spark, work.path(f"{name}/hourly")), monitors.Rejects(spark, work.path(f"{name}/rejects"))
        for epoch, batch in [*enumerate(batches), (len(batches) - 1, batches[-1])]:
            hourly(batch, epoch)
            rejects(batch, epoch)
        tables_of.append([Counter(map(tuple, m.table().collect())) for m in (hourly, rejects)])
    assert tables_of[0] == tables_of[1] and all(tables_of[0])
