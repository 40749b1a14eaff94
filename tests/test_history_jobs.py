"""Jobs and reads over the whole price history against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.functions import amounts
from quotelake.operators import arrival
from quotelake.plans import gold_queries, landing_reads, params, repair
from quotelake.schemas import CHANGE, CURRENT, HISTORY, LANDINGS
from quotelake.sources import tables
from quotelake.sources.gold_store import GoldStore
from quotelake.sources.workspace import Workspace
from tests import model


def read(folder: str, name: str) -> list[dict]:
    return model.read(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def newest_first(row: dict) -> tuple:
    return row["extracted_at"], row["load_seq"]


def history_after_load(folder: str) -> dict[str, list[dict]]:
    """All history rows of each pair in order, new ones numbered by arrival."""
    base = read(folder, "quote_history_base")
    top = max((row["load_seq"] for row in base), default=0)
    new = [dict(row, load_seq=top + 1 + i) for i, row in enumerate(model.loadable(read(folder, "ticker_landings")))]
    pairs = defaultdict(list)
    for row in sorted(base + new, key=newest_first):
        pairs[row["pair"]].append(row)
    return pairs


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_repair_removes_copies_and_then_has_nothing_to_do(spark, request, scale):
    folder = request.getfixturevalue(scale)
    zones, store = gold_queries._seeded(spark, folder, "repair")
    groups = defaultdict(list)
    for row in read(folder, "quote_history_base"):
        groups[row["pair"], row["extracted_at"], row["price"], row["volume_24h"]].append(row)
    kept = [min(rows, key=lambda r: r["load_seq"]) for rows in groups.values()]
    want = {c["pair"]: (c["price_current"], c["price_previous"], c["pct_change"]) for c in read(folder, "price_change_base")}
    for pair in {key[0] for key, rows in groups.items() if len(rows) > 1}:
        rows = sorted((r for r in kept if r["pair"] == pair), key=newest_first, reverse=True)[:2]
        change = model.pct(rows[0]["price"], rows[1]["price"]) if len(rows) == 2 else "overflow"
        want.pop(pair, None)
        if change != "overflow":
            want[pair] = (rows[0]["price"], rows[1]["price"], change)

    before = store.history().count()
    version = repair.repair_history_job(store, params.LOAD_TIME, zones.work)
    assert {r.pair: (r.price_current, r.price_previous, r.pct_change) for r in store.change().collect()} == want
    assert {r.load_seq for r in store.history().collect()} == {r["load_seq"] for r in kept}
    assert store.history().count() == len(kept) < before
    assert repair.repair_history_job(store, params.LOAD_TIME, zones.work) == version


def test_rows_in_equal_parts(spark):
    rows = spark.range(1003).repartition(7)
    parts = arrival.in_parts(rows, ["id"], 10, Workspace.create(spark, "parts")).collect()
    assert {r.id: r.part + 1 for r in parts} == {i: math.ceil(10 * (i + 1) / 1003) for i in range(1003)}


def test_gaps_are_filled_once(spark, folder):
    runs = {r["run_id"]: r for r in read(folder, "extraction_runs")}
    requested = {(r["scheduled_for"], pair) for r in runs.values() for pair in r["requested"] or [] if pair is not None}
    processed, spare = set(), {}
    for g in model.loadable(read(folder, "ticker_landings")):
        run = runs.get(g["run_id"])
        if run:
            slot = run["scheduled_for"], g["pair"]
            if run["status"] == "success" and g["pair"] in (run["requested"] or []):
                processed.add(slot)
            elif slot not in spare or g["extracted_at"] >= spare[slot][2]:
                spare[slot] = g["price"], g["volume_24h"], g["extracted_at"]
    want = {slot: spare.get(slot, (None, None, None)) for slot in requested - processed}

    gaps = gold_queries.slot_backfill(spark, folder)
    assert {(r.scheduled_for, r.pair): (r.price, r.volume_24h, r.extracted_at) for r in gaps.collect()} == want
    work = Workspace.create(spark, "gaps")
    store = GoldStore(spark, work.path("gold"))
    store.seed(*(spark.createDataFrame([], schema) for schema in (HISTORY, CURRENT, CHANGE)))
    filled = sum(row[2] is not None for row in want.values())
    assert repair.backfill_job(store, gaps, params.LOAD_TIME, work) == filled
    assert repair.backfill_job(store, gaps, params.LOAD_TIME, work) == 0
    assert store.history().count() == filled


def test_volume_anomalies(spark, folder):
    want = Counter()
    for pair, rows in history_after_load(folder).items():
        rows = [r for r in rows if r["volume_24h"] is not None]
        for before, now in zip(rows, rows[1:]):
            low, high = sorted((abs(before["volume_24h"]), abs(now["volume_24h"])))
            if high > 10 * low:
                want[pair, now["extracted_at"], before["volume_24h"], now["volume_24h"]] += 1
    assert Counter(map(tuple, landing_reads.volume_anomalies(spark, folder).collect())) == want


def test_merge_keeps_every_table(spark):
    store = GoldStore(spark, Workspace.create(spark, "merge").path("gold"))
    at = dt.datetime(2026, 1, 1)
    rows = lambda seqs: spark.createDataFrame([(s, "A-B", Decimal(s), None, at, at) for s in seqs], HISTORY)
    store.seed(rows(range(1, 40)), spark.createDataFrame([("A-B", Decimal(1), None, None, None, None, at)], CURRENT),
               spark.createDataFrame([], CHANGE))
    for load in range(3):
        landed = spark.createDataFrame([(load, 7 + load)], "batch_id long, landing_id long")
        store.append_history(rows([40 + load]), landed, 40 + load)
    assert len(store.head().pieces) == 4
    before = [Counter(map(tuple, df.collect())) for df in (store.history(), store.current(), store.loaded_windows())]
    reader = store.history()
    store.merge()
    assert store.head().pieces == (0, 4) and store.max_seq() == 42
    assert [Counter(map(tuple, df.collect())) for df in (store.history(), store.current(), store.loaded_windows())] == before
    assert Counter(map(tuple, reader.collect())) == before[0]
    assert store.not_loaded(spark.createDataFrame([(1, 8), (1, 9)], "batch_id long, landing_id long")).count() == 1
    assert store.merge() == 4


def test_late_quote_of_a_refused_pair_does_not_count(spark):
    # invented quotes: the late price makes a change too large to store
    folder = Workspace.create(spark, "late").path("tables")
    at = dt.datetime(2026, 3, 2)
    landing = lambda pair, minute, price, window: (
        f"{pair}/{minute}", window, 1, pair, f'{{"price": "{price}", "extracted_at": "2026-03-02T00:{minute:02}:00+00:00"}}',
        "2026", "03", "02", at + dt.timedelta(hours=window))
    rows = [landing("A-B", 30, 1000000, 1), landing("A-B", 10, 0.001, 2), landing("C-D", 30, 5, 1), landing("C-D", 10, 4, 2)]
    spark.createDataFrame(rows, LANDINGS).write.parquet(
        f"{folder}/ticker_landings.parquet")
    spark.createDataFrame([], HISTORY).write.parquet(f"{folder}/quote_history_base.parquet")
    assert {(r.pair, r.counts_in_change) for r in landing_reads.late_quotes(spark, folder).collect()} == {
        ("A-B", False), ("C-D", True)}


def test_written_amounts_with_very_long_fractions(spark):
    texts = {"1.0000000000000000001": None, "1.000000000000000000000": Decimal(1), "10000000000000000001e-19": None,
             " 1.5e-3 ": Decimal("0.0015"), "0.0000000000000000000000": Decimal(0), "12e2": Decimal(1200), ".5": Decimal("0.5"),
             "100e-20": Decimal("1e-18"), "7": Decimal(7)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.d for r in df.select("t", amounts.exact_text_decimal(F.col("t")).alias("d")).collect()} == texts
