"""Spark jobs and queries against the plain-Python model of the rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from quotelake.plans import gold_queries, landing_reads
from tests import model


@pytest.fixture(scope="module")
def tables_small(small_dir):
    return {
        "landings": model.read(os.path.join(small_dir, "ticker_landings.parquet")),
        "history": model.read(os.path.join(small_dir, "quote_history_base.parquet")),
        "current": model.read(os.path.join(small_dir, "current_quotes_base.parquet")),
        "change": model.read(os.path.join(small_dir, "price_change_base.parquet")),
    }


def test_silver_and_rejects_partition_landings(spark, small_dir, tables_small):
    want_ok, want_bad = [], []
    for r in model.distinct_landings(tables_small["landings"]):
        reason, s = model.silver_row(r)
        if reason:
            want_bad.append((r["object_key"], r["batch_id"], reason))
        else:
            want_ok.append((s["pair"], s["price"], s["bid"], s["ask"], s["volume_24h"],
                            s["trade_id"], s["exchange_time"], s["extracted_at"]))
    got_ok = [tuple(r) for r in landing_reads.silver_normalize(spark, small_dir).collect()]
    assert sorted(got_ok, key=repr) == sorted(want_ok, key=repr)
    got_bad = [(r.object_key, r.batch_id, r.reason)
               for r in landing_reads.payload_rejects(spark, small_dir).collect()]
    assert sorted(got_bad) == sorted(want_bad)


def test_gold_conform_matches_model(spark, small_dir, tables_small):
    want = [(g["object_key"], g["batch_id"], g["pair"], g["price"], g["bid"], g["ask"],
             g["volume_24h"], g["exchange_time"], g["extracted_at"])
            for g in model.loadable(tables_small["landings"])]
    got = [(r.object_key, r.batch_id, r.pair, r.price, r.bid, r.ask, r.volume_24h,
            r.exchange_time, r.extracted_at)
           for r in landing_reads.gold_conform(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_load_gold_matches_model(spark, small_dir, tables_small):
    new = model.loadable(tables_small["landings"])
    cur, chg, _ = model.load(tables_small["history"], tables_small["current"],
                             tables_small["change"], new)
    got_cur = {r.pair: r for r in gold_queries.load_gold(spark, small_dir).collect()}
    assert set(got_cur) == set(cur)
    for pair, row in cur.items():
        g = got_cur[pair]
        assert (g.price, g.bid, g.ask, g.volume_24h, g.exchange_time) == (
            row["price"], row["bid"], row["ask"], row["volume_24h"], row["exchange_time"]), pair
    got_chg = {r.pair: (r.price_current, r.price_previous, r.pct_change)
               for r in gold_queries.change_upsert(spark, small_dir).collect()}
    assert got_chg == chg


def test_latest_per_pair_is_last_arrival(spark, small_dir, tables_small):
    last = {}
    for g in model.loadable(tables_small["landings"]):
        last[g["pair"]] = (g["price"], g["extracted_at"], g["object_key"], g["batch_id"])
    got = {r.pair: (r.price, r.extracted_at, r.object_key, r.batch_id)
           for r in landing_reads.latest_per_pair(spark, small_dir).collect()}
    assert got == last


def test_history_project_sequence(spark, small_dir, tables_small):
    base_max = max(h["load_seq"] for h in tables_small["history"])
    new = model.loadable(tables_small["landings"])
    rows = landing_reads.history_records(spark, small_dir).collect()
    assert len(rows) == len(new)
    assert min(r.load_seq for r in rows) > base_max
    assert len({r.load_seq for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: r.load_seq)
    assert [(r.pair, r.price, r.extracted_at) for r in ordered] == [
        (g["pair"], g["price"], g["extracted_at"]) for g in new]


def test_pct_model_cases():
    # hand-derived cases: ties round away from zero, huge prices keep exactness
    assert model.pct(Decimal("200.0001"), Decimal("200")) == Decimal("0.0001")
    assert model.pct(Decimal("199.9999"), Decimal("200")) == Decimal("-0.0001")
    assert model.pct(Decimal("200000100.00000001"), Decimal("200000000.00000001")) == Decimal("0.0000")
    assert model.pct(Decimal("0"), Decimal("5")) == Decimal("-100.0000")
    assert model.pct(Decimal("5"), Decimal("0")) is None
    assert model.pct(Decimal("100.01"), Decimal("0.01")) == "overflow"


def test_change_after_each_window(spark, small_dir, tables_small):
    import datetime as dt

    def window_end(batch_id):
        return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=15 * (batch_id + 1))

    new = model.loadable(tables_small["landings"])
    _, _, _, per_window = model.load_windows(tables_small["history"], tables_small["current"],
                                             tables_small["change"], new, window_end, False)
    got = sorted((r.batch_id, r.pair, r.price_current, r.price_previous, r.pct_change)
                 for r in landing_reads.change_after_each_batch(spark, small_dir).collect())
    assert got == sorted(per_window)
