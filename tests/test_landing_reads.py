"""Landing-table queries against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import pytest

from quotelake.plans import landing_reads as lr
from tests import model


@pytest.fixture(scope="module")
def landings(small_dir):
    return model.read(os.path.join(small_dir, "ticker_landings.parquet"))


@pytest.fixture(scope="module")
def runs(small_dir):
    return model.read(os.path.join(small_dir, "extraction_runs.parquet"))


def _literal(doc_text: str, key: str, value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return None  # numbers: checked separately against the literal text


def test_json_fields(spark, small_dir, landings):
    got = {(r.object_key, r.batch_id, r.payload): r for r in lr.json_fields(spark, small_dir).collect()}
    distinct = model.distinct_landings(landings)
    assert len(got) == len({(d["object_key"], d["batch_id"], d["payload"]) for d in distinct})
    for d in distinct:
        r = got[(d["object_key"], d["batch_id"], d["payload"])]
        doc = model.decode(d["payload"])
        assert r.is_object == (doc is not None)
        if doc is None:
            assert r.key_count is None and r.price_text is None
            continue
        assert r.key_count == len(doc)
        for key, text in (("trade_id", r.trade_id_text), ("price", r.price_text),
                          ("time", r.time_text), ("pair", r.pair_text),
                          ("extracted_at", r.extracted_at_text)):
            v = doc.get(key)
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                assert text is not None and float(text) == float(v), (key, text, v)
                assert text in d["payload"], (key, text)
            else:
                assert text == _literal(d["payload"], key, v), (key, text, v)


def test_numeric_default_states(spark, small_dir, landings):
    got = {(r.object_key, r.batch_id, r.payload, r.field): (r.state, r.value)
           for r in lr.numeric_default(spark, small_dir).collect()}
    n = 0
    for d in model.distinct_landings(landings):
        doc = model.decode(d["payload"])
        if doc is None:
            continue
        for f in ("price", "bid", "ask", "volume"):
            n += 1
            state, value = got[(d["object_key"], d["batch_id"], d["payload"], f)]
            if f not in doc:
                assert (state, value) == ("absent", 0.0)
            else:
                ok, x = model.amount(doc[f])
                assert state == ("valid" if ok else "invalid")
                assert value == (x if ok else None)
    assert n == len(got)


def test_decimal_amounts(spark, small_dir):
    rows = lr.decimal_amounts(spark, small_dir).collect()
    assert rows
    for r in rows:
        d = Decimal(repr(r.value_double)).quantize(Decimal("1e-8"), rounding="ROUND_HALF_UP")
        fits = abs(d) < Decimal(10) ** 12
        assert r.fits == fits
        assert r.value_decimal == (d if fits else None)


def test_gold_constraints_partition_silver(spark, small_dir, landings):
    want = []
    for d in model.distinct_landings(landings):
        reason, s = model.silver_row(d)
        if reason:
            continue
        reason, _ = model.gold_row(s)
        if reason:
            want.append((d["object_key"], d["batch_id"], d["pair"], reason))
    got = [tuple(r) for r in lr.gold_constraints(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_late_arrival_report(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    landings = model.read(os.path.join(tables_dir, "ticker_landings.parquet"))
    newest, stats = {}, {}
    for g in model.loadable(landings):
        p = g["pair"]
        rows, late, lag = stats.get(p, (0, 0, None))
        before = newest.get(p)
        if before is not None and g["extracted_at"] < before:
            late += 1
            sec = (before - g["extracted_at"]).total_seconds()
            lag = sec if lag is None else max(lag, sec)
        stats[p] = (rows + 1, late, lag)
        newest[p] = g["extracted_at"] if before is None else max(before, g["extracted_at"])
    got = {r.pair: (r.rows, r.late_rows, r.max_lag_seconds)
           for r in lr.late_arrival_report(spark, tables_dir).collect()}
    assert set(got) == set(stats)
    for p, (rows, late, lag) in stats.items():
        g = got[p]
        assert (g[0], g[1]) == (rows, late)
        assert (g[2] is None) == (lag is None) and (lag is None or math.isclose(g[2], lag))


def test_pair_coverage_and_run_summary(spark, small_dir, landings, runs):
    want = {}
    for run in runs:
        for p in set(run["requested"]):
            want[(run["run_id"], p)] = "missing"
    for d in landings:
        if d["run_id"] is None:
            continue
        k = (d["run_id"], d["pair"])
        want[k] = "loaded" if want.get(k) in ("missing", "loaded") else "ignored"
    got = {(r.run_id, r.pair): r.coverage for r in lr.pair_coverage(spark, small_dir).collect()}
    assert got == want
    summary = {r.run_id: r for r in lr.run_summary(spark, small_dir).collect()}
    assert set(summary) == {run["run_id"] for run in runs}
    for run in runs:
        s = summary[run["run_id"]]
        cov = [c for (rid, _), c in want.items() if rid == run["run_id"]]
        assert s.requested_pairs == len(set(run["requested"]))
        assert s.missing_pairs == cov.count("missing")
        assert s.ignored_pairs == cov.count("ignored")
        assert s.landed_pairs == len({d["pair"] for d in landings if d["run_id"] == run["run_id"]})


def test_bronze_path_law(spark, small_dir, landings):
    paths = {(r.run_id, r.pair): r for r in lr.bronze_path(spark, small_dir).collect()}
    checked = 0
    for d in landings:
        r = paths.get((d["run_id"], d["pair"]))
        if r is None:
            continue
        checked += 1
        assert (r.object_key, r.year, r.month, r.day) == (d["object_key"], d["year"], d["month"], d["day"])
    assert checked > 0


def test_iso_timestamps_round_trip(spark, small_dir):
    for r in lr.iso_timestamps(spark, small_dir).collect():
        assert r.extracted_at_text.endswith("+00:00") and len(r.extracted_at_text) == 32
        assert dt.datetime.fromisoformat(r.extracted_at_text).replace(tzinfo=None) == r.parsed_back


def test_silver_path(spark, small_dir):
    for r in lr.silver_path(spark, small_dir).collect():
        stem = r.object_key.rsplit(".", 1)[0] if "." in r.object_key else r.object_key
        assert r.silver_key == stem + ".parquet"


def test_pair_mismatch_report(spark, small_dir, landings):
    want = []
    for d in model.distinct_landings(landings):
        doc = model.decode(d["payload"])
        if doc is None or "pair" not in doc:
            continue
        v = doc["pair"]
        if not isinstance(v, str) or v != d["pair"]:
            want.append((d["object_key"], d["batch_id"], d["pair"],
                         v if isinstance(v, str) else (None if v is None else json.dumps(v))))
    got = [(r.object_key, r.batch_id, r.pair, r.payload_pair)
           for r in lr.pair_mismatch_report(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_batch_guard(spark, small_dir, landings):
    landed, accepted = {}, {}
    for d in landings:
        landed[d["batch_id"]] = landed.get(d["batch_id"], 0) + 1
    for d in model.distinct_landings(landings):
        if model.silver_row(d)[0] is None:
            accepted[d["batch_id"]] = accepted.get(d["batch_id"], 0) + 1
    got = {r.batch_id: (r.landed_rows, r.accepted_rows, r.empty)
           for r in lr.empty_batch_guard(spark, small_dir).collect()}
    assert got == {b: (n, accepted.get(b, 0), accepted.get(b, 0) == 0) for b, n in landed.items()}


def test_missing_slots(spark, small_dir, landings):
    start = dt.datetime(2026, 3, 1)
    n = 8832
    filled = {}
    for g in model.loadable(landings):
        i = int((g["extracted_at"] - start).total_seconds() // 900)
        if 0 <= i < n:
            filled.setdefault(g["pair"], set()).add(i)
    got = {r.pair: (r.filled_slots, r.longest_gap) for r in lr.missing_slots(spark, small_dir).collect()}
    for p, (count, gap) in got.items():
        slots = sorted(filled.get(p, ()))
        assert count == len(slots)
        edges = [-1] + slots + [n]
        assert gap == max(b - a - 1 for a, b in zip(edges, edges[1:]))


def test_spread_report(spark, small_dir, landings):
    want = {}
    for g in model.loadable(landings):
        k = (g["pair"], g["extracted_at"].date())
        q, vals, crossed = want.get(k, (0, [], 0))
        if g["bid"] > 0 and g["ask"] > 0:
            mid = float(g["bid"] + g["ask"]) / 2
            vals = vals + [float(g["ask"] - g["bid"]) / mid * 10000]
            crossed += g["ask"] < g["bid"]
        want[k] = (q + 1, vals, crossed)
    got = {(r.pair, r.day): r for r in lr.spread_report(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (q, vals, crossed) in want.items():
        r = got[k]
        assert (r.quotes, r.measured, r.crossed) == (q, len(vals), crossed)
        if vals:
            assert math.isclose(r.avg_spread_bps, sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.max_spread_bps, max(vals), rel_tol=1e-12)


def test_precision_loss_report(spark, small_dir, landings):
    import re
    want = []
    for g in model.loadable(landings):
        doc = model.decode(g["payload"])
        if "price" not in doc:
            continue
        v = doc["price"]
        if isinstance(v, str):
            text = v.strip()
        else:
            m = re.search(r'"price"\s*:\s*(-?[0-9][0-9.eE+-]*)', g["payload"])
            text = m.group(1)
        if Decimal(text) != g["price"]:
            want.append((g["object_key"], g["batch_id"], g["pair"], text, g["price"]))
    got = [tuple(r) for r in lr.precision_loss_report(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_gold_conform_mid_scale(spark, mid_dir):
    land = model.read(os.path.join(mid_dir, "ticker_landings.parquet"))
    want = sorted(((g["object_key"], g["batch_id"], g["price"], g["bid"], g["ask"], g["volume_24h"],
                    g["exchange_time"], g["extracted_at"]) for g in model.loadable(land)), key=repr)
    got = sorted(((r.object_key, r.batch_id, r.price, r.bid, r.ask, r.volume_24h,
                   r.exchange_time, r.extracted_at)
                  for r in lr.gold_conform(spark, mid_dir).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_late_quotes(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    landings = model.read(os.path.join(tables_dir, "ticker_landings.parquet"))
    history = model.read(os.path.join(tables_dir, "quote_history_base.parquet"))
    newest = {}
    for h in history:
        newest[h["pair"]] = max(newest.get(h["pair"], h["extracted_at"]), h["extracted_at"])
    top_seq = max(h["load_seq"] for h in history)
    ranked = {}
    for h in history:
        ranked.setdefault(h["pair"], []).append(((h["extracted_at"], h["load_seq"]), None))
    want_late = {}
    for i, g in enumerate(model.loadable(landings)):
        p = g["pair"]
        key = (g["object_key"], g["batch_id"], g["landed_at"], g["payload"])
        ranked.setdefault(p, []).append(((g["extracted_at"], top_seq + 1 + i), key))
        before = newest.get(p)
        if before is not None and g["extracted_at"] < before:
            want_late[key] = (p, g["extracted_at"], before)
        newest[p] = g["extracted_at"] if before is None else max(before, g["extracted_at"])
    counted = {k for rows in ranked.values() for _, k in sorted(rows, reverse=True)[:2] if k}
    want = sorted((k[0], k[1], p, ext, before, k in counted)
                  for k, (p, ext, before) in want_late.items())
    got = sorted((r.object_key, r.batch_id, r.pair, r.extracted_at, r.newest_before,
                  r.counts_in_change) for r in lr.late_quotes(spark, tables_dir).collect())
    assert got == want


def test_exchange_lag(spark, small_dir, landings):
    lags = {}
    for g in model.loadable(landings):
        if g["exchange_time"] is None:
            continue
        lags.setdefault(g["pair"], []).append((g["extracted_at"] - g["exchange_time"]).total_seconds())
    got = {r.pair: r for r in lr.exchange_lag(spark, small_dir).collect()}
    assert set(got) == set(lags)
    for p, values in lags.items():
        r = got[p]
        assert r.quotes == len(values)
        assert math.isclose(r.min_lag, min(values)) and math.isclose(r.max_lag, max(values))
        assert math.isclose(r.avg_lag, sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-9)


def test_latency_quantiles_within_rank_tolerance(spark, mid_dir):
    land = model.read(os.path.join(mid_dir, "ticker_landings.parquet"))
    delays = {}
    for g in model.loadable(land):
        delays.setdefault(g["pair"], []).append((g["landed_at"] - g["extracted_at"]).total_seconds())
    got = {r.pair: r for r in lr.latency_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(delays)
    for p, values in delays.items():
        values.sort()
        n = len(values)
        r = got[p]
        assert r.rows == n
        for q, value in ((0.5, r.p50_delay), (0.99, r.p99_delay)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (p, q, value)


def test_payload_key_profile(spark, small_dir, landings):
    want = {}
    for d in model.distinct_landings(landings):
        doc = model.decode(d["payload"])
        if doc is None:
            continue
        for k in doc:
            n, first, last = want.get(k, (0, d["landed_at"], d["landed_at"]))
            want[k] = (n + 1, min(first, d["landed_at"]), max(last, d["landed_at"]))
    got = {r.key_name: (r.landings, r.first_seen, r.last_seen)
           for r in lr.payload_key_profile(spark, small_dir).collect()}
    assert got == want


def test_pair_filter_keeps_tracked_pairs_exactly(spark, small_dir, landings):
    tracked = {p["pair"] for p in model.read(os.path.join(small_dir, "tracked_pairs.parquet"))
               if p["tracked"]}
    want = []
    for d in model.distinct_landings(landings):
        reason, s = model.silver_row(d)
        if reason is None and s["pair"] in tracked:
            want.append((s["pair"], s["price"], s["trade_id"], s["extracted_at"]))
    got = [(r.pair, r.price, r.trade_id, r.extracted_at)
           for r in lr.pair_filter(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
