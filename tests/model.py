"""A plain-Python model of the pipeline's rules, for brute-force checks.

It reads the same Parquet tables with DuckDB and applies the rules row by
row with the ``json`` module and exact ``Decimal`` arithmetic, independently
of the Spark code under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

UTC = dt.timezone.utc
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?")
LIMIT = Decimal(10) ** 12
LANDING_COLS = ["object_key", "batch_id", "run_id", "pair", "payload", "year", "month", "day",
                "landed_at"]


def read(path: str, columns: str = "*") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{path}')")
    names = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        for k, v in rec.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                rec[k] = v.astimezone(UTC).replace(tzinfo=None)
        out.append(rec)
    return out


def distinct_landings(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        key = tuple(r[c] for c in LANDING_COLS)
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def amount(v):
    """(valid, double) of a present amount value."""
    if isinstance(v, bool) or v is None:
        return False, None
    if isinstance(v, (int, float)):
        f = float(v)
        return (math.isfinite(f), f if math.isfinite(f) else None)
    if isinstance(v, str):
        t = v.strip()
        if NUMBER.fullmatch(t):
            f = float(t)
            if math.isfinite(f):
                return True, f
    return False, None


def decode(payload: str):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def silver_row(landing: dict):
    """(reason, silver dict) of one landing."""
    doc = decode(landing["payload"])
    if doc is None:
        return "malformed", None
    values = {}
    for field in ("price", "bid", "ask", "volume"):
        if field in doc:
            ok, f = amount(doc[field])
            if not ok:
                return f"bad_{field}", None
            values[field] = f
        else:
            values[field] = 0.0
    tid = doc.get("trade_id")
    text = lambda k: doc.get(k) if isinstance(doc.get(k), str) else (
        None if doc.get(k) is None else json.dumps(doc.get(k)))
    return None, {
        "pair": landing["pair"], "price": values["price"], "bid": values["bid"],
        "ask": values["ask"], "volume_24h": values["volume"],
        "trade_id": tid if isinstance(tid, int) and not isinstance(tid, bool) else None,
        "exchange_time": text("time"), "extracted_at": text("extracted_at"),
    }


def gold_decimal(f: float):
    d = Decimal(repr(f)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    return d if abs(d) < LIMIT else None


def instant(text):
    if text is None:
        return None
    t = text.strip()
    if not ISO.fullmatch(t):
        return None
    if len(t) == 10:
        return dt.datetime.fromisoformat(t)
    m = re.match(r"(.*?\d{2}:\d{2}:\d{2})\.(\d+)(.*)", t)
    if m:
        t = f"{m.group(1)}.{m.group(2)[:6].ljust(6, '0')}{m.group(3)}"
    if t.endswith(("Z", "z")):
        t = t[:-1] + "+00:00"
    v = dt.datetime.fromisoformat(t)
    if v.tzinfo is not None:
        v = v.astimezone(UTC).replace(tzinfo=None)
    return v


def gold_row(s: dict):
    """(reason, gold dict) of one Silver row."""
    if len(s["pair"]) > 20:
        return "pair_too_long", None
    decs = {k: gold_decimal(s[k]) for k in ("price", "bid", "ask", "volume_24h")}
    if any(v is None for v in decs.values()):
        return "amount_overflow", None
    ext = instant(s["extracted_at"])
    if ext is None:
        return "bad_extracted_at", None
    exch = instant(s["exchange_time"])
    if s["exchange_time"] is not None and exch is None:
        return "bad_exchange_time", None
    return None, dict(decs, pair=s["pair"], exchange_time=exch, extracted_at=ext)


def loadable(landings: list[dict]) -> list[dict]:
    """Loadable rows with lineage, in arrival order."""
    out = []
    for r in distinct_landings(landings):
        reason, s = silver_row(r)
        if reason:
            continue
        reason, g = gold_row(s)
        if reason:
            continue
        g.update(object_key=r["object_key"], batch_id=r["batch_id"], landed_at=r["landed_at"],
                 payload=r["payload"], run_id=r["run_id"])
        out.append(g)
    out.sort(key=lambda g: (g["batch_id"], g["landed_at"], g["object_key"], g["payload"]))
    return out


def pct(cur: Decimal, prev: Decimal):
    """Exact change rounded half away from zero to 4 places; None when prev
    is 0; 'overflow' when it reaches 1,000,000 %."""
    if prev == 0:
        return None
    exact = ((cur - prev) * 100 * 10000)
    units = (abs(exact) * 2 + abs(prev)) // (abs(prev) * 2)
    sign = 1 if (cur - prev) * prev > 0 else -1
    value = Decimal(sign * units) / 10000 if units else Decimal(0)
    if abs(value) >= Decimal(10) ** 6:
        return "overflow"
    return value.quantize(Decimal("1e-4"))


def load(history: list[dict], current: list[dict], change: list[dict], new: list[dict]):
    """One load (see the load operator's docstring); returns the final
    current and change tables as dicts by pair, and quarantined keys."""
    top_seq = max((h["load_seq"] for h in history), default=0)
    seq_rows = []
    for i, g in enumerate(new):
        seq_rows.append(dict(g, load_seq=top_seq + 1 + i))
    by_pair: dict[str, list] = {}
    for h in history:
        by_pair.setdefault(h["pair"], []).append((h["extracted_at"], h["load_seq"], h["price"]))
    for g in seq_rows:
        by_pair.setdefault(g["pair"], []).append((g["extracted_at"], g["load_seq"], g["price"]))
    touched = {g["pair"] for g in seq_rows}
    blocked, changes = set(), {}
    for p in touched:
        rows = sorted(by_pair[p], reverse=True)
        if len(rows) < 2:
            continue
        v = pct(rows[0][2], rows[1][2])
        if v == "overflow":
            blocked.add(p)
        else:
            changes[p] = (rows[0][2], rows[1][2], v)
    cur = {c["pair"]: c for c in current}
    for g in seq_rows:
        if g["pair"] not in blocked:
            cur[g["pair"]] = {k: g[k] for k in ("pair", "price", "bid", "ask", "volume_24h",
                                                "exchange_time")}
    chg = {c["pair"]: (c["price_current"], c["price_previous"], c["pct_change"]) for c in change}
    chg.update(changes)
    quarantined = [g["object_key"] for g in seq_rows if g["pair"] in blocked]
    return cur, chg, quarantined


def load_windows(history: list[dict], current: list[dict], change: list[dict], new: list[dict],
                 window_end, refuse_overflow: bool = True):
    """Every delivery window applied as its own load, in window order.

    Returns (history rows, current by pair, change by pair, per-window change
    rows).  ``window_end(batch_id)`` gives a window's load instant.
    """
    seq = max((h["load_seq"] for h in history), default=0)
    rows_by_pair: dict[str, list] = {}
    hist_rows = [dict(h) for h in history]
    for h in history:
        rows_by_pair.setdefault(h["pair"], []).append((h["extracted_at"], h["load_seq"], h["price"]))
    cur = {c["pair"]: dict(c) for c in current}
    chg = {c["pair"]: (c["price_current"], c["price_previous"], c["pct_change"],
                       c["calculated_at"]) for c in change}
    per_window = []
    windows: dict[int, list] = {}
    for g in new:
        windows.setdefault(g["batch_id"], []).append(g)
    for w in sorted(windows):
        by_pair: dict[str, list] = {}
        for g in windows[w]:
            by_pair.setdefault(g["pair"], []).append(g)
        numbered = []
        for g in windows[w]:
            seq += 1
            numbered.append((seq, g))
        for p, rows in by_pair.items():
            mine = [(s, g) for s, g in numbered if g["pair"] == p]
            cand = rows_by_pair.get(p, []) + [(g["extracted_at"], s, g["price"]) for s, g in mine]
            top = sorted(cand, reverse=True)[:2]
            value = pct(top[0][2], top[1][2]) if len(top) == 2 else None
            if len(top) == 2 and value == "overflow":
                if refuse_overflow:
                    continue
            rows_by_pair[p] = cand
            for s, g in mine:
                hist_rows.append({"load_seq": s, "pair": p, "price": g["price"],
                                  "volume_24h": g["volume_24h"], "extracted_at": g["extracted_at"]})
            last = mine[-1][1]
            cur[p] = {"pair": p, "price": last["price"], "bid": last["bid"], "ask": last["ask"],
                      "volume_24h": last["volume_24h"], "exchange_time": last["exchange_time"],
                      "updated_at": window_end(w)}
            if len(top) == 2:
                if value != "overflow":
                    chg[p] = (top[0][2], top[1][2], value, window_end(w))
                    per_window.append((w, p, top[0][2], top[1][2], value))
    return hist_rows, cur, chg, per_window
