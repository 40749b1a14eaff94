"""Replaying loads window by window for each pair.

When every delivery window is its own load, a pair's percent change after
window w depends on its two newest history rows after w, and a window whose
change would overflow is refused for that pair (its rows never join
history).  That makes the per-pair outcome sequential across windows.

Only two rows per (pair, window) can ever become one of the pair's two
newest, so each window is first reduced to its top two with a ranking
window (a partial, per-task limit).  The sequential part then runs per pair
over at most two rows per window plus the saved top two: its size is bounded
by the number of delivery windows, never by the number of quotes.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.silver import ARRIVAL

STATE_WINDOW = -1
"""Window tag of the saved top two rows a replay starts from."""

CANDIDATE_SCHEMA = ("pair string, batch_id long, ext long, tier int, k1 long, k2 long, "
                    "k3 string, k4 long, price decimal(20,8)")
RESULT_SCHEMA = ("kind string, pair string, batch_id long, accepted boolean, rank int, "
                 "ext long, tier int, k1 long, k2 long, k3 string, k4 long, "
                 "price decimal(20,8), price_previous decimal(20,8)")

_UNITS_LIMIT = 10 ** 10

# The per-pair scan below runs in Python workers; ship this small module with
# the function by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _overflows(cur: Decimal, prev: Decimal) -> bool:
    """True when (cur - prev) / prev * 100, rounded to 4 places, reaches
    1,000,000 % (the stored DECIMAL(10,4) cannot hold it)."""
    if prev == 0:
        return False
    units = (abs(cur - prev) * 2_000_000 + abs(prev)) // (abs(prev) * 2)
    return units >= _UNITS_LIMIT


def window_candidates(rows: DataFrame) -> DataFrame:
    """Per (pair, window), the two newest rows, as ordering keys.

    Rows rank by ``extracted_at`` then arrival; a row's key is (ext, tier,
    k1..k4) where tier 1 marks new rows ordered by arrival.
    """
    w = Window.partitionBy("pair", "batch_id").orderBy(
        F.col("extracted_at").desc(), *[F.col(c).desc() for c in ARRIVAL])
    top = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return top.select("pair", "batch_id", F.unix_micros("extracted_at").alias("ext"),
                      F.lit(1).alias("tier"), F.col("batch_id").alias("k1"),
                      F.unix_micros("landed_at").alias("k2"), F.col("object_key").alias("k3"),
                      F.col("arrival_tie").cast("long").alias("k4"), "price")


def state_candidates(top_two: DataFrame) -> DataFrame:
    """Saved top-two history rows (with ``load_seq``) as ordering keys that
    rank before any new row at the same instant."""
    return top_two.select("pair", F.lit(STATE_WINDOW).cast("long").alias("batch_id"),
                          F.unix_micros("extracted_at").alias("ext"), F.lit(0).alias("tier"),
                          F.col("load_seq").alias("k1"), F.lit(0).cast("long").alias("k2"),
                          F.lit("").alias("k3"), F.lit(0).cast("long").alias("k4"), "price")


def _scan_pair(pdf: pd.DataFrame, refuse_overflow: bool) -> pd.DataFrame:
    pair = pdf["pair"].iloc[0]
    key_cols = ["ext", "tier", "k1", "k2", "k3", "k4"]
    by_window: dict[int, list] = {}
    for r in pdf.to_dict("records"):
        by_window.setdefault(int(r["batch_id"]), []).append((tuple(r[c] for c in key_cols), r))

    def newest_two(rows):
        return sorted(rows, key=lambda kr: kr[0], reverse=True)[:2]

    top = newest_two(by_window.pop(STATE_WINDOW, []))
    out = []
    for w in sorted(by_window):
        merged = newest_two(top + by_window[w])
        ok = True
        if len(merged) == 2 and _overflows(merged[0][1]["price"], merged[1][1]["price"]):
            ok = not refuse_overflow
        if ok:
            top = merged
        out.append({"kind": "decision", "pair": pair, "batch_id": w, "accepted": ok})
        if ok and len(merged) == 2:
            out.append({"kind": "change", "pair": pair, "batch_id": w, "accepted": True,
                        "price": merged[0][1]["price"],
                        "price_previous": merged[1][1]["price"]})
    for rank, (_, r) in enumerate(top, start=1):
        out.append({"kind": "top", "pair": pair, "batch_id": r["batch_id"], "rank": rank,
                    **{c: r[c] for c in key_cols}, "price": r["price"]})
    cols = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    return pd.DataFrame(out, columns=cols)


def replay(state: DataFrame, candidates: DataFrame, refuse_overflow: bool = True) -> DataFrame:
    """Replay windows in order per pair.

    Returns rows of three kinds: ``decision`` (pair, window, accepted),
    ``change`` (the pair's newest and previous price after an accepted
    window with two or more rows) and ``top`` (the pair's two newest rows
    after its last window).
    """
    both = state.unionByName(candidates)
    return both.groupBy("pair").applyInPandas(
        lambda pdf: _scan_pair(pdf, refuse_overflow), RESULT_SCHEMA)
