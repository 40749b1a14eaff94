"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quotelake.plans import history_reads, landing_reads, snapshot_reads, sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_bag

MODULES = (history_reads, snapshot_reads, landing_reads)
QUERIES = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name))
           for name in sql.names()}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, scale):
    tables_dir = request.getfixturevalue(scale)
    got = rows_of_spark(QUERIES[name](spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql.load(name))
    ok, why = same_bag(got, want)
    assert ok, why


def test_daily_median_within_rank_tolerance(spark, mid_dir):
    import math
    import os

    from tests import model

    rows = model.read(os.path.join(mid_dir, "quote_history_base.parquet"))
    days = {}
    for h in rows:
        days.setdefault((h["pair"], h["extracted_at"].date()), []).append(float(h["price"]))
    got = {(r.pair, r.day): r for r in history_reads.price_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(days)
    for key, values in days.items():
        values.sort()
        n, r = len(values), got[key]
        assert r.quotes == n
        target, slack = math.ceil(0.5 * n), max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_price]
        assert ranks and min(abs(k - target) for k in ranks) <= slack, key
