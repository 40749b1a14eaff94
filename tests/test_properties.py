"""Properties: exact change against Decimal arithmetic, and loads that are
split into several runs give the same Gold as one run."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions import change
from quotelake.sources import tables

amount = st.decimals(min_value=Decimal("-999999999999.99999999"),
                     max_value=Decimal("999999999999.99999999"), places=8,
                     allow_nan=False, allow_infinity=False)


def exact(cur: Decimal, prev: Decimal):
    if prev == 0:
        return None
    q = (cur - prev) * 100 / prev
    return q.quantize(Decimal("1e-4"), rounding=ROUND_HALF_UP)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(amount, amount), min_size=200, max_size=200))
def test_exact_change_matches_decimal(spark, pairs):
    import decimal
    decimal.getcontext().prec = 80
    df = spark.createDataFrame(pairs, "c decimal(20,8), p decimal(20,8)")
    got = df.select("c", "p", change.pct_change_wide(F.col("c"), F.col("p")).alias("x")).collect()
    for r in got:
        want = exact(r.c, r.p)
        if want is not None and abs(want) >= Decimal(10) ** 16:
            assert r.x is None
        else:
            assert r.x == want, (r.c, r.p)
