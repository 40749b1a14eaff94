"""Hand-built edge cases for decoding, conformance and the load.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.functions import change, payload as pl
from quotelake.operators import conform, history, silver
from quotelake.operators.load import GoldState, load
from quotelake.schemas import CHANGE, CURRENT, HISTORY, LANDINGS

T0 = dt.datetime(2026, 8, 1, 0, 15)
DOC = ('{{"price": {price}, "bid": "65000.00", "ask": "65001.00", "volume": "123.456", '
       '"size": "0.01", "trade_id": 1001, "time": "2026-08-01T00:14:59.123456Z", '
       '"pair": "BTC-USDQ", "extracted_at": "2026-08-01T00:15:00.250000+00:00"}}')


def landing(payload, key="k", batch=1, pair="BTC-USDQ", landed=T0):
    return (key, batch, 1, pair, payload, "2026", "08", "01", landed)


def decode_one(spark, payload):
    df = spark.createDataFrame([landing(payload)], LANDINGS)
    return silver.decode(df).select("reason", *silver.quote_columns(F.col("doc"))).first()


@pytest.mark.parametrize("price, expected", [
    ('"65000.50"', 65000.5), ("1.5", 1.5), ('" 1.5 "', 1.5), ('"15e-1"', 1.5),
    ('"\\t1.5"', 1.5), ('"0E-8"', 0.0), ('"-2"', -2.0), ('".5"', 0.5),
])
def test_valid_amounts(spark, price, expected):
    row = decode_one(spark, DOC.format(price=price))
    assert row.reason is None and row.price == expected and row.volume_24h == 123.456


@pytest.mark.parametrize("price", ["null", '""', '"abc"', '"1.5d"', '"1,5"', '"nan"', '"inf"',
                                   '"-Infinity"', '"1e999"', "1e999", '"1_000"', "true", '"0x1p3"'])
def test_invalid_amounts_refuse(spark, price):
    assert decode_one(spark, DOC.format(price=price)).reason == "bad_price"


@pytest.mark.parametrize("payload", ['{"price": "1.5"', '[{"price": "1.5"}]', '"text"', "",
                                     '{"price": "1.5"} trailing', "null"])
def test_malformed(spark, payload):
    assert decode_one(spark, payload).reason == "malformed"


def test_absent_keys_default_and_payload_pair_ignored(spark):
    row = decode_one(spark, '{"pair": "OTHER", "size": "1"}')
    assert row.reason is None
    assert (row.price, row.bid, row.ask, row.volume_24h) == (0.0, 0.0, 0.0, 0.0)
    assert (row.pair, row.trade_id, row.exchange_time, row.extracted_at) == ("BTC-USDQ", None, None, None)


def test_first_failing_amount_names_the_reason(spark):
    row = decode_one(spark, '{"volume": "x", "bid": null, "ask": "1"}')
    assert row.reason == "bad_bid"


def silver_row(spark, pair="BTC-USDQ", price=1.0, ext="2026-08-01T00:15:00+00:00",
               time="2026-08-01T00:14:59Z"):
    schema = ("pair string, price double, bid double, ask double, volume_24h double, "
              "trade_id bigint, exchange_time string, extracted_at string")
    return spark.createDataFrame([(pair, price, 1.0, 1.0, 1.0, 1, time, ext)], schema)


@pytest.mark.parametrize("kwargs, reason", [
    ({"pair": "X" * 21}, "pair_too_long"),
    ({"pair": "X" * 20}, None),
    ({"price": 1e12}, "amount_overflow"),
    ({"price": 999999999999.99}, None),
    ({"ext": None}, "bad_extracted_at"),
    ({"ext": "1772323200"}, "bad_extracted_at"),
    ({"time": "not a time"}, "bad_exchange_time"),
    ({"time": ""}, "bad_exchange_time"),
    ({"time": None}, None),
    ({"time": "2026-03-01"}, None),
])
def test_gold_rules(spark, kwargs, reason):
    assert conform.conform(silver_row(spark, **kwargs)).first().gold_reason == reason


@pytest.mark.parametrize("value, stored", [
    (0.123456785, Decimal("0.12345679")), (65000.5, Decimal("65000.50000000")),
    (1e-9, Decimal("0E-8")), (-0.000000005, Decimal("-1E-8")),
])
def test_gold_decimal_rounding(spark, value, stored):
    assert conform.conform(silver_row(spark, price=value)).first().price == stored


def test_instants(spark):
    row = conform.conform(silver_row(spark, ext="2026-08-01T00:15:00.1234567+02:00",
                                     time="2026-03-01")).first()
    assert row.extracted_at == dt.datetime(2026, 7, 31, 22, 15, 0, 123456)
    assert row.exchange_time == dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("cur, prev, pct", [
    ("200.0001", "200", "0.0001"), ("199.9999", "200", "-0.0001"),
    ("200000100.00000001", "200000000.00000001", "0.0000"), ("0", "5", "-100.0000"),
    ("100", "0.01", "999900.0000"), ("101", "100", "1.0000"), ("105", "110", "-4.5455"),
])
def test_exact_change(spark, cur, prev, pct):
    df = spark.createDataFrame([(Decimal(cur), Decimal(prev))],
                               "c decimal(20,8), p decimal(20,8)")
    got = df.select(change.pct_change(F.col("c"), F.col("p")).alias("x"),
                    change.pct_overflows(F.col("c"), F.col("p")).alias("o")).first()
    assert got.x == Decimal(pct) and not got.o


def test_change_overflow_and_zero(spark):
    df = spark.createDataFrame([(Decimal("100.01"), Decimal("0.01")), (Decimal("5"), Decimal("0"))],
                               "c decimal(20,8), p decimal(20,8)")
    rows = df.select(change.pct_change(F.col("c"), F.col("p")).alias("x"),
                     change.pct_overflows(F.col("c"), F.col("p")).alias("o")).collect()
    assert (rows[0].x, rows[0].o) == (None, True)
    assert (rows[1].x, rows[1].o) == (None, False)


def _state(spark, prices):
    hist = [(i + 1, "P", Decimal(p), None, t, t) for i, (p, t) in enumerate(prices)]
    return GoldState(spark.createDataFrame(hist, HISTORY), spark.createDataFrame([], CURRENT),
                     spark.createDataFrame([], CHANGE))


def _new(spark, rows):
    """rows: (price, extracted_at, batch, landed) quotes of pair P."""
    schema = ("object_key string, batch_id bigint, landed_at timestamp, pair string, "
              "price decimal(20,8), bid decimal(20,8), ask decimal(20,8), volume_24h decimal(20,8), "
              "exchange_time timestamp, extracted_at timestamp, arrival_tie int")
    data = [(f"k{i}", b, landed, "P", Decimal(p), None, None, None, None, ext, 1)
            for i, (p, ext, b, landed) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("base, new, current, pct", [
    ([], [("100", 1, 1, 1)], "100", "none"),                                  # one row: no change row
    ([], [("100", 1, 1, 1), ("101", 2, 1, 2)], "101", "1.0000"),
    ([], [("5", 1, 1, 1), ("0", 2, 1, 2)], "0", "-100.0000"),                # defaulted price 0
    ([], [("5", 1, 1, 1), ("0", 2, 1, 2), ("5", 3, 1, 3)], "5", None),      # previous 0: null
    ([], [("100", 1, 1, 1), ("110", 3, 1, 2), ("105", 2, 1, 3)], "105", "4.7619"),  # late among two newest
    ([], [("100", 2, 1, 1), ("110", 3, 1, 2), ("90", 1, 1, 3)], "90", "10.0000"),   # late, older than both
    ([], [("100", 1, 1, 1), ("101", 2, 1, 2), ("101", 2, 2, 3)], "101", "0.0000"),  # retry copy
    ([], [("100", 1, 1, 1), ("101", 1, 1, 2)], "101", "1.0000"),             # tie: later arrival newer
    ([("100", at(0))], [("101", 0, 1, 1)], "101", "1.0000"),                 # tie with stored row
])
def test_load_cases(spark, base, new, current, pct):
    state = _state(spark, base)
    rows = _new(spark, [(p, at(e) if isinstance(e, int) else e, b, at(lnd)) for p, e, b, lnd in new])
    result = load(state, rows.withColumn("updated_at", F.lit(at(99))), at(99))
    cur = result.state.current.first()
    assert cur.price == Decimal(current)
    changes = result.state.change.collect()
    if pct == "none":
        assert changes == []
    else:
        assert len(changes) == 1
        assert changes[0].pct_change == (None if pct is None else Decimal(pct))
    assert result.appended.count() == len(new)


def test_overflow_quarantines_the_pairs_rows(spark):
    state = _state(spark, [("0.01", at(0))])
    rows = _new(spark, [("100.01", at(1), 1, at(1))]).withColumn("updated_at", F.lit(at(99)))
    result = load(state, rows, at(99))
    assert result.appended.count() == 0
    assert result.quarantined.select("reason").first()[0] == "change_overflow"
    assert result.state.current.count() == 0 and result.state.change.count() == 0


@pytest.mark.parametrize("payload, price", [
    ('{"price":"1.5","meta":{"price":2}}', "1.5"),
    ('{"meta":{"price":2,"a":[1,{"b":3}]},"price":1.50}', "1.50"),
    ('{"price":1,"price":2.30}', "2.30"),
    ('{"price":"3","price":null}', None),
    ('{"price": 1e5 }', "1e5"),
    ('{"notice":"a { \\"price\\": 7","price":-0.10}', "-0.10"),
])
def test_text_of_top_level_values(spark, payload, price):
    row = decode_one(spark, payload)
    assert row.reason is None or row.reason == "bad_price"
    docs = spark.createDataFrame([(payload,)], "payload string").withColumn("doc", pl.decode(F.col("payload")))
    assert docs.select(pl.key_text(F.col("doc"), pl.outline(F.col("payload")), "price")).first()[0] == price


def test_load_from_the_two_newest_rows_equals_load_from_the_history(spark):
    state = _state(spark, [("5", at(0)), ("7", at(2)), ("6", at(1))])
    rows = _new(spark, [("8", at(3), 1, at(3))]).withColumn("updated_at", F.lit(at(99)))
    newest = history.last_two(state.history).drop("rn")
    got = load(state, rows, at(99), after=9, newest=newest)
    assert got.changed.collect() == load(state, rows, at(99), after=9).changed.collect()


def test_volatility_of_a_window_with_one_huge_change(spark):
    changes = ["900000000000", "1", "2", None, "4"]
    rows = [("A-B", i, T0 + dt.timedelta(hours=h), None if x is None else Decimal(x))
            for i, (x, h) in enumerate(zip(changes, (0, 1, 2, 2, 24)))]
    series = spark.createDataFrame(rows, "pair string, load_seq long, extracted_at timestamp, pct_change decimal(20,4)")
    got = {r.load_seq: r for r in history.rolling_volatility(series).collect()}
    assert [got[i].changes_in_window for i in range(5)] == [1, 2, 3, 3, 3]
    assert got[0].volatility is None
    # the huge change is exactly a day old and has left the window
    assert got[4].volatility == pytest.approx((14 / 9) ** 0.5)
