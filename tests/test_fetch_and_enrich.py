"""Ticker fetch with an injected transport, and response enrichment."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from quotelake.sources import ticker

BASE, TEMPLATE = "https://quotes.example.invalid", "/products/{pair}/ticker"


def test_fetch_calls_one_url_per_pair(spark):
    pairs = spark.createDataFrame([("AAA-USDQ",), ("BBB-EURQ",), ("CCC-USDZ",)], "pair string")

    # made-up responses for the test: the body echoes the requested address
    def echo(url: str, timeout: float):
        return 200, json.dumps({"url": url, "timeout": timeout})

    got = {r.pair: json.loads(r.response) for r in
           ticker.fetch(pairs, BASE, TEMPLATE, transport=echo, tasks=2).collect()}
    assert set(got) == {"AAA-USDQ", "BBB-EURQ", "CCC-USDZ"}
    assert got["BBB-EURQ"] == {"url": f"{BASE}/products/BBB-EURQ/ticker", "timeout": 10.0}


def test_fetch_fails_on_error_status(spark):
    pairs = spark.createDataFrame([("AAA-USDQ",), ("NOPE-USDQ",)], "pair string")

    # made-up service for the test: one pair is unknown
    def service(url: str, timeout: float):
        return (404, "{}") if "NOPE" in url else (200, "{}")

    with pytest.raises(Exception, match="HTTP 404"):
        ticker.fetch(pairs, BASE, TEMPLATE, transport=service).collect()
