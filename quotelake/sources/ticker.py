"""Fetching ticker quotes from the exchange, one request per pair.

Requests run on executors with ``mapInPandas``: the pair table is spread
over tasks and each task calls the endpoint for its pairs.  The transport is
injectable (a function of url and timeout returning status and body), so the
stage can run against a stand-in service; the default uses ``urllib``.  An
error status or a timeout fails the task, and with it the run.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import paths

Transport = Callable[[str, float], tuple[int, str]]
TIMEOUT_SECONDS = 10.0

# Requests run in Python workers; ship this module with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


class FetchError(RuntimeError):
    pass


def fetch(pairs: DataFrame, base: str, template: str, transport: Transport = http_get,
          timeout: float = TIMEOUT_SECONDS, tasks: int | None = None) -> DataFrame:
    """One raw response per pair: ``pair``, ``url``, ``response``.

    Fails when any request returns a status of 400 or more.  ``tasks`` sets
    how many tasks share the requests; by default, one for each core.
    """
    with_url = pairs.select("pair", paths.ticker_url(F.col("pair"), base, template).alias("url"))
    with_url = with_url.repartition(tasks or pairs.sparkSession.sparkContext.defaultParallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = []
            for url in pdf["url"]:
                status, body = transport(url, timeout)
                if status >= 400:
                    raise FetchError(f"{url}: HTTP {status}")
                bodies.append(body)
            yield pdf.assign(response=bodies)

    return with_url.mapInPandas(call, "pair string, url string, response string")
