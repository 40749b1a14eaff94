"""Valuing quotes in one currency by the exchange rates of the same history.

A pair ``BASE-QUOTE`` is priced in QUOTE.  The value of one QUOTE at an instant
is the newest price of ``QUOTE-currency`` by then, or else one divided by that
of ``currency-QUOTE``.

Finding the newest rate is an as-of join.  Quotes and rates meet by currency
and hour, and what is known before an hour comes from a summary with one row
per currency and hour, so a busy pair is spread over as many tasks as it has
hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rates(history: DataFrame, currency: str) -> DataFrame:
    """Every usable rate: the currency ``of`` and its price, ``direct`` or
    ``inverse``, as (instant, load_seq, price)."""
    parts = F.split("pair", "-")
    rate = F.struct("extracted_at", "load_seq", "price")
    direct = (F.size(parts) == 2) & (parts[1] == currency)
    inverse = (F.size(parts) == 2) & (parts[0] == currency)
    return (history.where((F.col("price") > 0) & (direct | inverse))
            .select(F.when(direct, parts[0]).otherwise(parts[1]).alias("of"), "extracted_at",
                    F.when(direct, rate).alias("direct"), F.when(~direct, rate).alias("inverse")))


def valued_in(history: DataFrame, currency: str) -> DataFrame:
    """Every history row with ``rate``, ``price_value`` and ``volume_value`` in
    ``currency``; null if no rate is known by then, or if the pair's name has
    not exactly one hyphen.  Prices of 0 or less are never used as rates."""
    parts = F.split("pair", "-")
    rows = history.select("load_seq", "pair", "extracted_at", "price", "volume_24h",
                          F.when(F.size(parts) == 2, parts[1]).alias("of"))
    known = rows.where(F.col("of").isNull() | (F.col("of") == currency)).withColumn(
        "rate", F.when(F.col("of") == currency, F.lit(1.0)))

    hour = F.date_trunc("hour", "extracted_at").alias("hour")
    rates = _rates(history, currency).select("*", hour)
    asked = rows.where(F.col("of") != currency).select("*", hour, F.lit(True).alias("asked"))
    by_then = Window.partitionBy("of", "hour").orderBy("extracted_at").rangeBetween(Window.unboundedPreceding, 0)
    met = (asked.unionByName(rates, allowMissingColumns=True)
           .withColumns({kind: F.max(kind).over(by_then) for kind in ("direct", "inverse")}).where("asked"))

    # hours without rates need a row too, to learn what was known before them
    hours = (asked.select("of", "hour").distinct().unionByName(rates.select("of", "hour", "direct", "inverse"), True)
             .groupBy("of", "hour").agg(F.max("direct").alias("direct"), F.max("inverse").alias("inverse")))
    earlier = Window.partitionBy("of").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("of", "hour", F.max("direct").over(earlier).alias("direct_before"),
                          F.max("inverse").over(earlier).alias("inverse_before"))
    price = lambda kind: F.coalesce(kind, f"{kind}_before")["price"].cast("double")
    found = met.join(before, ["of", "hour"]).withColumn("rate", F.coalesce(price("direct"), 1 / price("inverse")))

    value = F.col("price").cast("double") * F.col("rate")
    return (known.unionByName(found.select(*known.columns))
            .select("load_seq", "pair", "extracted_at", "rate", value.alias("price_value"),
                    (F.col("volume_24h").cast("double") * value).alias("volume_value")))
