"""Reads over the Gold price history.

Within a pair, history rows are ordered by ``extracted_at`` with ties broken
by ``load_seq`` (later loads rank later); the newest row is the greatest.

Skew: one pair may hold a large share of all rows.  Top-k reads use a
ranking window with a small limit, which Spark evaluates as a partial
per-task limit before the shuffle, so each task ships at most k rows per
pair.  Sequence reads (lag, trailing windows) partition by pair *and* a time
bucket, then repair the first row of each bucket from a small per-bucket
summary, so no task holds a whole pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import change
from quotelake.functions.once import with_columns_once

def newest_first() -> list[Column]:
    return [F.col("extracted_at").desc(), F.col("load_seq").desc()]


def oldest_first() -> list[Column]:
    return [F.col("extracted_at").asc(), F.col("load_seq").asc()]


def last_two(history: DataFrame) -> DataFrame:
    """The two newest rows of every pair, ``rn`` 1 (newest) and 2."""
    w = Window.partitionBy("pair").orderBy(*newest_first())
    return (history.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= 2))


def newest(history: DataFrame) -> DataFrame:
    return last_two(history).where(F.col("rn") == 1).drop("rn")


def previous(history: DataFrame) -> DataFrame:
    return last_two(history).where(F.col("rn") == 2).drop("rn")


def current_previous(history: DataFrame) -> DataFrame:
    """Newest and second-newest price of each pair with at least two rows,
    on one row (a conditional aggregation over the top two)."""
    top = last_two(history)
    first, second = F.col("rn") == 1, F.col("rn") == 2
    return (top.groupBy("pair")
            .agg(F.max(F.when(first, F.col("price"))).alias("price_current"),
                 F.max(F.when(second, F.col("price"))).alias("price_previous"),
                 F.max(F.when(first, F.col("extracted_at"))).alias("extracted_current"),
                 F.max(F.when(second, F.col("extracted_at"))).alias("extracted_previous"),
                 F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") == 2).drop("_rows"))


def with_change(pairs: DataFrame) -> DataFrame:
    """Adds ``pct_change`` and ``overflow`` to (price_current, price_previous)."""
    cur, prev = F.col("price_current"), F.col("price_previous")
    return pairs.withColumns({"pct_change": change.pct_change(cur, prev),
                              "overflow": change.pct_overflows(cur, prev)})


def latest_change(history: DataFrame) -> DataFrame:
    """Latest percent change of every pair with two or more rows; a change
    the DECIMAL(10,4) column cannot hold gives no row."""
    return (with_change(current_previous(history))
            .where(~F.col("overflow"))
            .select("pair", "price_current", "price_previous", "pct_change"))


def _bucket(ts: Column, bucket: str) -> Column:
    return F.date_trunc(bucket, ts)


def with_previous_price(history: DataFrame, bucket: str = "hour", value: str = "price") -> DataFrame:
    """Adds ``price_previous``: the price of the row just before, in history
    order, within the pair (NULL for its first row).  Another ``value`` column
    gives ``<value>_previous``.

    The lag runs per (pair, time bucket); the first row of a bucket takes the
    last price of the pair's latest earlier non-empty bucket, found in a
    per-bucket summary that is tiny next to the history.
    """
    df = history.withColumn("_bucket", _bucket(F.col("extracted_at"), bucket))
    inner = Window.partitionBy("pair", "_bucket").orderBy(*oldest_first())
    df = df.withColumn("_lag", F.lag(value).over(inner))
    last_in_bucket = (df.groupBy("pair", "_bucket")
                      .agg(F.max_by(value, F.struct("extracted_at", "load_seq")).alias("_last")))
    across = Window.partitionBy("pair").orderBy("_bucket")
    carry = last_in_bucket.select("pair", "_bucket",
                                  F.lag("_last").over(across).alias("_carry"))
    return (df.join(carry, ["pair", "_bucket"], "left")
            .withColumn(f"{value}_previous", F.coalesce("_lag", "_carry"))
            .drop("_bucket", "_lag", "_carry"))


def pct_change_series(history: DataFrame, bucket: str = "hour") -> DataFrame:
    """Point-to-point percent change of every history row (DECIMAL(20,4))."""
    df = with_previous_price(history, bucket)
    return df.select("pair", "load_seq", "extracted_at", "price", "price_previous",
                     change.pct_change_wide(F.col("price"), F.col("price_previous"))
                     .alias("pct_change"))


def _moments(x: str) -> Column:
    """Count, mean and population variance; an aggregate."""
    return F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"))


def _merged(parts: Column) -> Column:
    """The moments of disjoint sets of values taken together.  Nothing is
    subtracted from a larger total, so no digits are lost."""
    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(
            n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
            ((a["n"] * a["variance"] + b["n"] * b["variance"] + apart * apart * a["n"] * b["n"] / n) / n).alias("variance"))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("variance"))
    return F.aggregate(F.filter(parts, lambda p: p["n"] > 0), nothing, add)


def rolling_volatility(series: DataFrame, hours: int = 24) -> DataFrame:
    """Population standard deviation of each pair's non-null percent changes
    with ``extracted_at`` in (t - hours, t], ties at t included.

    A window is the start of its last clock hour, the whole hours before it,
    and the end of its first clock hour.  The first and the last part are
    running totals within one pair and hour, so the work is linear in the
    rows and no task holds a whole pair.
    """
    hour_micros = 3_600_000_000
    base = series.select("pair", "load_seq", "extracted_at", F.col("pct_change").cast("double").alias("x"),
                         F.unix_micros("extracted_at").alias("_t"))
    base = base.withColumn("_hour", F.floor(F.col("_t") / hour_micros))
    of_hour = Window.partitionBy("pair", "_hour")
    up_to = of_hour.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    moments_over = lambda w: F.struct(F.count("x").over(w).alias("n"), F.avg("x").over(w).alias("mean"),
                                      F.var_pop("x").over(w).alias("variance"))
    last = base.withColumn("_last", moments_over(up_to))

    # each row looks at its window's first hour, from the latest value backwards
    looks = last.withColumns({"x": F.lit(None).cast("double"), "_own": F.lit(True), "_from": F.col("_t") - hours * hour_micros,
                              "_end": F.col("_hour"), "_hour": F.col("_hour") - hours})
    values = base.where("x IS NOT NULL").select("pair", "x", "_hour", F.col("_t").alias("_from"), F.lit(False).alias("_own"))
    later = of_hour.orderBy(F.col("_from").desc()).rangeBetween(Window.unboundedPreceding, -1)
    both = (looks.drop("_t").unionByName(values, allowMissingColumns=True)
            .withColumn("_first", moments_over(later)).where("_own"))

    between = Window.partitionBy("pair").orderBy("_end").rangeBetween(1 - hours, -1)
    whole = (base.groupBy("pair", F.col("_hour").alias("_end")).agg(_moments("x").alias("_all"))
             .withColumn("_whole", _merged(F.collect_list("_all").over(between))).drop("_all"))
    joined = both.join(whole, ["pair", "_end"])
    return (with_columns_once(joined, {"_window": _merged(F.array("_first", "_whole", "_last"))})
            .select("pair", "load_seq", "extracted_at", F.col("_window.n").alias("changes_in_window"),
                    F.when(F.col("_window.n") >= 2, F.sqrt("_window.variance")).alias("volatility")))


def volume_jumps(history: DataFrame, factor: int = 10) -> DataFrame:
    """24-hour volumes more than ``factor`` times as large or small as the
    pair's reading before; a change from or to 0 always counts."""
    rows = with_previous_price(history.where("volume_24h IS NOT NULL"), value="volume_24h")
    now, before = F.abs("volume_24h"), F.abs("volume_24h_previous")
    return (rows.where(F.greatest(now, before) > factor * F.least(now, before)).where("volume_24h_previous IS NOT NULL")
            .select("pair", "extracted_at", F.col("volume_24h_previous").alias("previous_volume_24h"), "volume_24h"))


def hourly_restatements(history: DataFrame, delay_minutes: int = 15) -> DataFrame:
    """Hours whose figures changed after they were published, ``delay_minutes``
    after the hour's end: number and average of the prices known then and now.
    ``known_at`` is the instant from which a row of ``history`` was known."""
    hour = F.date_trunc("hour", "extracted_at")
    in_time = F.unix_micros("known_at") <= F.unix_micros(hour) + (60 + delay_minutes) * 60_000_000
    average = lambda total, n: F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))
    return (history.groupBy("pair", hour.alias("hour_start"))
            .agg(F.count_if(in_time).alias("published_quotes"), F.count("*").alias("quotes"),
                 F.sum(F.when(in_time, F.col("price"))).alias("_then"), F.sum("price").alias("_now"))
            .where(F.col("published_quotes") < F.col("quotes"))
            .select("pair", "hour_start", "published_quotes", "quotes",
                    average("_then", "published_quotes").alias("published_avg_price"),
                    average("_now", "quotes").alias("avg_price")))


def hourly_prices(history: DataFrame) -> DataFrame:
    """Count, exact-sum average (as double), min and max price per pair and
    UTC hour of extraction."""
    return (history.groupBy("pair", F.date_trunc("hour", "extracted_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.sum("price").alias("_sum"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .select("pair", "hour_start", "quotes",
                    (F.col("_sum").cast("double") / F.col("quotes")).alias("avg_price"),
                    "min_price", "max_price"))


def ohlc_bars(history: DataFrame) -> DataFrame:
    """Open, high, low, close and count per pair and UTC hour."""
    order = F.struct("extracted_at", "load_seq")
    return (history.groupBy("pair", F.date_trunc("hour", "extracted_at").alias("hour_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("quotes")))


def daily_median(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per pair and UTC day; the sketch merges
    across tasks, so a busy pair never lands in one task."""
    return (history.groupBy("pair", F.to_date("extracted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.percentile_approx(F.col("price").cast("double"), 0.5, accuracy)
                 .alias("median_price")))


def retry_duplicates(history: DataFrame) -> DataFrame:
    """Groups of rows equal in pair, extracted_at, price and volume_24h
    (nulls equal) that hold more than one row."""
    return (history.groupBy("pair", "extracted_at", "price", "volume_24h")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("load_seq").alias("first_load_seq"),
                 F.max("load_seq").alias("last_load_seq"))
            .where(F.col("copies") > 1))


def volatility_peaks(series: DataFrame, k: int = 3) -> DataFrame:
    """The k largest absolute point-to-point changes of each pair."""
    w = Window.partitionBy("pair").orderBy(F.abs("pct_change").desc(),
                                           F.col("extracted_at").desc(), F.col("load_seq").desc())
    return (series.where(F.col("pct_change").isNotNull())
            .withColumn("peak_rank", F.row_number().over(w))
            .where(F.col("peak_rank") <= k)
            .select("pair", "peak_rank", "load_seq", "extracted_at", "pct_change"))


def top_movers(changes: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs with the largest absolute latest change, ties by pair.

    A global top-k: each task keeps its own k best and the driver merges
    at most k rows per task.
    """
    top = (changes.where(F.col("pct_change").isNotNull())
           .orderBy(F.abs("pct_change").desc(), F.col("pair").asc())
           .limit(k))
    w = Window.orderBy(F.abs("pct_change").desc(), F.col("pair").asc())
    return top.select(F.row_number().over(w).alias("move_rank"), "pair", "pct_change")
