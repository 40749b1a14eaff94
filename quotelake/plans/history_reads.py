"""Dashboard and analysis queries over the Gold price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import currency
from quotelake.operators import history as hist
from quotelake.session import use_utc
from quotelake.sources import tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.history_base(spark, tables_dir)


def last_two_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest history rows of every pair (rn 1 newest, rn 2 next)."""
    top = hist.last_two(_history(spark, tables_dir))
    return top.select("pair", F.col("rn").cast("int"), "load_seq", "price", "extracted_at")


def newest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest history row of every pair."""
    return hist.newest(_history(spark, tables_dir)).select("pair", "load_seq", "price",
                                                             "extracted_at")


def previous_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second-newest history row of every pair that has two or more."""
    return hist.previous(_history(spark, tables_dir)).select("pair", "load_seq", "price",
                                                               "extracted_at")


def current_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's newest and second-newest price and their instants, on one
    row; pairs with a single row give none."""
    return hist.current_previous(_history(spark, tables_dir))


def latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent percent change of every pair (the dashboard's change
    cards), exact to 4 places; a change too large to store gives no row."""
    return hist.latest_change(_history(spark, tables_dir))


def pct_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-to-point percent change over each pair's whole history."""
    return hist.pct_change_series(_history(spark, tables_dir))


def hourly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, minimum and maximum price per pair and UTC hour."""
    return hist.hourly_prices(_history(spark, tables_dir))


def ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open/high/low/close bars per pair."""
    return hist.ohlc_bars(_history(spark, tables_dir)).select(
        "pair", "hour_start", "open", "high", "low", "close", "quotes")


def price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median price per pair."""
    return hist.daily_median(_history(spark, tables_dir))


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that a retried load appended more than once."""
    return hist.retry_duplicates(_history(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairs with the largest latest percent change in magnitude."""
    return hist.top_movers(hist.latest_change(_history(spark, tables_dir)))


def volatility_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the three largest point-to-point moves."""
    return hist.volatility_peaks(hist.pct_change_series(_history(spark, tables_dir)))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history row, the spread of its pair's changes over the trailing
    24 hours."""
    return hist.rolling_volatility(hist.pct_change_series(_history(spark, tables_dir)))


def price_history(spark: SparkSession, tables_dir: str, quote_asset: str = "USDQ") -> DataFrame:
    """History of the pairs quoted in ``quote_asset``, for the line chart."""
    chosen = (tables.pairs(spark, tables_dir).where(F.col("quote_asset") == quote_asset)
              .select("pair"))
    return (_history(spark, tables_dir).join(chosen, "pair", "left_semi")
            .select("pair", "extracted_at", "price", "load_seq")
            .orderBy("pair", "extracted_at", "load_seq"))


def common_currency_prices(spark: SparkSession, tables_dir: str, target: str = "USDZ") -> DataFrame:
    """Every stored price and 24-hour volume in one currency, by the newest
    exchange rate known at the quote's instant."""
    return currency.valued_in(_history(spark, tables_dir), target)
