"""Dashboard and monitoring queries over the Gold snapshots: current quotes
and percent change, one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import amounts, change, times
from quotelake.operators.conform import PAIR_MAX_CHARS, instant
from quotelake.plans.params import SNAPSHOT_AS_OF
from quotelake.session import use_utc
from quotelake.sources import tables

STALE_AFTER_MINUTES = 60


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price, bid, ask and update time of every pair, by pair."""
    use_utc(spark)
    return (tables.current_base(spark, tables_dir)
            .select("pair", "price", "bid", "ask", "updated_at").orderBy("pair"))


def volume_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest 24-hour volume per pair with its rank, largest first.

    ``volume_24h`` is already a 24-hour figure and is never summed.  The
    ranking window is global, which is fine for a table with one row per
    pair: its size is bounded by the number of listed pairs.
    """
    use_utc(spark)
    cur = tables.current_base(spark, tables_dir)
    w = Window.orderBy(F.col("volume_24h").desc())
    ranked = cur.select("pair", "volume_24h",
                        F.when(F.col("volume_24h").isNotNull(), F.rank().over(w))
                        .cast("int").alias("volume_rank"))
    return ranked.orderBy(F.col("volume_rank").asc_nulls_last(), "pair")


def freshness(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Minutes since each pair's current quote was updated, as of ``as_of``."""
    use_utc(spark)
    cur = tables.current_base(spark, tables_dir)
    return cur.select("pair", "updated_at",
                      times.minutes_between(instant(as_of), F.col("updated_at"))
                      .alias("minutes_since_update"))


def stale_pairs(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF,
                threshold_minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """Tracked pairs with no current quote, or one older than the threshold."""
    use_utc(spark)
    tracked = tables.pairs(spark, tables_dir).where(F.col("tracked")).select("pair")
    cur = tables.current_base(spark, tables_dir).select("pair", "updated_at")
    minutes = times.minutes_between(instant(as_of), F.col("updated_at"))
    return (tracked.join(cur, "pair", "left")
            .select("pair", "updated_at", minutes.alias("minutes_since_update"))
            .where(F.col("updated_at").isNull()
                   | (F.col("minutes_since_update") > threshold_minutes)))


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored change of each pair recomputed exactly from its stored
    current and previous prices."""
    use_utc(spark)
    chg = tables.change_base(spark, tables_dir)
    return chg.select("pair", change.pct_change_wide(F.col("price_current"),
                                                      F.col("price_previous"))
                      .alias("pct_recomputed"))


def _amount_overflow(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.abs(F.col(c)) >= F.lit(amounts.GOLD_LIMIT), F.lit(False))
    return cond


def _any_null(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def gold_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One violation count per (table, rule), zero counts included."""
    use_utc(spark)
    hist = tables.history_base(spark, tables_dir)
    cur = tables.current_base(spark, tables_dir)
    chg = tables.change_base(spark, tables_dir)
    too_long = F.length("pair") > PAIR_MAX_CHARS

    h = hist.agg(
        _count_if(_any_null("load_seq", "pair", "price", "extracted_at", "inserted_at"))
        .alias("null_required"),
        _count_if(too_long).alias("pair_too_long"),
        _count_if(_amount_overflow("price", "volume_24h")).alias("amount_overflow"),
        (F.count("load_seq") - F.count_distinct("load_seq")).alias("duplicate_load_seq"))
    c = cur.agg(
        _count_if(_any_null("pair", "price", "updated_at")).alias("null_required"),
        _count_if(too_long).alias("pair_too_long"),
        _count_if(_amount_overflow("price", "bid", "ask", "volume_24h")).alias("amount_overflow"),
        (F.count("pair") - F.count_distinct("pair")).alias("duplicate_key"))
    recomputed = change.pct_change_wide(F.col("price_current"), F.col("price_previous"))
    k = chg.agg(
        _count_if(_any_null("pair", "calculated_at")).alias("null_required"),
        _count_if(too_long).alias("pair_too_long"),
        _count_if(_amount_overflow("price_current", "price_previous")).alias("amount_overflow"),
        (F.count("pair") - F.count_distinct("pair")).alias("duplicate_key"),
        _count_if(F.col("pct_change").isNotNull()
                  & ~F.coalesce(F.col("pct_change") == recomputed, F.lit(False)))
        .alias("pct_mismatch"),
        _count_if(F.col("pct_change").isNull() & F.col("price_previous").isNotNull()
                  & (F.col("price_previous") != 0) & F.col("price_current").isNotNull())
        .alias("null_pct_nonzero_previous"))

    def unpivot(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.coalesce(F.col(r).cast("long"), F.lit(0)).alias("violations"))
            for r in rules])).alias("v")).select("v.*")

    return (unpivot(h, "quote_history_base",
                    ["null_required", "pair_too_long", "amount_overflow", "duplicate_load_seq"])
            .unionByName(unpivot(c, "current_quotes_base",
                                 ["null_required", "pair_too_long", "amount_overflow",
                                  "duplicate_key"]))
            .unionByName(unpivot(k, "price_change_base",
                                 ["null_required", "pair_too_long", "amount_overflow",
                                  "duplicate_key", "pct_mismatch",
                                  "null_pct_nonzero_previous"])))
