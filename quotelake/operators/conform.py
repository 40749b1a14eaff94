"""Silver to Gold records: exact decimals, parsed instants and constraints.

Each Silver amount becomes DECIMAL(20,8) through its shortest decimal text,
rounded half away from zero.  Time texts become instants (see
``functions.times``).  A Silver quote is refused by Gold, first failing rule
wins, when its pair is longer than 20 characters (``pair_too_long``), an
amount reaches 10^12 (``amount_overflow``), its extraction instant is missing
or unreadable (``bad_extracted_at``), or its exchange time is present but
unreadable (``bad_exchange_time``).  The other quotes are *loadable*.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import amounts, times
from quotelake.functions.once import with_columns_once

PAIR_MAX_CHARS = 20
AMOUNTS = ("price", "bid", "ask", "volume_24h")
GOLD_FIELDS = ["pair", "price", "bid", "ask", "volume_24h", "exchange_time", "extracted_at"]


def instant(value: dt.datetime | str | Column) -> Column:
    """A load time given as a ``datetime``, ISO text or column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def conform(silver: DataFrame) -> DataFrame:
    """Silver rows with ``gold_reason`` and the typed Gold columns.

    Amount columns are replaced by their decimals and the two time texts by
    instants; lineage and other carried columns stay.  Each value is
    computed once per row, even when later filters test ``gold_reason``.
    """
    typed = {f"_g_{a}": amounts.gold_decimal(F.col(a)) for a in AMOUNTS}
    typed["_g_exchange_time"] = times.parse_instant(F.col("exchange_time"))
    typed["_g_extracted_at"] = times.parse_instant(F.col("extracted_at"))
    df = with_columns_once(silver, typed)
    overflow = None
    for a in AMOUNTS:
        bad = F.col(f"_g_{a}").isNull() & F.col(a).isNotNull()
        overflow = bad if overflow is None else overflow | bad
    reason = (F.when(F.length("pair") > PAIR_MAX_CHARS, F.lit("pair_too_long"))
              .when(overflow, F.lit("amount_overflow"))
              .when(F.col("_g_extracted_at").isNull(), F.lit("bad_extracted_at"))
              .when(F.col("exchange_time").isNotNull() & F.col("_g_exchange_time").isNull(),
                    F.lit("bad_exchange_time")))
    names = list(typed)
    return (df.withColumn("gold_reason", reason)
            .withColumns({n[3:]: F.col(n) for n in names}).drop(*names))


def loadable(silver: DataFrame, loaded_at=None) -> DataFrame:
    """Loadable quotes as Gold records, without ``trade_id``.

    ``loaded_at`` stamps ``updated_at``; it defaults to the current time.
    """
    stamp = F.current_timestamp() if loaded_at is None else instant(loaded_at)
    return (conform(silver).where(F.col("gold_reason").isNull())
            .drop("gold_reason", "trade_id")
            .withColumn("updated_at", stamp))


def refused(silver: DataFrame) -> DataFrame:
    """Silver quotes that Gold refuses, with the rule they break."""
    return (conform(silver).withColumnRenamed("gold_reason", "reason")
            .where(F.col("reason").isNotNull()))
