"""Publishing Gold to an external SQL warehouse over JDBC.

History is appended; the two snapshots (current quotes, percent change) are
replaced with ``truncate`` so the target tables keep their definitions and
grants.  Spark writes from many tasks in parallel; the three writes are not
one transaction, and the history append is at-least-once if a write is
retried, so run it from a committed Gold version and record which version
was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TABLES = {"history": "gold_quote_history", "current": "gold_current_quotes",
          "change": "gold_price_change"}


def export_gold(history_appended: DataFrame, current: DataFrame, change: DataFrame, url: str,
                properties: dict[str, str], tables: dict[str, str] | None = None,
                partitions: int = 8) -> None:
    """Append new history rows and replace both snapshots at ``url``."""
    names = {**TABLES, **(tables or {})}
    (history_appended.repartition(partitions).write.mode("append")
     .jdbc(url, names["history"], properties=properties))
    for key, df in (("current", current), ("change", change)):
        (df.coalesce(partitions).write.mode("overwrite").option("truncate", "true")
         .jdbc(url, names[key], properties=properties))
