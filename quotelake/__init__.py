"""Quote lake: a Spark pipeline for exchange ticker quotes.

Raw ticker documents land in a Bronze zone, are validated and normalized into
Silver Parquet, and are loaded into three Gold tables (price history, current
quote per pair, latest percent change per pair).  Dashboards and monitoring
reports read Gold and the landing tables.  Every stage is a DataFrame
transformation, so the same code runs as a batch job or inside a Structured
Streaming micro-batch.
"""

__all__ = ["session", "schemas"]
