"""Table schemas of every zone, as explicit ``StructType``s.

Reading with a declared schema avoids inference (which would, for example,
turn the month ``03`` into an integer) and keeps types stable when a file
holds only nulls in some column.
"""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(20, 8)
PCT = T.DecimalType(10, 4)
PCT_WIDE = T.DecimalType(20, 4)

AMOUNT_FIELDS = ("price", "bid", "ask", "volume")
"""Payload keys holding amounts, in the order refusals are reported."""

TRACKED_PAIRS = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
])

EXTRACTION_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scheduled_for", T.TimestampType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

LANDINGS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

HISTORY = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("price", AMOUNT),
    T.StructField("volume_24h", AMOUNT),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
])

CURRENT = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("price", AMOUNT),
    T.StructField("bid", AMOUNT),
    T.StructField("ask", AMOUNT),
    T.StructField("volume_24h", AMOUNT),
    T.StructField("exchange_time", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CHANGE = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("price_current", AMOUNT),
    T.StructField("price_previous", AMOUNT),
    T.StructField("pct_change", PCT),
    T.StructField("calculated_at", T.TimestampType()),
])

SILVER_QUOTE = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("exchange_time", T.StringType()),
    T.StructField("extracted_at", T.StringType()),
])

SILVER = T.StructType(SILVER_QUOTE.fields + [
    T.StructField("object_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

SILVER_STORED = T.StructType(SILVER.fields + [T.StructField("run_id", T.LongType())])
"""Silver as stored: each quote also names the extraction attempt it came from."""

BRONZE = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("payload", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TABLES = {
    "tracked_pairs": TRACKED_PAIRS,
    "extraction_runs": EXTRACTION_RUNS,
    "ticker_landings": LANDINGS,
    "quote_history_base": HISTORY,
    "current_quotes_base": CURRENT,
    "price_change_base": CHANGE,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
