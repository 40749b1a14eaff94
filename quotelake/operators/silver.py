"""Bronze to Silver: validating and normalizing landed ticker documents.

A landing is the row of the landing table that delivered one raw document.
Rows identical in every column are one landing listed twice and count once;
the same object delivered again in a later window is a separate landing.

A landing is refused when its payload is not exactly one JSON object
(``malformed``) or when one of ``price``, ``bid``, ``ask``, ``volume`` is
present but not a valid amount (``bad_price`` ... ``bad_volume``); the first
failing check names the reason.  Accepted landings become one Silver quote
each: the landing's own ``pair`` (the payload's ``pair`` is ignored), the
four amounts as doubles with 0.0 for an absent key, the integer ``trade_id``
and the time texts kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import amounts, payload as pl
from quotelake.functions.once import with_columns_once
from quotelake.schemas import AMOUNT_FIELDS, column_names, LANDINGS, SILVER_QUOTE

MALFORMED = "malformed"
LINEAGE = ["object_key", "batch_id", "landed_at", "year", "month", "day"]
SILVER_COLUMNS = column_names(SILVER_QUOTE) + LINEAGE
ARRIVAL = ["batch_id", "landed_at", "object_key", "arrival_tie"]
"""Arrival order of landings: delivery window, then arrival time, object key,
then payload text; ``arrival_tie`` stands for the text (see ``ranked``)."""
ARRIVAL_KEY = ["batch_id", "landed_at", "object_key"]


def distinct_landings(landings: DataFrame) -> DataFrame:
    """One row per landing: rows identical in every column collapse."""
    return landings.select(*column_names(LANDINGS)).distinct()


def ranked_landings(landings: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Distinct landings with ``arrival_tie``: the rank of the payload text
    among landings sharing window, arrival time and object key.

    The rows are shuffled once, by those three columns: that partitioning
    already satisfies the deduplication and the ranking, and the keys are
    nearly unique, so no partition is skewed.  Later ordering by arrival
    carries a small integer instead of the payload text.

    With ``in_ranges``, each partition holds a range of arrivals and a later
    partition later ones, so that ``load.sequence`` can number the rows without
    a second shuffle.
    """
    rows = landings.select(*column_names(LANDINGS))
    rows = (rows.repartitionByRange(*ARRIVAL_KEY) if in_ranges else rows.repartition(*ARRIVAL_KEY)).distinct()
    w = Window.partitionBy(*ARRIVAL_KEY).orderBy("payload")
    return rows.withColumn("arrival_tie", F.row_number().over(w))


def numbered_landings(landings: DataFrame) -> DataFrame:
    """Distinct landings with ``arrival_tie`` and ``arrival_number``, which is
    unique and rises in arrival order: the number of the range of arrivals, then
    the position in it (the lower 33 bits)."""
    rows = ranked_landings(landings, in_ranges=True).sortWithinPartitions(*ARRIVAL_KEY, "payload")
    return rows.withColumn("arrival_number", F.monotonically_increasing_id())


def with_landing_id(landings: DataFrame) -> DataFrame:
    """Adds ``landing_id``, a hash of all columns of the landing.  Within one
    delivery window it tells whether a landing was loaded before."""
    return landings.withColumn("landing_id", F.xxhash64(*column_names(LANDINGS)))


def _amount_column(name: str) -> str:
    return "volume_24h" if name == "volume" else name


def decode(landings: DataFrame) -> DataFrame:
    """Adds ``doc`` (the decoded top-level map, NULL unless one JSON object),
    per amount key ``has_<key>`` and ``num_<key>`` (its valid double), and
    ``reason`` (NULL when Silver accepts the landing).

    The payload is decoded once per row, and the amounts are evaluated once,
    even when later filters test ``reason``.  Each amount's text becomes a number
    in a step of its own: an expression that uses a converted number twice would
    convert it twice.
    """
    doc = F.col("doc")
    df = landings.withColumn("doc", pl.decode(F.col("payload"))).withColumns(
        {f"_{field}": amounts.shaped_double(doc.getItem(field)) for field in AMOUNT_FIELDS})
    parsed = {}
    for field in AMOUNT_FIELDS:
        parsed[f"has_{field}"] = pl.has_key(doc, field)
        parsed[f"num_{field}"] = amounts.finite(F.col(f"_{field}"))
    df = with_columns_once(df, parsed).drop(*[f"_{field}" for field in AMOUNT_FIELDS])
    reason: Column = F.when(doc.isNull(), F.lit(MALFORMED))
    for field in AMOUNT_FIELDS:
        bad = F.col(f"has_{field}") & F.col(f"num_{field}").isNull()
        reason = reason.when(bad, F.lit(f"bad_{field}"))
    return df.withColumn("reason", reason)


def quote_columns(doc: Column) -> list[Column]:
    """The eight Silver quote columns of an accepted, decoded landing."""
    cols = [F.col("pair")]
    for field in AMOUNT_FIELDS:
        cols.append(F.when(F.col(f"has_{field}"), F.col(f"num_{field}")).otherwise(F.lit(0.0))
                    .alias(_amount_column(field)))
    cols += [
        doc.getItem("trade_id").try_cast("bigint").alias("trade_id"),
        doc.getItem("time").alias("exchange_time"),
        doc.getItem("extracted_at").alias("extracted_at"),
    ]
    return cols


def accepted(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver quotes with lineage (object key, window, arrival, date parts),
    plus the ``keep`` columns (such as ``arrival_tie`` or ``payload``)."""
    extra = [F.col(c) for c in keep]
    return (decoded.where(F.col("reason").isNull())
            .select(*quote_columns(F.col("doc")), *[F.col(c) for c in LINEAGE], *extra))


def refused(decoded: DataFrame) -> DataFrame:
    """Refused landings with their first failing reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("object_key", "batch_id", "pair", "landed_at", "reason"))


def normalize(landings: DataFrame) -> DataFrame:
    """Silver quotes (eight columns) of the distinct valid landings."""
    return accepted(decode(distinct_landings(landings))).select(*column_names(SILVER_QUOTE))


def with_lineage(landings: DataFrame) -> DataFrame:
    """Silver quotes plus lineage columns of the distinct valid landings."""
    return accepted(decode(distinct_landings(landings)))


def with_arrival(landings: DataFrame, *keep: str, in_ranges: bool = False) -> DataFrame:
    """Silver quotes with lineage, the arrival-order columns and the decoded
    landing's columns to ``keep``; for ``in_ranges`` see ``ranked_landings``."""
    return accepted(decode(ranked_landings(landings, in_ranges)), ("arrival_tie", *keep))


def amount_states(decoded: DataFrame) -> DataFrame:
    """Per object landing and amount key: absent, valid or invalid, and the
    double Silver would keep."""
    doc = F.col("doc")
    entries = []
    for f in AMOUNT_FIELDS:
        has, num = F.col(f"has_{f}"), F.col(f"num_{f}")
        value = F.when(~has, F.lit(0.0)).otherwise(num)
        entries.append(F.struct(F.lit(f).alias("field"), amounts.state(has, num).alias("state"),
                                value.alias("value")))
    return (decoded.where(doc.isNotNull())
            .select("object_key", "batch_id", "payload", F.explode(F.array(*entries)).alias("e"))
            .select("object_key", "batch_id", "payload", "e.field", "e.state", "e.value"))


def fields_as_text(decoded: DataFrame) -> DataFrame:
    """Each landing's top-level fields as text, with object shape and key
    count."""
    doc, outline = F.col("doc"), F.col("outline")
    decoded = with_columns_once(decoded, {"outline": pl.outline(F.col("payload"))})
    is_obj = doc.isNotNull()
    texts = [F.when(is_obj, pl.key_text(doc, outline, k)).alias(f"{k}_text")
             for k in ("trade_id", "price", "time", "pair", "extracted_at")]
    return decoded.select("object_key", "batch_id", "payload", is_obj.alias("is_object"),
                          F.when(is_obj, F.size(doc)).cast("int").alias("key_count"), *texts)
