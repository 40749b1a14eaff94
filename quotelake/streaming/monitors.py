"""Streaming monitors over the landing stream.

Every monitor works per micro-batch in ``foreachBatch``: it deduplicates the
batch's rows, computes the batch's partial result, and writes it as that
epoch's output.  The monitor's table is the merge of all epochs, which keeps
late quotes forever and never rewrites old results.

A landing listed twice may come in two micro-batches, if these share a
delivery window.  Monitors that count landings remember which they have seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.functions import times
from quotelake.operators import conform, silver
from quotelake.operators.load import last_arrival, upsert
from quotelake.schemas import CURRENT, LANDINGS, column_names
from quotelake.sources import epoch_log, silver_store
from quotelake.sources.workspace import Workspace


def loadable(batch: DataFrame, window_origin: str, window_minutes: int) -> DataFrame:
    """Loadable quotes of one micro-batch, stamped with their window's end."""
    end = times.window_end(F.col("batch_id"), window_origin, window_minutes)
    return conform.loadable(silver.with_arrival(batch), end)


def first_seen(batch: DataFrame, root: str, epoch_id: int) -> DataFrame:
    """The distinct landings of a micro-batch that no earlier one held.  The
    landings of every micro-batch are kept beside the monitor's output; only
    the delivery windows of this one are looked up.

    The landings themselves are shuffled once, by the columns that serve both
    removing repeats and the lookup."""
    landed = silver.with_landing_id(batch.select(*column_names(LANDINGS)))
    rows = landed.repartition("batch_id", "landing_id").distinct()
    memory = f"{root.rstrip('/')}-seen"
    epoch_log.write_epoch(landed.select("batch_id", "landing_id").sort("batch_id"), memory, epoch_id)
    seen = epoch_log.read_epochs(batch.sparkSession, memory, _struct("batch_id long, landing_id long"))
    ends = seen.where(F.col("epoch") == epoch_id).agg(F.min("batch_id"), F.max("batch_id")).first()
    earlier = seen.where((F.col("epoch") < epoch_id) & F.col("batch_id").between(*ends))
    return rows.join(earlier, ["batch_id", "landing_id"], "left_anti").drop("landing_id")


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass
class HourlyPrices:
    """Count, exact sum, min and max price per pair and UTC hour."""
    spark: SparkSession
    root: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = conform.loadable(silver.accepted(silver.decode(first_seen(batch, self.root, epoch_id))))
        part = (rows.groupBy("pair", F.date_trunc("hour", "extracted_at").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("quotes"), F.sum("price").alias("total"),
                     F.min("price").alias("min_price"), F.max("price").alias("max_price")))
        epoch_log.write_epoch(part, self.root, epoch_id)

    def table(self) -> DataFrame:
        schema = ("pair string, hour_start timestamp, quotes long, total decimal(30,8), "
                  "min_price decimal(20,8), max_price decimal(20,8)")
        parts = epoch_log.read_epochs(self.spark, self.root, _struct(schema))
        return (parts.groupBy("pair", "hour_start")
                .agg(F.sum("quotes").alias("quotes"), F.sum("total").alias("total"),
                     F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
                .select("pair", "hour_start", "quotes",
                        (F.col("total").cast("double") / F.col("quotes")).alias("avg_price"),
                        "min_price", "max_price"))


@dataclass
class Freshness:
    """When each pair last delivered a loadable quote."""
    spark: SparkSession
    root: str
    window_origin: str
    window_minutes: int

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = loadable(batch, self.window_origin, self.window_minutes)
        part = rows.groupBy("pair").agg(F.max("extracted_at").alias("last_extracted_at"),
                                        F.max("landed_at").alias("last_landed_at"))
        epoch_log.write_epoch(part, self.root, epoch_id)

    def table(self, as_of) -> DataFrame:
        schema = "pair string, last_extracted_at timestamp, last_landed_at timestamp"
        parts = epoch_log.read_epochs(self.spark, self.root, _struct(schema))
        return (parts.groupBy("pair")
                .agg(F.max("last_extracted_at").alias("last_extracted_at"),
                     F.max("last_landed_at").alias("last_landed_at"))
                .withColumn("minutes_stale",
                            times.minutes_between(conform.instant(as_of), F.col("last_landed_at"))))


@dataclass
class CurrentQuotes:
    """Live current quotes: each micro-batch's last arrival per pair,
    merged over epochs by arrival order on top of a base snapshot."""
    spark: SparkSession
    root: str
    window_origin: str
    window_minutes: int

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = loadable(batch, self.window_origin, self.window_minutes)
        fields = column_names(CURRENT) + silver.ARRIVAL
        part = last_arrival(rows, fields)
        epoch_log.write_epoch(part.select(*fields), self.root, epoch_id)

    def table(self, base: DataFrame) -> DataFrame:
        schema = ("pair string, price decimal(20,8), bid decimal(20,8), ask decimal(20,8), "
                  "volume_24h decimal(20,8), exchange_time timestamp, updated_at timestamp, "
                  "batch_id long, landed_at timestamp, object_key string, arrival_tie int")
        parts = epoch_log.read_epochs(self.spark, self.root, _struct(schema))
        latest = last_arrival(parts, column_names(CURRENT))
        return upsert(base, latest, column_names(CURRENT))


@dataclass
class Rejects:
    """Refused landings routed to a quarantine sink as they arrive."""
    spark: SparkSession
    root: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        refused = silver.refused(silver.decode(first_seen(batch, self.root, epoch_id)))
        epoch_log.write_epoch(refused, self.root, epoch_id)

    def table(self) -> DataFrame:
        schema = "object_key string, batch_id long, pair string, landed_at timestamp, reason string"
        return epoch_log.read_epochs(self.spark, self.root, _struct(schema)).drop("epoch")


@dataclass
class SilverStream:
    """Newly landed documents normalized into the Silver zone; landings
    already written are skipped, so a redone micro-batch adds nothing."""
    spark: SparkSession
    root: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        decoded = silver.decode(silver.with_landing_id(silver.distinct_landings(batch)))
        # decoded once: the Silver files, the quarantine and the list of taken landings all read it
        staged = Workspace(self.spark, f"{self.root.rstrip('/')}-staged").persist(
            decoded.select(*silver.quote_columns(F.col("doc")), *silver.LINEAGE, "run_id", "landing_id", "reason"),
            f"epoch-{epoch_id}")
        refused = staged.where(F.col("reason").isNotNull()).select(
            "object_key", "batch_id", "pair", F.lit("silver").alias("stage"), "reason", "landed_at", "landing_id")
        silver_store.write(self.spark, self.root, staged.where(F.col("reason").isNull()), refused)

    def table(self) -> DataFrame:
        return silver_store.scan(self.spark, self.root)


def start(stream: DataFrame, monitor, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a monitor over a landing stream with its own checkpoint."""
    return _start(stream, monitor, checkpoint, available_now)


def _struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
