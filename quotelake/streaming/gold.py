"""Maintaining Gold from the landing stream, one load per delivery window.

Every window of a micro-batch is applied as its own load, in window order:
history gains its loadable quotes, each touched pair's current quote becomes
its last arrival with ``updated_at`` = the end of that window, and its change
row is recomputed with ``calculated_at`` = the end of the window.  A window
whose change overflows for a pair is quarantined for that pair.  The state
carried between micro-batches is the Gold store itself (its small per-pair
``top_two`` table, the current and change snapshots) and the stream
checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import change, times
from quotelake.operators import conform, sequence, silver
from quotelake.operators import history as hist
from quotelake.operators.load import CHANGE_OVERFLOW, last_arrival, sequence as number_rows
from quotelake.operators.load import upsert
from quotelake.schemas import CHANGE, CURRENT, HISTORY, QUARANTINE, column_names
from quotelake.sources.gold_store import TOP_TWO, GoldStore
from quotelake.sources.workspace import Workspace


@dataclass
class WindowedGoldLoader:
    """``foreachBatch`` function applying each delivery window as a load."""
    store: GoldStore
    work: Workspace
    window_origin: str
    window_minutes: int

    def window_end(self, col: str = "batch_id"):
        return times.window_end(F.col(col), self.window_origin, self.window_minutes)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.apply(batch, f"epoch-{epoch_id}")

    def apply(self, landings: DataFrame, tag: str) -> int | None:
        """Load those of ``landings`` not committed yet; returns the
        committed version, None when there was nothing to load."""
        fresh = self.store.not_loaded(silver.with_landing_id(silver.ranked_landings(landings)))
        conformed = conform.conform(silver.accepted(silver.decode(fresh), ("arrival_tie", "landing_id")))
        staged = self.work.persist(conformed.withColumn("updated_at", self.window_end()),
                                   f"{tag}/conformed")
        if staged.isEmpty():
            return None
        refused = (staged.where(F.col("gold_reason").isNotNull())
                   .select("object_key", "batch_id", "pair", F.lit("gold").alias("stage"),
                           F.col("gold_reason").alias("reason"), "landed_at"))
        rows = staged.where(F.col("gold_reason").isNull()).drop("gold_reason", "trade_id")

        replayed = self.work.persist(
            sequence.replay(sequence.state_candidates(self.store.top_two()),
                            sequence.window_candidates(rows)), f"{tag}/replay")
        decisions = replayed.where(F.col("kind") == "decision").select("pair", "batch_id", "accepted")
        ok = rows.join(decisions.where("accepted"), ["pair", "batch_id"], "left_semi")
        blocked = (rows.join(decisions.where(~F.col("accepted")), ["pair", "batch_id"], "left_semi")
                   .select("object_key", "batch_id", "pair", F.lit("change").alias("stage"),
                           F.lit(CHANGE_OVERFLOW).alias("reason"), "landed_at"))

        after = self.store.max_seq()
        seq = self.work.persist(number_rows(ok, after, self.window_end()), f"{tag}/sequenced")
        top_seq = seq.agg(F.max("load_seq")).first()[0]

        cur_fields = column_names(CURRENT)[:-1] + ["batch_id"]
        current_updates = (last_arrival(seq, cur_fields)
                           .withColumn("updated_at", self.window_end()))
        latest = (replayed.where(F.col("kind") == "change")
                  .groupBy("pair").agg(F.max_by(F.struct("price", "price_previous", "batch_id"),
                                                "batch_id").alias("c"))
                  .select("pair", F.col("c.price").alias("price_current"),
                          F.col("c.price_previous").alias("price_previous"),
                          F.col("c.batch_id").alias("batch_id")))
        change_updates = latest.select(
            "pair", "price_current", "price_previous",
            change.pct_change(F.col("price_current"), F.col("price_previous")).alias("pct_change"),
            self.window_end().alias("calculated_at"))

        tops = replayed.where(F.col("kind") == "top")
        old_top = tops.where(F.col("tier") == 0).select(
            "pair", F.col("k1").alias("load_seq"), "price",
            F.timestamp_micros("ext").alias("extracted_at"))
        keys = seq.select("load_seq", F.col("batch_id").alias("k1"),
                          F.unix_micros("landed_at").alias("k2"), F.col("object_key").alias("k3"),
                          F.col("arrival_tie").cast("long").alias("k4"))
        new_top = (tops.where(F.col("tier") == 1).join(keys, ["k1", "k2", "k3", "k4"])
                   .select("pair", "load_seq", "price",
                           F.timestamp_micros("ext").alias("extracted_at")))
        top_updates = old_top.unionByName(new_top)

        return self.store.commit(
            appended=seq.select(*column_names(HISTORY)),
            quarantined=refused.unionByName(blocked).select(*column_names(QUARANTINE)),
            current=upsert(self.store.current(), current_updates, column_names(CURRENT)),
            change=upsert(self.store.change(), change_updates, column_names(CHANGE)),
            top_two=upsert(self.store.top_two(), top_updates, column_names(TOP_TWO)),
            windows=staged.select("batch_id", "landing_id"),
            max_seq=after if top_seq is None else int(top_seq))


def start_gold_stream(spark: SparkSession, landings: DataFrame, store: GoldStore, work: Workspace,
                      checkpoint: str, window_origin: str, window_minutes: int,
                      available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``store`` from a landing stream."""
    loader = WindowedGoldLoader(store, work, window_origin, window_minutes)
    writer = landings.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{window_minutes} minutes")
    return writer.start()
