"""Queries over the landing tables: decoding, validation, conformance,
coverage and arrival monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import amounts, change, paths, payload as pl, times
from quotelake.functions.once import with_columns_once
from quotelake.operators import arrival, conform, correlation, coverage, silver
from quotelake.operators import history as hist
from quotelake.operators import sequence as window_replay
from quotelake.operators.load import last_arrival, max_load_seq, sequence
from quotelake.plans import params
from quotelake.session import use_utc
from quotelake.sources import tables
from quotelake.sources.workspace import Workspace


def _landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.landings(spark, tables_dir)


def decoded_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.decode(silver.distinct_landings(_landings(spark, tables_dir)))


def loadable_rows(spark: SparkSession, tables_dir: str, loaded_at=params.LOAD_TIME,
                  keep: tuple[str, ...] = (), in_ranges: bool = False) -> DataFrame:
    """Loadable quotes with arrival columns and the decoded landing's columns to
    ``keep``; for ``in_ranges`` see ``silver.ranked_landings``."""
    return conform.loadable(silver.with_arrival(_landings(spark, tables_dir), *keep, in_ranges=in_ranges), loaded_at)


def json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landing's top-level fields as text."""
    return silver.fields_as_text(decoded_landings(spark, tables_dir))


def numeric_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amount key of each object landing: absent, valid or invalid."""
    return silver.amount_states(decoded_landings(spark, tables_dir))


def silver_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-column Silver quote of every valid distinct landing."""
    return silver.normalize(_landings(spark, tables_dir))


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landing Silver refuses, with the first failing reason,
    written to a quarantine table in a fresh run folder and read back."""
    work = Workspace.create(spark, "payload_rejects")
    return work.persist(silver.refused(decoded_landings(spark, tables_dir)), "quarantine")


def pair_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes of the pairs currently tracked (exact match)."""
    tracked = tables.pairs(spark, tables_dir).where(F.col("tracked")).select("pair")
    return silver_normalize(spark, tables_dir).join(tracked, "pair", "left_semi")


def gold_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable quotes as typed Gold records stamped with the load time."""
    return loadable_rows(spark, tables_dir).select(
        "object_key", "batch_id", "landed_at", "pair", "price", "bid", "ask", "volume_24h",
        "exchange_time", "extracted_at", "updated_at")


def gold_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quotes Gold refuses, with the first rule they break."""
    rows = silver.with_lineage(_landings(spark, tables_dir))
    return conform.refused(rows).select("object_key", "batch_id", "pair", "reason")


def decimal_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Silver amount rounded to DECIMAL(20,8), flagged when it does not
    fit."""
    rows = silver.with_lineage(_landings(spark, tables_dir))
    entries = [F.struct(F.lit(a).alias("field"), F.col(a).alias("value_double"),
                        amounts.gold_decimal(F.col(a)).alias("value_decimal"),
                        amounts.fits_gold(F.col(a)).alias("fits"))
               for a in conform.AMOUNTS]
    return (rows.select("object_key", "batch_id", F.explode(F.array(*entries)).alias("e"))
            .select("object_key", "batch_id", "e.*"))


def audit_timestamps(spark: SparkSession, tables_dir: str,
                     loaded_at=params.LOAD_TIME) -> DataFrame:
    """Loadable quotes with their extraction, update, insertion and
    calculation instants; one load stamps one instant."""
    stamp = conform.instant(loaded_at)
    return loadable_rows(spark, tables_dir, loaded_at).select(
        "object_key", "batch_id", "extracted_at", stamp.alias("updated_at"),
        stamp.alias("inserted_at"), stamp.alias("calculated_at"))


def latest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the last loadable quote in arrival order: what repeated
    upserts leave behind."""
    fields = ["pair", "price", "bid", "ask", "volume_24h", "exchange_time", "extracted_at",
              "object_key", "batch_id"]
    return last_arrival(loadable_rows(spark, tables_dir), fields).select(*fields)


def history_records(spark: SparkSession, tables_dir: str,
                    loaded_at=params.LOAD_TIME) -> DataFrame:
    """History records of the loadable quotes with their delivery window."""
    after = max_load_seq(tables.history_base(spark, tables_dir))
    seq = sequence(loadable_rows(spark, tables_dir, loaded_at, in_ranges=True), after, loaded_at, in_ranges=True)
    return seq.select("load_seq", "pair", "price", "volume_24h", "extracted_at", "inserted_at",
                      "batch_id")


def history_project(spark: SparkSession, tables_dir: str,
                    loaded_at=params.LOAD_TIME) -> DataFrame:
    """Loadable quotes as history records: ``load_seq`` above the stored
    history and rising in arrival order, ``inserted_at`` the load time."""
    return history_records(spark, tables_dir, loaded_at).drop("batch_id")


def empty_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery window: rows landed, distinct landings accepted, and
    whether nothing usable arrived."""
    raw = _landings(spark, tables_dir)
    landed = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    accepted = (silver.with_lineage(raw).groupBy("batch_id")
                .agg(F.count(F.lit(1)).alias("accepted_rows")))
    return (landed.join(accepted, "batch_id", "left")
            .select("batch_id", "landed_rows",
                    F.coalesce("accepted_rows", F.lit(0)).alias("accepted_rows"))
            .withColumn("empty", F.col("accepted_rows") == 0))


def pair_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested versus landed pairs of every extraction attempt."""
    return coverage.coverage(tables.runs(spark, tables_dir), _landings(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction attempt: pairs requested, landed, accepted, missing
    and ignored."""
    landings = _landings(spark, tables_dir)
    runs = tables.runs(spark, tables_dir)
    cov = (coverage.coverage(runs, landings).groupBy("run_id")
           .agg(F.count(F.when(F.col("coverage") == coverage.MISSING, 1)).alias("missing_pairs"),
                F.count(F.when(F.col("coverage") == coverage.IGNORED, 1)).alias("ignored_pairs")))
    landed = (coverage.landed_pairs(landings).groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("landed_pairs")))
    acc = (silver.decode(silver.distinct_landings(landings))
           .where(F.col("reason").isNull() & F.col("run_id").isNotNull())
           .select("run_id", "pair").distinct()
           .groupBy("run_id").agg(F.count(F.lit(1)).alias("accepted_pairs")))
    out = runs.select("run_id", "status", F.size(F.array_distinct("requested")).alias("requested_pairs"))
    for part in (landed, acc, cov):
        out = out.join(part, "run_id", "left")
    counts = ["landed_pairs", "accepted_pairs", "missing_pairs", "ignored_pairs"]
    return out.select("run_id", "status", F.col("requested_pairs").cast("int"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts])


def bronze_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw object key and date parts of every requested pair of every
    attempt, from the attempt's extraction instant."""
    use_utc(spark)
    runs = tables.runs(spark, tables_dir)
    req = runs.select("run_id", "extracted_at",
                      F.explode(F.array_distinct("requested")).alias("pair"))
    y, m, d = paths.date_parts(F.col("extracted_at"))
    return req.select("run_id", "pair", y.alias("year"), m.alias("month"), d.alias("day"),
                      paths.raw_object_key(F.col("pair"), F.col("extracted_at")).alias("object_key"))


def silver_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw object key with its mirrored Silver key."""
    keys = _landings(spark, tables_dir).select("object_key").distinct()
    return keys.select("object_key", paths.silver_key(F.col("object_key")).alias("silver_key"))


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw object and which Silver object hold each pair's data for
    each extraction attempt."""
    rows = (_landings(spark, tables_dir).where(F.col("run_id").isNotNull())
            .select("run_id", "pair", "object_key").distinct())
    return rows.withColumn("silver_key", paths.silver_key(F.col("object_key")))


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction instants as ISO-8601 UTC text, and that text read back."""
    use_utc(spark)
    runs = tables.runs(spark, tables_dir)
    text = times.iso_text(F.col("extracted_at"))
    return runs.select("run_id", text.alias("extracted_at_text"),
                       times.parse_instant(text).alias("parsed_back"))


def ticker_url(spark: SparkSession, tables_dir: str, base: str = params.TICKER_BASE_URL,
               template: str = params.TICKER_TEMPLATE) -> DataFrame:
    """Ticker request address of every tracked pair."""
    tracked = tables.pairs(spark, tables_dir).where(F.col("tracked"))
    return tracked.select("pair", paths.ticker_url(F.col("pair"), base, template).alias("url"))


def orphan_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects of failed attempts, which the scheduled flow never
    processes."""
    failed = (tables.runs(spark, tables_dir).where(F.col("status") == "failed")
              .select("run_id", "attempt", "scheduled_for"))
    return (_landings(spark, tables_dir).join(failed, "run_id")
            .groupBy("object_key", "run_id", "pair", "attempt", "scheduled_for")
            .agg(F.min("landed_at").alias("first_landed_at")))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys seen in landed documents: how often, first and last
    seen."""
    dec = decoded_landings(spark, tables_dir).where(F.col("doc").isNotNull())
    return (dec.select(F.explode(F.map_keys("doc")).alias("key_name"), "landed_at")
            .groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first_seen"),
                 F.max("landed_at").alias("last_seen")))


def pair_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings whose embedded pair is null, not text, or another pair than
    the one the run fetched."""
    dec = with_columns_once(decoded_landings(spark, tables_dir), {"outline": pl.outline(F.col("payload"))})
    doc = F.col("doc")
    is_text = pl.literal(F.col("outline"), "pair") == ""
    value = pl.key_text(doc, F.col("outline"), "pair")
    mismatch = (doc.getItem("pair").isNull() | ~is_text
                | ~F.coalesce(value == F.col("pair"), F.lit(False)))
    return (dec.where(doc.isNotNull() & pl.has_key(doc, "pair") & mismatch)
            .select("object_key", "batch_id", "pair", value.alias("payload_pair"), "payload"))


def precision_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable prices whose stored decimal differs from the price as
    written."""
    rows = loadable_rows(spark, tables_dir, keep=("payload", "doc"))
    doc, payload = F.col("doc"), F.col("payload")
    # only a number's text has to be looked up in the document's outline
    number = payload.rlike(r'"price"\s*:\s*-?[0-9]')
    text = amounts.trim_space(F.when(number, pl.key_text(doc, pl.outline(payload), "price"))
                              .otherwise(doc.getItem("price")))
    written = amounts.exact_text_decimal(text)
    return (rows.withColumn("price_text", text)
            .where(pl.has_key(doc, "price") & ~F.coalesce(written == F.col("price"), F.lit(False)))
            .select("object_key", "batch_id", "pair", "price_text",
                    F.col("price").alias("price_stored")))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: loadable quotes, how many arrived after a newer one, and
    the largest such lag in seconds."""
    # written once: the running maxima within and across windows both read them
    quotes = Workspace.create(spark, "late_arrival_report").persist(
        loadable_rows(spark, tables_dir).select("pair", "extracted_at", *silver.ARRIVAL), "quotes")
    rows = arrival.late_rows(quotes)
    lag = times.seconds_between(F.col("newest_before"), F.col("extracted_at"))
    return (rows.groupBy("pair")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
                 F.max(F.when(F.col("is_late"), lag)).alias("max_lag_seconds")))


def late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that arrived after a newer quote of their pair (stored
    history included), and whether they still count in the latest change.
    Those of a pair whose change is too large to store are not loaded, and so
    never count."""
    rows = loadable_rows(spark, tables_dir, in_ranges=True)
    base = tables.history_base(spark, tables_dir)
    prior = base.groupBy("pair").agg(F.max("extracted_at").alias("prior_newest"))
    # numbered once: both uses below must see the same numbers
    seq = Workspace.create(spark, "late_quotes").persist(
        sequence(rows, max_load_seq(base), params.LOAD_TIME, in_ranges=True), "sequenced")
    late = arrival.late_rows(seq, prior).where(F.col("is_late"))
    top = hist.last_two(base.unionByName(seq.select(*base.columns)))
    refused = hist.with_change(hist.current_previous(top)).where("overflow").select("pair")
    flagged = top.join(refused, "pair", "left_anti").select("load_seq", F.lit(True).alias("counts_in_change"))
    return (late.join(flagged, "load_seq", "left")
            .select("object_key", "batch_id", "pair", "extracted_at", "newest_before",
                    F.coalesce("counts_in_change", F.lit(False)).alias("counts_in_change")))


def exchange_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: delay between exchange quote time and extraction instant."""
    rows = loadable_rows(spark, tables_dir).where(F.col("exchange_time").isNotNull())
    lag = times.seconds_between(F.col("extracted_at"), F.col("exchange_time"))
    return (rows.withColumn("lag", lag).groupBy("pair")
            .agg(F.count(F.lit(1)).alias("quotes"), F.min("lag").alias("min_lag"),
                 F.avg("lag").alias("avg_lag"), F.max("lag").alias("max_lag")))


def latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per pair: approximate median and 99th percentile landing delay."""
    rows = loadable_rows(spark, tables_dir)
    delay = times.seconds_between(F.col("landed_at"), F.col("extracted_at"))
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (rows.groupBy("pair").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("pair", "rows", F.col("_q")[0].alias("p50_delay"),
                    F.col("_q")[1].alias("p99_delay")))


def missing_slots(spark: SparkSession, tables_dir: str, start: str = params.SPAN_START,
                  end: str = params.SPAN_END, slot_minutes: int = params.WINDOW_MINUTES) -> DataFrame:
    """Per tracked pair: extraction slots with a loadable quote, and the
    longest run of empty slots in the span."""
    use_utc(spark)
    slot_us = slot_minutes * 60_000_000
    t0 = F.unix_micros(conform.instant(start))
    n_slots = F.floor((F.unix_micros(conform.instant(end)) - t0) / F.lit(slot_us))
    rows = loadable_rows(spark, tables_dir)
    slot = F.floor((F.unix_micros("extracted_at") - t0) / F.lit(slot_us))
    filled = (rows.select("pair", slot.alias("slot"))
              .where((F.col("slot") >= 0) & (F.col("slot") < n_slots)).distinct())
    w = Window.partitionBy("pair").orderBy("slot")
    gaps = (filled.withColumn("_gap", F.col("slot") - F.coalesce(F.lag("slot").over(w), F.lit(-1)) - 1)
            .groupBy("pair")
            .agg(F.count(F.lit(1)).alias("filled_slots"), F.max("_gap").alias("_inner"),
                 F.max("slot").alias("_last")))
    tracked = tables.pairs(spark, tables_dir).where(F.col("tracked")).select("pair")
    out = tracked.join(gaps, "pair", "left")
    tail = n_slots - 1 - F.col("_last")
    return out.select(
        "pair", F.coalesce("filled_slots", F.lit(0)).cast("long").alias("filled_slots"),
        F.when(F.col("_last").isNull(), n_slots)
        .otherwise(F.greatest(F.col("_inner"), tail)).cast("long").alias("longest_gap"))


def change_after_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the load window by window on top of the stored history and
    record each loaded pair's percent-change row after every window."""
    rows = loadable_rows(spark, tables_dir)
    state = window_replay.state_candidates(hist.last_two(tables.history_base(spark, tables_dir)))
    replayed = window_replay.replay(state, window_replay.window_candidates(rows),
                                    refuse_overflow=False)
    cur, prev = F.col("price"), F.col("price_previous")
    return (replayed.where(F.col("kind") == "change")
            .where(~change.pct_overflows(cur, prev))
            .select("batch_id", "pair", cur.alias("price_current"), prev.alias("price_previous"),
                    change.pct_change(cur, prev).alias("pct_change")))


def spread_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and UTC day of extraction, the bid-ask spread of loadable
    quotes in basis points of the mid price, and how many quotes had a
    crossed book (ask below bid).  Quotes without a positive bid and ask
    (absent amounts read as 0) are counted but not measured."""
    rows = loadable_rows(spark, tables_dir)
    measurable = (F.col("bid") > 0) & (F.col("ask") > 0)
    mid = (F.col("bid") + F.col("ask")).cast("double") / 2
    bps = F.when(measurable, (F.col("ask") - F.col("bid")).cast("double") / mid * 10000)
    return (rows.groupBy("pair", F.to_date("extracted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count(bps).alias("measured"),
                 F.avg(bps).alias("avg_spread_bps"),
                 F.max(bps).alias("max_spread_bps"),
                 F.count(F.when(measurable & (F.col("ask") < F.col("bid")), 1)).alias("crossed")))


def full_history(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The stored history and the rows that a load of all landings adds, written
    once so that every use sees the same ``load_seq``."""
    added = Workspace.create(spark, job).persist(history_project(spark, tables_dir), "added")
    base = tables.history_base(spark, tables_dir)
    return base.unionByName(added.select(*base.columns))


def volume_anomalies(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """24-hour volumes that jump by more than ``factor`` against the pair's
    reading before, as feed errors do."""
    return hist.volume_jumps(full_history(spark, tables_dir, "volume_anomalies"), factor)


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of every two pairs move together."""
    return correlation.return_correlation(full_history(spark, tables_dir, "return_correlation"))


def hourly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hourly average prices that late quotes changed.  A landed
    quote is known from the end of its delivery window, a stored one from its
    insertion."""
    known = times.window_end(F.col("batch_id"), params.WINDOW_ORIGIN, params.WINDOW_MINUTES)
    landed = conform.loadable(silver.with_lineage(_landings(spark, tables_dir)), known)
    columns = ["pair", "extracted_at", "price"]
    stored = tables.history_base(spark, tables_dir).select(*columns, F.col("inserted_at").alias("known_at"))
    return hist.hourly_restatements(stored.unionByName(landed.select(*columns, F.col("updated_at").alias("known_at"))))
