"""Loading Gold: history append, current-quote upsert, percent-change upsert.

One *load* takes a set of loadable quotes (see ``conform``) and the Gold
state before it, and returns the state after it:

* history gains every new quote, repeats kept, with a ``load_seq`` that is
  unique, above every existing one, and rising in arrival order;
* each pair with new quotes gets its *last arrived* quote as its current
  quote, whole row replaced, even when an earlier arrival has a newer
  ``extracted_at`` (there is no time guard);
* each pair with new quotes and at least two history rows gets its change
  row recomputed from its two newest history rows;
* a pair whose new change reaches 1,000,000 % cannot be stored: all its new
  quotes of the load are quarantined and its three Gold rows stay as they
  were.

Arrival order is delivery window (``batch_id``), then arrival time, object
key and payload text (carried as the small ``arrival_tie`` rank).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators import history as hist
from quotelake.operators.conform import instant
from quotelake.operators.silver import ARRIVAL
from quotelake.schemas import CHANGE, CURRENT, HISTORY, column_names

HISTORY_COLUMNS = column_names(HISTORY)
CURRENT_COLUMNS = column_names(CURRENT)
CHANGE_COLUMNS = column_names(CHANGE)
CHANGE_OVERFLOW = "change_overflow"


@dataclass
class GoldState:
    history: DataFrame
    current: DataFrame
    change: DataFrame


@dataclass
class LoadResult:
    appended: DataFrame
    """History rows this load appended, with their delivery window, and their
    landing if the new rows name it."""
    state: GoldState
    """Gold after the load."""
    quarantined: DataFrame
    """New quotes refused because their pair's change overflows."""
    changed: DataFrame
    """Change rows this load wrote (pairs with new quotes and two rows)."""
    newest: DataFrame
    """The two newest history rows of every pair after the load."""


def max_load_seq(history: DataFrame) -> int:
    """Largest ``load_seq`` in a history (0 when empty): one scalar."""
    row = history.agg(F.max("load_seq").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def sequence(new_rows: DataFrame, after: int, loaded_at, in_ranges: bool = False) -> DataFrame:
    """Adds ``load_seq`` (unique, > ``after``, rising in arrival order) and
    ``inserted_at``.

    The rows are range-partitioned and sorted by arrival; a row's id is its
    partition index and position, which therefore rises with arrival order
    across the whole load without a single-task global numbering.  Partitions
    that are ranges of arrival already (``in_ranges``) are only sorted within:
    finding ranges takes a sample, for which the rows are computed once more.
    Rows that have their ``arrival_number`` need no sort at all.
    """
    if "arrival_number" in new_rows.columns:
        return new_rows.withColumns({"load_seq": F.col("arrival_number") + F.lit(after + 1), "inserted_at": instant(loaded_at)})
    ordered = new_rows.sortWithinPartitions(*ARRIVAL) if in_ranges else new_rows.orderBy(*ARRIVAL)
    return (ordered
            .withColumn("load_seq", F.monotonically_increasing_id() + F.lit(after + 1))
            .withColumn("inserted_at", instant(loaded_at)))


def last_arrival(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per pair, the ``fields`` of its last row in arrival order.

    ``max_by`` aggregates partially in every task, so a busy pair costs one
    row per task in the shuffle.
    """
    order = F.struct(*ARRIVAL)
    value = F.struct(*[F.col(c) for c in fields if c != "pair"])
    return (rows.groupBy("pair").agg(F.max_by(value, order).alias("_v"))
            .select("pair", "_v.*"))


def upsert(base: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Replace base rows by key ``pair`` with ``updates``; keep the rest."""
    kept = base.join(updates.select("pair"), "pair", "left_anti")
    return kept.select(*columns).unionByName(updates.select(*columns))


def load(state: GoldState, new_rows: DataFrame, loaded_at,
         persist: Callable[[DataFrame, str], DataFrame] | None = None,
         after: int | None = None, newest: DataFrame | None = None) -> LoadResult:
    """Apply one load of loadable quotes to Gold.

    The quotes have arrival columns or, if they are numbered already (see
    ``sequence``), a ``load_seq``.  ``persist`` materializes what feeds several
    outputs: the numbered quotes, and one or two rows per pair.  Without it these
    are recomputed per output.  ``after`` is the highest ``load_seq`` so far, and
    ``newest`` has the two newest history rows of every pair; both are read from
    the history when not given.
    """
    stamp = instant(loaded_at)
    kept = persist or (lambda df, name: df)
    seq = new_rows
    if "load_seq" not in new_rows.columns:
        seq = kept(sequence(new_rows, max_load_seq(state.history) if after is None else after, loaded_at), "sequenced")
    # the last arrival has the highest number: finding that first spares sorting all quotes by pair
    last = kept(seq.groupBy("pair").agg(F.max("load_seq").alias("load_seq")), "last_arrivals")
    ranked = ["pair", "load_seq", "price", "extracted_at"]
    before = (hist.last_two(state.history) if newest is None else newest).select(*ranked)
    top = kept(hist.last_two(before.unionByName(seq.select(*ranked))).select(*ranked), "newest")
    scored = hist.with_change(hist.current_previous(top)).join(last, "pair", "left_semi")
    blocked = scored.where(F.col("overflow")).select("pair")
    accepted = seq.join(blocked, "pair", "left_anti")
    quarantined = (seq.join(blocked, "pair", "left_semi")
                   .select("object_key", "batch_id", "pair",
                           F.lit("change").alias("stage"), F.lit(CHANGE_OVERFLOW).alias("reason"),
                           "landed_at"))
    appended = accepted.select(*HISTORY_COLUMNS, "batch_id", *({"landing_id"} & set(accepted.columns)))
    current_updates = (accepted.join(last, ["pair", "load_seq"], "left_semi").select(*CURRENT_COLUMNS[:-1])
                       .withColumn("updated_at", stamp))
    changed = (scored.where(~F.col("overflow"))
               .withColumn("calculated_at", stamp).select(*CHANGE_COLUMNS))
    new_state = GoldState(
        history=state.history.select(*HISTORY_COLUMNS).unionByName(
            appended.select(*HISTORY_COLUMNS)),
        current=upsert(state.current, current_updates, CURRENT_COLUMNS),
        change=upsert(state.change, changed, CHANGE_COLUMNS),
    )
    return LoadResult(appended=appended, state=new_state, quarantined=quarantined,
                      changed=changed, newest=top.join(blocked, "pair", "left_anti").unionByName(
                          before.join(blocked, "pair", "left_semi")))
