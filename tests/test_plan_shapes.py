"""How queries are laid out, where a wrong layout costs time or memory only at
large scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.functions.once import with_columns_once
from quotelake.operators import coverage, load, silver
from quotelake.plans import gold_queries, landing_reads, params
from quotelake.plans.landing_reads import loadable_rows
from quotelake.schemas import AMOUNT_FIELDS
from quotelake.sources import tables
from quotelake.sources.workspace import Workspace
from quotelake.streaming import monitors


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_shared_parts_are_evaluated_once_per_row(spark):
    text = F.regexp_replace("written", "x", "")
    rows = with_columns_once(spark.createDataFrame([("1x",)], "written string"), {"twice": F.concat(text, text)})
    assert [tuple(r) for r in rows.where("twice = '11'").collect()] == [("1x", "11")]
    generator = [line for line in plan_lines(rows) if "Generate" in line]
    assert generator and not any("regexp_replace" in line for line in generator)


def test_requested_pairs_are_not_broadcast(spark, small_dir):
    gaps = coverage.slot_gaps(tables.runs(spark, small_dir), loadable_rows(spark, small_dir, keep=("run_id",)))
    joins = [line for line in plan_lines(gaps) if "Join [run_id" in line and ", pair" in line.split("]")[0]]
    assert joins and all("SortMergeJoin" in line for line in joins)


def persisted_plans(monkeypatch):
    """The plans of all tables that jobs write to their work folder, by name."""
    plans, persist = {}, Workspace.persist

    def noted(self, df, name, by=()):
        plans[name] = plan_text(df)
        return persist(self, df, name, by)
    monkeypatch.setattr(Workspace, "persist", noted)
    return plans


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_is_numbered_without_a_second_shuffle(spark, small_dir):
    assert plan_text(landing_reads.history_records(spark, small_dir)).count("Exchange ") == 1


def test_history_numbers_rise_in_arrival_order(spark, small_dir):
    rows = loadable_rows(spark, small_dir, in_ranges=True)
    numbered = load.sequence(rows, 7, params.LOAD_TIME, in_ranges=True).select("load_seq", *silver.ARRIVAL).collect()
    by_number = [tuple(r)[1:] for r in sorted(numbered)]
    assert by_number == sorted(by_number) and min(numbered).load_seq > 7
    assert len({r.load_seq for r in numbered}) == loadable_rows(spark, small_dir).count()


def test_each_amount_is_converted_once(spark, small_dir):
    plan = plan_text(silver.decode(tables.landings(spark, small_dir)))
    assert plan.count("as double") == len(AMOUNT_FIELDS)


def test_gold_load_does_not_sort_its_quotes_again(spark, small_dir, monkeypatch):
    plans = persisted_plans(monkeypatch)
    gold_queries.load_gold(spark, small_dir)
    assert "arrival_number" in plans["staged_landings"]
    assert not any("rangepartitioning" in plan for name, plan in plans.items() if name != "staged_landings")


def test_history_append_decodes_landings_once(spark, small_dir, monkeypatch):
    plans = persisted_plans(monkeypatch)
    gold_queries.history_append(spark, small_dir)
    assert [name for name, plan in plans.items() if "from_json" in plan] == ["records"]


def test_current_upsert_decodes_landings_once(spark, small_dir, monkeypatch):
    plans = persisted_plans(monkeypatch)
    gold_queries.current_upsert(spark, small_dir)
    assert sum(plan.count("from_json") for plan in plans.values()) == 1


def test_late_arrival_report_decodes_landings_once(spark, small_dir, monkeypatch):
    plans = persisted_plans(monkeypatch)
    report = landing_reads.late_arrival_report(spark, small_dir)
    assert sum(plan.count("from_json") for plan in [*plans.values(), plan_text(report)]) == 1


def test_precision_loss_report_decodes_landings_once(spark, small_dir):
    assert plan_text(landing_reads.precision_loss_report(spark, small_dir)).count("from_json") == 1


def test_first_seen_landings_are_dealt_by_the_key_of_their_lookup(spark, small_dir, tmp_path):
    batch = tables.landings(spark, small_dir)
    monitors.first_seen(batch, str(tmp_path / "monitor"), 0)
    seen = monitors.first_seen(batch, str(tmp_path / "monitor"), 1)
    assert seen.isEmpty()
    shuffles = [line for line in plan_text(seen).splitlines() if "Exchange hashpartitioning(" in line]
    assert not any("payload" in line for line in shuffles)
