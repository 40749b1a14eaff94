"""Physical plan shape of key queries."""

from __future__ import annotations

from quotelake.plans import history_reads, landing_reads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_two_limits_before_the_shuffle(spark, small_dir):
    text = plan(history_reads.latest_change(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_history_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(history_reads.latest_change(spark, small_dir))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "volume_24h" not in scan and "inserted_at" not in scan


def test_silver_and_gold_columns_run_without_python(spark, small_dir):
    for df in (landing_reads.silver_normalize(spark, small_dir),
               landing_reads.gold_conform(spark, small_dir),
               landing_reads.latest_per_pair(spark, small_dir)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_last_arrival_aggregates_partially(spark, small_dir):
    text = plan(landing_reads.latest_per_pair(spark, small_dir))
    assert "partial_max_by" in text


def test_filters_do_not_decode_again(spark, small_dir):
    for df in (landing_reads.silver_normalize(spark, small_dir),
               landing_reads.gold_conform(spark, small_dir)):
        filters = [line for line in plan(df).splitlines() if "Filter" in line]
        assert filters
        for line in filters:
            assert "from_json" not in line and "RLIKE" not in line, line
