"""Job behaviour: restartability, idempotent writes, empty input, replay."""

from __future__ import annotations

import pytest

from quotelake.plans import gold_queries, landing_reads
from quotelake.sources import  tables


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_append_matches_projection(spark, small_dir):
    appended = gold_queries.history_append(spark, small_dir)
    projected = landing_reads.history_project(spark, small_dir)
    assert appended.count() == projected.count()
    assert appended.select("load_seq").distinct().count() == appended.count()
    cols = ["pair", "price", "volume_24h", "extracted_at"]
    assert _bag(appended.select(*cols)) == _bag(projected.select(*cols))
