"""Run parameters shared by the jobs and reports.

These describe the landing feed this pipeline ingests: delivery windows of
15 minutes numbered from an origin, a landing span, and the instant the full
load stamps on Gold rows.  Callers override them per run.
"""

LOAD_TIME = "2026-06-05 00:00:00"
"""Instant (UTC) stamped as updated_at / inserted_at / calculated_at by a full
load of the landing span; it falls after the last late delivery."""

WINDOW_ORIGIN = "2026-03-01 00:00:00"
"""Start (UTC) of delivery window 0."""
WINDOW_MINUTES = 15
"""Length of one delivery window and of one extraction slot."""

SPAN_START = "2026-03-01 00:00:00"
SPAN_END = "2026-06-01 00:00:00"
"""The landing span (UTC), start included, end excluded."""

SNAPSHOT_AS_OF = "2026-03-01 00:00:00"
"""Reporting instant for the stored Gold snapshot, just before the span."""

TICKER_BASE_URL = "https://quotes.example.invalid"
TICKER_TEMPLATE = "/products/{pair}/ticker"
"""Exchange ticker endpoint: base address and path template."""
