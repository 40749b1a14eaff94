"""ISO-8601 instants as text and back.

Extraction instants are written ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``.  Time
text read from payloads is accepted when it is an ISO-8601 date, or date and
time with an optional fraction and zone; text without a zone is UTC, a bare
date is midnight UTC, and digits beyond microseconds are cut.  Epoch digits,
empty text and words are not instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.amounts import SPACES

ISO_SHAPE = (rf"^{SPACES}\d{{4}}-\d{{2}}-\d{{2}}"
             rf"(?:[T ]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?(?:Z|z|[+-]\d{{2}}(?::?\d{{2}})?)?)?{SPACES}$")

ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_instant(text: Column) -> Column:
    """The instant a time text names; NULL when it is not ISO-8601.

    The session time zone must be UTC (see ``session.use_utc``).
    """
    return F.when(text.rlike(ISO_SHAPE), text.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with six fraction digits."""
    return F.date_format(ts, ISO_MICROS_PATTERN)


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def window_end(batch_id: Column, origin: str, minutes: int) -> Column:
    """End instant of delivery window ``batch_id``: origin + (id + 1) x
    ``minutes``; window 0 starts at ``origin`` (UTC)."""
    start = F.unix_micros(F.lit(origin).cast("timestamp"))
    return F.timestamp_micros(start + (batch_id + 1) * F.lit(minutes * 60_000_000))
