"""Exact percent change.

pct = (current - previous) / previous * 100, rounded to 4 places half away
from zero.  Spark types ``(a-b)/b*100`` as a rounded DECIMAL(38,13), so
rounding that again to 4 places can be off by one unit.  Instead the result
is computed in units of 0.0001 as an exact integer division:

    units = floor((2 * |a-b| * 10^6 + |b|) / (2 * |b|)), negated when exactly
            one of (a - b) and b is negative

The floor is taken as ``(n - n % d) / d``; decimal remainder and an exactly
divisible quotient are both exact, and the sign is applied without leaving
decimal arithmetic, so no intermediate rounding happens.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import PCT, PCT_WIDE

PCT_LIMIT_UNITS = 10 ** 10
"""|units| at which DECIMAL(10,4) overflows (1,000,000 %)."""
WIDE_LIMIT_UNITS = 10 ** 20
"""|units| at which DECIMAL(20,4) overflows."""


def pct_units(current: Column, previous: Column) -> Column:
    """Rounded percent change in units of 0.0001 as DECIMAL; NULL when the
    previous price is 0 or either price is NULL."""
    diff = current - previous
    num = F.abs(diff) * F.lit(2_000_000) + F.abs(previous)
    den = F.abs(previous) * F.lit(2)
    floor_units = (num - num % den) / den
    negative = (diff < 0) != (previous < 0)
    signed = F.when(negative, -floor_units).otherwise(floor_units)
    return F.when((previous != 0) & current.isNotNull(), signed)


def pct_overflows(current: Column, previous: Column) -> Column:
    """True when the change reaches 1,000,000 % and DECIMAL(10,4) cannot
    store it."""
    return F.coalesce(F.abs(pct_units(current, previous)) >= F.lit(Decimal(PCT_LIMIT_UNITS)),
                      F.lit(False))


def pct_change(current: Column, previous: Column) -> Column:
    """The stored DECIMAL(10,4) change; NULL when previous is 0 or the
    change does not fit (check ``pct_overflows`` first)."""
    u = pct_units(current, previous)
    return F.when(F.abs(u) < F.lit(Decimal(PCT_LIMIT_UNITS)), (u / F.lit(10000)).cast(PCT))


def pct_change_wide(current: Column, previous: Column) -> Column:
    """The change as DECIMAL(20,4), for read-only series."""
    u = pct_units(current, previous)
    return F.when(F.abs(u) < F.lit(Decimal(WIDE_LIMIT_UNITS)), (u / F.lit(10000)).cast(PCT_WIDE))
