"""Amounts: validation, the double Silver keeps, and the Gold decimal.

A valid amount is a JSON number, or a JSON string whose text, trimmed of
surrounding white space, is an optional sign, digits with an optional
fraction (or a fraction alone) and an optional exponent, and whose double
value is finite.  Spark's own string-to-double cast is more lenient (it takes
``1.5d``, ``NaN`` and ``Infinity``), so the shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import AMOUNT

SPACES = r"[ \t\n\x0b\f\r]*+"
PLAIN_NUMBER = rf"^{SPACES}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{SPACES}$"
GOLD_LIMIT = 10 ** 12
"""Magnitude that does not fit ``DECIMAL(20,8)``."""

ABSENT, VALID, INVALID = "absent", "valid", "invalid"


WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def shaped_double(text: Column) -> Column:
    """The double of a well-shaped amount text, which may be infinite; NULL
    otherwise.  The cast leaves out white space around the number by itself."""
    return F.when(text.rlike(PLAIN_NUMBER), text).try_cast("double")


def finite(number: Column) -> Column:
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def state(present: Column, parsed: Column) -> Column:
    """``absent``, ``valid`` or ``invalid`` for one amount key, from whether
    the key is present and its valid double."""
    return (F.when(~present, F.lit(ABSENT))
            .when(parsed.isNotNull(), F.lit(VALID))
            .otherwise(F.lit(INVALID)))


def rounded_wide(value: Column) -> Column:
    """A double rounded half away from zero to 8 places, as DECIMAL(38,8).

    Spark turns a double into a decimal through its shortest decimal text and
    rounds that half up (away from zero), which is how the Gold column stores
    amounts.  NULL when even 30 integer digits do not hold it.
    """
    return value.try_cast("decimal(38,8)")


def fits_gold(value: Column) -> Column:
    """True when the rounded amount is below 10^12 in magnitude."""
    wide = rounded_wide(value)
    return F.coalesce(F.abs(wide) < F.lit(GOLD_LIMIT), F.lit(False)) | value.isNull()


def gold_decimal(value: Column) -> Column:
    """The DECIMAL(20,8) Gold stores, NULL when it does not fit; rounded as
    ``rounded_wide`` does."""
    return value.try_cast(AMOUNT)


def exact_text_decimal(text: Column) -> Column:
    """The exact decimal value of an amount as written, at 18 places.

    Used to tell whether the stored Gold decimal equals what the payload
    wrote.  Values needing more than 18 places or 20 integer digits give NULL.
    """
    t = trim_space(text)
    number = F.regexp_extract(t, r"^[+-]?([0-9]*\.?[0-9]*)", 1)
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    end_zeros = F.length(F.regexp_extract(F.replace(number, F.lit(".")), r"(0*)$", 1))
    places = F.length(F.regexp_extract(number, r"\.([0-9]*)$", 1)) - exponent - end_zeros
    return F.when(places <= 18, t.try_cast("decimal(38,18)"))
