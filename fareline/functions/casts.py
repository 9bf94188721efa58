"""Lenient casts from text that give the same result in strict and lenient
(ANSI) sessions: unreadable text becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal number may consist of (surrounding spaces included).
DECIMAL_CHARS = "0123456789+-. "
# The same with an exponent.
NUMBER_CHARS = DECIMAL_CHARS + "eE\t\r\n"
# Wall-clock timestamp text: yyyy-MM-dd HH:mm:ss with an optional fraction.
TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\s*$"


def lenient_int(text: Column) -> Column:
    """Text to a 32-bit int, truncating any fraction toward zero.

    ``'2'`` -> 2, ``'1.0'`` -> 1, ``'-1.9'`` -> -1, ``'.5'`` -> 0, spaces around
    allowed; exponents, words, ``''`` and values beyond 32 bits give NULL.

    The text must consist of sign, digit, point and space characters only and
    read as a decimal number; the value is then its whole part, cut off as
    text, so no rounding is involved.  No regular expression is evaluated.
    """
    plain = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    valid = plain & text.try_cast("decimal(38,18)").isNotNull()
    whole = F.trim(F.substring_index(text, ".", 1))
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(valid, value).otherwise(F.lit(None).cast("int"))


def lenient_double(text: Column) -> Column:
    """Decimal text with an optional exponent, or ``'NaN'``, to double.

    Everything else gives NULL, also what Java reads as a number (``'12.5d'``,
    ``'0x1p3'``, ``'Infinity'``) and values beyond the range of a double.
    """
    plain = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    value = text.try_cast("double")
    number = plain & (F.abs(value) < F.lit(float("inf")))
    return F.when(number | F.isnan(value), value).otherwise(F.lit(None).cast("double"))


def wallclock_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fff]`` text to a zone-less wall-clock timestamp.

    Other layouts and impossible dates (``2024-02-30``) give NULL.
    """
    return F.when(text.rlike(TIMESTAMP_TEXT), F.trim(text).try_cast("timestamp_ntz")) \
        .otherwise(F.lit(None).cast("timestamp_ntz"))


_CASTS = {
    "int": lenient_int,
    "double": lenient_double,
    "timestamp": wallclock_timestamp,
    "string": lambda c: c.cast("string"),
}


def cast_as(text: Column, type_name: str) -> Column:
    """Cast text by a type name of the type map (int, double, timestamp, string)."""
    try:
        return _CASTS[type_name](text)
    except KeyError:
        raise ValueError(f"unknown target type {type_name!r}") from None
