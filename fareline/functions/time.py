"""Durations from zone-less timestamps, free of session time-zone effects.

Whole seconds are built from the calendar date and the time-of-day fields of
the wall-clock value, which Spark reads without any zone conversion; the
sub-second part is simply not used, which truncates to the whole second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * F.lit(86400) + F.hour(ts).cast("long") * F.lit(3600)
            + F.minute(ts).cast("long") * F.lit(60) + F.second(ts).cast("long"))


def whole_second_minutes(start: Column, end: Column) -> Column:
    """(end - start) in minutes after cutting both to whole seconds, unrounded.

    From 00.9 s to 01.1 s this is 1/60; it may be zero or negative and is NULL
    when either end is NULL.  Wall-clock arithmetic: no daylight-saving shift.
    """
    return ((epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)).cast("double")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    fraction = F.extract(F.lit("SECOND"), ts) - F.second(ts)
    return epoch_seconds(ts) * F.lit(1_000_000) + (fraction * F.lit(1_000_000)).cast("long")
