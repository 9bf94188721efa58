"""Colour scales and grid bins of the chart datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_scale(value: Column, low: float, high: float) -> Column:
    """Linear rescale of [low, high] to [0, 1], clamped; NULL stays NULL.

    ``least``/``greatest`` skip NULLs, so the NULL case is guarded explicitly.
    """
    scaled = (value - F.lit(low)) / F.lit(high - low)
    clamped = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def grid_bin(value: Column, low: float, high: float, width: float) -> Column:
    """Cell number floor((v - low) / width); the upper edge joins the last cell."""
    last = int((high - low) // width) - 1
    return F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(last)).cast("int")
