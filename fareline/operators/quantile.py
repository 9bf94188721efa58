"""Exact and approximate quantiles of a numeric column, computed without
holding the column in one place.

The exact quantile finds the values at the two ranks around the quantile
position by repeated narrowing: each round is one distributed aggregation
that counts rows per bucket of the current value range (a few thousand
numbers come back), and the bucket holding the wanted rank becomes the next
range.  Once the range holds few rows, or a single distinct value, the value
at the rank is read off directly.  Ties and clumped values are handled, and
the result equals a full sort's.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value_at_rank(df: DataFrame, col: str, rank: int, buckets: int, small: int) -> float:
    """The value at 0-based ``rank`` of ``col`` in ascending order."""
    cond: Column = F.lit(True)
    offset = 0  # rows below the current range
    while True:
        part = df.filter(cond)
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"),
                         F.max(col).alias("hi")).collect()[0]
        n, lo, hi = stats["n"], stats["lo"], stats["hi"]
        want = rank - offset
        if lo == hi:
            return float(lo)
        if n <= small:
            values = [r[0] for r in part.select(col).orderBy(col).collect()]
            return float(values[want])
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)),
                         F.lit(buckets - 1)).cast("int")
        counts = dict(part.groupBy(bucket.alias("b")).count().collect())
        seen = 0
        for b in range(buckets):
            c = counts.get(b, 0)
            if seen + c > want:
                break
            seen += c
        offset += seen
        cond = cond & (bucket == F.lit(b))


def exact_quantile(df: DataFrame, col: str, q: float, buckets: int = 4096,
                   small: int = 10_000, n: int | None = None) -> float | None:
    """The ``q`` quantile of ``col`` with linear interpolation between the
    neighbouring ranks (the definition of SQL ``percentile``).  NULLs are
    ignored; None for an empty column.  ``n``, when given, is the number of
    non-NULL values."""
    values = df.select(col).filter(F.col(col).isNotNull())
    n = values.count() if n is None else n
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
    v_lo = _value_at_rank(values, col, lo_rank, buckets, small)
    if hi_rank == lo_rank:
        return v_lo
    # The next rank holds v_lo again if enough rows tie at it; otherwise it
    # is the smallest larger value.
    ties = values.agg(F.count_if(F.col(col) <= F.lit(v_lo)).alias("le"),
                      F.min(F.when(F.col(col) > F.lit(v_lo), F.col(col))).alias("nxt")).collect()[0]
    if ties["le"] > hi_rank:
        return v_lo  # interpolating between equal values could round below them
    v_hi = float(ties["nxt"])
    return (hi_rank - pos) * v_lo + (pos - lo_rank) * v_hi


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> float | None:
    """An actual value of ``col`` whose rank is within n / ``accuracy`` of the
    ``q`` quantile's rank (Spark's ``percentile_approx``, one pass, bounded
    memory)."""
    row = df.agg(F.percentile_approx(col, q, accuracy).alias("t")).collect()[0]
    return None if row["t"] is None else float(row["t"])
