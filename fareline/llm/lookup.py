"""Looking up values of a small table inside column expressions, without a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and wherever ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class HashTable:
    """64-bit hashes that can be looked up inside column expressions.

    They lie in a table with two places or more for each, every hash at the place
    that its first bits name or soon after it; 0 marks a free place.
    """

    def __init__(self, hashes: np.ndarray):
        keys = np.sort(hashes.astype(np.int64).view(np.uint64))
        self.size, self.bits = len(keys), len(keys).bit_length() + 1
        home = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        nth = np.arange(len(keys))
        place = nth + np.maximum.accumulate(home - nth) if len(keys) else nth
        self.reach = int((place - home).max(initial=0))
        self.places = np.zeros((1 << self.bits) + self.reach + 1, np.int64)
        self.places[place] = keys.view(np.int64)

    def members(self, found: Column, key: Callable[[Column], Column] = lambda value: value) -> Column:
        """Those elements of an array whose ``key``, a hash, the table has."""
        # As text the table reaches Spark in one piece; the optimizer turns it into an array once.
        table = F.split(F.lit(" ".join(map(str, self.places.tolist()))), " ").cast("array<bigint>")

        def known(places: Column) -> Column:
            def at(value: Column, k: int) -> Column:
                held = F.get(places, F.shiftrightunsigned(value, 64 - self.bits).cast("int") + k)
                return held == value if k == self.reach else (held == value) | ((held != 0) & at(value, k + 1))
            return F.filter(found, lambda value: at(key(value), 0))
        return once(table, known)
