"""Merging trips that were recorded several times with slightly different times."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareline.functions.time import epoch_micros
from fareline.session import shared_root

SAME = ("trip_distance", "pickup_location_id", "dropoff_location_id")
# Neighbour cells to compare: pickup cells further, dropoff cells further, direction in which dropoff times must be close.
NEIGHBOURS = ((1, 0, 1), (0, 1, 1), (1, 1, 1), (1, -1, -1))


def stored(df: DataFrame) -> DataFrame:
    """Write a frame under the session's shared root and read it back, so that later steps start from files."""
    path = f"{shared_root(df.sparkSession).rstrip('/')}/recordings-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cell_links(points: DataFrame, within: int) -> DataFrame:
    """Pairs (a, b) of neighbouring cells that hold recordings at most ``within`` apart in both times.

    Two cells are compared without pairing their recordings: in the order of
    pickup times, from the last, the dropoff time that is furthest ahead among
    the first cell's recordings so far decides for each of the second cell.
    """
    def side(first: bool) -> Column:
        return F.array(*(F.struct(
            F.lit(k).alias("kind"), F.struct(*(F.col(f"cell.{c}") for c in SAME), (F.col("cell.p") - (0 if first else i)).alias("p"),
                                             (F.col("cell.d") - (0 if first else j)).alias("d")).alias("near"),
            (F.col("pickup") - (0 if first else within)).alias("x"), (F.col("dropoff") * sign - (0 if first else within)).alias("y"),
            F.lit(first).alias("first")) for k, (i, j, sign) in enumerate(NEIGHBOURS)))

    sides = points.select("cell", F.inline(F.concat(side(True), side(False))))
    so_far = W.partitionBy("kind", "near").orderBy(F.desc("x"), F.desc("first")).rowsBetween(W.unboundedPreceding, 0)
    ahead = F.max(F.when(F.col("first"), F.col("y"))).over(so_far)
    return (sides.withColumn("ahead", ahead).where(~F.col("first") & (F.col("ahead") >= F.col("y")))
            .select(F.col("near").alias("a"), F.col("cell").alias("b")).distinct())


def linked_cells(links: DataFrame) -> DataFrame:
    """Map every linked cell to the first cell that it can reach, as (cell, trip).

    In each round every cell takes the first name among its own and its
    neighbours', and then the name which that one has, so names travel twice as
    far each time.  It ends when no name changes.
    """
    both = stored(links.union(links.select("b", "a")))
    names = stored(both.groupBy(F.col("a").alias("cell")).agg(F.min("b").alias("low")).select("cell", F.least("cell", "low").alias("trip")))
    while True:
        near = both.join(names.withColumnRenamed("cell", "b"), "b").groupBy(F.col("a").alias("cell")).agg(F.min("trip").alias("near"))
        lower = names.join(near, "cell").select("cell", F.least("trip", "near").alias("next"), F.col("trip").alias("old"))
        ahead = names.select(F.col("cell").alias("next"), F.col("trip").alias("further"))
        new = stored(lower.join(ahead, "next", "left").select("cell", F.least("next", "further").alias("trip"), "old"))
        names = new.select("cell", "trip")
        if not new.where("trip <> old").take(1):
            return names


def merge_recordings(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """One row per trip: its earliest recording, and ``recordings``, the number merged.

    Recordings match if distance and both locations are equal and their pickup
    times, and also their dropoff times, differ by at most ``seconds``
    (fractions count).  Matches chain.  The row kept is the first by pickup,
    dropoff and row number.

    Both times are cut into cells of that width.  Recordings in one cell always
    match, so only cells are linked: a busy minute is one node, and no pairs of
    recordings are made.
    """
    within = seconds * 1_000_000
    timed = trips.withColumn("pickup", epoch_micros(F.col("pickup_datetime"))).withColumn("dropoff", epoch_micros(F.col("dropoff_datetime")))
    cell = F.struct(*SAME, *(F.floor(F.col(c) / F.lit(within)).alias(n) for c, n in (("pickup", "p"), ("dropoff", "d"))))
    points = stored(timed.withColumn("cell", cell))
    names = linked_cells(stored(cell_links(points, within)))
    first = ["pickup_datetime", "dropoff_datetime", "index"]
    rest = [c for c in trips.columns if c not in first]
    return (points.join(names, "cell", "left").groupBy(F.coalesce("trip", "cell").alias("trip"))
            .agg(F.min(F.struct(*first, *rest)).alias("kept"), F.count("*").alias("recordings"))
            .select(*(F.col(f"kept.{c}").alias(c) for c in trips.columns), "recordings"))
