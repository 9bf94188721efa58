"""The scatter chart at several zoom levels, finer only where points crowd."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareline.functions.scale import grid_bin
from fareline.operators.insights import in_viewport, whole_seconds
from fareline.preset import DURATION_SCALE, VIEWPORT_DISTANCE, VIEWPORT_FARE


def zoom_cells(df: DataFrame, most: int = 500, depth: int = 12, x: str = "trip_distance", y: str = "fare_amount",
               color: str = "trip_duration", norm=DURATION_SCALE, xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE) -> DataFrame:
    """Count viewport points in a tree of cells, with their mean colour position.

    The whole viewport is one cell.  A cell with more than ``most`` points is
    split into four by halving both sides, down to level ``depth``.  Points on
    the upper edges belong to the last cells.

    Points are counted once, in the finest cells; the coarser ones are sums of
    those.  A table of finest cells has at most 4 ** depth rows at any input
    size, and crowded cells are combined before the shuffle.
    """
    low, high = (int(round(v * 60)) for v in norm)
    seconds = F.least(F.greatest(whole_seconds(F.col(color)), F.lit(low)), F.lit(high)) - low
    finest = (df.filter(in_viewport(F.col(x), F.col(y), xlim, ylim))
              .groupBy(*(grid_bin(F.col(c), a, b, (b - a) / 2**depth).alias(n) for c, n, (a, b) in (
                  (x, "distance_cell", xlim), (y, "fare_cell", ylim))))
              .agg(F.count(F.lit(1)).alias("trips"), F.count(color).alias("colored"), F.sum(seconds).alias("seconds")))
    cells = (finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
             .groupBy("level", *(F.expr(f"shiftright({c}, {depth} - level)").alias(c) for c in ("distance_cell", "fare_cell")))
             .agg(*(F.sum(c).alias(c) for c in ("trips", "colored", "seconds"))))
    # A cell's parent holds what it and its up to three siblings hold; a crowded parent has crowded parents itself.
    siblings = W.partitionBy("level", F.shiftright("distance_cell", 1), F.shiftright("fare_cell", 1))
    shown = cells.withColumn("parent", F.sum("trips").over(siblings)).where((F.col("level") == 0) | (F.col("parent") > most))
    mean = F.try_divide(F.col("seconds").cast("double"), F.col("colored").cast("double")) / F.lit(float(high - low))
    return shown.select("level", "distance_cell", "fare_cell", "trips", mean.alias("mean_norm"),
                        ((F.col("trips") > most) & (F.col("level") < depth)).alias("is_split"))
