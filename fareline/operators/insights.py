"""Row counts, removal reports and the chart datasets of cleaned trips.

Every chart is produced as the table behind it, so it can be drawn at any
input size: the two bar charts are small aggregates, and the scatter charts
come as point lists or as binned grids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.scale import clamp_scale, grid_bin
from fareline.preset import DURATION_SCALE, GRID_CELL, VIEWPORT_DISTANCE, VIEWPORT_FARE


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df``, repeats included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


# Amounts of this many cents or more are summed as doubles instead.
CENTS_LIMIT = 10**9


def _fits(amount: Column) -> Column:
    return F.abs(F.round(amount * F.lit(100))) < F.lit(CENTS_LIMIT)


def cents(amount: Column) -> Column:
    """A money amount in whole cents, so sums are exact and order-free; NULL
    for an ``oversized`` amount."""
    return F.when(_fits(amount), F.round(amount * F.lit(100)).try_cast("long"))


def oversized(amount: Column) -> Column:
    """The amount if it is too large for ``cents``, else NULL."""
    return F.when(~_fits(amount), amount)


def money_sum(amount: Column) -> Column:
    """Sum of amounts in currency units: exact to the cent, plus the few
    absurdly large ones as doubles, so no amount is left out or overflows."""
    return (F.coalesce(F.sum(cents(amount)), F.lit(0)) / F.lit(100.0)
            + F.coalesce(F.sum(oversized(amount)), F.lit(0.0)))


def revenue_by(df: DataFrame, key: str = "vendor_id", amount: str = "total_amount",
               name: str = "revenue") -> DataFrame:
    """Sum of ``amount`` per non-NULL ``key``, exact to the cent (one row per
    key, unordered: sorting a handful of rows is left to the reader).

    The sum is taken in integer cents (partial sums combine map-side before
    the shuffle), then returned in currency units as a double.
    """
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(money_sum(F.col(amount)).alias(name)))


def count_by_hour(df: DataFrame, ts: str = "pickup_datetime", counted: str = "index",
                  hour_name: str = "pickup_hour", name: str = "rides") -> DataFrame:
    """Non-NULL ``counted`` values per wall-clock hour of day, over all dates.

    Hours without rows give no row.
    """
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(F.hour(ts).cast("int").alias(hour_name))
            .agg(F.count(counted).cast("long").alias(name)))


def whole_seconds(minutes: Column) -> Column:
    """A duration in minutes taken from whole seconds, back as whole seconds."""
    return F.round(minutes * F.lit(60)).cast("long")


def exact_mean_minutes(minutes: Column) -> Column:
    """Mean of whole-second durations in minutes: an integer sum, so the
    result does not depend on the order rows are added in."""
    return F.sum(whole_seconds(minutes)).cast("double") / F.count(minutes).cast("double") / F.lit(60.0)


def exact_mean(value: Column, scale: int = 6) -> Column:
    """Mean from a decimal sum (``scale`` decimal places), order-free."""
    return (F.sum(value.cast(f"decimal(38,{scale})")).cast("double")
            / F.count(value).cast("double"))


def zone_summary(df: DataFrame, zone: str = "pickup_location_id") -> DataFrame:
    """Rides, revenue, fares (exact to the cent) and mean distance and
    duration per zone.

    Every aggregate combines partially before the shuffle, so a zone holding
    a large share of the trips sends one partial row per task.
    """
    return (df.groupBy(zone)
            .agg(F.count(F.lit(1)).cast("long").alias("rides"),
                 money_sum(F.col("total_amount")).alias("revenue"),
                 money_sum(F.col("fare_amount")).alias("fares"),
                 exact_mean(F.col("trip_distance")).alias("mean_distance"),
                 exact_mean_minutes(F.col("trip_duration")).alias("mean_duration")))


def daily_summary(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Rides, revenue, distinct pickup zones and mean distance per calendar
    day of pickup (wall clock)."""
    return (df.groupBy(F.to_date(ts).alias("pickup_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("rides"),
                 money_sum(F.col("total_amount")).alias("revenue"),
                 F.count_distinct("pickup_location_id").cast("long").alias("pickup_zones"),
                 exact_mean(F.col("trip_distance")).alias("mean_distance")))


def in_viewport(x: Column, y: Column, xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE) -> Column:
    """Closed viewport test of the scatter charts."""
    return x.between(xlim[0], xlim[1]) & y.between(ylim[0], ylim[1])


def scatter_points(df: DataFrame, x: str = "trip_distance", y: str = "fare_amount",
                   xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE) -> DataFrame:
    """The points a scatter chart shows inside its viewport."""
    return df.filter(in_viewport(F.col(x), F.col(y), xlim, ylim)).select(x, y)


def colored_points(df: DataFrame, x: str = "trip_distance", y: str = "fare_amount",
                   color: str = "trip_duration", norm=DURATION_SCALE,
                   xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE,
                   norm_name: str = "duration_norm") -> DataFrame:
    """Viewport points with their colour value and its [0, 1] position on the
    linear colour scale ``norm``; values beyond it take the end colours."""
    return (df.filter(in_viewport(F.col(x), F.col(y), xlim, ylim))
            .select(x, y, color, clamp_scale(F.col(color), *norm).alias(norm_name)))


def binned_points(df: DataFrame, x: str = "trip_distance", y: str = "fare_amount",
                  color: str | None = None, norm=DURATION_SCALE, cell: float = GRID_CELL,
                  xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE,
                  x_bin: str = "distance_bin", y_bin: str = "fare_bin") -> DataFrame:
    """Count viewport points per grid cell; with ``color`` (a duration in
    minutes from whole seconds) also its mean and mean colour position per cell.  The upper viewport edges fall in
    the last cells.  The result has at most (cells in x) * (cells in y) rows
    whatever the input size.
    """
    inside = df.filter(in_viewport(F.col(x), F.col(y), xlim, ylim))
    cells = inside.select(grid_bin(F.col(x), xlim[0], xlim[1], cell).alias(x_bin),
                          grid_bin(F.col(y), ylim[0], ylim[1], cell).alias(y_bin),
                          *([F.col(color)] if color else []))
    aggs = [F.count(F.lit(1)).cast("long").alias("trips")]
    if color:
        # Durations are whole seconds, so both means come from integer sums
        # and do not depend on the order rows are added in.
        secs = whole_seconds(F.col(color))
        lo, hi = int(round(norm[0] * 60)), int(round(norm[1] * 60))
        clamped = F.least(F.greatest(secs, F.lit(lo)), F.lit(hi)) - F.lit(lo)
        n = F.count(F.col(color)).cast("double")
        aggs += [exact_mean_minutes(F.col(color)).alias("mean_duration"),
                 (F.sum(clamped).cast("double") / n / F.lit(float(hi - lo))).alias("mean_norm")]
    return cells.groupBy(x_bin, y_bin).agg(*aggs)


def chart_clipping(df: DataFrame, xlim=VIEWPORT_DISTANCE, ylim=VIEWPORT_FARE,
                   norm=DURATION_SCALE) -> DataFrame:
    """How many cleaned trips the charts cannot show faithfully, in one pass."""
    outside = (F.col("trip_distance") > F.lit(xlim[1])) | (F.col("fare_amount") > F.lit(ylim[1]))
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(outside).cast("long").alias("outside_viewport"),
        F.count_if(F.col("trip_duration") < F.lit(norm[0])).cast("long").alias("negative_duration"),
        F.count_if(F.col("trip_duration") > F.lit(norm[1])).cast("long").alias("over_scale_duration"),
    )


def insight_frames(clean: DataFrame) -> dict[str, DataFrame]:
    """The four chart datasets of the report, each in the chart-neutral layout
    (chart, x, y, color)."""
    def layout(df: DataFrame, chart: str, x: Column, y: Column, color: Column) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), x.cast("double").alias("x"),
                         y.cast("double").alias("y"), color.cast("double").alias("color"))

    revenue = revenue_by(clean)
    rides = count_by_hour(clean)
    return {
        "revenue": layout(revenue, "revenue", F.col("vendor_id"), F.col("revenue"), F.lit(None)),
        "rides": layout(rides, "rides", F.col("pickup_hour"), F.col("rides"), F.lit(None)),
        "points": layout(clean, "points", F.col("trip_distance"), F.col("fare_amount"), F.lit(None)),
        "colored": layout(clean, "colored", F.col("trip_distance"), F.col("fare_amount"),
                          clamp_scale(F.col("trip_duration"), *DURATION_SCALE)),
    }
