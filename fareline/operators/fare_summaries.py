"""Fare quantiles per zone and span of days, from small stored summaries.

Every zone and day has one row: the number of trips and a quantile sketch of
their fares.  Sketches merge, so any span of days is answered from these rows
alone, and a new day needs no earlier trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 1024  # keeps the rank error of merged sketches well under 1%
SUMMARIES = "pickup_location_id int, trips long, fares binary, pickup_date date"


def summarize_fares(trips: DataFrame) -> DataFrame:
    """One summary per pickup zone and date; partial sketches are merged, so a
    busy zone sends one row per task."""
    return (trips.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count("fare_amount").alias("trips"), F.kll_sketch_agg_double("fare_amount", F.lit(SKETCH_SIZE)).alias("fares")))


def store_summaries(trips: DataFrame, path: str) -> None:
    """Add the summaries of whole days to those under ``path``.

    Days that ``trips`` holds are replaced there, others stay as they are, so a
    run that broke off can be repeated.
    """
    (summarize_fares(trips).repartition("pickup_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(path))


def fares_of_spans(spark: SparkSession, path: str, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips and the typical (50%) and high (95%) fare per span of days and zone.

    ``spans`` are (first day, last day).  Only the folders of their days are
    read.  Zones without trips in a span give no row.
    """
    stored = spark.read.schema(SUMMARIES).parquet(path)
    found = None
    for first, last in spans:
        merged = (stored.where(F.col("pickup_date").between(F.lit(first), F.lit(last))).groupBy("pickup_location_id")
                  .agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares").alias("fares")).where("trips > 0"))
        span = merged.select(F.lit(first).alias("span_start"), F.lit(last).alias("span_end"), "pickup_location_id", "trips",
                             *(F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(n) for n, q in (("fare_p50", 0.5), ("fare_p95", 0.95))))
        found = span if found is None else found.union(span)
    if found is None:
        raise ValueError("name at least one span of days")
    return found
