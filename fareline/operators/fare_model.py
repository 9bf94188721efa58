"""A fare model that is kept up to date from new trips alone.

Fares are estimated by least squares.  All that the model has to remember of its
trips are sums of products of their features, so a new month's sums are added to
the saved ones and no earlier trip is read again.  The sums are whole numbers:
the same trips give the same model in any order and any split into months.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUMS = "one string, other string, total decimal(38, 0)"


def features() -> dict[str, Column]:
    """What the estimate is made of, in whole units: cents, hundredths of a mile and seconds.

    Durations are held within three hours, as clock errors make some trips seem to last years.
    """
    miles = F.round(F.col("trip_distance") * 100).cast("long")
    seconds = F.least(F.greatest(F.round(F.col("trip_duration") * 60), F.lit(0)), F.lit(10_800)).cast("long")
    return {"trip": F.lit(1).cast("long"), "miles": miles, "far": F.greatest(miles - 1000, F.lit(0)).cast("long"), "seconds": seconds,
            "special_rate": F.when(F.col("rate_code_id") == 1, 0).otherwise(1).cast("long")}


def product_sums(trips: DataFrame) -> DataFrame:
    """The sum over all trips of each product of two features, or of a feature and the fare."""
    known = features() | {"fare": F.round(F.col("fare_amount") * 100).cast("long")}
    pairs = list(combinations_with_replacement(known, 2))
    sums = trips.select(*(c.alias(n) for n, c in known.items())).agg(*(
        F.sum((F.col(a) * F.col(b)).cast("decimal(20, 0)")).alias(f"{a}-{b}") for a, b in pairs))
    rows = F.array(*(F.struct(F.lit(a).alias("one"), F.lit(b).alias("other"), F.coalesce(F.col(f"{a}-{b}"), F.lit(0)).cast("decimal(38, 0)").alias("total"))
                     for a, b in pairs))
    return sums.select(F.inline(rows))


def save_fare_model(trips: DataFrame, path: str, update: str | None = None) -> None:
    """Fit the model on ``trips`` and save it under ``path``; with ``update``, the
    path of a saved model, on that model's trips as well."""
    sums = product_sums(trips)
    if update:
        saved = trips.sparkSession.read.schema(SUMS).parquet(update)
        sums = saved.union(sums).groupBy("one", "other").agg(F.sum("total").cast("decimal(38, 0)").alias("total"))
    sums.coalesce(1).write.parquet(path)


def estimate_fares(trips: DataFrame, path: str, name: str = "predicted_fare") -> DataFrame:
    """Add the saved model's estimate, in dollars; NULL if it has seen no trips."""
    sums = {(r["one"], r["other"]): float(r["total"]) for r in trips.sparkSession.read.schema(SUMS).parquet(path).collect()}
    if not sums.get(("trip", "trip")):
        return trips.withColumn(name, F.lit(None).cast("double"))
    known = features()
    products = np.array([[sums.get((a, b), sums.get((b, a))) for b in known] for a in known])
    scale = 1 / np.sqrt(np.maximum(np.diag(products), 1))  # features of very different size
    fares = np.array([sums[a, "fare"] for a in known])
    weights = scale * np.linalg.lstsq(products * scale * scale[:, None], fares * scale, rcond=1e-10)[0]
    cents = sum((c * F.lit(float(w)) for c, w in zip(known.values(), weights)), F.lit(0.0))
    return trips.withColumn(name, cents / 100)
