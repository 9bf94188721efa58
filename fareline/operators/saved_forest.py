"""A fitted isolation forest with its outlier threshold, kept in a folder.

Later trips are judged by the saved model alone, so a trip's score and label
never depend on the trips that arrive with it, and nothing is fitted again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.forest import (FOREST_SCHEMA, ForestModel, fit_forest, label_outliers, load_model,
                                       score_anomalies, score_threshold)
from fareline.preset import CONTAMINATION, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES, OUTLIER_FEATURES

SETTINGS = "threshold double, trees int, sample_size int, features array<string>"
VERDICT_COLUMNS = [("anomaly_score", "DOUBLE"), ("outlier_prediction", "INT")]


@dataclass(frozen=True)
class OutlierDetector:
    """A forest and the score above which a row is an outlier; both None if
    there were fewer than two rows to learn from."""

    model: ForestModel | None
    threshold: float | None
    features: tuple[str, ...]

    def label(self, df: DataFrame) -> DataFrame:
        """Add anomaly_score and outlier_prediction: -1 above the threshold, else
        1.  Without a model the score is NULL and every row an inlier."""
        if self.model is None:
            return df.withColumn("anomaly_score", F.lit(None).cast("double")).withColumn("outlier_prediction", F.lit(1))
        return label_outliers(score_anomalies(df, self.model, self.features), self.threshold)


def save_detector(trips: DataFrame, path: str, features: Sequence[str] = OUTLIER_FEATURES,
                  contamination: float = CONTAMINATION, trees: int = FOREST_TREES,
                  sample_size: int = FOREST_SAMPLE, seed: int = FOREST_SEED) -> None:
    """Fit a forest on ``trips``, take its threshold from their exact scores, and save both under ``path``.

    ``trips`` should be a stored table, as it is read several times.  The
    settings are written last: a folder without them holds no finished model.
    """
    spark, n = trips.sparkSession, trips.count()
    threshold = None
    nodes = fit_forest(trips, features, trees, sample_size, seed, n) if n > 1 else spark.createDataFrame([], FOREST_SCHEMA)
    nodes.write.parquet(f"{path}/nodes")
    if n > 1:
        model = load_model(spark.read.parquet(f"{path}/nodes"), trees, sample_size)
        score_anomalies(trips, model, features).select("anomaly_score").write.parquet(f"{path}/scores")
        threshold = score_threshold(spark.read.parquet(f"{path}/scores"), contamination, n=n)
    spark.createDataFrame([(threshold, trees, sample_size, list(features))], SETTINGS).write.parquet(f"{path}/settings")


def load_detector(spark: SparkSession, path: str) -> OutlierDetector:
    """The detector saved under ``path``."""
    saved = spark.read.schema(SETTINGS).parquet(f"{path}/settings").first()
    model = load_model(spark.read.schema(FOREST_SCHEMA).parquet(f"{path}/nodes"), saved["trees"], saved["sample_size"])
    return OutlierDetector(model if model.trees else None, saved["threshold"], tuple(saved["features"]))
