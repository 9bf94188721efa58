"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

* Sampling: every row gets a hash of (seed, row); the ``trees * sample_size``
  rows with the lowest hashes form a pool (a top-k, merged from per-task
  top-k lists), and each tree takes the ``psi = min(sample_size, n)`` pool
  rows with the lowest hash of (seed, tree, row).  Hash order does not depend
  on partitioning or row order, so a seed always gives the same forest.
* Growing: one group per tree (``applyInPandas``); each group holds only psi
  rows.  Split choices are drawn from a generator seeded by
  (seed, tree, node).
* Scoring: the forest (at most trees * 2^(depth+1) nodes, whatever the input
  size) is broadcast, and a vectorised pandas UDF walks all trees for each
  Arrow batch; no shuffle.
* Labelling: a row is an outlier when its score is strictly above the
  (1 - contamination) quantile of all scores, exact or approximate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StructField, StructType)

from fareline.operators.quantile import approx_quantile, exact_quantile
from fareline.workers import ship_by_value
from fareline.preset import (CONTAMINATION, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES,
                             OUTLIER_FEATURES)

ship_by_value()

FOREST_SCHEMA = StructType([
    StructField("tree_id", IntegerType()), StructField("node_id", IntegerType()),
    StructField("depth", IntegerType()), StructField("feature", IntegerType()),
    StructField("threshold", DoubleType()), StructField("size", IntegerType()),
])
EULER_GAMMA = 0.5772156649


def average_path(m: float) -> float:
    """c(m): the mean path length of an unsuccessful search in a binary
    search tree of m points."""
    if m > 2:
        return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m
    return 1.0 if m == 2 else 0.0


def max_depth_for(psi: int) -> int:
    """The depth limit of a tree grown on psi rows: ceil(log2 psi)."""
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


def select_features(df: DataFrame, features: Sequence[str] = OUTLIER_FEATURES,
                    id_col: str = "index") -> DataFrame:
    """The row number and the unscaled features of every row."""
    return df.select(id_col, *features)


def _grow_tree(seed: int, features: Sequence[str], psi: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        # The tree's rows: the psi lowest draws (ties broken by the features).
        keys = [pdf["_t"].to_numpy()] + [pdf[c].to_numpy() for c in features]
        order = np.lexsort(keys[::-1])[:psi]
        X = pdf[list(features)].to_numpy(dtype=float)[order]
        if not np.isfinite(X).all():
            raise ValueError("isolation forest features must be finite and not NULL")
        limit = max_depth_for(len(X))
        out = []
        stack = [(1, 0, np.arange(len(X)))]
        while stack:
            node, depth, idx = stack.pop()
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if depth >= limit or len(idx) <= 1 or len(varying) == 0:
                out.append((tree_id, node, depth, None, None, len(idx)))
                continue
            rng = np.random.default_rng([seed, tree_id, node])
            f = int(varying[rng.integers(len(varying))])
            t = float(rng.uniform(lo[f], hi[f]))
            if not lo[f] < t < hi[f]:
                t = float(lo[f] + (hi[f] - lo[f]) / 2.0)
                if not t < hi[f]:
                    t = float(lo[f])
            left = sub[:, f] <= t
            out.append((tree_id, node, depth, f, t, len(idx)))
            stack.append((2 * node + 1, depth + 1, idx[~left]))
            stack.append((2 * node, depth + 1, idx[left]))
        return pd.DataFrame(out, columns=[f.name for f in FOREST_SCHEMA.fields])
    return grow


def sample_for_trees(df: DataFrame, features: Sequence[str], trees: int, sample_size: int,
                     seed: int, n: int) -> DataFrame:
    """(tree_id, _t, features) rows from which each tree takes its psi rows
    with the lowest ``_t``.

    Every row gets a hash of (seed, row).  The ``trees * psi`` lowest hashes
    form a pool, and every tree draws its rows from the pool by a hash of
    (seed, tree, row); nothing depends on partitioning.  Only hashes below a
    limit that slightly more rows than the pool's pass are gathered for it.
    """
    psi = min(sample_size, n)
    row = F.struct(*[F.col(c) for c in df.columns])
    hashed = df.select(F.xxhash64(F.lit(seed), row).alias("_h"), *[F.col(c) for c in features])
    order = [F.col("_h")] + [F.col(c) for c in features]
    size = trees * psi
    share = min(1.0, 1.1 * size / n)
    low = hashed
    while share < 1:
        low = hashed.filter(F.col("_h") < F.lit(int(2**64 * share) - 2**63))
        if low.count() >= size:
            break
        share, low = 2 * share, hashed  # many equal rows; take a wider range
    pool = low.orderBy(*order).limit(size)
    per_tree = pool.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    return per_tree.select(F.col("tree_id").cast("int"),
                           F.xxhash64(F.lit(seed), F.col("tree_id"), F.col("_h")).alias("_t"),
                           *features)


def fit_forest(df: DataFrame, features: Sequence[str] = OUTLIER_FEATURES,
               trees: int = FOREST_TREES, sample_size: int = FOREST_SAMPLE,
               seed: int = FOREST_SEED, n: int | None = None) -> DataFrame:
    """The forest as a table of nodes (tree_id, node_id, depth, feature,
    threshold, size); children of node i are 2i and 2i + 1, and leaves have
    NULL feature and threshold."""
    n = df.count() if n is None else n
    if n == 0:
        return df.sparkSession.createDataFrame([], FOREST_SCHEMA)
    psi = min(sample_size, n)
    sample = sample_for_trees(df, features, trees, sample_size, seed, n)
    return sample.groupBy("tree_id").applyInPandas(_grow_tree(seed, features, psi), FOREST_SCHEMA)


class ForestModel:
    """Dense node arrays of a fitted forest, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame):
        self.trees = int(nodes["tree_id"].max()) + 1 if len(nodes) else 0
        self.psi = int(nodes.loc[nodes["node_id"] == 1, "size"].max()) if len(nodes) else 0
        self.depth = int(nodes["depth"].max()) if len(nodes) else 0
        width = 2 ** (self.depth + 1)
        self.feature = np.full((self.trees, width), -1, dtype=np.int64)
        self.threshold = np.zeros((self.trees, width))
        self.path = np.zeros((self.trees, width))
        t = nodes["tree_id"].to_numpy(int)
        i = nodes["node_id"].to_numpy(int)
        inner = nodes["feature"].notna().to_numpy()
        self.feature[t[inner], i[inner]] = nodes.loc[inner, "feature"].to_numpy(int)
        self.threshold[t[inner], i[inner]] = nodes.loc[inner, "threshold"].to_numpy(float)
        leaf_path = nodes["depth"].to_numpy(float) + np.array([average_path(s) for s in nodes["size"]])
        self.path[t[~inner], i[~inner]] = leaf_path[~inner]
        self.norm = average_path(self.psi)

    def arrays(self) -> dict:
        """The model as plain arrays, the form it is broadcast in."""
        return {"trees": self.trees, "depth": self.depth, "norm": self.norm,
                "feature": self.feature, "threshold": self.threshold, "path": self.path}

    def score(self, X: np.ndarray) -> np.ndarray:
        return score_rows(self.arrays(), X)


def score_rows(model: dict, X: np.ndarray) -> np.ndarray:
    """2^(-mean path length / c(psi)) of each row of X under the forest
    ``model`` (the arrays of ``ForestModel.arrays``), all trees walked level
    by level for the whole batch at once."""
    if not np.isfinite(X).all():
        raise ValueError("isolation forest features must be finite and not NULL")
    feature, threshold, path = model["feature"], model["threshold"], model["path"]
    rows = np.arange(len(X))
    total = np.zeros(len(X))
    for t in range(model["trees"]):
        node = np.ones(len(X), dtype=np.int64)
        for _ in range(model["depth"]):
            f = feature[t, node]
            inner = f >= 0
            if not inner.any():
                break
            right = X[rows, np.where(inner, f, 0)] > threshold[t, node]
            node = np.where(inner, 2 * node + right, node)
        total += path[t, node]
    if model["norm"] == 0:
        return np.full(len(X), 0.5)
    return np.power(2.0, -(total / model["trees"]) / model["norm"])


def load_model(forest: DataFrame, trees: int, sample_size: int) -> ForestModel:
    """Bring the node table to the driver, after checking its size bound."""
    bound = trees * 2 ** (max_depth_for(sample_size) + 1)
    nodes = forest.limit(bound + 1).toPandas()
    if len(nodes) > bound:
        raise ValueError(f"forest has more than {bound} nodes")
    return ForestModel(nodes)


def score_anomalies(df: DataFrame, model: ForestModel, features: Sequence[str] = OUTLIER_FEATURES,
                    name: str = "anomaly_score") -> DataFrame:
    """Add each row's anomaly score in (0, 1); higher is more anomalous."""
    shared = df.sparkSession.sparkContext.broadcast(model.arrays())

    @F.pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        X = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(score_rows(shared.value, X))

    return df.withColumn(name, score(*[F.col(c).cast("double") for c in features]))


def label_outliers(scored: DataFrame, threshold: float | None, score: str = "anomaly_score",
                   name: str = "outlier_prediction") -> DataFrame:
    """-1 when the score is strictly above ``threshold``, else 1; with no
    threshold (fewer than two rows) every row is an inlier."""
    if threshold is None:
        return scored.withColumn(name, F.lit(1))
    return scored.withColumn(name, F.when(F.col(score) > F.lit(threshold), F.lit(-1))
                             .otherwise(F.lit(1)).cast("int"))


def score_threshold(scored: DataFrame, contamination: float = CONTAMINATION,
                    approx: bool = False, score: str = "anomaly_score",
                    n: int | None = None) -> float | None:
    """The score above which rows are outliers: the (1 - contamination)
    quantile of all scores; None when there are fewer than two rows."""
    n = scored.count() if n is None else n
    if n < 2:
        return None
    q = 1.0 - contamination
    return approx_quantile(scored, score, q) if approx else exact_quantile(scored, score, q, n=n)


def keep_inliers(labelled: DataFrame, score: str = "anomaly_score",
                 label: str = "outlier_prediction") -> DataFrame:
    """Rows labelled 1, without the score and label columns."""
    return labelled.filter(F.col(label) == 1).drop(label, score)


def remove_outliers(df: DataFrame, features: Sequence[str] = OUTLIER_FEATURES,
                    contamination: float = CONTAMINATION, trees: int = FOREST_TREES,
                    sample_size: int = FOREST_SAMPLE, seed: int = FOREST_SEED,
                    approx: bool = False, work: str | None = None,
                    n: int | None = None) -> DataFrame:
    """Fit, score, label and filter in one go.  The scored rows are written
    to ``work`` (they are read for the threshold and again for the filter).
    ``n`` is the row count when the caller knows it."""
    n = df.count() if n is None else n
    if n < 2:
        return df
    model = load_model(fit_forest(df, features, trees, sample_size, seed, n), trees, sample_size)
    scored = score_anomalies(df, model, features)
    if work:
        scored.write.mode("overwrite").parquet(work)
        scored = df.sparkSession.read.parquet(work)
    t = score_threshold(scored, contamination, approx, n=n)
    return keep_inliers(label_outliers(scored, t))
