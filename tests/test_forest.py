"""The distributed isolation forest and the exact quantile."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline.operators import forest as M
from fareline.operators.quantile import approx_quantile, exact_quantile

FEATURES = ["fare_amount", "trip_distance", "trip_duration"]


def planted(spark, n=2000, outliers=100, first_far=False, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal([15, 3, 15], [2, 0.5, 2], size=(n, 3))
    if outliers:
        X[-outliers:] = rng.uniform([200, 100, 600], [300, 200, 900], size=(outliers, 3))
    if first_far:
        X = np.vstack([X[-1:], X[:-1]])
    pdf = pd.DataFrame(X, columns=FEATURES)
    pdf.insert(0, "index", np.arange(n, dtype="int32"))
    return spark.createDataFrame(pdf), X


def test_average_path():
    assert M.average_path(1) == 0 and M.average_path(2) == 1
    assert abs(M.average_path(256) - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_hand_built_tree_scores():
    # One tree: root splits fare at 10; left is a leaf of 3 rows at depth 1,
    # right a leaf of 1 row at depth 1; psi = 4.
    nodes = pd.DataFrame([(0, 1, 0, 0, 10.0, 4), (0, 2, 1, None, None, 3), (0, 3, 1, None, None, 1)],
                         columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"])
    model = M.ForestModel(nodes)
    got = model.score(np.array([[5.0, 0, 0], [50.0, 0, 0]]))
    c4 = M.average_path(4)
    assert got[0] == pytest.approx(2 ** (-(1 + M.average_path(3)) / c4))
    assert got[1] == pytest.approx(2 ** (-1 / c4))


def test_forest_laws(spark):
    df, _ = planted(spark)
    nodes = M.fit_forest(df, FEATURES, seed=7).toPandas()
    assert sorted(nodes["tree_id"].unique()) == list(range(100))
    assert (nodes.loc[nodes.node_id == 1, "size"] == 256).all()
    assert nodes["depth"].max() <= 8
    inner = nodes[nodes.feature.notna()].set_index(["tree_id", "node_id"])
    sizes = nodes.set_index(["tree_id", "node_id"])["size"]
    for (t, i), row in inner.iterrows():
        assert sizes[(t, 2 * i)] + sizes[(t, 2 * i + 1)] == row["size"]


def test_same_seed_same_forest_whatever_partitioning(spark):
    df, _ = planted(spark)
    a = M.fit_forest(df, FEATURES, seed=3).orderBy("tree_id", "node_id").collect()
    b = M.fit_forest(df.repartition(5, F.rand(9)), FEATURES, seed=3).orderBy("tree_id", "node_id").collect()
    assert a == b


@pytest.mark.parametrize("first_far", [False, True])
def test_planted_outliers_removed(spark, first_far):
    df, X = planted(spark, first_far=first_far)
    out = M.remove_outliers(df, FEATURES, contamination=0.05, seed=5)
    kept = {r["index"] for r in out.collect()}
    n = 2000
    assert n - len(kept) == n - 1 - math.floor(0.95 * (n - 1))
    far = set(np.flatnonzero(X[:, 2] > 500).tolist())
    assert len(far & kept) <= 0.1 * len(far)


def test_tiny_inputs_keep_everything(spark):
    for n in (0, 1):
        df, _ = planted(spark, n=2, outliers=0)
        df = df.filter(df["index"] < n)
        assert M.remove_outliers(df, FEATURES).count() == n


def test_identical_rows(spark):
    pdf = pd.DataFrame({"index": np.arange(300, dtype="int32"), "fare_amount": 1.0,
                        "trip_distance": 2.0, "trip_duration": 3.0})
    df = spark.createDataFrame(pdf)
    model = M.load_model(M.fit_forest(df, FEATURES), 100, 256)
    scores = M.score_anomalies(df, model, FEATURES).select("anomaly_score").distinct().count()
    assert scores == 1
    assert M.remove_outliers(df, FEATURES).count() == 300


def test_non_finite_feature_fails(spark):
    pdf = pd.DataFrame({"index": [1, 2, 3], "fare_amount": [1.0, float("inf"), 2.0],
                        "trip_distance": 1.0, "trip_duration": 1.0})
    with pytest.raises(Exception):
        M.remove_outliers(spark.createDataFrame(pdf), FEATURES).collect()


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=5000), np.full(3000, 0.25), rng.uniform(size=2000)])
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    for q in (0.05, 0.5, 0.95, 0.999):
        assert exact_quantile(df, "v", q, buckets=16, small=100) == pytest.approx(
            float(np.percentile(values, q * 100)), abs=1e-12)
    t = approx_quantile(df, "v", 0.95)
    rank = (values <= t).mean()
    assert abs(rank - 0.95) <= 0.001 + (values == t).mean()


def test_approximate_labels_close_to_exact(spark, sf01):
    from fareline.plans import runs
    exact = runs.label_trip_outliers(spark, sf01).toPandas()
    approx = runs.label_trip_outliers_approx(spark, sf01).toPandas()
    n = len(exact)
    share = lambda df: (df["outlier_prediction"] == -1).mean()
    scores = exact["anomaly_score"].to_numpy()
    ties = (approx["anomaly_score"] == approx.loc[approx.outlier_prediction == 1, "anomaly_score"].max()).mean()
    assert abs(share(exact) - share(approx)) <= 0.001 + ties + 1 / n
    p99, p90 = np.percentile(scores, 99), np.percentile(scores, 90)
    assert (approx.loc[approx.anomaly_score > p99, "outlier_prediction"] == -1).all()
    assert (approx.loc[approx.anomaly_score < p90, "outlier_prediction"] == 1).all()
    assert share(exact) <= math.ceil(0.05 * (n - 1)) / n


def test_trees_draw_from_a_pool_when_rows_exceed_it(spark):
    df, X = planted(spark)
    trees, size = 10, 64
    sample = M.sample_for_trees(df, FEATURES, trees, size, 11, 2000).toPandas()
    assert sample.groupby("tree_id").size().tolist() == [trees * size] * trees
    assert len(sample[list(FEATURES)].drop_duplicates()) <= trees * size
    assert not sample.duplicated(["_t"]).any()
    nodes = M.fit_forest(df, FEATURES, trees=trees, sample_size=size, seed=11)
    again = M.fit_forest(df.repartition(3, F.rand(2)), FEATURES, trees=trees, sample_size=size, seed=11)
    assert nodes.orderBy("tree_id", "node_id").collect() == again.orderBy("tree_id", "node_id").collect()
    out = M.remove_outliers(df, FEATURES, trees=trees, sample_size=size, seed=11)
    far = set(np.flatnonzero(X[:, 2] > 500).tolist())
    kept = {r["index"] for r in out.collect()}
    assert len(far & kept) <= 0.2 * len(far)
