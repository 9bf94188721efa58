"""Forest runs over the test tables checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fareline.operators import forest as M
from fareline.plans import runs
from fareline.plans import topic_runs as TR


def walk(nodes: dict, tree: int, x) -> float:
    """Path length of one row in one tree, following the node table."""
    node = 1
    while True:
        depth, feature, threshold, size = nodes[(tree, node)]
        if feature is None:
            return depth + M.average_path(size)
        node = 2 * node + (1 if x[feature] > threshold else 0)


def test_scores_equal_a_row_by_row_walk(spark, sf001):
    forest = runs.fit_trip_forest(spark, sf001).collect()
    nodes = {(r.tree_id, r.node_id): (r.depth, None if r.feature is None else int(r.feature),
                                      r.threshold, r.size) for r in forest}
    psi = max(r.size for r in forest if r.node_id == 1)
    trees = 1 + max(r.tree_id for r in forest)
    scored = runs.score_trip_anomalies(spark, sf001).collect()
    for r in scored[:200]:
        x = (r.fare_amount, r.trip_distance, r.trip_duration)
        mean = sum(walk(nodes, t, x) for t in range(trees)) / trees
        assert r.anomaly_score == pytest.approx(2 ** (-mean / M.average_path(psi)), rel=1e-12)
    assert all(0 < r.anomaly_score < 1 for r in scored)


def test_labels_follow_the_exact_percentile(spark, sf001):
    labelled = runs.label_trip_outliers(spark, sf001).toPandas()
    threshold = np.percentile(labelled["anomaly_score"], 95)
    expected = np.where(labelled["anomaly_score"] > threshold, -1, 1)
    assert (labelled["outlier_prediction"].to_numpy() == expected).all()
    kept = runs.keep_trip_inliers(spark, sf001)
    assert kept.count() == int((expected == 1).sum())
    assert "anomaly_score" not in kept.columns


def test_long_trips_score_high(spark, sf01):
    scored = runs.score_trip_anomalies(spark, sf01).toPandas()
    median = scored["anomaly_score"].median()
    long_trips = scored[scored["trip_duration"] > 600]
    assert len(long_trips) and (long_trips["anomaly_score"] > median).all()
    n = len(scored)
    removed = n - runs.clean_trips(spark, sf01).count()
    assert removed == n - 1 - math.floor(0.95 * (n - 1))


def test_whole_batch_counts_match_its_stages(spark, sf001):
    report = TR.run_trip_batch(spark, sf001).collect()[0]
    raw = TR.ingest_trip_csv(spark, sf001)
    assert report.raw_rows == raw.count()
    from fareline.operators.clean import clean_trip_rules
    assert report.rule_rows == clean_trip_rules(raw).count()
    assert report.removed_rows == report.raw_rows - report.clean_rows
    assert report.rule_rows - report.clean_rows == \
        report.rule_rows - 1 - math.floor(0.95 * (report.rule_rows - 1))
