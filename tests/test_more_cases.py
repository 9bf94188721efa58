"""Further small cases: degenerate topics and forests, dedup properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.operators import forest as M
from fareline.operators.clean import deduplicate
from fareline.sources import messages as MSG

FEATURES = ["fare_amount", "trip_distance", "trip_duration"]


def topic(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_header_only_topic_loads_nothing(spark):
    # Made-up topics of a few tiny messages.
    msgs = topic(spark, [b"A,B"])
    header = MSG.header_text(msgs)
    rows, rejects = MSG.decode_messages(msgs, header, ["a", "b"])
    assert rows.count() == 0 and rejects.count() == 0


def test_empty_topic_has_no_header(spark):
    with pytest.raises(ValueError):
        MSG.header_text(topic(spark, []).filter(F.lit(False)))


def test_header_from_lowest_partition(spark):
    rows = [(1, 0, b"X,Y"), (0, 0, b"A,B"), (0, 1, b"1,2")]
    msgs = spark.createDataFrame(rows, "partition int, offset long, value binary")
    assert MSG.header_text(msgs) == "A,B"


def frame(spark, X):
    pdf = pd.DataFrame(X, columns=FEATURES)
    pdf.insert(0, "index", np.arange(len(pdf), dtype="int32"))
    return spark.createDataFrame(pdf)


def test_constant_feature_is_never_split_on(spark):
    rng = np.random.default_rng(4)
    X = np.column_stack([rng.normal(size=500), np.full(500, 7.0), rng.normal(size=500)])
    nodes = M.fit_forest(frame(spark, X), FEATURES).toPandas()
    assert set(nodes["feature"].dropna().astype(int)) <= {0, 2}


@pytest.mark.parametrize("n", [2, 255])
def test_small_inputs(spark, n):
    rng = np.random.default_rng(n)
    df = frame(spark, rng.normal(size=(n, 3)))
    nodes = M.fit_forest(df, FEATURES).toPandas()
    assert (nodes.loc[nodes.node_id == 1, "size"] == n).all()
    assert nodes["depth"].max() <= M.max_depth_for(n)
    removed = n - M.remove_outliers(df, FEATURES).count()
    # Ties at the threshold stay, so at most this many rows go.
    assert 0 <= removed <= n - 1 - int(np.floor(0.95 * (n - 1)))
    if n == 2:
        assert removed == 0


rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(-5, 5),
                          st.sampled_from(["a", "b", ""])), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_dedup_is_idempotent_and_keeps_lowest(spark, data):
    df = spark.createDataFrame(data, "k1 int, k2 int, idx int, s string")
    once = deduplicate(df, ["k1", "k2"], order_by="idx")
    twice = deduplicate(once, ["k1", "k2"], order_by="idx")
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    lowest = {}
    for k1, k2, idx, s in data:
        lowest[(k1, k2)] = min(lowest.get((k1, k2), (idx, s)), (idx, s))
    assert a == sorted((k1, k2, idx, s) for (k1, k2), (idx, s) in lowest.items())
