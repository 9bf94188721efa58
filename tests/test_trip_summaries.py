"""Stored fare summaries, the zoomed chart, the fare model and merged recordings, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fareline.operators.fare_model import estimate_fares, save_fare_model
from fareline.operators.fare_summaries import fares_of_spans, store_summaries
from fareline.operators.recordings import merge_recordings
from fareline.plans import expected_sql, runs
from tests.compare import assert_same, duckdb_result

START = dt.datetime(2024, 2, 1, 8)


def test_zoomed_chart_matches_expected_sql(spark, sf01):
    assert_same(runs.zoom_distance_fare_chart(spark, sf01), duckdb_result(sf01, expected_sql.ZOOM_CELLS_SQL))


def test_fare_quantiles_are_within_one_percent_of_the_ranks(spark, scratch):
    rng = random.Random(2)
    rows = [(rng.choice([140, 140, 140, 7]), START + dt.timedelta(days=rng.randint(0, 9)), float(rng.choice([5, 5, rng.uniform(3, 90)])))
            for _ in range(30_000)]
    trips = spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz, fare_amount double")
    day = F.to_date("pickup_datetime")
    store_summaries(trips.where(day < "2024-02-06"), scratch)
    for _ in range(2):  # a repeated run replaces its own days only
        store_summaries(trips.where(day >= "2024-02-06"), scratch)
    spans = [(dt.date(2024, 1, 1), dt.date(2024, 3, 1)), (dt.date(2024, 2, 3), dt.date(2024, 2, 3)), (dt.date(2025, 1, 1), dt.date(2025, 1, 2))]
    found = fares_of_spans(spark, scratch, spans).collect()
    assert len(found) == 4
    for r in found:
        fares = sorted(f for z, t, f in rows if z == r["pickup_location_id"] and r["span_start"] <= t.date() <= r["span_end"])
        n = len(fares)
        assert r["trips"] == n
        for q, value in ((0.5, r["fare_p50"]), (0.95, r["fare_p95"])):
            low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert fares[low - 1] <= value <= fares[high - 1]


def groups_of(rows, seconds):
    """Connected recordings, by comparing all pairs."""
    name = list(range(len(rows)))

    def top(i):
        while name[i] != i:
            i = name[i]
        return i
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a[3:6] == b[3:6] and all(abs((a[k] - b[k]).total_seconds()) <= seconds for k in (1, 2)):
                name[top(i)] = top(j)
    found = {}
    for i, row in enumerate(rows):
        found.setdefault(top(i), []).append(row)
    return sorted((*min((r[1], r[2], r[0]) for r in g), len(g)) for g in found.values())


@pytest.mark.parametrize("spread", [300, 1500, 6000])
def test_merged_recordings_equal_comparing_all_pairs(spark, spread):
    rng = random.Random(spread)
    rows = []
    for i in range(500):
        start = START + dt.timedelta(seconds=rng.randint(0, spread), milliseconds=rng.choice([0, 0, 500]))
        rows.append((i, start, start + dt.timedelta(seconds=rng.choice([600, 600, 630, 700, -40])), rng.choice([1.0, 1.0, 2.5]), 140, 7, 9.5))
    rows += rows[:5]
    schema = ("index int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, "
              "pickup_location_id int, dropoff_location_id int, fare_amount double")
    found = merge_recordings(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert sorted((r["pickup_datetime"], r["dropoff_datetime"], r["index"], r["recordings"]) for r in found) == groups_of(rows, 60)
    assert merge_recordings(spark.createDataFrame([], schema)).collect() == []


def test_updated_fare_model_equals_one_fitted_on_all_trips(spark, sf01, scratch):
    trips = runs.rule_cleaned(spark, sf01)
    old = F.to_date("pickup_datetime") < "2024-04-01"
    save_fare_model(trips.where(old), f"{scratch}/old")
    save_fare_model(trips.where(~old), f"{scratch}/new", update=f"{scratch}/old")
    save_fare_model(trips.repartition(7), f"{scratch}/all")
    rows = [estimate_fares(trips, f"{scratch}/{m}").select("index", "pickup_datetime", "fare_amount", "predicted_fare") for m in ("new", "all")]
    both = [sorted(map(tuple, r.collect())) for r in rows]
    assert both[0] == both[1]
    fares = sorted(r[2] for r in both[0])
    middle = fares[len(fares) // 2]
    errors, plain = (sorted(abs(r[2] - guess(r)) for r in both[0]) for guess in (lambda r: r[3], lambda r: middle))
    assert all(math.isfinite(r[3]) for r in both[0]) and errors[len(errors) // 2] < 0.7 * plain[len(plain) // 2]
    save_fare_model(trips.limit(0), f"{scratch}/none")
    assert estimate_fares(trips.limit(3), f"{scratch}/none").where("predicted_fare is not null").count() == 0
