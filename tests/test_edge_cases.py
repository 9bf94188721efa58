"""Hand-built trips that pin the bounds, casts and step order of the rules.

All trip values here are made up for the tests, including the malformed ones.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.operators.clean import clean_trip_rules
from fareline.operators.insights import count_by_hour, revenue_by
from fareline.preset import RAW_TRIP_COLUMNS

BASE = {
    "unnamed0": None, "vendorid": "1", "tpep_pickup_datetime": "2023-01-01 08:00:00",
    "tpep_dropoff_datetime": "2023-01-01 08:15:00", "passenger_count": "1.0",
    "trip_distance": "3.0", "ratecodeid": "1.0", "store_and_fwd_flag": "N", "pulocationid": None,
    "dolocationid": "200", "payment_type": "1", "fare_amount": "15.0", "extra": "0.5",
    "mta_tax": "0.5", "tip_amount": "2.0", "tolls_amount": "0.0", "improvement_surcharge": "0.3",
    "total_amount": "20.8", "congestion_surcharge": "2.5", "airport_fee": "0.0",
}

# (case id, overrides, kept?) -- case id is both the row number and the pickup
# zone unless overridden, so every case is its own trip.
CASES = [
    (1, {}, True),
    (2, {"passenger_count": ""}, False),
    (3, {"airport_fee": ""}, False),
    (4, {"store_and_fwd_flag": ""}, True),
    (5, {"tip_amount": "NaN"}, False),
    (6, {"tpep_pickup_datetime": "01/01/2023 08:00:00 AM"}, False),
    (7, {"payment_type": "2.9"}, True),
    (8, {"passenger_count": "1e2"}, False),
    (9, {"fare_amount": "0"}, False),
    (10, {"fare_amount": "300"}, True),
    (11, {"fare_amount": "300.01"}, False),
    (12, {"payment_type": "3"}, False),
    (13, {"trip_distance": "0"}, False),
    (14, {"trip_distance": "300"}, True),
    (15, {"trip_distance": "300.01"}, False),
    (16, {"pulocationid": "1", "total_amount": "99.0"}, False),
    (17, {"fare_amount": "100.01", "tpep_dropoff_datetime": "2023-01-01 08:09:59"}, False),
    (18, {"fare_amount": "100", "tpep_dropoff_datetime": "2023-01-01 08:09:59"}, True),
    (19, {"fare_amount": "150", "tpep_dropoff_datetime": "2023-01-01 08:10:00"}, True),
    (20, {"fare_amount": "150", "trip_distance": "10", "tpep_dropoff_datetime": "2023-01-01 08:05:00"}, True),
    (21, {"tpep_dropoff_datetime": "2023-01-01 07:55:00"}, True),
    (22, {"pulocationid": "17", "tpep_dropoff_datetime": "2023-01-01 08:09:59"}, False),
    (23, {"pulocationid": "9"}, True),
    (24, {"vendorid": "2", "tpep_pickup_datetime": "2023-01-01 23:50:00",
          "tpep_dropoff_datetime": "2023-01-02 03:50:00"}, True),
    (25, {"vendorid": "2", "passenger_count": "0", "total_amount": "-5.0"}, True),
]


def raw_cases(spark):
    rows = []
    for case, over, _ in CASES:
        row = dict(BASE, unnamed0=str(case), pulocationid=str(case))
        row.update(over)
        rows.append(tuple(row[c] for c in RAW_TRIP_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS))


def test_each_case_kept_or_removed(spark):
    kept = {r["index"] for r in clean_trip_rules(raw_cases(spark)).collect()}
    assert kept == {case for case, _, keep in CASES if keep}
    assert len(kept) == 12


def test_duration_values(spark):
    out = {r["index"]: r["trip_duration"] for r in clean_trip_rules(raw_cases(spark)).collect()}
    assert out[1] == 15.0
    assert abs(out[18] - 599 / 60) < 1e-12
    assert out[21] == -5.0
    assert out[24] == 240.0


def test_revenue_and_rides(spark):
    clean = clean_trip_rules(raw_cases(spark))
    revenue = {r["vendor_id"]: r["revenue"] for r in revenue_by(clean).collect()}
    assert revenue == {1: 208.0, 2: 15.8}
    rides = {r["pickup_hour"]: r["rides"] for r in count_by_hour(clean).collect()}
    assert rides == {8: 11, 23: 1}


def test_result_does_not_depend_on_strict_mode(spark):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        results.append(sorted(tuple(r) for r in clean_trip_rules(raw_cases(spark)).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert results[0] == results[1]


def test_result_does_not_depend_on_partitioning(spark):
    raw = raw_cases(spark)
    a = sorted(tuple(r) for r in clean_trip_rules(raw).collect())
    b = sorted(tuple(r) for r in clean_trip_rules(raw.repartition(7, F.rand(3))).collect())
    assert a == b
