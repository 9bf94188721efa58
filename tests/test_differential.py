"""Random dirty trip rows: the Spark jobs and the expected-result SQL agree."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.operators.clean import clean_trip_rules, typed_trips
from fareline.operators.insights import binned_points, count_by_hour, revenue_by
from fareline.operators.quality import cast_failures, cleaning_funnel
from fareline.plans import expected_sql as S
from fareline.preset import RAW_TRIP_COLUMNS
from tests.compare import assert_same, duckdb_result

# Made-up field values, valid and malformed, drawn per column kind.
INTS = st.sampled_from(["1", "2", "1.0", "2.0", " 2 ", "1e2", "", "NaN", "3", "-1.9", ".5", "x",
                        "2147483648", "0", "1.5"])
ZONES = st.sampled_from(["1", "140", "140.0", "7", "264", ""])
MONEY = st.sampled_from(["10.50", "0", "300", "300.01", "150.25", "-5.00", "NaN", "", "99.99",
                         "1e1", "abc", "20.8"])
DIST = st.sampled_from(["1.5", "0", "300", "300.01", "9.99", "10", "250.5", "", "NaN", "-2"])
TIMES = st.sampled_from(["2024-01-01 08:00:00", "2024-01-01 08:05:00", "2024-01-01 08:09:59",
                         "2024-01-01 08:10:00", "2024-01-01 07:55:00", "2024-01-01 23:50:00.5",
                         "2024-02-30 00:00:00", "01/01/2024 08:00:00 AM", "unknown", "",
                         "2024-01-02 03:50:00", " 2024-01-01 08:00:00 "])
FLAG = st.sampled_from(["N", "Y", "", " n ", "junk, with \"quotes\""])

KINDS = {"unnamed0": INTS, "vendorid": INTS, "tpep_pickup_datetime": TIMES,
         "tpep_dropoff_datetime": TIMES, "passenger_count": INTS, "trip_distance": DIST,
         "ratecodeid": INTS, "store_and_fwd_flag": FLAG, "pulocationid": ZONES,
         "dolocationid": ZONES, "payment_type": INTS, "fare_amount": MONEY}
row = st.tuples(*[KINDS.get(c, MONEY) for c in RAW_TRIP_COLUMNS])

CHECKS = [
    (lambda raw: typed_trips(raw), S.TYPED_TRIPS_SQL),
    (lambda raw: clean_trip_rules(raw), S.RULE_CLEANED_TRIPS_SQL),
    (lambda raw: revenue_by(clean_trip_rules(raw)), S.REVENUE_PER_VENDOR_SQL),
    (lambda raw: count_by_hour(clean_trip_rules(raw)), S.RIDES_PER_HOUR_SQL),
    (lambda raw: binned_points(clean_trip_rules(raw), color="trip_duration"),
     S.DISTANCE_FARE_DURATION_GRID_SQL),
    (lambda raw: cast_failures(raw), S.CAST_FAILURES_SQL),
    (lambda raw: cleaning_funnel(raw), S.CLEANING_FUNNEL_SQL),
]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.booleans())
def test_spark_equals_sql_on_random_rows(spark, scratch, rows, ansi):
    # Repeat some rows so that duplicate keys and identical copies occur.
    rows = rows + rows[: len(rows) // 3]
    folder = os.path.join(scratch, uuid.uuid4().hex)
    schema = ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/raw_trips.parquet")
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet")
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        for job, sql in CHECKS:
            assert_same(job(raw), duckdb_result(folder, sql, tables=("raw_trips",)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
