"""The incremental cleaned-trip stream, fed in random segments with
restarts, ends where the batch SQL over all messages is."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.plans import expected_sql as S
from fareline.plans.workspace import Workspace
from fareline.preset import RAW_TRIP_COLUMNS
from fareline.sources.topic import Topic
from fareline.streaming import cleaned as SC
from tests.compare import assert_same, duckdb_result

HEADER = ",".join(RAW_TRIP_COLUMNS)
# Made-up trips: few keys, so that copies with other row numbers, vendors,
# totals and fares (some implausible) arrive in any order.
trip = st.builds(
    lambda idx, vendor, pick, dist, fare, total: ",".join([
        str(idx), str(vendor), f"2024-01-0{pick} 08:00:00", f"2024-01-0{pick} 08:05:00", "1",
        dist, "1", "N", "140", "7", "1", fare, "0", "0", "0", "0", "0", total, "0", "0"]),
    st.integers(0, 6), st.integers(1, 2), st.integers(1, 3), st.sampled_from(["1.5", "12"]),
    st.sampled_from(["15.00", "150.00"]), st.sampled_from(["20.00", "-3.50", "99.99"]))


def write_segment(folder, name, rows):
    pq.write_table(pa.table({
        "partition": pa.array([r[0] for r in rows], pa.int32()),
        "offset": pa.array([r[1] for r in rows], pa.int64()),
        "ts": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([r[2] for r in rows], pa.binary())}), os.path.join(folder, name))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=14), st.integers(1, 3))
def test_stream_in_segments_equals_batch(spark, scratch, trips, segments):
    root = os.path.join(scratch, uuid.uuid4().hex)
    topic_dir, all_dir = os.path.join(root, "topic"), os.path.join(root, "all")
    os.makedirs(topic_dir)
    os.makedirs(all_dir)
    rows = [(0, 0, HEADER.encode())] + [(0, i + 1, t.encode()) for i, t in enumerate(trips)]
    write_segment(all_dir, "trip_messages.parquet", rows)
    ws = Workspace.create(spark, "stream_diff")
    cut = max(1, len(rows) // segments)
    parts = [rows[i:i + cut] for i in range(0, len(rows), cut)]
    for k, part in enumerate(parts + [[]]):
        if part:
            write_segment(topic_dir, f"seg-{k:02d}.parquet", part)
        SC.clean_topic_stream(spark, Topic(path=topic_dir), HEADER, RAW_TRIP_COLUMNS,
                              ws.table("versions"), ws.path("versions"), ws.table("totals"),
                              ws.path("totals"), ws.table("rejects"), ws.path("rejects"),
                              ws.path("ck"), max_files_per_trigger=1)
    tables = ("trip_messages",)
    assert_same(SC.cleaned_from_versions(spark, ws.table("versions")),
                duckdb_result(all_dir, S.STREAM_CLEANED_TRIPS_SQL, tables=tables))
    totals = SC.current_totals(spark, ws.table("totals"))
    rides = totals.filter("chart = 'rides' AND rides > 0").selectExpr("x AS pickup_hour", "rides")
    assert_same(rides, duckdb_result(all_dir, S.STREAM_RIDES_PER_HOUR_SQL, tables=tables))
    revenue = totals.filter("chart = 'revenue' AND rides > 0 AND x IS NOT NULL") \
        .selectExpr("x AS vendor_id", "CAST(cents AS DOUBLE) / 100D AS revenue")
    assert_same(revenue, duckdb_result(all_dir, S.STREAM_REVENUE_PER_VENDOR_SQL, tables=tables))
