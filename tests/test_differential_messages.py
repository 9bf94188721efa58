"""Random topics and CSV files: decoding and parsing agree with the SQL."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.plans import expected_sql as S
from fareline.plans import topic_runs as TR
from fareline.preset import RAW_TRIP_COLUMNS
from tests.compare import assert_same, duckdb_result

HEADER = ",".join(["Unnamed0", "VendorID"] + RAW_TRIP_COLUMNS[2:])
# Made-up fields, some holding commas, quotes or non-ASCII text.
FIELD = st.sampled_from(["1", "2.0", "", " x ", "a,b", 'say "hi"', "ünï", "N", "2024-01-01 08:00:00"])
record = st.lists(FIELD, min_size=1, max_size=22)


def body(fields):
    return ",".join(fields).encode("utf-8")


# Made-up message bodies, including invalid UTF-8 and NULL.
message = st.one_of(record.map(body), st.just(HEADER.encode()), st.just(b""), st.none(),
                    st.just(b"1,\xff,3"), st.lists(FIELD, min_size=20, max_size=20).map(body))


def csv_field(f):
    return '"' + f.replace('"', '""') + '"' if any(ch in f for ch in ',"') else f


line = st.one_of(record.map(lambda fs: ",".join(csv_field(f) for f in fs)), st.just(""),
                 st.lists(FIELD, min_size=20, max_size=20).map(
                     lambda fs: ",".join('"' + f.replace('"', '""') + '"' for f in fs)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, max_size=25), st.lists(st.lists(line, max_size=8), min_size=1, max_size=3),
       st.booleans())
def test_decoding_and_parsing_equal_sql(spark, scratch, bodies, files, cr):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(folder)
    msgs = [(0, 0, HEADER.encode())] + [(0, i + 1, b) for i, b in enumerate(bodies)]
    pq.write_table(pa.table({"partition": pa.array([m[0] for m in msgs], pa.int32()),
                             "offset": pa.array([m[1] for m in msgs], pa.int64()),
                             "ts": pa.array([None] * len(msgs), pa.timestamp("us", tz="UTC")),
                             "key": pa.array([None] * len(msgs), pa.binary()),
                             "value": pa.array([m[2] for m in msgs], pa.binary())}),
                   f"{folder}/trip_messages.parquet")
    lines = []
    for k, recs in enumerate(files):
        head = ("﻿" if k == 0 else "") + HEADER
        for n, text in enumerate([head] + recs):
            lines.append((f"f_{k:02d}.csv", n + 1, text + ("\r" if cr and k % 2 else "")))
    pq.write_table(pa.table({"file_name": [x[0] for x in lines],
                             "line_no": pa.array([x[1] for x in lines], pa.int64()),
                             "line": [x[2] for x in lines]}), f"{folder}/trip_csv_lines.parquet")
    tables = ("trip_messages", "trip_csv_lines")
    for run, sql in [(TR.decode_trip_messages, S.DECODED_MESSAGES_SQL),
                     (TR.quarantine_bad_messages, S.REJECTED_MESSAGES_SQL),
                     (TR.ingest_counts, S.INGEST_COUNTS_SQL),
                     (TR.trip_message_header, S.MESSAGE_HEADER_SQL),
                     (TR.read_trip_csv, S.CSV_RECORDS_SQL),
                     (TR.publish_trip_csv, S.PUBLISHED_MESSAGES_SQL)]:
        assert_same(run(spark, folder), duckdb_result(folder, sql, tables=tables))
