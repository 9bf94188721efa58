"""Message bodies, headers and the decode verdicts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.operators.clean import normalize_names
from fareline.sources import messages as MSG

COLS = ["a", "b", "c"]


def frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def test_unquoted_encoding_keeps_nulls_as_empty(spark):
    out = MSG.encode_messages(frame(spark, [("1", None, "x y"), ("", "", "")])).collect()
    assert [bytes(r["value"]) for r in out] == [b"1,,x y", b",,"]


field = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field, field, field), min_size=1, max_size=6))
def test_quoted_round_trip(spark, rows):
    df = frame(spark, rows)
    back = MSG.decode_quoted(MSG.encode_quoted(df), COLS).collect()
    assert [tuple(r) for r in back] == rows


def test_round_trip_of_awkward_fields(spark):
    # Made-up field values with commas, quotes, tabs, newlines and spaces.
    rows = [('a,b', 'say "hi"', ' pad '), ('\t', 'x\r\ny', 'ünï'), (None, '', '"')]
    back = MSG.decode_quoted(MSG.encode_quoted(frame(spark, rows)), COLS).collect()
    assert [tuple(r) for r in back] == [tuple("" if v is None else v for v in r) for r in rows]


def messages(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_classification(spark):
    # Made-up message bodies, including a deliberately invalid UTF-8 byte.
    header = "A,B,C"
    values = [b"A,B,C", b"1,2,3", b"1,2", b"", b"1,2,3,4", b"\xff,2,3", None, b"A,B,C", b"x,,"]
    rows, rejects = MSG.decode_messages(messages(spark, values), header, ["a", "b", "c"])
    assert sorted((r["offset"], r["a"], r["b"], r["c"]) for r in rows.collect()) == \
        [(1, "1", "2", "3"), (8, "x", "", "")]
    got = sorted((r["offset"], r["reason"], r["field_count"]) for r in rejects.collect())
    assert got == [(2, "field_count", 2), (3, "field_count", 1), (4, "field_count", 4),
                   (5, "invalid_utf8", None), (6, "field_count", 1)]
    counts = MSG.ingest_counts(messages(spark, values), header, 3).collect()[0]
    assert tuple(counts) == (9, 2, 2, 5)


def test_header_collisions_fail():
    assert [c[2] for c in MSG.header_columns("Unnamed0,VendorID")] == ["unnamed0", "vendorid"]
    with pytest.raises(ValueError):
        MSG.header_columns("VendorID,vendorid")


def test_normalize_names_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert normalize_names(df).columns == ["a", "b"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`Ab` int, `aB` int"))
