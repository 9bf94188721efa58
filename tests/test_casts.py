"""Lenient casts and whole-second durations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.functions.casts import lenient_double, lenient_int, wallclock_timestamp
from fareline.functions.time import whole_second_minutes

INTS = [("2", 2), ("1.0", 1), ("1.25", 1), ("-1.9", -1), (".5", 0), (" 2 ", 2), ("+7", 7),
        ("1e2", None), ("", None), ("abc", None), ("NaN", None), ("2147483648", None),
        ("2147483647.9", 2147483647), ("-2147483648", -2147483648), (None, None), (".", None)]


@pytest.mark.parametrize("text,expected", INTS)
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(lenient_int(F.col("s")).alias("v")).collect()[0]["v"] == expected


def test_lenient_double(spark):
    df = spark.createDataFrame([("1.5",), ("NaN",), ("",), ("x",), (" 3 ",)], "s string")
    got = [r["v"] for r in df.select(lenient_double(F.col("s")).alias("v")).collect()]
    assert got[0] == 1.5 and got[1] != got[1] and got[2] is None and got[3] is None and got[4] == 3.0


@pytest.mark.parametrize("text,ok", [("2024-01-01 08:00:00", True), ("2024-01-01 08:00:00.125", True),
                                     (" 2024-01-01 08:00:00 ", True), ("2024-02-30 00:00:00", False),
                                     ("01/01/2023 08:00:00 AM", False), ("unknown", False),
                                     ("", False), ("2024-01-01", False)])
def test_wallclock_timestamp(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    v = df.select(wallclock_timestamp(F.col("s")).alias("v")).collect()[0]["v"]
    assert (v is not None) == ok


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_whole_seconds_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1"),
                                    ("2024-03-10 01:59:59", "2024-03-10 03:00:01"),
                                    ("2024-01-01 00:15:00", "2024-01-01 00:05:00"),
                                    (None, "2024-01-01 00:05:00")], "a string, b string")
        out = df.select(whole_second_minutes(wallclock_timestamp(F.col("a")),
                                             wallclock_timestamp(F.col("b"))).alias("m")).collect()
        assert [r["m"] for r in out] == [1 / 60, 3602 / 60, -10.0, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
