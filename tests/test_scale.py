"""Colour scale and grid bins at their edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.functions.scale import clamp_scale, grid_bin
from fareline.operators.insights import binned_points, colored_points, scatter_points


def test_clamp_scale_edges(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (60.0,), (120.0,), (500.0,), (None,)], "d double")
    got = [r["n"] for r in df.select(clamp_scale(F.col("d"), 0, 120).alias("n")).collect()]
    assert got == [0.0, 0.0, 0.5, 1.0, 1.0, None]


def test_grid_bin_puts_upper_edge_in_last_cell(spark):
    df = spark.createDataFrame([(0.0,), (4.99,), (5.0,), (199.99,), (200.0,)], "x double")
    got = [r["b"] for r in df.select(grid_bin(F.col("x"), 0, 200, 5).alias("b")).collect()]
    assert got == [0, 0, 1, 39, 39]


def test_viewport_is_closed_and_filters_both_axes(spark):
    # Made-up points on and around the viewport edges.
    rows = [(0.0, 0.0, 10.0), (200.0, 300.0, -3.0), (200.01, 10.0, 5.0), (10.0, 300.01, 5.0),
            (250.0, 20.0, 130.0)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double, trip_duration double")
    assert sorted(tuple(r) for r in scatter_points(df).collect()) == [(0.0, 0.0), (200.0, 300.0)]
    colored = {(r[0], r[1]): r[3] for r in colored_points(df).collect()}
    assert colored == {(0.0, 0.0): 10 / 120, (200.0, 300.0): 0.0}
    cells = {(r["distance_bin"], r["fare_bin"]): tuple(r)[2:] for r in
             binned_points(df, color="trip_duration").collect()}
    assert cells == {(0, 0): (1, 10.0, 10 / 120), (39, 59): (1, -3.0, 0.0)}
