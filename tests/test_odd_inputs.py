"""Late files, long fields, absurd amounts, ties and repeated runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from fareline.functions.casts import lenient_double
from fareline.operators.forest import sample_for_trees
from fareline.operators.insights import revenue_by
from fareline.operators.quantile import exact_quantile
from fareline.plans.trips import ingest_csv_lines
from fareline.plans.workspace import Workspace
from fareline.sources.csv_text import csv_fields
from fareline.sources.tables import overwrite_table, read_text_table
from fareline.streaming.ingest import ingest_csv_folder


def test_files_with_old_modification_times_are_loaded(spark, scratch):
    ws = Workspace.create(spark, "old_files")
    os.makedirs(f"{scratch}/in")
    for i, days in enumerate((0, 0, 10, 400)):
        path = f"{scratch}/in/{i}.csv"
        with open(path, "w") as f:
            f.write(f"a,b\n{i},x\n")
        os.utime(path, (time.time() - days * 86400,) * 2)
        ingest_csv_folder(spark, f"{scratch}/in", ["a", "b"], ws.table("raw"), ws.path("raw"), ws.path("checkpoint"))
    assert sorted(r.a for r in read_text_table(spark, ws.table("raw")).collect()) == ["0", "1", "2", "3"]


def test_long_quoted_fields_parse(spark):
    line = '1,"' + "x," * 50_000 + '""' * 20_000 + '",2'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert fields == ["1", "x," * 50_000 + '"' * 20_000, "2"]


@pytest.mark.parametrize("text, value", [
    ("12.5d", None), ("12.5f", None), ("0x1p3", None), ("Infinity", None), ("1e999", None), ("", None),
    (" 12.5 ", 12.5), ("-1e2", -100.0), (".5", 0.5)])
def test_only_decimal_numbers_become_doubles(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_double(F.col("t"))).first()[0] == value


def test_one_huge_total_does_not_stop_revenue(spark):
    rows = [(1, 1e30), (1, 2.5), (2, 1e300), (3, 0.1), (3, 0.2)]
    got = dict(map(tuple, revenue_by(spark.createDataFrame(rows, "vendor_id int, total_amount double")).collect()))
    assert got == {1: 1e30, 2: 1e300, 3: 0.3}


def test_tied_threshold_is_the_score_itself(spark):
    tie, n = 0.4673322873395422, 933
    scores = [0.3 + i / 10_000 for i in range(n - 187)] + [tie] * 187
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    assert exact_quantile(df, "s", 0.95) == tie


@pytest.mark.parametrize("n", [1_000, 60_000])
def test_every_tree_draws_from_one_bounded_pool(spark, n):
    df = spark.range(n).select(F.col("id").cast("double").alias("a"), F.lit(1.0).alias("b"))
    sample = sample_for_trees(df, ["a", "b"], 10, 256, 7, n)
    per_tree = {r["tree_id"]: r["count"] for r in sample.groupBy("tree_id").count().collect()}
    assert per_tree == {t: min(n, 2560) for t in range(10)}


def test_second_csv_ingest_adds_only_new_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    ws = Workspace.create(spark, "again")
    count = lambda: read_text_table(spark, ws.table("raw_trips")).count()
    ingest_csv_lines(spark, lines.where(F.col("file_name") != names[0]), ws)
    before = count()
    ingest_csv_lines(spark, lines.where(F.col("file_name") != names[0]), ws)
    assert count() == before
    ingest_csv_lines(spark, lines, ws)
    everything = Workspace.create(spark, "at_once")
    ingest_csv_lines(spark, lines, everything)
    assert count() == read_text_table(spark, everything.table("raw_trips")).count() > before


def test_overwritten_table_always_exists(spark):
    ws = Workspace.create(spark, "swap")
    for n in (3, 5):
        overwrite_table(spark.range(n).toDF(f"c{n}"), ws.table("t"), ws.path("t"))
        assert spark.table(ws.table("t")).columns == [f"c{n}"] and spark.table(ws.table("t")).count() == n
        assert spark.catalog.getTable(ws.table("t")).tableType == "VIEW"
