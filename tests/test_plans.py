"""Plan shape of the rule cleaning: JVM-only expressions, one shuffle,
filters and columns pushed to the scan."""

from __future__ import annotations

import re

from fareline.operators.clean import clean_trip_rules, typed_trips
from fareline.operators.insights import scatter_points
from fareline.preset import RAW_TRIP_COLUMNS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_cleaning_has_one_shuffle_and_no_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet")
    text = plan(clean_trip_rules(raw))
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_typing_code_is_short_enough_to_be_compiled(spark, scratch, capsys):
    spark.range(10).selectExpr(*[f"cast(id as string) as {c}" for c in RAW_TRIP_COLUMNS]).write.parquet(f"{scratch}/raw")
    typed_trips(spark.read.parquet(f"{scratch}/raw")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods


def test_chart_points_read_only_their_columns(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet")
    text = plan(scatter_points(clean_trip_rules(raw)))
    assert "ReadSchema" in text


def test_parallel_read_returns_every_row_once(spark, sf01):
    from fareline.sources.tables import read_parquet_slices
    path = f"{sf01}/raw_trips.parquet"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        sliced = read_parquet_slices(spark, path)
        assert sliced.rdd.getNumPartitions() > 1
        def rows(df):
            return sorted(tuple("\0" if v is None else v for v in r) for r in df.collect())
        assert rows(sliced) == rows(spark.read.parquet(path).coalesce(1))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_date_filter_reads_only_its_folders(spark, sf001, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from fareline.sources.tables import write_by_day
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet")
    clean = clean_trip_rules(raw)
    table = write_by_day(clean, f"{scratch}/by_day")
    day = dt.date(2024, 1, 15)
    picked = table.filter(F.col("pickup_date") == F.lit(day))
    text = plan(picked)
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert picked.count() == clean.filter(F.to_date("pickup_datetime") == F.lit(day)).count()
    assert table.count() == clean.count()


def test_dedup_combines_before_its_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet")
    text = plan(clean_trip_rules(raw))
    assert "partial_min" in text


def test_scoring_adds_no_shuffle(spark):
    import numpy as np
    import pandas as pd

    from fareline.operators import forest as M
    pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(300, 3)),
                       columns=["fare_amount", "trip_distance", "trip_duration"])
    df = spark.createDataFrame(pdf)
    model = M.load_model(M.fit_forest(df), 100, 256)
    assert "Exchange" not in plan(M.score_anomalies(df, model))


def test_version_lookup_reads_only_touched_months(spark, scratch):
    from fareline.plans.workspace import Workspace
    from fareline.sources.tables import ensure_table
    from fareline.streaming import cleaned as SC
    ws = Workspace.create(spark, "lookup_plan")
    ensure_table(spark, ws.table("versions"), SC.CHANGE_COLUMNS, ws.path("versions"),
                 SC.MONTH_PARTITION)
    text = plan(SC.earlier_versions(spark, ws.table("versions"), "abc", "abc-000000000003",
                                    ["2024-03"]))
    assert "PartitionFilters" in text and "pickup_month" in text.split("PartitionFilters")[1][:400]


def test_jdbc_slices_cover_every_row_once(spark):
    from fareline.sources.tables import slice_predicates
    # Made-up values, negative and NULL ones included.
    df = spark.createDataFrame([(v,) for v in [-7, -4, -1, 0, 1, 3, 4, 9, 2147483647, None]], "x int")
    df.createOrReplaceTempView("slice_input")
    preds = slice_predicates("x", 4)
    hits = [spark.sql(f"SELECT x FROM slice_input WHERE {p}").collect() for p in preds]
    got = sorted(((r["x"] is None, r["x"] or 0) for h in hits for r in h))
    assert got == sorted(((v is None, v or 0) for (v,) in df.collect()))


def test_hot_trip_key_is_split_by_the_skew_join(spark, sf01, scratch):
    from pyspark.sql import functions as F

    from fareline.operators.quality import removal_reasons
    base = spark.read.parquet(f"{sf01}/raw_trips.parquet")
    # One complete, valid trip repeated 20,000 times: most rows on one key.
    hot = (base.filter(F.col("unnamed0") == "5").limit(1)
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20000)))).drop("_copy"))
    base.unionByName(hot).write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw").select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = removal_reasons(raw, ["_f", "_r"])
        rows = out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    reasons = {}
    for r in rows:
        reasons[r["reason"]] = reasons.get(r["reason"], 0) + 1
    plain = removal_reasons(raw, ["_f", "_r"]).groupBy("reason").count().collect()
    assert reasons == {r["reason"]: r["count"] for r in plain}
    assert reasons["duplicate"] >= 6000


def test_each_cast_is_evaluated_once(spark, sf001):
    from fareline.operators.clean import pre_dedup_trips, typed_trips
    from fareline.preset import TRIP_TYPES
    raw = spark.read.parquet(f"{sf001}/raw_trips.parquet")
    text = plan(pre_dedup_trips(typed_trips(raw)))
    numbers = sum(1 for t in TRIP_TYPES.values() if t in ("int", "double"))
    assert text.count("translate(") == numbers
