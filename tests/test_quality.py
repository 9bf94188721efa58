"""The quarantine, funnel and duplicate reports agree with the cleaning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fareline.operators import quality as Q
from fareline.operators.clean import clean_trip_rules, typed_trips


def test_removed_plus_kept_rebuild_the_raw_table(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/raw_trips.parquet")
    with_id = raw.select("*", F.col("_metadata.file_path").alias("_f"),
                         F.col("_metadata.row_index").alias("_r"))
    Q.removal_reasons(with_id, ["_f", "_r"]).write.parquet(f"{scratch}/removed")
    removed = spark.read.parquet(f"{scratch}/removed")
    raw.exceptAll(removed.drop("reason")).write.parquet(f"{scratch}/kept")
    kept = spark.read.parquet(f"{scratch}/kept")
    clean = clean_trip_rules(raw)
    assert kept.count() == clean.count()
    assert sorted(tuple(r) for r in clean_trip_rules(kept).collect()) == \
        sorted(tuple(r) for r in clean.collect())
    funnel = {r["stage"]: r["rows"] for r in Q.cleaning_funnel(raw).collect()}
    reasons = Counter(r["reason"] for r in removed.collect())
    assert reasons["incomplete"] == funnel["raw"] - funnel["complete"]
    assert reasons["fare"] == funnel["complete"] - funnel["fare"]
    assert reasons["payment"] == funnel["fare"] - funnel["payment"]
    assert reasons["distance"] == funnel["payment"] - funnel["distance"]
    assert reasons["duplicate"] == funnel["distance"] - funnel["dedup"]
    assert reasons["implausible"] == funnel["dedup"] - funnel["plausible"]


def test_duplicate_keys_count_copies(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/raw_trips.parquet")
    dup = Q.duplicate_keys(typed_trips(raw)).collect()
    assert all(r["copies"] >= 2 and r["distinct_index"] <= r["copies"] for r in dup)


def test_schema_check_reports_missing_and_extra(spark):
    out = {r["column_name"]: tuple(r)[1:] for r in
           Q.raw_schema_check(spark, ["unnamed0", "vendorid", "extra_col"]).collect()}
    assert out["index"] == (True, True, "int")
    assert out["extra_col"] == (True, False, "string")
    assert out["airport_fee"] == (False, True, "int")
