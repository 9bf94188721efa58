"""Upkeep of the tables that streams fill: merging small loads, taking a
delivered file back, and carrying one file's changes into the cleaned table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.clean import clean_trip_rules, finish_trips, pre_dedup_trips, typed_trips
from fareline.plans.workspace import Workspace
from fareline.preset import DEFAULT_RULES, TripRules
from fareline.sources.merges import merge_loads, rewrite_loads
from fareline.sources.tables import (LOAD_ID, partitions_of, qualified, quote_name, register_partitions,
                                     retire_partitions)
from fareline.sources.topic import path_exists
from fareline.streaming.ingest import FILE_NAME, finished_batches, stream_tag

DAY = "pickup_day"


def current_rows(ws: Workspace, raw_table: str = "raw_trips") -> str:
    """The view through which readers see every row of a merged raw table once."""
    return ws.table(f"{raw_table}_current")


def merge_raw_loads(spark: SparkSession, ws: Workspace, checkpoint: str, raw_table: str = "raw_trips") -> DataFrame:
    """Merge the finished loads of the stream on ``checkpoint``, also while it
    goes on; returns the raw table's rows as readers see them."""
    view = current_rows(ws, raw_table)
    merge_loads(spark, ws.table(raw_table), ws.path(raw_table), view, stream_tag(checkpoint),
                finished_batches(spark, checkpoint))
    return spark.table(view).drop(LOAD_ID)


# --- one file's effect on the cleaned table ------------------------------------------

def clean_by_day(spark: SparkSession, ws: Workspace, raw: DataFrame, table: str = "cleaned_trips",
                 rules: TripRules = DEFAULT_RULES) -> None:
    """Create the cleaned table from ``raw``, partitioned by pickup day, so
    that later changes rewrite only the days that they touch."""
    cleaned = clean_trip_rules(raw.drop(FILE_NAME), rules)
    columns = ", ".join(f"{quote_name(c)} {t}" for c, t in cleaned.dtypes)
    spark.sql(f"CREATE TABLE {qualified(ws.table(table))} ({columns}, {DAY} STRING) USING parquet "
              f"PARTITIONED BY ({DAY}) LOCATION '{ws.path(table)}'")
    replace_days(ws, table, cleaned, [])


def replace_days(ws: Workspace, table: str, trips: DataFrame, touched: list[str]) -> None:
    """Put ``trips`` in place of the table's rows of the days ``touched``.

    The new rows are written first.  Then each day changes over at once, and as
    a trip has one pickup day, readers never see it twice.
    """
    spark, path = ws.spark, f"{ws.path(table)}/v-{uuid.uuid4().hex[:12]}"
    (trips.withColumn(DAY, F.date_format("pickup_datetime", "yyyy-MM-dd")).hint("rebalance", DAY)
     .write.partitionBy(DAY).parquet(path))
    filled = {r[0] for r in trips.sparkSession.read.schema(f"{DAY} string").parquet(path).distinct().collect()}
    there = {p[DAY] for p in partitions_of(spark, ws.table(table))}
    for day in sorted(filled & there):
        spark.sql(f"ALTER TABLE {qualified(ws.table(table))} PARTITION ({DAY} = '{day}') "
                  f"SET LOCATION '{path}/{DAY}={day}'")
    register_partitions(spark, ws.table(table), [({DAY: day}, f"{path}/{DAY}={day}") for day in sorted(filled - there)])
    retire_partitions(spark, ws.table(table), [{DAY: day} for day in touched if day in there - filled])


def trip_keys(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The trip keys to which raw records have something to say."""
    return pre_dedup_trips(typed_trips(records.drop(FILE_NAME), rules), rules).select(*rules.key).distinct()


def refresh_trips(ws: Workspace, raw: DataFrame, keys: DataFrame, table: str = "cleaned_trips",
                  rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Bring the cleaned table up to date for some trip keys; returns what changed.

    ``raw`` holds all raw rows as they are now.  They are read once, but only
    rows with one of the ``keys`` are deduplicated again, and only the days of
    trips that changed are rewritten.  The changes are written to a table of
    their own before: ``change`` is 'added', 'removed' or 'replaced' (another
    row number), beside the new row, or the old one if removed.
    """
    spark, key = ws.spark, list(rules.key)
    old = spark.table(ws.table(table))
    columns = [c for c in old.columns if c != DAY]
    days = [r[0] for r in keys.select(F.date_format("pickup_datetime", "yyyy-MM-dd")).distinct().collect()]
    old = old.where(F.col(DAY).isin(days))  # one file's days
    before = old.join(keys, key, "left_semi").select(*key, F.struct(*columns).alias("old"))
    again = pre_dedup_trips(typed_trips(raw.drop(FILE_NAME), rules), rules).join(keys, key, "left_semi")
    after = finish_trips(again, rules).select(*key, F.struct(*columns).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.index").eqNullSafe(F.col("new.index")), "replaced"))
    path = ws.path(f"{table}_changes/{uuid.uuid4().hex[:12]}")
    (before.join(after, key, "full").select(change.alias("change"), F.coalesce("new", "old").alias("trip"))
     .where("change is not null").select("change", "trip.*").write.parquet(path))
    changes = spark.read.parquet(path)
    touched = [r[0] for r in changes.select(F.date_format("pickup_datetime", "yyyy-MM-dd")).distinct().collect()]
    if touched:
        stay = old.where(F.col(DAY).isin(touched)).select(*columns).join(changes, key, "left_anti")
        replace_days(ws, table, stay.unionByName(changes.where("change <> 'removed'").drop("change")), touched)
    return changes


def cleaned_trips(ws: Workspace, table: str = "cleaned_trips") -> DataFrame:
    """The cleaned table's trips, without the partition column."""
    return ws.spark.table(ws.table(table)).drop(DAY)


def add_file(spark: SparkSession, ws: Workspace, checkpoint: str, name: str, raw_table: str = "raw_trips",
             table: str = "cleaned_trips", rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Carry a CSV file that was loaded late into the cleaned table; returns
    the changes.  Running it again, or for a name without records, changes
    nothing."""
    rows = merge_raw_loads(spark, ws, checkpoint, raw_table)
    return refresh_trips(ws, rows, trip_keys(rows.where(F.col(FILE_NAME) == name), rules), table, rules)


def withdraw_file(spark: SparkSession, ws: Workspace, checkpoint: str, name: str, raw_table: str = "raw_trips",
                  table: str = "cleaned_trips", rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Take the CSV file ``name`` back out of the raw and the cleaned table;
    returns the changes of the cleaned table.

    Rows of other files stay, also equal ones.  Finished loads are merged
    first; then only the merged loads that hold the file are rewritten.  The
    file's trip keys are noted before, so a withdrawal that broke off can be
    run again.  A name that was never loaded, or is withdrawn already, changes
    nothing.
    """
    merge_raw_loads(spark, ws, checkpoint, raw_table)
    view = current_rows(ws, raw_table)
    rows = spark.table(view).where(F.col(FILE_NAME) == name)
    noted = ws.path(f"withdrawn/{uuid.uuid5(uuid.NAMESPACE_URL, name).hex}")
    loads = [r[0] for r in rows.select(LOAD_ID).distinct().collect()]
    if loads:
        trip_keys(rows.drop(LOAD_ID), rules).write.mode("append").parquet(noted)
        rewrite_loads(spark, ws.table(raw_table), ws.path(raw_table), view, loads,
                      f"NOT ({FILE_NAME} <=> {literal(name)})")
    schema = spark.table(ws.table(table)).select(*rules.key).schema
    if not path_exists(spark, noted):
        return cleaned_trips(ws, table).limit(0).select(F.lit("").alias("change"), "*")
    keys = spark.read.schema(schema).parquet(noted).distinct()
    return refresh_trips(ws, spark.table(view).drop(LOAD_ID), keys, table, rules)


def literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
