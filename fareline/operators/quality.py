"""Data-quality reports of the cleaning job: schema and cast checks, the
cleaning funnel, duplicate keys and the quarantine of removed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)

from fareline.functions.casts import cast_as
from fareline.operators.clean import (deduplicate, evaluate_once, pre_dedup_trips,
                                      short_expensive, stage_filters, typed_trips, with_duration)
from fareline.preset import DEFAULT_RULES, TripRules

SCHEMA_CHECK_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("in_table", BooleanType()),
    StructField("in_map", BooleanType()), StructField("target_type", StringType()),
])


def raw_schema_check(spark: SparkSession, raw_columns: Sequence[str],
                     rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Compare the raw table's renamed columns with the type map.

    One row per name in either, table columns first: whether it is in the
    table and in the map, and the type it will be cast to (a table column the
    map lacks stays text).  Names compare after lower-casing.
    """
    renamed = [rules.renames.get(c.lower(), c.lower()) for c in raw_columns]
    types = {k.lower(): v for k, v in rules.types.items()}
    names = list(dict.fromkeys(renamed)) + [k for k in types if k not in renamed]
    rows = [(n, n in renamed, n in types, types.get(n, "string")) for n in names]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def cast_failures(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per raw column: NULLs, blank values, NaNs and values the cast rejects.

    All 80 counts come from one aggregation over the raw rows; the result is
    then turned into one row per column.
    """
    aggs, rows = [], []
    for i, raw_name in enumerate(raw.columns):
        target = rules.types.get(rules.renames.get(raw_name, raw_name), "string")
        text = F.col(raw_name)
        typed = cast_as(text, target)
        blank = F.trim(text) == F.lit("")
        nan = F.isnan(typed) if target == "double" else F.lit(False)
        failed = (text.isNotNull() & ~blank & typed.isNull()) if target != "string" else F.lit(False)
        aggs += [F.count_if(text.isNull()).alias(f"n{i}"), F.count_if(blank).alias(f"e{i}"),
                 F.count_if(nan).alias(f"a{i}"), F.count_if(failed).alias(f"f{i}")]
        rows.append(F.struct(F.lit(raw_name).alias("column_name"), F.lit(target).alias("target_type"),
                             F.col(f"n{i}").cast("long").alias("null_values"),
                             F.col(f"e{i}").cast("long").alias("empty_values"),
                             F.col(f"a{i}").cast("long").alias("nan_values"),
                             F.col(f"f{i}").cast("long").alias("failed_values")))
    return raw.agg(*aggs).select(F.inline(F.array(*rows)))


def duplicate_keys(typed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Trip keys held by two or more rows that pass the pre-dedup rules, with
    the copy count, the number of distinct row numbers and the kept one."""
    pre = pre_dedup_trips(typed, rules)
    key = list(rules.key)
    return (pre.groupBy(*key)
            .agg(F.count(F.lit(1)).cast("long").alias("copies"),
                 F.count_distinct(rules.order_by).cast("long").alias("distinct_index"),
                 F.min(rules.order_by).cast("int").alias("kept_index"))
            .filter(F.col("copies") >= 2))


FUNNEL_STAGES = ["raw", "complete", "fare", "payment", "distance", "dedup", "plausible"]
FUNNEL_SCHEMA = StructType([StructField("step", IntegerType()), StructField("stage", StringType()),
                            StructField("rows", LongType())])


def cleaning_funnel(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning stage, from a single run of the chain.

    The stages before the dedup are counted by an observation on the typed
    rows while the same job counts the dedup and plausibility output, so the
    raw table is scanned once.
    """
    typed = typed_trips(raw, rules)
    complete = F.lit(True)
    for c in typed.columns:
        complete = complete & F.col(c).isNotNull()
        if rules.types.get(c) == "double":
            complete = complete & ~F.isnan(F.col(c))
    conds = [complete]
    for _, keep in stage_filters(rules):
        conds.append(conds[-1] & keep)
    obs = Observation("cleaning_funnel")
    observed = typed.observe(obs, F.count(F.lit(1)).alias("s1"),
                             *[F.count_if(c).alias(f"s{i + 2}") for i, c in enumerate(conds)])
    pre = pre_dedup_trips(observed, rules)
    deduped = with_duration(deduplicate(pre, rules.key, order_by=rules.order_by),
                            "pickup_datetime", "dropoff_datetime")
    after = deduped.agg(F.count(F.lit(1)).alias("dedup"),
                        F.count_if(F.coalesce(~short_expensive(rules), F.lit(False))).alias("plausible"))
    final = after.collect()[0]
    m = obs.get
    counts = [m["s1"], m["s2"], m["s3"], m["s4"], m["s5"], final["dedup"], final["plausible"]]
    rows = [(i + 1, stage, int(n)) for i, (stage, n) in enumerate(zip(FUNNEL_STAGES, counts))]
    return raw.sparkSession.createDataFrame(rows, FUNNEL_SCHEMA)


REASONS = ["incomplete", "fare", "payment", "distance", "duplicate", "implausible"]


def removal_reasons(raw: DataFrame, row_id: Sequence[str],
                    rules: TripRules = DEFAULT_RULES, work: str | None = None) -> DataFrame:
    """Every raw row that the cleaning removes, text unchanged, with the first
    rule that removed it.

    Among rows tied on the row number and the cleaned columns, the one with
    the smallest raw text is kept, so the choice depends only on content.
    ``row_id`` names columns that identify one raw row (for Parquet files the
    file path and row index of ``_metadata``); they pick exactly one kept row
    among identical copies.  The kept row of each key is found by an
    aggregation that combines partially before the shuffle, and joined back on
    the trip key, so a hot key is handled by the adaptive skew-join split
    instead of a window that would hold the whole group in one task.
    Removed rows plus the raw rows of the cleaned output give the raw table
    back exactly, repeats included.

    With a folder ``work`` the typed rows are written there once, so ``raw`` is
    read and cast a single time; otherwise each of the three steps reads it.
    """
    raw_cols = [c for c in raw.columns if c not in row_id]
    renamed = {c: rules.renames.get(c, c) for c in raw_cols}
    typed_cols = [cast_as(F.col(c), rules.types.get(renamed[c], "string")).alias(renamed[c])
                  for c in raw_cols]
    packed = F.struct(*[F.col(c) for c in raw_cols]).alias("_raw")
    ids = F.struct(*[F.col(c) for c in row_id]).alias("_id")
    typed = evaluate_once(raw.select(packed, ids, *typed_cols))

    complete = F.lit(True)
    for c in typed.columns[2:]:
        complete = complete & F.col(c).isNotNull()
        if rules.types.get(c) == "double":
            complete = complete & ~F.isnan(F.col(c))
    reason: Column = F.when(~complete, F.lit("incomplete"))
    for stage, keep in stage_filters(rules):
        reason = reason.when(~keep, F.lit(stage))
    tagged = typed.withColumn("reason", reason)
    if work:
        tagged.write.parquet(work)
        tagged = raw.sparkSession.read.schema(tagged.schema).parquet(work)

    failed = tagged.filter(F.col("reason").isNotNull()).select("_raw", "reason")
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    passing = passing.drop(*[c for c in rules.unused if c in passing.columns])

    key = list(rules.key)
    rest = [c for c in passing.columns if c not in key and c not in (rules.order_by, "_raw", "_id")]
    keepers = (passing.groupBy(*key)
               .agg(F.min(F.struct(F.col(rules.order_by), *[F.col(c) for c in rest],
                                   F.col("_raw"), F.col("_id"))).alias("_keeper"))
               .select(*key, F.col("_keeper._id").alias("_kept_id")))
    judged = with_duration(passing.join(keepers, on=key, how="inner"),
                           "pickup_datetime", "dropoff_datetime")
    implausible = F.coalesce(short_expensive(rules), F.lit(True))
    later = judged.select(
        "_raw",
        F.when(F.col("_id") != F.col("_kept_id"), F.lit("duplicate"))
         .when(implausible, F.lit("implausible")).alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return failed.unionByName(later).select("_raw.*", "reason")


__all__ = ["raw_schema_check", "cast_failures", "duplicate_keys", "cleaning_funnel",
           "removal_reasons", "REASONS", "FUNNEL_STAGES"]
