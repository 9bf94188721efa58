"""Rule-cleaned trips kept up to date from a message stream.

The stream itself is stateless; the kept row of every trip key lives in a
versions table, partitioned by load and pickup month.  Each micro-batch

1. decodes, types and filters its messages and reduces them to the best row
   per trip key (lowest row number, ties broken by the other cleaned columns,
   as in the batch job), an aggregation that combines before its shuffle;
2. looks up the keys' previous best rows, reading only the pickup-month
   partitions the batch touches;
3. appends a version for every key whose kept row changed, carrying what the
   old row contributed; and
4. adds the retraction of old rows and the addition of new ones to the
   rides-per-hour and revenue-per-vendor totals.

The cleaned trips are, per key, the version with the lowest row number.  As
batches add up, so do versions; every few batches, those of the months that
have several loads are folded into one row per key.  Versions are compared,
never counted, so a reader that sees a folded row beside its originals still
gets each trip once.

The
batch's own load is excluded from the look-ups and the totals are stored per
batch number, so a replayed batch writes the same rows and never counts
twice.  Everything runs in the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.clean import pre_dedup_trips, short_expensive, typed_trips, with_duration
from fareline.operators.insights import cents, oversized
from fareline.preset import DEFAULT_RULES, TripRules
from fareline.sources.messages import classify_messages, decoded_rows, rejected
from fareline.sources.tables import (LOAD_ID, append_load, ensure_table, partitions_of, register_partitions,
                                     retire_partitions)
from fareline.sources.topic import Topic, read_topic
from fareline.streaming.ingest import REJECT_COLUMNS, finished_batches, stream_tag

KEY_TYPES = [("pickup_datetime", "TIMESTAMP_NTZ"), ("dropoff_datetime", "TIMESTAMP_NTZ"),
             ("trip_distance", "DOUBLE"), ("pickup_location_id", "INT"),
             ("dropoff_location_id", "INT")]
KEY = [c for c, _ in KEY_TYPES]
ORDER = ["index", "vendor_id", "passenger_count", "rate_code_id", "payment_type",
         "fare_amount", "total_amount"]
ORDER_TYPES = ["INT", "INT", "INT", "INT", "INT", "DOUBLE", "DOUBLE"]
CHANGE_COLUMNS = (KEY_TYPES + list(zip(ORDER, ORDER_TYPES))
                  + [("trip_duration", "DOUBLE"), ("pickup_hour", "INT"), ("cents", "BIGINT"),
                     ("large", "DOUBLE"), ("plausible", "BOOLEAN"), ("old_vendor_id", "INT"), ("old_pickup_hour", "INT"),
                     ("old_cents", "BIGINT"), ("old_large", "DOUBLE"), ("old_plausible", "BOOLEAN")])
MONTH_PARTITION = [("pickup_month", "STRING")]
TOTAL_COLUMNS = [("chart", "STRING"), ("x", "INT"), ("rides", "BIGINT"), ("cents", "BIGINT"),
                 ("large", "DOUBLE")]
PAYLOAD = ORDER + ["trip_duration", "pickup_hour", "cents", "large", "plausible"]
FOLD_EVERY = 16  # batches


def prepared_trips(pre: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Pre-dedup trips with what the reports need: duration, pickup hour and
    month, total in cents and the plausibility verdict."""
    timed = with_duration(pre, "pickup_datetime", "dropoff_datetime")
    return timed.select(*KEY, *ORDER, "trip_duration",
                        F.hour("pickup_datetime").cast("int").alias("pickup_hour"),
                        F.coalesce(cents(F.col("total_amount")), F.lit(0)).alias("cents"),
                        F.coalesce(oversized(F.col("total_amount")), F.lit(0.0)).alias("large"),
                        F.coalesce(~short_expensive(rules), F.lit(False)).alias("plausible"),
                        F.date_format(F.to_date("pickup_datetime"), "yyyy-MM").alias("pickup_month"))


def best_per_key(trips: DataFrame) -> DataFrame:
    """One row per trip key: the lowest by row number and cleaned columns."""
    best = trips.groupBy(*KEY, "pickup_month").agg(
        F.min(F.struct(*[F.col(c) for c in PAYLOAD])).alias("b"))
    return best.select(*KEY, "pickup_month", *[F.col(f"b.{c}").alias(c) for c in PAYLOAD])


def kept_row_changes(batch_best: DataFrame, previous: DataFrame) -> DataFrame:
    """Keys whose kept row changes: the new row and the old row's share.

    ``previous`` holds earlier versions of (at least) the batch's keys."""
    old = (previous.groupBy(*KEY).agg(F.min(F.struct(*[F.col(c) for c in PAYLOAD])).alias("o")))
    joined = batch_best.join(old, on=KEY, how="left")
    new_order = F.struct(*[F.col(c) for c in ORDER])
    old_order = F.struct(*[F.col(f"o.{c}") for c in ORDER])
    changed = joined.filter(F.col("o").isNull() | (new_order < old_order))
    return changed.select(*KEY, *PAYLOAD, "pickup_month",
                          F.col("o.vendor_id").alias("old_vendor_id"),
                          F.col("o.pickup_hour").alias("old_pickup_hour"),
                          F.col("o.cents").alias("old_cents"), F.col("o.large").alias("old_large"),
                          F.col("o.plausible").alias("old_plausible"))


def total_deltas(changes: DataFrame) -> DataFrame:
    """(chart, x, rides, cents) changes of the totals from kept-row changes."""
    add = changes.filter("plausible").select(
        F.col("vendor_id").alias("v"), F.col("pickup_hour").alias("h"),
        F.lit(1).alias("n"), F.col("cents").alias("c"), F.col("large").alias("g"))
    sub = changes.filter(F.coalesce(F.col("old_plausible"), F.lit(False))).select(
        F.col("old_vendor_id").alias("v"), F.col("old_pickup_hour").alias("h"),
        F.lit(-1).alias("n"), (-F.col("old_cents")).alias("c"), (-F.col("old_large")).alias("g"))
    deltas = add.unionByName(sub)
    rides = deltas.groupBy(F.lit("rides").alias("chart"), F.col("h").alias("x")).agg(
        F.sum("n").alias("rides"), F.lit(0).cast("long").alias("cents"), F.lit(0.0).alias("large"))
    revenue = deltas.groupBy(F.lit("revenue").alias("chart"), F.col("v").alias("x")).agg(
        F.sum("n").alias("rides"), F.sum("c").alias("cents"), F.sum("g").alias("large"))
    return rides.unionByName(revenue)


def clean_topic_stream(spark: SparkSession, topic: Topic, header: str, columns: Sequence[str],
                       versions: str, versions_location: str, totals: str, totals_location: str,
                       rejects: str, rejects_location: str, checkpoint: str,
                       rules: TripRules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                       fold_every: int = FOLD_EVERY, added: Sequence[tuple[str, str]] = (),
                       add: Callable[[DataFrame], DataFrame] = lambda changes: changes):
    """Run the cleaning stream until caught up (restartable on ``checkpoint``).

    Before every ``fold_every``-th batch the versions of earlier batches are
    folded.  ``add`` may give each kept row further columns, named with their
    types in ``added``; they must depend on the row alone.
    """
    ensure_table(spark, versions, CHANGE_COLUMNS + list(added), versions_location, MONTH_PARTITION)
    ensure_table(spark, totals, TOTAL_COLUMNS, totals_location)
    ensure_table(spark, rejects, REJECT_COLUMNS, rejects_location)
    tag = stream_tag(checkpoint)
    width = len(columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load = f"{tag}-{batch_id:012d}"
        if batch_id and batch_id % fold_every == 0:
            fold_versions(session, versions, versions_location, totals, tag, batch_id)
        batch = batch.persist()
        classified = classify_messages(batch, header, width)
        append_load(rejected(classified), rejects, load)
        rows = decoded_rows(classified, columns)
        best = best_per_key(prepared_trips(pre_dedup_trips(typed_trips(rows, rules), rules),
                                           rules)).persist()
        months = [r[0] for r in best.select("pickup_month").distinct().collect()]
        previous = earlier_versions(session, versions, tag, load, months).join(
            best.select(*KEY), on=KEY, how="left_semi")
        # Changes derive from earlier loads of the table they go into, so they
        # are staged (per batch) before the load.
        staged_changes = f"{versions_location}_staging/{load}-changes"
        add(kept_row_changes(best, previous)).write.mode("overwrite").parquet(staged_changes)
        changes = session.read.parquet(staged_changes)
        append_load(changes, versions, load, ["pickup_month"])
        new = (previous_totals(session, totals, tag, batch_id).unionByName(total_deltas(changes))
               .groupBy("chart", "x").agg(F.sum("rides").alias("rides"), F.sum("cents").alias("cents"),
                                              F.sum("large").alias("large")))
        # The new totals derive from the table they go into, so they are
        # staged first; staging folders are per batch, so a replay rewrites
        # the same content.
        staged = f"{totals_location}_staging/{load}"
        new.write.mode("overwrite").parquet(staged)
        append_load(session.read.parquet(staged), totals, load)
        best.unpersist()
        batch.unpersist()

    stream = read_topic(spark, topic, streaming=True, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def fold_versions(spark: SparkSession, versions: str, versions_location: str, totals: str, tag: str,
                  before: int) -> None:
    """Fold the stream's versions from batches under ``before`` into one row per trip key.

    Only pickup months with several loads are read.  The folded rows become
    partitions first and the originals leave the catalog afterwards, so a
    break in between costs readers time but no rows, and the next fold clears
    it up.  Totals older than the last ones leave as well.  All batches under
    ``before`` must be finished: a retried one compares itself with earlier
    loads, which must still be told apart from its own.
    """
    end = f"{tag}-{before:012d}"
    months: dict[str, list[dict[str, str]]] = {}
    for part in partitions_of(spark, versions):
        if part[LOAD_ID].startswith(tag) and part[LOAD_ID] < end:
            months.setdefault(part["pickup_month"], []).append(part)
    old = {month: parts for month, parts in months.items() if len(parts) > 1}
    if old:
        table = spark.table(versions)
        rest = [c for c in table.columns if c not in {*KEY, *ORDER, LOAD_ID, "pickup_month"}]
        fold = uuid.uuid4().hex[:8]
        path = f"{versions_location}_folds/{tag}-{fold}"
        best = (table.filter(F.col(LOAD_ID).startswith(tag) & (F.col(LOAD_ID) < end) & F.col("pickup_month").isin(list(old)))
                .groupBy(*KEY, "pickup_month").agg(F.min(F.struct(*ORDER, *rest)).alias("b")))
        best.select(*KEY, "b.*", "pickup_month").write.partitionBy("pickup_month").parquet(path)
        # Sorts after the last folded batch and before the next one.
        load = f"{tag}-{before - 1:012d}-{fold}"
        register_partitions(spark, versions, [({LOAD_ID: load, "pickup_month": month}, f"{path}/pickup_month={month}")
                                              for month in old])
        retire_partitions(spark, versions, [part for parts in old.values() for part in parts])
    done = sorted(p[LOAD_ID] for p in partitions_of(spark, totals) if p[LOAD_ID].startswith(tag) and p[LOAD_ID] < end)
    retire_partitions(spark, totals, [{LOAD_ID: load} for load in done[:-1]])


def fold_cleaned_trips(spark: SparkSession, versions: str, versions_location: str, totals: str,
                       checkpoint: str) -> None:
    """Fold the versions of all finished batches; not while the stream runs, which folds by itself."""
    fold_versions(spark, versions, versions_location, totals, stream_tag(checkpoint),
                  finished_batches(spark, checkpoint))


def earlier_versions(spark: SparkSession, versions: str, tag: str, load: str,
                     months: Sequence[str]) -> DataFrame:
    """Versions written by this stream before ``load``, read only from the
    pickup-month partitions in ``months``."""
    return spark.table(versions).filter(F.col(LOAD_ID).startswith(tag)
                                        & (F.col(LOAD_ID) < F.lit(load))
                                        & F.col("pickup_month").isin(list(months)))


def previous_totals(spark: SparkSession, totals: str, tag: str, batch_id: int) -> DataFrame:
    """Totals as of the latest batch before ``batch_id`` (small: one row per
    hour and per vendor)."""
    t = spark.table(totals).filter(F.col(LOAD_ID).startswith(tag)
                                   & (F.col(LOAD_ID) < F.lit(f"{tag}-{batch_id:012d}")))
    last = t.agg(F.max(LOAD_ID).alias("m")).collect()[0]["m"]
    cols = [c for c, _ in TOTAL_COLUMNS]
    if last is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in TOTAL_COLUMNS))
    return t.filter(F.col(LOAD_ID) == last).select(*cols)


def current_totals(spark: SparkSession, totals: str, checkpoint: str | None = None) -> DataFrame:
    """The totals after the latest batch of the stream on ``checkpoint``, which
    can be left out while the table holds a single stream's totals."""
    loads = [p[LOAD_ID] for p in partitions_of(spark, totals)]
    tags = {stream_tag(checkpoint)} if checkpoint else {load.rpartition("-")[0] for load in loads}
    if len(tags) > 1:
        raise ValueError(f"{totals} holds the totals of several streams; name one by its checkpoint")
    last = max((load for load in loads if load.startswith(tuple(tags))), default=None)
    return spark.table(totals).filter(F.col(LOAD_ID) == F.lit(last))


def cleaned_from_versions(spark: SparkSession, versions: str, added: Sequence[str] = ()) -> DataFrame:
    """The cleaned trips: per key the version with the lowest row number,
    kept when plausible, with the columns ``added`` by the stream."""
    v = spark.table(versions)
    best = v.groupBy(*KEY).agg(F.min(F.struct(*ORDER, "trip_duration", "plausible", *added)).alias("b"))
    return best.filter("b.plausible").select(
        F.col("b.index").alias("index"), F.col("b.vendor_id").alias("vendor_id"),
        "pickup_datetime", "dropoff_datetime", F.col("b.passenger_count").alias("passenger_count"),
        "trip_distance", F.col("b.rate_code_id").alias("rate_code_id"), "pickup_location_id",
        "dropoff_location_id", F.col("b.payment_type").alias("payment_type"),
        F.col("b.fare_amount").alias("fare_amount"), F.col("b.total_amount").alias("total_amount"),
        F.col("b.trip_duration").alias("trip_duration"), *[F.col(f"b.{c}").alias(c) for c in added])
