"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareline.operators.clean import clean_trip_rules
from fareline.operators.insights import count_by_hour, revenue_by
from fareline.plans import topic_runs as TR
from fareline.plans.workspace import Workspace
from fareline.sources import messages as MSG
from fareline.sources import tables as T
from fareline.sources.topic import Topic, read_topic
from fareline.streaming import cleaned as SC
from fareline.streaming import ingest


def batch_decoded(spark, folder):
    msgs = read_topic(spark, TR.trip_topic(folder))
    text = MSG.header_text(msgs)
    names = [c[2] for c in MSG.header_columns(text)]
    rows, rejects = MSG.decode_messages(msgs, text, names, keep=())
    return rows, rejects


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_consumed_table_equals_batch_decode(spark, sf001):
    rows, _ = batch_decoded(spark, sf001)
    assert multiset(TR.consume_trip_topic(spark, sf001)) == multiset(rows)


def test_restart_adds_no_rows_and_segments_load_once(spark, sf001):
    ws = Workspace.create(spark, "resume_test")
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    topic = Topic(path=ws.path("topic"))
    ck = ws.path("ck")
    bounds = [0, 100, 250, 10 ** 9]
    for lo, hi in zip(bounds, bounds[1:]):
        msgs.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").parquet(topic.path)
        TR.consume_into(spark, sf001, ws, checkpoint=ck, topic=topic)
    before = multiset(T.read_text_table(spark, ws.table("raw_trips")))
    TR.consume_into(spark, sf001, ws, checkpoint=ck, topic=topic)
    after = multiset(T.read_text_table(spark, ws.table("raw_trips")))
    rows, rejects = batch_decoded(spark, sf001)
    assert before == after == multiset(rows)
    assert spark.table(ws.table("rejected_messages")).count() == rejects.count()


def test_a_batch_keeps_only_undecoded_messages_in_memory(spark, monkeypatch):
    ws = Workspace.create(spark, "memory_test")
    header = ",".join(f"c{i}" for i in range(20))
    value = F.when(F.col("id") == 0, header).otherwise(F.concat_ws(",", *[(F.col("id") * 7919 + i).cast("string") for i in range(20)]))
    (spark.range(0, 20_000, 1, 1).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("ts"),
                                         F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))
     .write.parquet(ws.path("topic")))
    held, append = [], ingest.append_load

    def load(*args):
        append(*args)
        held.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    spark.catalog.clearCache()
    monkeypatch.setattr(ingest, "append_load", load)
    TR.consume_into(spark, "", ws, topic=Topic(path=ws.path("topic")))
    assert spark.table(ws.table("raw_trips")).count() == 19_999
    size = read_topic(spark, Topic(path=ws.path("topic"))).agg(F.sum(F.length("value"))).first()[0]
    assert held and max(held) < 1.5 * size


def test_clean_stream_equals_batch_cleaning(spark, sf001):
    rows, _ = batch_decoded(spark, sf001)
    expected = clean_trip_rules(rows)
    ws = TR._clean_stream(spark, sf001)
    got = SC.cleaned_from_versions(spark, ws.table("versions"))
    assert multiset(got) == multiset(expected)
    totals = SC.current_totals(spark, ws.table("totals"))
    rides = {r["x"]: r["rides"] for r in totals.filter("chart = 'rides' AND rides > 0").collect()}
    assert rides == {r["pickup_hour"]: r["rides"] for r in count_by_hour(expected).collect()}
    revenue = {r["x"]: r["cents"] / 100 for r in
               totals.filter("chart = 'revenue' AND rides > 0 AND x IS NOT NULL").collect()}
    assert revenue == {r["vendor_id"]: r["revenue"] for r in revenue_by(expected).collect()}


def test_late_lower_index_copy_replaces_kept_row(spark, scratch):
    # Made-up messages: the same trip twice, the later message carrying a lower
    # row number and another vendor and total.
    header = ("unnamed0,vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,"
              "trip_distance,ratecodeid,store_and_fwd_flag,pulocationid,dolocationid,payment_type,"
              "fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,"
              "congestion_surcharge,airport_fee")
    trip = "{i},{v},2024-01-01 08:00:00,2024-01-01 08:20:00,1,3.0,1,N,5,6,1,15.0,0,0,0,0,0,{t},0,0"
    folder = os.path.join(scratch, "topic")
    ws = Workspace.create(spark, "late")
    names = header.split(",")
    batches = [[header, trip.format(i=9, v=1, t="20.00")], [trip.format(i=3, v=2, t="30.50")]]
    offset = 0
    for values in batches:
        rows = [(0, offset + k, v.encode()) for k, v in enumerate(values)]
        offset += len(values)
        (spark.createDataFrame(rows, "partition int, offset long, value binary")
         .withColumn("ts", F.current_timestamp()).withColumn("key", F.lit(None).cast("binary"))
         .select("partition", "offset", "ts", "key", "value").write.mode("append").parquet(folder))
        SC.clean_topic_stream(spark, Topic(path=folder), header, names, ws.table("versions"),
                              ws.path("versions"), ws.table("totals"), ws.path("totals"),
                              ws.table("rejects"), ws.path("rejects"), ws.path("ck"))
    got = SC.cleaned_from_versions(spark, ws.table("versions")).collect()
    assert [(r["index"], r["vendor_id"]) for r in got] == [(3, 2)]
    totals = {(r["chart"], r["x"]): (r["rides"], r["cents"])
              for r in SC.current_totals(spark, ws.table("totals")).collect()}
    assert totals[("revenue", 2)] == (1, 3050)
    assert totals.get(("revenue", 1), (0, 0)) == (0, 0)
    assert totals[("rides", 8)][0] == 1


def test_clean_stream_restart_adds_nothing(spark, sf001):
    ws = Workspace.create(spark, "clean_restart")
    text, names = TR._header(spark, sf001)
    args = (spark, TR.trip_topic(sf001), text, names, ws.table("versions"), ws.path("versions"),
            ws.table("totals"), ws.path("totals"), ws.table("rejects"), ws.path("rejects"),
            ws.path("ck"))
    SC.clean_topic_stream(*args)
    first = (multiset(SC.cleaned_from_versions(spark, ws.table("versions"))),
             multiset(SC.current_totals(spark, ws.table("totals"))),
             spark.table(ws.table("versions")).count(), spark.table(ws.table("rejects")).count())
    SC.clean_topic_stream(*args)
    again = (multiset(SC.cleaned_from_versions(spark, ws.table("versions"))),
             multiset(SC.current_totals(spark, ws.table("totals"))),
             spark.table(ws.table("versions")).count(), spark.table(ws.table("rejects")).count())
    assert first == again
