"""Upkeep of stream-filled tables: merged loads, folded versions, withdrawn files and saved outlier models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators.saved_forest import load_detector, save_detector
from fareline.plans import upkeep
from fareline.plans.runs import rule_cleaned
from fareline.plans.topic_runs import clean_trip_topic
from fareline.plans.trips import consume_topic, label_new_trips
from fareline.plans.workspace import Workspace
from fareline.sources import messages as MSG
from fareline.sources.merges import merge_loads
from fareline.sources.tables import LOAD_ID, append_load, partitions_of
from fareline.sources.topic import Topic
from fareline.streaming import cleaned
from fareline.streaming.ingest import finished_batches, stream_tag


@pytest.fixture(scope="module")
def segments(spark, sf001):
    """The messages in four parts, in the order of their offsets."""
    messages = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    cuts = messages.approxQuantile("offset", [0.25, 0.5, 0.75], 0.0)
    bounds = [-1, *cuts, 1e18]
    return [messages.where((F.col("offset") > a) & (F.col("offset") <= b)) for a, b in zip(bounds, bounds[1:])]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merged_loads_keep_every_row_once(spark, segments):
    ws = Workspace.create(spark, "merge_test")
    topic, checkpoint = Topic(path=ws.path("topic")), ws.path("checkpoint")
    for part in segments:
        part.write.mode("append").parquet(topic.path)
        consume_topic(spark, topic, ws, checkpoint, max_files_per_trigger=1)
        want = rows_of(spark.table(ws.table("raw_trips")).drop(LOAD_ID)) if part is segments[0] else None
        found = upkeep.merge_raw_loads(spark, ws, checkpoint)
        assert want is None or rows_of(found) == want
    view, table = upkeep.current_rows(ws), ws.table("raw_trips")
    all_rows, some = rows_of(found), spark.createDataFrame(found.limit(20).collect(), found.schema)
    assert spark.table(view).select(LOAD_ID).distinct().count() == 1
    # A batch that is retried after its load was merged writes it again, but readers don't see it.
    append_load(some, table, f"{stream_tag(checkpoint)}-1")
    assert rows_of(spark.table(view).drop(LOAD_ID)) == all_rows
    # A merge that breaks off before the view changes leaves a load that readers don't see either.
    append_load(some, table, "merged-broken")
    merge_loads(spark, table, ws.path("raw_trips"), view, stream_tag(checkpoint), finished_batches(spark, checkpoint))
    assert rows_of(spark.table(view).drop(LOAD_ID)) == all_rows


def test_folded_versions_keep_one_row_per_trip_and_totals_per_stream(spark, sf001, segments):
    ws = Workspace.create(spark, "fold_test")
    topic = Topic(path=ws.path("topic"))
    text = MSG.header_text(spark.read.parquet(f"{sf001}/trip_messages.parquet"))
    names = [c[2] for c in MSG.header_columns(text)]

    def run(checkpoint):
        cleaned.clean_topic_stream(spark, topic, text, names, ws.table("versions"), ws.path("versions"), ws.table("totals"), ws.path("totals"),
                                   ws.table("rejects"), ws.path("rejects"), ws.path(checkpoint), fold_every=2)
    for part in segments:
        part.write.mode("append").parquet(topic.path)
        run("one")
    cleaned.fold_cleaned_trips(spark, ws.table("versions"), ws.path("versions"), ws.table("totals"), ws.path("one"))
    versions = spark.table(ws.table("versions"))
    assert versions.count() == versions.select(*cleaned.KEY).distinct().count()
    months = [p["pickup_month"] for p in partitions_of(spark, ws.table("versions"))]
    assert len(months) == len(set(months))
    want = rows_of(clean_trip_topic(spark, sf001))
    assert rows_of(cleaned.cleaned_from_versions(spark, ws.table("versions"))) == want
    run("two")  # another stream into the same tables has totals of its own
    for checkpoint in ("one", "two"):
        totals = cleaned.current_totals(spark, ws.table("totals"), ws.path(checkpoint)).where("chart = 'rides'")
        assert totals.agg(F.sum("rides")).first()[0] == len(want)
    with pytest.raises(ValueError):
        cleaned.current_totals(spark, ws.table("totals"))


def test_new_trips_are_labelled_by_the_saved_model_alone(spark, sf001, segments):
    ws = Workspace.create(spark, "label_test")
    rule_cleaned(spark, sf001).write.parquet(ws.path("trips"))
    save_detector(spark.read.parquet(ws.path("trips")), ws.path("detector"), trees=20)
    topic = Topic(path=ws.path("topic"))
    for part in [*segments, None]:
        if part is not None:
            part.write.mode("append").parquet(topic.path)
        found = label_new_trips(spark, topic, ws, ws.path("detector"), max_files_per_trigger=1)
    trips = clean_trip_topic(spark, sf001)
    assert rows_of(found) == rows_of(load_detector(spark, ws.path("detector")).label(trips).select(*found.columns))
    score = found.groupBy("outlier_prediction").agg(F.min("anomaly_score"), F.max("anomaly_score"))
    seen = {r[0]: (r[1], r[2]) for r in score.collect()}
    assert seen[-1][0] > seen[1][1]
    save_detector(trips.limit(1), ws.path("nothing"))
    label = load_detector(spark, ws.path("nothing")).label(trips).select("anomaly_score", "outlier_prediction").distinct()
    assert [tuple(r) for r in label.collect()] == [(None, 1)]
