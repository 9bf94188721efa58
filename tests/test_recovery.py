"""Recovery of rejected messages whose free text holds commas."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.plans.topic_runs import consume_into
from fareline.plans.trips import recover_rejects
from fareline.plans.workspace import Workspace
from fareline.sources.messages import recovered_messages
from fareline.sources.tables import append_load, read_text_table


def test_fields_are_read_from_both_ends(spark):
    # Message bodies made up for the test.
    bodies = [b"1,a,b,c,9", b"1,,,9", b"1,9", b"1,a,b,\xff,9", None, b",,,,"]
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(bodies)],
                               "offset long, value binary")
    rows = recovered_messages(df, ["id", "note", "end"], "note").orderBy("offset").collect()
    assert [(r.recovered, r.id, r.note, r.end) for r in rows] == [
        (True, "1", "a,b,c", "9"), (True, "1", ",", "9"), *[(False, None, None, None)] * 3, (True, "", ",,", "")]


def test_recovered_rows_move_once(spark, sf001):
    ws = Workspace.create(spark, "recovery")
    consume_into(spark, sf001, ws)
    raw, rejects = ws.table("raw_trips"), ws.table("rejected_messages")
    # Messages made up for the test: 21 fields, one load with and one without a hopeless message.
    long, short = (bytearray(",".join(map(str, range(n))).encode()) for n in (21, 3))
    schema = "partition int, offset long, value binary, reason string, field_count int"
    mixed = [(9, 1, long, "field_count", 21), (9, 2, short, "field_count", 3)]
    append_load(spark.createDataFrame(mixed, schema), rejects, "mixed")
    append_load(spark.createDataFrame(mixed[:1] * 2, schema), rejects, "only-recoverable")
    before, quarantined = read_text_table(spark, raw).count(), spark.table(rejects).count()
    found = recover_rejects(spark, ws)
    gone = found.where("recovered").count()
    assert 3 <= gone < quarantined == found.count()
    for _ in range(2):
        assert read_text_table(spark, raw).count() == before + gone
        assert spark.table(rejects).count() == quarantined - gone
        assert spark.table(rejects).where(F.col("field_count") > 20).count() == 0
        assert recover_rejects(spark, ws).where("recovered").count() == 0
