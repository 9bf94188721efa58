"""Ready-made runs of the ingest side over a folder of tables: the trip
topic (``trip_messages``) and the source CSV files held as lines
(``trip_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.clean import normalize_names
from fareline.operators.saved_forest import save_detector
from fareline.plans.trips import (clean_and_write, consume_topic, ingest_csv_lines, label_new_trips, recover_rejects,
                                  report_frame, write_insights)
from fareline.plans.workspace import Workspace
from fareline.preset import CONTAMINATION
from fareline.sources import messages as MSG
from fareline.sources import tables as T
from fareline.sources.csv_text import parse_csv_lines
from fareline.sources.topic import Topic, csv_messages, publish, read_topic, topic_of_table
from fareline.streaming import cleaned as SC
from fareline.streaming.ingest import stream_to_files


def trip_topic(folder: str) -> Topic:
    """The folder's trip message table as a topic."""
    from pyspark.sql import SparkSession
    return topic_of_table(SparkSession.active(), f"{folder}/trip_messages.parquet")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's messages, undecoded."""
    return read_topic(spark, trip_topic(folder))


def _header(spark: SparkSession, folder: str) -> tuple[str, list[str]]:
    """The header message's text and its lower-cased column names."""
    text = MSG.header_text(_messages(spark, folder))
    return text, [c[2] for c in MSG.header_columns(text)]


def read_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message once, undecoded, read as a bounded stream."""
    ws = Workspace.create(spark, "topic_copy")
    stream = read_topic(spark, trip_topic(folder), streaming=True)
    stream_to_files(stream.select("partition", "offset", "ts", "value"), ws.path("messages"),
                    ws.path("checkpoint"))
    return spark.read.parquet(ws.path("messages"))


def trip_message_header(spark: SparkSession, folder: str) -> DataFrame:
    """The header's fields: position, name as sent, lower-cased name, type."""
    text = MSG.header_text(_messages(spark, folder))
    return spark.createDataFrame(MSG.header_columns(text), MSG.HEADER_SCHEMA)


def decode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable message as 20 text fields with its position."""
    text, names = _header(spark, folder)
    rows, _ = MSG.decode_messages(_messages(spark, folder), text, names)
    return rows


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected messages with their reason to their own table."""
    text, names = _header(spark, folder)
    _, rejects = MSG.decode_messages(_messages(spark, folder), text, names)
    ws = Workspace.create(spark, "rejects")
    rejects.write.mode("overwrite").parquet(ws.path("rejected_messages"))
    return spark.read.parquet(ws.path("rejected_messages"))


def normalize_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Decode with the header names as sent, then lower-case them."""
    text = MSG.header_text(_messages(spark, folder))
    sent = text.split(",")
    rows, _ = MSG.decode_messages(_messages(spark, folder), text, sent, keep=())
    return normalize_names(rows)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, header copies, loaded rows and rejects of the topic."""
    text, names = _header(spark, folder)
    return MSG.ingest_counts(_messages(spark, folder), text, len(names))


def create_raw_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw table from the header unless it exists (here: twice,
    the second time leaving the first table untouched)."""
    _, names = _header(spark, folder)
    ws = Workspace.create(spark, "raw_table")
    T.ensure_text_table(spark, ws.table("raw_trips"), names, ws.path("raw_trips"))
    cols = T.ensure_text_table(spark, ws.table("raw_trips"), names, ws.path("raw_trips"))
    return spark.createDataFrame(cols, "position int, column_name string, data_type string")


def append_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Append the decoded messages to a raw table holding ``raw_trips``; the
    append is run twice to show that a retried load adds nothing."""
    text, names = _header(spark, folder)
    ws = Workspace.create(spark, "append")
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet")
    T.ensure_text_table(spark, ws.table("raw_trips"), raw.columns, ws.path("raw_trips"))
    T.append_load(raw, ws.table("raw_trips"), "raw_trips")
    rows, _ = MSG.decode_messages(_messages(spark, folder), text, names, keep=())
    for _ in range(2):
        T.append_load(rows, ws.table("raw_trips"), "trip_messages")
    return T.read_text_table(spark, ws.table("raw_trips"))


def consume_into(spark: SparkSession, folder: str, ws: Workspace, checkpoint: str | None = None,
                 topic: Topic | None = None, max_files_per_trigger: int | None = None) -> None:
    """Stream a topic (by default the folder's trip messages) into the
    workspace's raw table."""
    consume_topic(spark, topic or trip_topic(folder), ws, checkpoint,
                  max_files_per_trigger=max_files_per_trigger)


def consume_trip_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the raw table (and rejects into theirs)."""
    ws = Workspace.create(spark, "consume")
    consume_into(spark, folder, ws)
    return T.read_text_table(spark, ws.table("raw_trips"))


def recover_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the raw table, then load the rejected messages
    that only have commas in their free text."""
    ws = Workspace.create(spark, "recover")
    consume_into(spark, folder, ws)
    return recover_rejects(spark, ws)


def _clean_stream(spark: SparkSession, folder: str) -> Workspace:
    """Run the cleaned-trip stream over the folder's topic in a new workspace."""
    ws = Workspace.create(spark, "clean_stream")
    text, names = _header(spark, folder)
    SC.clean_topic_stream(spark, trip_topic(folder), text, names, ws.table("versions"),
                          ws.path("versions"), ws.table("totals"), ws.path("totals"),
                          ws.table("rejects"), ws.path("rejects"), ws.path("checkpoint"))
    return ws


def clean_trip_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trips kept up to date by the stream over the whole topic."""
    ws = _clean_stream(spark, folder)
    return SC.cleaned_from_versions(spark, ws.table("versions"))


def flag_new_trip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an outlier model on the folder's existing trips, then label
    the trips that stream in from the topic by the saved model."""
    ws = Workspace.create(spark, "new_outliers")
    clean_and_write(spark.read.parquet(f"{folder}/raw_trips.parquet"), ws, "existing_trips", contamination=None)
    save_detector(spark.table(ws.table("existing_trips")), ws.path("detector"))
    return label_new_trips(spark, trip_topic(folder), ws, ws.path("detector"))


def stream_rides_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per pickup hour as the stream's totals hold them after the last batch."""
    ws = _clean_stream(spark, folder)
    t = SC.current_totals(spark, ws.table("totals"), ws.path("checkpoint"))
    return (t.filter((F.col("chart") == "rides") & (F.col("rides") > 0))
            .select(F.col("x").alias("pickup_hour"), F.col("rides").cast("long")))


def stream_revenue_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per vendor as the stream's totals hold them after the last batch."""
    ws = _clean_stream(spark, folder)
    t = SC.current_totals(spark, ws.table("totals"), ws.path("checkpoint"))
    return (t.filter((F.col("chart") == "revenue") & (F.col("rides") > 0) & F.col("x").isNotNull())
            .select(F.col("x").alias("vendor_id"), (F.col("cents") / F.lit(100.0) + F.col("large")).alias("revenue")))


# --- CSV files -------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's CSV lines table."""
    return spark.read.parquet(f"{folder}/trip_csv_lines.parquet")


def read_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files' records as text rows named by the first file's header."""
    return parse_csv_lines(_lines(spark, folder))


def publish_csv(spark: SparkSession, folder: str, ws: Workspace) -> Topic:
    """Publish the folder's CSV records to a new topic in the workspace."""
    topic = Topic(path=ws.path("topic"))
    publish(csv_messages(_lines(spark, folder)), topic)
    return topic


def publish_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Send the CSV records to a topic, header first; returns the messages."""
    ws = Workspace.create(spark, "publish")
    topic = publish_csv(spark, folder, ws)
    return read_topic(spark, topic).orderBy("partition", "offset").select("value")


def ingest_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files to topic to raw table; the job runs twice, and its second run
    adds no rows."""
    ws = Workspace.create(spark, "ingest_csv")
    for _ in range(2):
        ingest_csv_lines(spark, _lines(spark, folder), ws)
    return T.read_text_table(spark, ws.table("raw_trips"))


def run_trip_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch in order: CSV to topic to raw table, clean with rules
    and forest, then the chart datasets.  An error stops the run."""
    ws = Workspace.create(spark, "batch")
    ingest_csv_lines(spark, _lines(spark, folder), ws)
    raw = T.read_text_table(spark, ws.table("raw_trips"))
    report = clean_and_write(raw, ws, contamination=CONTAMINATION)
    write_insights(spark, ws.table("cleaned_trips"), ws)
    return report_frame(spark, report, ["raw_rows", "rule_rows", "clean_rows", "removed_rows"])
