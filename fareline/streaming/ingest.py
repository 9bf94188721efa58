"""Streaming ingest into the all-text raw table.

The column names are fixed before the stream starts (from the header
message, read as a small batch query).  Every micro-batch is read once; its
rows and its rejects are written into the batch's own ``load_id``
partition of the raw and reject tables, so a replayed batch replaces itself
and each message lands exactly once.  Progress lives in the checkpoint, not
in the tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.sources.csv_text import text_schema
from fareline.sources.messages import classify_messages, decoded_rows, rejected
from fareline.sources.tables import append_load, ensure_table, ensure_text_table
from fareline.sources.topic import ANY_AGE, Topic, read_topic

REJECT_COLUMNS = [("partition", "INT"), ("offset", "BIGINT"), ("value", "BINARY"),
                  ("reason", "STRING"), ("field_count", "INT")]


FILE_NAME = "file_name"


def stream_tag(checkpoint: str) -> str:
    """A short name of the stream, stable across restarts on one checkpoint."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """The number of the first batch that the checkpoint does not record as finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max([int(n) + 1 for n in names if n.isdigit()], default=0)


def ingest_topic(spark: SparkSession, topic: Topic, header: str, columns: Sequence[str],
                 table: str, table_location: str, rejects: str, rejects_location: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Load the topic from its earliest unprocessed message until caught up.

    Creates the raw and reject tables if absent, then runs one bounded
    (``availableNow``) streaming query and waits for it.  Restarting on the
    same checkpoint continues after the last committed batch.
    """
    ensure_text_table(spark, table, columns, table_location)
    ensure_table(spark, rejects, REJECT_COLUMNS, rejects_location)
    tag = stream_tag(checkpoint)
    width = len(columns)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Undecoded messages take a fraction of the room that their fields need.
        messages = batch.persist()
        try:
            classified = classify_messages(messages, header, width)
            append_load(decoded_rows(classified, columns), table, f"{tag}-{batch_id}")
            append_load(rejected(classified), rejects, f"{tag}-{batch_id}")
        finally:
            messages.unpersist()

    stream = read_topic(spark, topic, streaming=True, max_files_per_trigger=max_files_per_trigger,
                        max_offsets_per_trigger=max_offsets_per_trigger)
    query = (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def delivered_name(folder: str) -> Column:
    """The name in the watched ``folder`` under which a file, or a folder of its parts, was delivered."""
    watched = folder.rstrip("/*").rpartition("/")[2]
    return F.substring_index(F.substring_index("_metadata.file_path", f"/{watched}/", -1), "/", 1)


def ingest_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str], table: str,
                      table_location: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      keep_names: bool = False) -> StreamingQuery:
    """Load every CSV file that has arrived in ``folder`` and not been loaded
    yet, with a fixed all-text schema; a file is never loaded twice, also
    after a restart on the same checkpoint.  With ``keep_names`` the table has
    a last column file_name, by which a file can be withdrawn."""
    ensure_text_table(spark, table, [*columns, FILE_NAME] if keep_names else columns, table_location)
    tag = stream_tag(checkpoint)
    reader = (spark.readStream.schema(text_schema(columns)).option("header", True)
              .option("enforceSchema", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)
    if keep_names:
        stream = stream.select("*", delivered_name(folder).alias(FILE_NAME))

    def load(batch: DataFrame, batch_id: int) -> None:
        append_load(batch.na.fill(""), table, f"{tag}-{batch_id}")

    query = (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stream_to_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Copy a stream into Parquet files with the exactly-once file sink, until
    caught up."""
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(path))
    query.awaitTermination()
    return query
