"""The trip topic: Spark's Kafka source and sink, or a folder of Parquet
message files with the same columns (partition, offset, ts, key, value).

Both read from the earliest offset; as a stream with an ``availableNow``
trigger they stop once all available messages are read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StructField, StructType,
                               TimestampType)

from fareline.sources.csv_text import BOM, csv_records, first_header

MESSAGE_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("ts", TimestampType()), StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])


# File streams otherwise skip files that arrive with an old modification time.
ANY_AGE = "36500d"

POSITION = "position"  # the Kafka header that names a message's place in its source


@dataclass(frozen=True)
class Topic:
    """Where messages live.  ``kafka`` holds Kafka source/sink options (such
    as ``kafka.bootstrap.servers`` and ``subscribe``/``topic``); otherwise
    ``path`` is a folder of message files matching ``glob``."""

    path: str | None = None
    glob: str = "*.parquet"
    kafka: dict = field(default_factory=dict)
    # Kafka partitions that publishing spreads files over (one partition
    # gives a total order, header first).
    partitions: int = 1


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def topic_of_table(spark: SparkSession, path: str) -> Topic:
    """A topic over a message table stored at ``path``: a folder of Parquet
    files, or a single Parquet file (streamed through its parent folder with
    a file-name filter, since a file stream watches folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return Topic(path=path, glob="*.parquet")
    return Topic(path=str(hpath.getParent().toString()), glob=hpath.getName())


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                     F.col("timestamp").alias("ts"), "key", "value")


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = False,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """All messages of the topic from the earliest offset, undecoded."""
    if topic.kafka:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**topic.kafka).option("startingOffsets", "earliest")
        if max_offsets_per_trigger and streaming:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _kafka_columns(reader.load())
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(MESSAGE_SCHEMA).option("pathGlobFilter", topic.glob)
    if streaming:
        reader = reader.option("maxFileAge", ANY_AGE)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)


def read_first_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """The messages at offset 0 (where the header lives), without reading the
    rest of the topic: a Kafka read of partition 0 alone, ending after its
    first message, or an offset filter pushed into the Parquet scan."""
    if topic.kafka:
        name = topic.kafka.get("subscribe") or topic.kafka.get("topic")
        if not name or "," in name:
            raise ValueError("the header needs a single named topic")
        opts = {k: v for k, v in topic.kafka.items()
                if k not in ("subscribe", "subscribePattern", "assign", "topic")}
        reader = (spark.read.format("kafka").options(**opts)
                  .option("assign", json.dumps({name: [0]}))
                  .option("startingOffsets", json.dumps({name: {"0": -2}}))
                  .option("endingOffsets", json.dumps({name: {"0": 1}})))
        return _kafka_columns(reader.load())
    return read_topic(spark, topic).filter(F.col("offset") == 0)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append messages (``value``, ``partition`` and ``offset`` giving the
    send order) to the topic; keyless.

    For Kafka the message at partition 0, offset 0 (the header) is sent by
    its own earlier write.  Every other message goes to Kafka partition
    ``partition mod topic.partitions``, and each Kafka partition is written by
    one task in offset order, so a file's records keep their line order.  A
    Kafka header carries each message's own partition and offset, by which
    ``sent_positions`` finds it again.
    """
    if topic.kafka:
        opts = {k: v for k, v in topic.kafka.items() if k not in ("subscribe", "subscribePattern")}
        if "topic" not in opts and "subscribe" in topic.kafka:
            opts["topic"] = topic.kafka["subscribe"]
        first = (F.col("partition") == 0) & (F.col("offset") == 0)
        target = F.pmod(F.col("partition"), F.lit(topic.partitions)).cast("int")
        place = F.concat_ws(":", "partition", "offset").cast("binary")
        messages = messages.withColumn("headers", F.array(F.struct(F.lit(POSITION).alias("key"), place.alias("value"))))
        messages.filter(first).select(F.lit(0).alias("partition"), "value", "headers") \
            .write.format("kafka").options(**opts).save()
        rest = messages.filter(~first).withColumn("_to", target)
        (rest.repartition(topic.partitions, "_to").sortWithinPartitions("_to", "partition", "offset")
         .select(F.col("_to").alias("partition"), "value", "headers")
         .write.format("kafka").options(**opts).save())
        return
    (messages.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                     F.current_timestamp().alias("ts"), F.lit(None).cast("binary").alias("key"),
                     F.col("value").cast("binary"))
     .sortWithinPartitions("partition", "offset")
     .write.mode("append").parquet(topic.path))


def sent_positions(spark: SparkSession, topic: Topic, partitions: Sequence[int]) -> DataFrame | None:
    """The (partition, offset) that the topic has of some of the publisher's
    partitions; None if nothing was ever sent."""
    if topic.kafka:
        read = spark.read.format("kafka").options(**topic.kafka).option("includeHeaders", True).load()
        place = F.split(F.element_at(F.map_from_entries("headers"), POSITION).cast("string"), ":")
        sent = read.select(place[0].cast("int").alias("partition"), place[1].cast("long").alias("offset"))
    elif path_exists(spark, topic.path):
        sent = read_topic(spark, topic).select("partition", "offset")
    else:
        return None
    return sent.filter(F.col("partition").isin(list(partitions)))


def csv_messages(lines: DataFrame, file_col: str = "file_name", line_no: str = "line_no",
                 line: str = "line", sep: str = ",", numbered: DataFrame | None = None) -> DataFrame:
    """The messages that publishing CSV files sends, in send order.

    The header of the first file goes first (partition 0, offset 0), BOM and
    carriage return removed, case kept; the headers of later files are not
    sent.  Each non-empty record line becomes one message: its CSV fields
    joined by ``sep`` without quoting, whatever their number, as UTF-8.  File
    k (by name) is partition k and keeps its line order in the offsets.  Only
    the list of file names is ranked; records are never globally sorted.

    ``numbered`` (file name and partition) restricts the messages to some
    files; the header is then sent only along with partition 0.
    """
    header = first_header(lines, file_col, line_no, line)
    rank = F.row_number().over(Window.orderBy(file_col)) - 1
    ranked = (lines.select(file_col).distinct().withColumn("partition", rank.cast("int"))
              if numbered is None else numbered)
    records = csv_records(lines, file_col, line_no, line).join(ranked, on=file_col)
    body = records.select("partition", (F.col(line_no) - 1).cast("long").alias("offset"),
                          F.encode(F.array_join(F.col("fields"), sep), "UTF-8").alias("value"))
    spark = lines.sparkSession
    head = spark.createDataFrame([(0, 0, header.lstrip(BOM).encode("utf-8"))],
                                 "partition int, offset long, value binary")
    if numbered is not None:
        head = head.join(numbered.select("partition"), "partition", "left_semi")
    return head.unionByName(body)
