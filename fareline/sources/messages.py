"""Trip messages: one record per message body, fields joined by commas.

The wire format is unquoted, as the sender writes it: a field holding a comma
therefore splits into two on arrival, and such a message is rejected instead
of being loaded with shifted fields.  A quoted mode (CSV quoting) is offered
for senders that need lossless transport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType)

from fareline.functions.text import csv_quote, join_fields, split_fields, utf8_text
from fareline.sources.csv_text import csv_fields

HEADER_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("raw_name", StringType()),
    StructField("column_name", StringType()), StructField("data_type", StringType()),
])


def encode_messages(df: DataFrame, columns: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """One message body per row: the fields in column order joined by ``sep``,
    unquoted, as UTF-8 bytes; NULL fields are written as ''."""
    cols = list(columns or df.columns)
    return df.select(F.encode(join_fields([F.col(c) for c in cols], sep), "UTF-8").alias("value"))


def encode_quoted(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One message body per row in quoted mode: CSV quoting of fields that
    hold a comma, quote, carriage return or newline; NULL becomes ''."""
    cols = list(columns or df.columns)
    return df.select(F.encode(F.concat_ws(",", *[csv_quote(F.col(c)) for c in cols]), "UTF-8")
                     .alias("value"))


def decode_quoted(messages: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    """Quoted-mode message bodies back to text columns bound by position."""
    fields = csv_fields(F.col(value).cast("string"))
    return messages.select(fields.alias("_f")).select(
        *[F.coalesce(F.get(F.col("_f"), i), F.lit("")).alias(c) for i, c in enumerate(columns)])


def header_text(messages: DataFrame) -> str:
    """The header message: the value at offset 0 of the lowest partition."""
    row = (messages.filter(F.col("offset") == 0)
           .agg(F.min_by(F.col("value"), F.col("partition")).alias("h")).collect()[0])
    if row["h"] is None:
        raise ValueError("the topic has no header message at offset 0")
    return bytes(row["h"]).decode("utf-8")


def header_columns(text: str, sep: str = ",") -> list[tuple[int, str, str, str]]:
    """(position, raw name, lower-cased name, 'string') per header field; the
    lower-cased names must be distinct."""
    raw = text.split(sep)
    lowered = [n.lower() for n in raw]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"header names collide after lower-casing: {raw}")
    return [(i + 1, r, n, "string") for i, (r, n) in enumerate(zip(raw, lowered))]


def classify_messages(messages: DataFrame, header: str, width: int, sep: str = ",") -> DataFrame:
    """Messages with their decoded text, fields and verdict: ``kind`` is
    'header', 'row' or 'reject', with a reason and field count for rejects.

    A NULL body is treated like an empty one (one empty field).
    """
    text = utf8_text(F.coalesce(F.col("value"), F.lit("").cast("binary")))
    fields = split_fields(F.col("_text"), sep)
    out = messages.withColumn("_text", text).withColumn("_fields", fields)
    n = F.size(F.col("_fields"))
    kind = (F.when(F.col("_text").isNull(), F.lit("reject"))
            .when(F.col("_text") == F.lit(header), F.lit("header"))
            .when(n == F.lit(width), F.lit("row")).otherwise(F.lit("reject")))
    reason = (F.when(F.col("_text").isNull(), F.lit("invalid_utf8"))
              .when((F.col("_text") != F.lit(header)) & (n != F.lit(width)), F.lit("field_count")))
    count = F.when(F.col("_text").isNotNull(), n).cast("int")
    return (out.withColumn("kind", kind).withColumn("reason", reason)
            .withColumn("field_count", F.when(F.col("reason") == "field_count", count).cast("int")))


def decoded_rows(classified: DataFrame, columns: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """The loadable messages as text rows bound by position."""
    rows = classified.filter(F.col("kind") == "row")
    return rows.select(*keep, *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)])


def rejected(classified: DataFrame) -> DataFrame:
    """The messages that cannot become a row, with the reason."""
    return (classified.filter(F.col("kind") == "reject")
            .select("partition", "offset", "value", "reason", "field_count"))


def recovered_messages(rejects: DataFrame, columns: Sequence[str], free_text: str, sep: str = ",") -> DataFrame:
    """Rejected messages with ``recovered`` and their fields as text columns.

    Only ``free_text`` may hold separators.  A valid message with too many
    fields is therefore read from both ends, and all text in between belongs
    to that column.  Other messages are not recovered and have NULL fields.
    """
    at, width = list(columns).index(free_text), len(columns)
    n = F.size("_fields")
    between = F.array_join(F.slice("_fields", at + 1, n - width + 1), sep)
    fields = [F.get("_fields", F.lit(i)) if i < at else between if i == at else F.get("_fields", n - width + i)
              for i in range(width)]
    found = F.coalesce(n > width, F.lit(False))
    return (rejects.withColumn("_fields", split_fields(utf8_text(F.col("value")), sep)).withColumn("recovered", found)
            .select(*rejects.columns, "recovered",
                    *[F.when(F.col("recovered"), f).alias(c) for c, f in zip(columns, fields)]))


def decode_messages(messages: DataFrame, header: str, columns: Sequence[str], sep: str = ",",
                    keep: Sequence[str] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a batch of messages; header copies are skipped."""
    classified = classify_messages(messages, header, len(columns), sep)
    return decoded_rows(classified, columns, keep), rejected(classified)


def ingest_counts(messages: DataFrame, header: str, width: int, sep: str = ",") -> DataFrame:
    """One row accounting for every message: headers, loaded rows, rejects."""
    c = classify_messages(messages, header, width, sep)
    return c.agg(F.count(F.lit(1)).cast("long").alias("messages"),
                 F.count_if(F.col("kind") == "header").cast("long").alias("header_messages"),
                 F.count_if(F.col("kind") == "row").cast("long").alias("loaded_rows"),
                 F.count_if(F.col("kind") == "reject").cast("long").alias("rejected_messages"))
