"""CSV text: real files read by Spark's CSV source, and CSV lines held in a
table parsed with the same rules by Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# One CSV field, starting at the start of the text or right after a comma
# (the comma itself is never consumed, so empty fields are found too): either
# quoted, with doubled inner quotes, or a run of non-comma characters.  The
# possessive repeat keeps no way back, so long fields don't exhaust the stack.
CSV_FIELD = r'(?:^|(?<=,))("(?:[^"]|"")*+"|[^,]*)'
BOM = "﻿"


def text_schema(columns: Sequence[str]) -> StructType:
    """An all-text schema with ``columns`` in order."""
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files with a header as text: quotes honoured, doubled quotes
    unescaped, spaces kept, nothing typed.  Missing and empty fields are ''.

    The header line of each file is skipped and ``columns`` name the fields,
    so the schema is fixed before reading and no inference pass is made.
    """
    df = (spark.read.option("header", True).option("enforceSchema", True)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .schema(text_schema(columns)).csv(path))
    return df.na.fill("")


def strip_line(line: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record, as an array of text: quotes removed and
    doubled quotes unescaped; the number of fields is whatever the line has."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')))
        .otherwise(f))


def header_names(header_line: str) -> list[str]:
    """Column names from a header line: BOM and carriage return removed,
    lower-cased; names must be distinct."""
    text = header_line.lstrip(BOM).rstrip("\r")
    names = [n.lower() for n in text.split(",")]
    if len(set(names)) != len(names):
        raise ValueError(f"header names collide after lower-casing: {names}")
    return names


def csv_records(lines: DataFrame, file_col: str = "file_name", line_no: str = "line_no",
                line: str = "line") -> DataFrame:
    """Record lines of CSV files held one line per row: every non-empty line
    after line 1 of its file, with its fields parsed and its position kept."""
    text = strip_line(F.col(line))
    return (lines.filter((F.col(line_no) > 1) & (text != F.lit("")))
            .select(file_col, line_no, csv_fields(text).alias("fields")))


def first_header(lines: DataFrame, file_col: str = "file_name", line_no: str = "line_no",
                 line: str = "line") -> str:
    """The header line of the first file by name (BOM and \\r removed)."""
    row = (lines.filter(F.col(line_no) == 1)
           .agg(F.min_by(F.col(line), F.col(file_col)).alias("h")).collect()[0])
    if row["h"] is None:
        raise ValueError("no header line found")
    return row["h"].lstrip(BOM).rstrip("\r")


def bind_fields(records: DataFrame, columns: Sequence[str], fields: str = "fields") -> DataFrame:
    """Bind parsed fields to ``columns`` by position; missing fields are ''."""
    arr = F.col(fields)
    return records.select(*[F.coalesce(F.get(arr, i), F.lit("")).alias(c)
                            for i, c in enumerate(columns)])


def parse_csv_lines(lines: DataFrame, **cols) -> DataFrame:
    """Read CSV files held as lines into one text row per record, named by the
    first file's header."""
    names = header_names(first_header(lines, **cols))
    return bind_fields(csv_records(lines, **cols), names)


def parse_by_own_headers(lines: DataFrame, columns: Sequence[str], file_col: str = "file_name", line_no: str = "line_no",
                         line: str = "line") -> DataFrame:
    """Read CSV files held as lines whose headers may differ: the file's name and
    ``columns``, each field under the name that its own file's header gives it.

    Header names compare without byte-order mark, case and surrounding spaces.
    Empty or missing fields are ''; a column that the file's header lacks is
    NULL.  A header that names a column twice, or one that ``columns`` lacks, is
    an error, as its fields would be lost.
    """
    names = F.transform(csv_fields(F.ltrim(strip_line(F.col(line)), F.lit(BOM))), lambda n: F.lower(F.trim(n)))
    headers = lines.filter(F.col(line_no) == 1).select(file_col, names.alias("names"))
    lost = headers.filter((F.size(F.array_distinct("names")) < F.size("names"))
                          | (F.size(F.array_except("names", F.array(*map(F.lit, columns)))) > 0)).first()
    if lost:
        raise ValueError(f"the header of {lost[0]} has repeated or unknown names: {lost[1]}")
    records = csv_records(lines, file_col, line_no, line).join(headers, file_col)
    places = [F.array_position("names", F.lit(c)).cast("int") for c in columns]
    return records.select(file_col, *(F.when(at > 0, F.coalesce(F.get("fields", at - 1), F.lit(""))).alias(c)
                                      for at, c in zip(places, columns)))
