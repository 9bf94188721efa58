"""Shared pieces of the text operators: words, Arrow batches, staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fareline.session import shared_root
from fareline.workers import ship_by_value

# A word is a run of anything but ASCII white space; bytes.split() cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """mapInArrow with this package's functions shipped along."""
    ship_by_value()
    return df.mapInArrow(fn, schema)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def strings(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column as str, NULL as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def staged(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write a frame once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own slices.  ``schema`` reads the columns as other
    types with the same storage.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/llm-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)
