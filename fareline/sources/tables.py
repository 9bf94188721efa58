"""The raw and cleaned tables, as catalog tables over Parquet folders, or
JDBC tables when connection options are given.

The raw table is all text and partitioned by ``load_id``: every load (a batch
append, or one micro-batch of the ingest stream) replaces exactly its own
partition, so a retried load never adds rows twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_ID = "load_id"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def quote_name(name: str) -> str:
    """Validate and back-quote a column or table name part for SQL text."""
    if not _NAME.match(name):
        raise ValueError(f"not a valid name: {name!r}")
    return f"`{name}`"


def qualified(name: str) -> str:
    """Validate and back-quote a (database-qualified) table name."""
    return ".".join(quote_name(p) for p in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a catalog database at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION '{location}'")
    return name


def ensure_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]],
                 location: str, partitions: Sequence[tuple[str, str]] = ()) -> list[tuple[int, str, str]]:
    """Create a load-partitioned table of (name, SQL type) columns unless one
    exists; an existing table is never dropped, emptied or altered.

    ``partitions`` adds partition columns below ``load_id`` (filled from the
    rows at each load).  Returns the table's data columns afterwards as
    (position, name, type).
    """
    cols = ", ".join(f"{quote_name(c)} {t}" for c, t in list(columns) + list(partitions))
    parts = ", ".join([LOAD_ID] + [quote_name(c) for c, _ in partitions])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(table)} ({cols}, {LOAD_ID} STRING) "
              f"USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'")
    skip = {LOAD_ID, *[c for c, _ in partitions]}
    fields = [f for f in spark.table(table).schema.fields if f.name not in skip]
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def ensure_text_table(spark: SparkSession, table: str, columns: Sequence[str],
                      location: str) -> list[tuple[int, str, str]]:
    """Create an all-text table with ``columns`` unless one exists."""
    return ensure_table(spark, table, [(c, "STRING") for c in columns], location)


def append_load(df: DataFrame, table: str, load_id: str, partitions: Sequence[str] = ()) -> None:
    """Append ``df`` to a load-partitioned table as the load ``load_id``.

    Only that load's partitions are replaced (INSERT OVERWRITE with a static
    ``load_id``), so running the same load again, after a failure or for a
    replayed micro-batch, leaves one copy of its rows.  Columns are matched
    by name and cast to the table's types; ``partitions`` are the further
    partition columns, taken from the rows.
    """
    spark = df.sparkSession
    skip = {LOAD_ID, *partitions}
    fields = spark.table(table).schema.fields
    target = [f for f in fields if f.name not in skip]
    extra = [f for f in fields if f.name in partitions]
    missing = [f.name for f in target + extra if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    if not re.match(r"^[A-Za-z0-9_-]+$", load_id):
        raise ValueError(f"not a valid load id: {load_id!r}")
    view = f"_load_{uuid.uuid4().hex[:12]}"
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target + extra]) \
        .createOrReplaceTempView(view)
    try:
        cols = ", ".join(quote_name(f.name) for f in target + extra)
        spec = ", ".join([f"{LOAD_ID} = '{load_id}'"] + [quote_name(f.name) for f in extra])
        spark.sql(f"INSERT OVERWRITE TABLE {qualified(table)} PARTITION ({spec}) "
                  f"SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_loads(df: DataFrame, table: str) -> None:
    """Replace the loads that ``df`` names in its load column; other loads stay.

    ``df`` has all columns of the table.  A load without rows in ``df`` is
    left as it is.
    """
    spark = df.sparkSession
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def partitions_of(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The table's partitions as {column: value}, from the catalog alone."""
    return [dict(part.split("=", 1) for part in row[0].split("/"))
            for row in spark.sql(f"SHOW PARTITIONS {qualified(table)}").collect()]


def _spec(partition: dict[str, str]) -> str:
    pairs = []
    for column, value in partition.items():
        if not re.match(r"^[A-Za-z0-9_-]+$", value):
            raise ValueError(f"not a valid partition value: {value!r}")
        pairs.append(f"{quote_name(column)} = '{value}'")
    return f"PARTITION ({', '.join(pairs)})"


def register_partitions(spark: SparkSession, table: str, places: Sequence[tuple[dict[str, str], str]]) -> None:
    """Make folders that are already written partitions of ``table``, all in one catalog change."""
    if places:
        added = " ".join(f"{_spec(partition)} LOCATION '{path}'" for partition, path in places)
        spark.sql(f"ALTER TABLE {qualified(table)} ADD {added}")


def retire_partitions(spark: SparkSession, table: str, partitions: Sequence[dict[str, str]]) -> None:
    """Take partitions out of the catalog in one change.

    Their files stay, so that queries that are reading them can finish; the
    table's owner can remove them later.
    """
    if partitions:
        spark.sql(f"ALTER TABLE {qualified(table)} DROP IF EXISTS {', '.join(map(_spec, partitions))}")


def read_text_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a load-partitioned text table, without the load column."""
    df = spark.table(table)
    return df.drop(LOAD_ID) if LOAD_ID in df.columns else df


def overwrite_table(df: DataFrame, table: str, location_root: str,
                    partition_by: Sequence[str] = ()) -> str:
    """Replace a catalog table's rows and schema with ``df``.

    The table's name is a view of its current version.  The new version is
    written completely into a fresh folder first; then one catalog change
    points the view at it, so a reader always sees the old rows or the new
    ones.  Earlier versions' folders are left in place for their readers and
    can be removed by the table's owner.  A plain table of that name makes way
    for the view once.
    """
    spark = df.sparkSession
    location = f"{location_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"DROP TABLE {qualified(table)}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(table)} AS SELECT * FROM parquet.`{location}`")
    return location


def overwrite_jdbc(df: DataFrame, table: str, jdbc: dict, batch_size: int = 10_000) -> None:
    """Replace a JDBC table's rows and schema with ``df`` (the table is
    dropped and created again from the DataFrame's schema); rows are sent in
    batches of ``batch_size``."""
    props = {k: v for k, v in jdbc.items() if k != "url"}
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(jdbc["url"], table, mode="overwrite", properties=props)


def write_by_day(df: DataFrame, path: str, ts: str = "pickup_datetime",
                 date_col: str = "pickup_date") -> DataFrame:
    """Write ``df`` partitioned by the calendar date of ``ts``; replaces the
    folder's earlier content.  Rebalancing on the date gives a small day one
    file; a date holding many rows is split over several tasks."""
    out = df.withColumn(date_col, F.to_date(F.col(ts)))
    out.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
    schema = out.schema
    return df.sparkSession.read.schema(schema).parquet(path)


def read_query(spark: SparkSession, sql: str, jdbc: dict | None = None) -> DataFrame:
    """Load a query's result: pushed to the database for JDBC sources, planned
    by Spark for catalog tables."""
    if jdbc:
        return spark.read.format("jdbc").options(**jdbc).option("query", sql).load()
    return spark.sql(sql)


def slice_predicates(slice_expr: str, slices: int) -> list[str]:
    """WHERE clauses that cut a table into ``slices`` parallel reads by a
    numeric SQL expression: every row satisfies exactly one of them.

    SQL ``MOD`` keeps the sign of the dividend, so slice i also takes the
    remainder -i; a last slice takes rows where the expression is NULL.
    """
    preds = [f"MOD({slice_expr}, {slices}) IN ({i}, {-i})" for i in range(slices)]
    preds.append(f"({slice_expr}) IS NULL")
    return preds


def read_jdbc_slices(spark: SparkSession, table: str, jdbc: dict, slice_expr: str,
                     slices: int) -> DataFrame:
    """Read a JDBC table in ``slices`` parallel slices of ``slice_expr`` (a
    numeric SQL expression of the database, e.g. a hash of a text column,
    since text columns cannot serve as a split column)."""
    props = {k: v for k, v in jdbc.items() if k != "url"}
    return spark.read.jdbc(jdbc["url"], table, predicates=slice_predicates(slice_expr, slices),
                           properties=props)


def read_parquet_slices(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table in parallel slices without a split column.

    The scan itself cuts the files into byte-range slices (up to
    ``spark.sql.files.maxPartitionBytes`` each), one task per slice, and
    every row belongs to exactly one slice; no shuffle is added.
    """
    return spark.read.parquet(path)
