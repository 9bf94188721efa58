"""The trip jobs: clean the raw table, build the chart datasets, ingest CSV
files through the topic, and run the whole batch in order."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.operators.clean import clean_trip_rules
from fareline.operators.insights import insight_frames
from fareline.operators.saved_forest import VERDICT_COLUMNS, load_detector
from fareline.plans.workspace import Workspace
from fareline.preset import CONTAMINATION, DEFAULT_RULES, FOREST_SEED, TripRules
from fareline.sources import messages as MSG
from fareline.sources.tables import (LOAD_ID, append_load, ensure_table, overwrite_jdbc, overwrite_table,
                                     read_query, replace_loads)
from fareline.sources.topic import Topic, csv_messages, publish, read_first_messages, sent_positions
from fareline.streaming.cleaned import clean_topic_stream, cleaned_from_versions
from fareline.streaming.ingest import ingest_topic


log = logging.getLogger("fareline.trips")


@dataclass(frozen=True)
class CleanReport:
    """Row counts of one cleaning run."""

    raw_rows: int
    rule_rows: int
    clean_rows: int

    @property
    def outlier_rows(self) -> int:
        return self.rule_rows - self.clean_rows

    @property
    def removed_rows(self) -> int:
        return self.raw_rows - self.clean_rows

    def log(self) -> "CleanReport":
        log.info("cleaning: %d raw rows, %d after the rules, %d kept; %d removed in all "
                 "(%d as outliers)", self.raw_rows, self.rule_rows, self.clean_rows,
                 self.removed_rows, self.outlier_rows)
        return self


def clean_and_write(raw: DataFrame, ws: Workspace, table: str = "cleaned_trips",
                    rules: TripRules = DEFAULT_RULES, contamination: float | None = CONTAMINATION,
                    seed: int = FOREST_SEED, approx: bool = False,
                    jdbc: dict | None = None) -> CleanReport:
    """Clean raw text trips and replace the cleaned table with the result.

    All counts come from observations on the writes themselves, so the raw
    table is scanned once and nothing is counted in a separate pass.  Without
    outlier removal (``contamination=None``) the rule-cleaned rows are
    written straight into the new table version.  With it, they are written
    once to the run's folder, and the forest steps read that copy.  With
    ``jdbc`` connection options the cleaned table ``table`` is replaced in that
    database instead of the catalog.
    """
    spark = raw.sparkSession
    raw_obs, rule_obs, final_obs = (Observation("raw_rows"), Observation("rule_rows"),
                                    Observation("clean_rows"))
    count = F.count(F.lit(1)).alias("rows")
    rule_clean = clean_trip_rules(raw.observe(raw_obs, count), rules).observe(rule_obs, count)
    def replace(df: DataFrame) -> None:
        if jdbc:
            overwrite_jdbc(df, table, jdbc)
        else:
            overwrite_table(df, ws.table(table), ws.path(table))

    if contamination is None:
        replace(rule_clean)
        rule_rows = int(rule_obs.get["rows"])
        return CleanReport(int(raw_obs.get["rows"]), rule_rows, rule_rows).log()
    rule_path = ws.path(f"{table}_rules")
    rule_clean.write.mode("overwrite").parquet(rule_path)
    rule_rows = int(rule_obs.get["rows"])
    from fareline.operators.forest import remove_outliers
    final = remove_outliers(spark.read.parquet(rule_path), contamination=contamination, seed=seed,
                            approx=approx, work=ws.path(f"{table}_scores"), n=rule_rows)
    replace(final.observe(final_obs, count))
    return CleanReport(int(raw_obs.get["rows"]), rule_rows, int(final_obs.get["rows"])).log()


def report_frame(spark: SparkSession, report: CleanReport, columns: list[str]) -> DataFrame:
    """A one-row DataFrame of the chosen report counts."""
    values = {"raw_rows": report.raw_rows, "rule_rows": report.rule_rows,
              "clean_rows": report.clean_rows, "outlier_rows": report.outlier_rows,
              "removed_rows": report.removed_rows}
    return spark.createDataFrame([tuple(values[c] for c in columns)],
                                 ", ".join(f"{c} long" for c in columns))


def write_insights(spark: SparkSession, cleaned_table: str, ws: Workspace,
                   jdbc: dict | None = None) -> dict[str, str]:
    """Build the four chart datasets from the cleaned table, read through a
    query as the report stage does, and write each to its own folder."""
    clean = read_query(spark, f"SELECT * FROM {cleaned_table}", jdbc)
    paths = {}
    for chart, frame in insight_frames(clean).items():
        paths[chart] = ws.path(f"chart_{chart}")
        frame.write.mode("overwrite").parquet(paths[chart])
    return paths


def publish_new_files(spark: SparkSession, lines: DataFrame, topic: Topic, ws: Workspace) -> None:
    """Publish the CSV files that this workspace has not published yet.

    Two small tables keep each file's partition number, given once and for
    all, and the files sent completely.  Of all other files, only messages
    whose position the topic doesn't have yet are sent.  So a run that broke
    off at any point, also inside a file, can be repeated without losing or
    repeating a record.  Only file names and numbers come to the driver.
    """
    columns = [("file_name", "STRING"), ("partition", "INT")]
    numbered, sent = ws.table("numbered_files"), ws.table("sent_files")
    ensure_table(spark, numbered, columns, ws.path("numbered_files"))
    ensure_table(spark, sent, columns, ws.path("sent_files"))
    number = {r["file_name"]: r["partition"] for r in spark.table(numbered).collect()}
    names = {r["file_name"] for r in lines.select("file_name").distinct().collect()}
    new = {name: len(number) + i for i, name in enumerate(sorted(names - set(number)))}
    schema = "file_name string, partition int"
    if new:
        append_load(spark.createDataFrame(list(new.items()), schema), numbered, f"from-{len(number)}")
    done = {r["partition"] for r in spark.table(sent).collect()}
    waiting = [(name, k) for name, k in (number | new).items() if k not in done and name in names]
    if waiting:
        files = spark.createDataFrame(waiting, schema)
        messages = csv_messages(lines, numbered=files)
        there = sent_positions(spark, topic, [k for _, k in waiting])
        if there is not None:
            messages = messages.join(there, ["partition", "offset"], "left_anti")
        publish(messages, topic)
        append_load(files, sent, f"from-{min(k for _, k in waiting)}")


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, ws: Workspace,
                     topic: Topic | None = None, checkpoint: str | None = None,
                     raw_table: str = "raw_trips", rejects_table: str = "rejected_messages") -> Topic:
    """CSV files (held one line per row) to the topic to the raw table.

    The records are published header first; the ingest stream then names the
    raw table's columns from the header message and loads every other message
    with exactly as many fields, rejecting the rest.  Files are published
    once: running again in the same workspace loads only new files' records.
    """
    topic = topic or Topic(path=ws.path("topic"))
    publish_new_files(spark, lines, topic, ws)
    consume_topic(spark, topic, ws, checkpoint, raw_table, rejects_table)
    return topic


def consume_topic(spark: SparkSession, topic: Topic, ws: Workspace, checkpoint: str | None = None,
                  raw_table: str = "raw_trips", rejects_table: str = "rejected_messages",
                  max_files_per_trigger: int | None = None) -> None:
    """Stream the topic into the workspace's raw and reject tables until
    caught up; the header message fixes the column names first."""
    text = MSG.header_text(read_first_messages(spark, topic))
    names = [c[2] for c in MSG.header_columns(text)]
    ingest_topic(spark, topic, text, names, ws.table(raw_table), ws.path(raw_table),
                 ws.table(rejects_table), ws.path(rejects_table),
                 checkpoint or ws.path(f"{raw_table}_checkpoint"), max_files_per_trigger)


def label_new_trips(spark: SparkSession, topic: Topic, ws: Workspace, detector: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic into cleaned trips, each labelled by the saved outlier
    ``detector`` as it is written; returns the labelled trips so far.

    Run again in the same workspace, it goes on after the last finished batch.
    """
    text = MSG.header_text(read_first_messages(spark, topic))
    names = [c[2] for c in MSG.header_columns(text)]
    clean_topic_stream(spark, topic, text, names, ws.table("labelled"), ws.path("labelled"), ws.table("totals"),
                       ws.path("totals"), ws.table("rejects"), ws.path("rejects"), ws.path("labelled_checkpoint"),
                       max_files_per_trigger=max_files_per_trigger, added=VERDICT_COLUMNS,
                       add=load_detector(spark, detector).label)
    return cleaned_from_versions(spark, ws.table("labelled"), [c for c, _ in VERDICT_COLUMNS])


def recover_rejects(spark: SparkSession, ws: Workspace, free_text: str = "store_and_fwd_flag",
                    raw_table: str = "raw_trips", rejects_table: str = "rejected_messages") -> DataFrame:
    """Load the rejected messages whose only fault is a comma in the free text.

    Returns every message of the quarantine with the decision and its fields.
    The recovered rows of each load form a load of their own in the raw table,
    written before they leave the quarantine.  A run that breaks off can thus
    be repeated, and a further run finds nothing to add.  Do not run it while
    the ingest stream is writing.
    """
    raw, rejects = ws.table(raw_table), ws.table(rejects_table)
    columns = [c for c in spark.table(raw).columns if c != LOAD_ID]
    path = ws.path(f"recovery-{uuid.uuid4().hex[:12]}")
    MSG.recovered_messages(spark.table(rejects), columns, free_text).write.parquet(path)
    decided = spark.read.schema(MSG.recovered_messages(spark.table(rejects), columns, free_text).schema).parquet(path)
    replace_loads(decided.where("recovered").withColumn(LOAD_ID, F.concat(F.lit("recovered-"), LOAD_ID)), raw)
    loads = decided.groupBy(LOAD_ID).agg(F.count_if("recovered").alias("gone"), F.count("*").alias("all"))
    touched = {r[LOAD_ID]: r["gone"] < r["all"] for r in loads.where("gone > 0").collect()}  # one row per load
    left = decided.where(~F.col("recovered"))
    replace_loads(left.where(F.col(LOAD_ID).isin([k for k, some in touched.items() if some])), rejects)
    for load_id in (k for k, some in touched.items() if not some):
        append_load(left.limit(0), rejects, load_id)
    return decided.select("partition", "offset", "recovered", *columns)
