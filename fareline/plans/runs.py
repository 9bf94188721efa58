"""Ready-made runs over a folder holding the trip tables (``raw_trips``,
``trip_messages``, ``trip_csv_lines`` as Parquet).

Every function takes a session and the folder, reads the tables it needs and
returns its result as a DataFrame.  Runs that write tables do so in a fresh
workspace under the session's shared root and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import clean as C
from fareline.operators import forest as M
from fareline.operators import insights as V
from fareline.operators import quality as Q
from fareline.operators.fare_model import estimate_fares, save_fare_model
from fareline.operators.fare_summaries import fares_of_spans, store_summaries
from fareline.operators.zoom import zoom_cells
from fareline.plans.trips import clean_and_write, report_frame, write_insights
from fareline.plans.workspace import Workspace
from fareline.preset import CONTAMINATION, DEFAULT_RULES, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES
from fareline.sources import messages as MSG
from fareline.sources import tables as T

R = DEFAULT_RULES


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw text trip table of ``folder``."""
    return spark.read.parquet(f"{folder}/raw_trips.parquet")


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips renamed and cast by the preset type map."""
    return C.typed_trips(raw_trips(spark, folder))


def rule_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips cleaned by the fixed rules (no outlier removal)."""
    return C.clean_trip_rules(raw_trips(spark, folder))


# --- counts and single rules --------------------------------------------------

def count_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw table, repeats and incomplete rows included."""
    return V.row_count(raw_trips(spark, folder))


def rename_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with the seven preset renames."""
    return C.rename_columns(raw_trips(spark, folder), R.renames)


def cast_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed raw trips typed by the preset map with lenient casts."""
    return typed(spark, folder)


def drop_incomplete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips without NULL or NaN values."""
    return C.drop_incomplete(typed(spark, folder))


def drop_unused_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips without the flag, surcharge, tax, toll, tip and fee columns."""
    return C.drop_columns(typed(spark, folder), R.unused)


def keep_plausible_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips with a fare above 0 and at most 300."""
    return C.keep_range(typed(spark, folder), "fare_amount", *R.fare_range)


def keep_card_and_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips paid by card or cash (payment types 1 and 2)."""
    return C.keep_values(typed(spark, folder), "payment_type", R.payment_types)


def keep_plausible_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips with a distance above 0 and at most 300 miles."""
    return C.keep_range(typed(spark, folder), "trip_distance", *R.distance_range)


def add_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips with their duration in minutes from whole seconds."""
    return C.with_duration(typed(spark, folder), "pickup_datetime", "dropoff_datetime")


def reject_short_expensive_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips without the short, near and expensive ones."""
    timed = C.with_duration(typed(spark, folder), "pickup_datetime", "dropoff_datetime")
    return C.reject_where(timed, C.short_expensive(R))


def deduplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Complete typed trips, one per trip key, lowest row number kept."""
    return C.deduplicate(C.drop_incomplete(typed(spark, folder)), R.key, order_by=R.order_by)


# --- the cleaning job and its reports -------------------------------------------

def clean_trips_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rule-based cleaning job: read the raw table, replace the
    cleaned table and return it."""
    ws = Workspace.create(spark, "clean_rules")
    clean_and_write(raw_trips(spark, folder), ws, contamination=None)
    return spark.table(ws.table("cleaned_trips"))


def trip_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, rows kept by the rule cleaning and rows removed, from one run of the job."""
    ws = Workspace.create(spark, "removal_report")
    report = clean_and_write(raw_trips(spark, folder), ws, contamination=None)
    return report_frame(spark, report, ["raw_rows", "clean_rows", "removed_rows"])


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage, counted in a single run."""
    return Q.cleaning_funnel(raw_trips(spark, folder), R)


def removed_trip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Write every removed raw row with its reason to a quarantine table."""
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ws = Workspace.create(spark, "quarantine")
    removed = Q.removal_reasons(raw, ["_file", "_row"], R, work=ws.path("typed_trips"))
    removed.write.mode("overwrite").parquet(ws.path("removed_trips"))
    return spark.read.parquet(ws.path("removed_trips"))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's renamed columns against the type map."""
    return Q.raw_schema_check(spark, raw_trips(spark, folder).columns, R)


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: NULLs, blanks, NaNs and values the typing rules cannot read."""
    return Q.cast_failures(raw_trips(spark, folder), R)


def duplicate_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys held by several rows that pass the rules before the dedup."""
    return Q.duplicate_keys(typed(spark, folder), R)


# --- chart datasets -------------------------------------------------------------

def revenue_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount per vendor over the rule-cleaned trips (the revenue chart)."""
    return V.revenue_by(rule_cleaned(spark, folder))


def rides_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-cleaned trips per pickup hour of day (the demand chart)."""
    return V.count_by_hour(rule_cleaned(spark, folder))


def distance_fare_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and fare of every rule-cleaned trip inside the scatter viewport."""
    return V.scatter_points(rule_cleaned(spark, folder))


def distance_fare_duration_points(spark: SparkSession, folder: str) -> DataFrame:
    """Viewport points with the trip duration and its colour position."""
    return V.colored_points(rule_cleaned(spark, folder))


def distance_fare_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-cleaned trips per 5-mile by 5-dollar cell of the viewport."""
    return V.binned_points(rule_cleaned(spark, folder))


def distance_fare_duration_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewport cell: trips, mean duration and mean colour position."""
    return V.binned_points(rule_cleaned(spark, folder), color="trip_duration")


def chart_clipping_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips the charts cannot show faithfully, counted in one pass."""
    return V.chart_clipping(rule_cleaned(spark, folder))


def pickup_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, revenue, fares and mean distance and duration per pickup zone."""
    return V.zone_summary(rule_cleaned(spark, folder))


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, revenue, pickup zones and mean distance per pickup day."""
    return V.daily_summary(rule_cleaned(spark, folder))


def trip_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, write the cleaned table, read it by query and write the four
    chart datasets; returns them together, told apart by ``chart``."""
    ws = Workspace.create(spark, "insights")
    clean_and_write(raw_trips(spark, folder), ws, contamination=None)
    paths = write_insights(spark, ws.table("cleaned_trips"), ws)
    frames = [spark.read.parquet(p) for p in paths.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- the cleaned table as a sink and source ---------------------------------------

def overwrite_cleaned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an all-text placeholder cleaned table (holding renamed raw rows)
    with the typed cleaned trips, schema included."""
    ws = Workspace.create(spark, "overwrite")
    raw = raw_trips(spark, folder)
    renamed = C.rename_columns(raw, R.renames)
    T.overwrite_table(renamed, ws.table("cleaned_trips"), ws.path("placeholder"))
    T.overwrite_table(C.clean_trip_rules(raw, R), ws.table("cleaned_trips"), ws.path("cleaned_trips"))
    return spark.table(ws.table("cleaned_trips"))


def read_cleaned_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table written, then loaded back through a SQL query."""
    ws = Workspace.create(spark, "report_read")
    T.overwrite_table(rule_cleaned(spark, folder), ws.table("cleaned_trips"), ws.path("cleaned_trips"))
    return T.read_query(spark, f"SELECT * FROM {ws.table('cleaned_trips')}")


def write_cleaned_trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trips written partitioned by pickup date, read back."""
    ws = Workspace.create(spark, "by_day")
    return T.write_by_day(rule_cleaned(spark, folder), ws.path("cleaned_by_day"))


def read_raw_trips_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table read in parallel byte-range slices of its files."""
    return T.read_parquet_slices(spark, f"{folder}/raw_trips.parquet")


# --- message bodies ----------------------------------------------------------------

def encode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row as one unquoted, comma-joined UTF-8 message body."""
    return MSG.encode_messages(raw_trips(spark, folder))


def quoted_message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows encoded as quoted CSV messages and decoded back."""
    raw = raw_trips(spark, folder)
    return MSG.decode_quoted(MSG.encode_quoted(raw), raw.columns)


# --- outliers ------------------------------------------------------------------------

def _rule_table(spark: SparkSession, folder: str, ws: Workspace) -> DataFrame:
    """Rule-cleaned trips written once to the workspace, so the forest steps
    read a stable copy."""
    rule_clean = rule_cleaned(spark, folder)
    rule_clean.write.mode("overwrite").parquet(ws.path("rule_cleaned"))
    return spark.read.parquet(ws.path("rule_cleaned"))


def trip_outlier_features(spark: SparkSession, folder: str) -> DataFrame:
    """Row number and the unscaled outlier features of the rule-cleaned trips."""
    return M.select_features(rule_cleaned(spark, folder))


def fit_trip_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded isolation forest fitted on the rule-cleaned trips, as a node table."""
    ws = Workspace.create(spark, "forest")
    df = _rule_table(spark, folder, ws)
    M.fit_forest(df, seed=FOREST_SEED).write.mode("overwrite").parquet(ws.path("forest"))
    return spark.read.parquet(ws.path("forest"))


def _scored(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Rule-cleaned trips with their anomaly scores (written once), and their number."""
    ws = Workspace.create(spark, "scores")
    df = _rule_table(spark, folder, ws)
    n = df.count()
    if n == 0:
        return df.withColumn("anomaly_score", F.lit(None).cast("double")), 0
    model = M.load_model(M.fit_forest(df, n=n), FOREST_TREES, FOREST_SAMPLE)
    M.score_anomalies(df, model).write.mode("overwrite").parquet(ws.path("scored"))
    return spark.read.parquet(ws.path("scored")), n


def score_trip_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-cleaned trips with their anomaly score in (0, 1)."""
    return _scored(spark, folder)[0]


def label_trip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Scored trips labelled -1 above the exact 95th percentile of scores, else 1."""
    scored, n = _scored(spark, folder)
    return M.label_outliers(scored, M.score_threshold(scored, CONTAMINATION, n=n))


def label_trip_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Scored trips labelled against an approximate 95th-percentile threshold."""
    scored, n = _scored(spark, folder)
    return M.label_outliers(scored, M.score_threshold(scored, CONTAMINATION, approx=True, n=n))


def keep_trip_inliers(spark: SparkSession, folder: str) -> DataFrame:
    """The trips labelled as inliers, without score and label."""
    return M.keep_inliers(label_trip_outliers(spark, folder))


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The full cleaning job: rules, then isolation-forest outliers removed;
    replaces the cleaned table and returns it."""
    ws = Workspace.create(spark, "clean")
    clean_and_write(raw_trips(spark, folder), ws, contamination=CONTAMINATION)
    return spark.table(ws.table("cleaned_trips"))


def outlier_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, rule-cleaned and final rows, outliers and all removals of one run."""
    ws = Workspace.create(spark, "outlier_report")
    report = clean_and_write(raw_trips(spark, folder), ws, contamination=CONTAMINATION)
    return report_frame(spark, report,
                        ["raw_rows", "rule_rows", "clean_rows", "outlier_rows", "removed_rows"])


# --- stored summaries and zoomed charts ---------------------------------------

FARE_SPANS = ((dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (dt.date(2024, 2, 5), dt.date(2024, 2, 11)))


def zone_fare_quantiles(spark: SparkSession, folder: str, spans=FARE_SPANS) -> DataFrame:
    """Typical and high fares per pickup zone for spans of days, read from
    stored daily summaries."""
    ws = Workspace.create(spark, "fares")
    store_summaries(rule_cleaned(spark, folder), ws.path("zone_fares"))
    return fares_of_spans(spark, ws.path("zone_fares"), spans)


def zoom_distance_fare_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Distance-versus-fare cells that get finer where trips crowd, with their mean colour position."""
    return zoom_cells(rule_cleaned(spark, folder))


def update_fare_model(spark: SparkSession, folder: str, new_month: dt.date = dt.date(2024, 5, 1),
                      later: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Fit and save a fare model on the cleaned trips before ``new_month``,
    update it with those up to ``later``, and estimate all later fares."""
    ws = Workspace.create(spark, "fare_model")
    clean_and_write(raw_trips(spark, folder), ws)
    trips, day = spark.table(ws.table("cleaned_trips")), F.to_date("pickup_datetime")
    save_fare_model(trips.where(day < F.lit(new_month)), ws.path("model"))
    save_fare_model(trips.where((day >= F.lit(new_month)) & (day < F.lit(later))), ws.path("updated_model"), update=ws.path("model"))
    rules = spark.read.parquet(ws.path("cleaned_trips_rules"))
    return estimate_fares(rules.where(day >= F.lit(later)), ws.path("updated_model")).select(*R.key, "fare_amount", "predicted_fare")
