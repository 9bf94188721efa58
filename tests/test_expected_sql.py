"""Each run that SQL can state gives the same rows as its expected-result SQL."""

from __future__ import annotations

import pytest

from fareline.plans import expected_sql as S
from fareline.plans import runs
from fareline.plans import topic_runs as TR
from tests.compare import assert_same, duckdb_result

PAIRS = [
    (runs.count_raw_trips, S.RAW_ROW_COUNT_SQL),
    (runs.rename_trip_columns, S.RENAMED_RAW_SQL),
    (runs.cast_trip_columns, S.TYPED_TRIPS_SQL),
    (runs.drop_incomplete_trips, S.TYPED_COMPLETE_SQL),
    (runs.drop_unused_trip_columns, S.UNUSED_DROPPED_SQL),
    (runs.keep_plausible_fares, S.FARE_RANGE_SQL),
    (runs.keep_card_and_cash, S.CARD_AND_CASH_SQL),
    (runs.keep_plausible_distances, S.DISTANCE_RANGE_SQL),
    (runs.add_trip_duration, S.TYPED_WITH_DURATION_SQL),
    (runs.reject_short_expensive_trips, S.PLAUSIBLE_TYPED_TRIPS_SQL),
    (runs.deduplicate_trips, S.DEDUPLICATED_TRIPS_SQL),
    (runs.clean_trips_rules, S.RULE_CLEANED_TRIPS_SQL),
    (runs.trip_removal_report, S.REMOVAL_REPORT_SQL),
    (runs.cleaning_funnel, S.CLEANING_FUNNEL_SQL),
    (runs.revenue_per_vendor, S.REVENUE_PER_VENDOR_SQL),
    (runs.rides_per_hour, S.RIDES_PER_HOUR_SQL),
    (runs.distance_fare_points, S.DISTANCE_FARE_POINTS_SQL),
    (runs.distance_fare_duration_points, S.DISTANCE_FARE_DURATION_POINTS_SQL),
    (runs.distance_fare_grid, S.DISTANCE_FARE_GRID_SQL),
    (runs.distance_fare_duration_grid, S.DISTANCE_FARE_DURATION_GRID_SQL),
    (runs.chart_clipping_counts, S.CHART_CLIPPING_SQL),
    (runs.trip_insights, S.TRIP_INSIGHTS_SQL),
    (runs.duplicate_trip_keys, S.DUPLICATE_KEYS_SQL),
    (runs.trip_outlier_features, S.OUTLIER_FEATURES_SQL),
    (runs.overwrite_cleaned_trips, S.RULE_CLEANED_TRIPS_SQL),
    (runs.read_cleaned_trips_query, S.RULE_CLEANED_TRIPS_SQL),
    (runs.write_cleaned_trips_by_day, S.CLEANED_BY_DAY_SQL),
    (runs.read_raw_trips_parallel, S.RAW_ROWS_SQL),
    (runs.encode_trip_messages, S.ENCODED_MESSAGES_SQL),
    (runs.quoted_message_round_trip, S.QUOTED_ROUND_TRIP_SQL),
    (runs.cast_failure_counts, S.CAST_FAILURES_SQL),
    (runs.raw_schema_check, S.RAW_SCHEMA_CHECK_SQL),
    (runs.pickup_zone_summary, S.PICKUP_ZONE_SUMMARY_SQL),
    (runs.daily_trip_summary, S.DAILY_TRIP_SUMMARY_SQL),
    (runs.removed_trip_reasons, S.REMOVAL_REASONS_SQL),
    (TR.read_trip_messages, S.TOPIC_MESSAGES_SQL),
    (TR.trip_message_header, S.MESSAGE_HEADER_SQL),
    (TR.decode_trip_messages, S.DECODED_MESSAGES_SQL),
    (TR.quarantine_bad_messages, S.REJECTED_MESSAGES_SQL),
    (TR.recover_rejected_messages, S.RECOVERED_MESSAGES_SQL),
    (TR.normalize_trip_columns, S.DECODED_ROWS_SQL),
    (TR.ingest_counts, S.INGEST_COUNTS_SQL),
    (TR.create_raw_trip_table, S.RAW_TABLE_COLUMNS_SQL),
    (TR.append_raw_trips, S.RAW_PLUS_DECODED_SQL),
    (TR.consume_trip_topic, S.DECODED_ROWS_SQL),
    (TR.clean_trip_topic, S.STREAM_CLEANED_TRIPS_SQL),
    (TR.stream_rides_per_hour, S.STREAM_RIDES_PER_HOUR_SQL),
    (TR.stream_revenue_per_vendor, S.STREAM_REVENUE_PER_VENDOR_SQL),
    (TR.read_trip_csv, S.CSV_RECORDS_SQL),
    (TR.publish_trip_csv, S.PUBLISHED_MESSAGES_SQL),
    (TR.ingest_trip_csv, S.INGESTED_CSV_SQL),
]


@pytest.mark.parametrize("run,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_expected_sql(spark, sf01, run, sql):
    assert_same(run(spark, sf01), duckdb_result(sf01, sql))
