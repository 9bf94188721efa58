"""Expected-result SQL (DuckDB dialect) for the runs whose result SQL can state.

Each constant computes the same rows as the run of the same name in
``fareline.plans.runs``, over views named after the tables; the tests compare
the two.  They are written independently of the Spark operators: windows
instead of aggregations for the dedup, date arithmetic instead of micro-
second arithmetic for durations.
"""

from __future__ import annotations

from fareline.preset import RAW_TRIP_COLUMNS, TRIP_RENAMES, TRIP_TYPES, UNUSED_TRIP_COLUMNS

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_WHOLE = r"^\s*([+-]?\d*)"
_TS = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\s*$"


def _cast(raw: str, target: str) -> str:
    c = f'"{raw}"'
    if target == "int":
        whole = f"regexp_extract({c}, '{_WHOLE}', 1)"
        return (f"CASE WHEN regexp_matches({c}, '{_DECIMAL}') THEN "
                f"(CASE WHEN {whole} IN ('', '+', '-') THEN 0 ELSE TRY_CAST({whole} AS INTEGER) END) END")
    if target == "double":
        return f"TRY_CAST({c} AS DOUBLE)"
    if target == "timestamp":
        return f"CASE WHEN regexp_matches({c}, '{_TS}') THEN TRY_CAST(trim({c}) AS TIMESTAMP) END"
    return f"CAST({c} AS VARCHAR)"


def _typed_select() -> str:
    parts = []
    for raw in RAW_TRIP_COLUMNS:
        name = TRIP_RENAMES.get(raw, raw)
        parts.append(f'{_cast(raw, TRIP_TYPES.get(name, "string"))} AS "{name}"')
    return ",\n    ".join(parts)


TYPED = [TRIP_RENAMES.get(c, c) for c in RAW_TRIP_COLUMNS]
KEPT = [c for c in TYPED if c not in UNUSED_TRIP_COLUMNS]
DOUBLES = [c for c in TYPED if TRIP_TYPES.get(c) == "double"]
_COMPLETE = " AND ".join([f'"{c}" IS NOT NULL' for c in TYPED] + [f'NOT isnan("{c}")' for c in DOUBLES])
_KEY = "pickup_datetime, dropoff_datetime, trip_distance, pickup_location_id, dropoff_location_id"
_TIE = "index, vendor_id, passenger_count, rate_code_id, payment_type, fare_amount, total_amount"
_DURATION = ("CAST(epoch_us(date_trunc('second', dropoff_datetime)) - "
             "epoch_us(date_trunc('second', pickup_datetime)) AS DOUBLE) "
             "/ CAST(1000000 AS DOUBLE) / CAST(60 AS DOUBLE)")

TYPED_TRIPS_SQL = f"SELECT\n    {_typed_select()}\nFROM raw_trips"


def _chain(source: str = "raw_trips") -> str:
    """CTEs typed .. cleaned over a relation of raw text trip rows."""
    return f"""typed AS (SELECT\n    {_typed_select()}\nFROM {source}),
complete AS (SELECT * FROM typed WHERE {_COMPLETE}),
filtered AS (
  SELECT {", ".join(KEPT)} FROM complete
  WHERE fare_amount > 0 AND fare_amount <= 300
    AND payment_type IN (1, 2)
    AND trip_distance > 0 AND trip_distance <= 300),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_TIE}) AS rn FROM filtered)
  WHERE rn = 1),
timed AS (SELECT *, {_DURATION} AS trip_duration FROM deduped),
cleaned AS (
  SELECT * FROM timed
  WHERE NOT (trip_duration < 10 AND trip_distance < 10 AND fare_amount > 100))"""


_CHAIN = _chain()

RULE_CLEANED_TRIPS_SQL = f"WITH {_CHAIN}\nSELECT * FROM cleaned"

RAW_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM raw_trips"

REMOVAL_REPORT_SQL = f"""WITH {_CHAIN}
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS removed_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM raw_trips) r,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM cleaned) c"""

CLEANING_FUNNEL_SQL = f"""WITH {_CHAIN},
stages AS (
  SELECT 1 AS step, 'raw' AS stage, count(*) AS n FROM raw_trips
  UNION ALL SELECT 2, 'complete', count(*) FROM complete
  UNION ALL SELECT 3, 'fare', count(*) FROM complete WHERE fare_amount > 0 AND fare_amount <= 300
  UNION ALL SELECT 4, 'payment', count(*) FROM complete
    WHERE fare_amount > 0 AND fare_amount <= 300 AND payment_type IN (1, 2)
  UNION ALL SELECT 5, 'distance', count(*) FROM filtered
  UNION ALL SELECT 6, 'dedup', count(*) FROM deduped
  UNION ALL SELECT 7, 'plausible', count(*) FROM cleaned)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(n AS BIGINT) AS rows FROM stages"""

REVENUE_PER_VENDOR_SQL = f"""WITH {_CHAIN}
SELECT vendor_id,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue
FROM cleaned WHERE vendor_id IS NOT NULL GROUP BY vendor_id"""

RIDES_PER_HOUR_SQL = f"""WITH {_CHAIN}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(count(index) AS BIGINT) AS rides
FROM cleaned GROUP BY 1"""

_VIEWPORT = "trip_distance BETWEEN 0 AND 200 AND fare_amount BETWEEN 0 AND 300"
_NORM = ("CASE WHEN trip_duration IS NULL THEN NULL "
         "ELSE least(greatest((trip_duration - 0) / CAST(120 AS DOUBLE), 0.0), 1.0) END")

DISTANCE_FARE_POINTS_SQL = f"""WITH {_CHAIN}
SELECT trip_distance, fare_amount FROM cleaned WHERE {_VIEWPORT}"""

DISTANCE_FARE_DURATION_POINTS_SQL = f"""WITH {_CHAIN}
SELECT trip_distance, fare_amount, trip_duration, {_NORM} AS duration_norm
FROM cleaned WHERE {_VIEWPORT}"""

_BINS = ("CAST(least(floor(trip_distance / 5), 39) AS INTEGER) AS distance_bin, "
         "CAST(least(floor(fare_amount / 5), 59) AS INTEGER) AS fare_bin")

DISTANCE_FARE_GRID_SQL = f"""WITH {_CHAIN}
SELECT distance_bin, fare_bin, CAST(count(*) AS BIGINT) AS trips
FROM (SELECT {_BINS} FROM cleaned WHERE {_VIEWPORT}) GROUP BY 1, 2"""

_SECS = "CAST(round(trip_duration * 60) AS BIGINT)"
_MEAN_MINUTES = (f"CAST(sum({_SECS}) AS DOUBLE) / CAST(count(trip_duration) AS DOUBLE) "
                 "/ CAST(60 AS DOUBLE)")
_MEAN_NORM = (f"CAST(sum(least(greatest({_SECS}, 0), 7200)) AS DOUBLE) "
              "/ CAST(count(trip_duration) AS DOUBLE) / CAST(7200 AS DOUBLE)")
_MEAN_DISTANCE = ("CAST(sum(CAST(trip_distance AS DECIMAL(38, 6))) AS DOUBLE) "
                  "/ CAST(count(trip_distance) AS DOUBLE)")

# Each level's cells by plain division, shown where the cell that they are part of has over 500 trips.
_LEVELS = """levels AS (
  SELECT level, CAST(least(floor(trip_distance * (1 << level) / 200), (1 << level) - 1) AS INTEGER) AS distance_cell,
         CAST(least(floor(fare_amount * (1 << level) / 300), (1 << level) - 1) AS INTEGER) AS fare_cell, trip_duration
  FROM cleaned, (SELECT CAST(unnest(range(13)) AS INTEGER) AS level)
  WHERE trip_distance BETWEEN 0 AND 200 AND fare_amount BETWEEN 0 AND 300),
cells AS (
  SELECT level, distance_cell, fare_cell, CAST(count(*) AS BIGINT) AS trips,
         CAST(sum(least(greatest(CAST(round(trip_duration * 60) AS BIGINT), 0), 7200)) AS DOUBLE) / count(*) / 7200 AS mean_norm
  FROM levels GROUP BY 1, 2, 3)"""

ZOOM_CELLS_SQL = f"""WITH {_CHAIN}, {_LEVELS}
SELECT c.*, c.trips > 500 AND c.level < 12 AS is_split FROM cells c
LEFT JOIN cells p ON p.level = c.level - 1 AND p.distance_cell = c.distance_cell // 2 AND p.fare_cell = c.fare_cell // 2
WHERE c.level = 0 OR p.trips > 500"""

DISTANCE_FARE_DURATION_GRID_SQL = f"""WITH {_CHAIN}
SELECT distance_bin, fare_bin, CAST(count(*) AS BIGINT) AS trips,
       {_MEAN_MINUTES} AS mean_duration, {_MEAN_NORM} AS mean_norm
FROM (SELECT {_BINS}, trip_duration FROM cleaned WHERE {_VIEWPORT})
GROUP BY 1, 2"""

CHART_CLIPPING_SQL = f"""WITH {_CHAIN}
SELECT CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trip_distance > 200 OR fare_amount > 300) AS BIGINT) AS outside_viewport,
       CAST(count(*) FILTER (WHERE trip_duration < 0) AS BIGINT) AS negative_duration,
       CAST(count(*) FILTER (WHERE trip_duration > 120) AS BIGINT) AS over_scale_duration
FROM cleaned"""

TRIP_INSIGHTS_SQL = f"""WITH {_CHAIN}
SELECT 'revenue' AS chart, CAST(vendor_id AS DOUBLE) AS x,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS y,
       CAST(NULL AS DOUBLE) AS color
FROM cleaned WHERE vendor_id IS NOT NULL GROUP BY vendor_id
UNION ALL
SELECT 'rides', CAST(hour(pickup_datetime) AS DOUBLE), CAST(count(index) AS DOUBLE), NULL
FROM cleaned GROUP BY hour(pickup_datetime)
UNION ALL
SELECT 'points', trip_distance, fare_amount, NULL FROM cleaned
UNION ALL
SELECT 'colored', trip_distance, fare_amount, {_NORM} FROM cleaned"""

TYPED_COMPLETE_SQL = f"WITH typed AS ({TYPED_TRIPS_SQL})\nSELECT * FROM typed WHERE {_COMPLETE}"

DEDUPLICATED_TRIPS_SQL = f"""WITH typed AS ({TYPED_TRIPS_SQL}),
complete AS (SELECT * FROM typed WHERE {_COMPLETE})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}
    ORDER BY index, {", ".join(c for c in TYPED if c not in _KEY.split(", ") and c != "index")}) AS rn
  FROM complete)
WHERE rn = 1"""

TYPED_WITH_DURATION_SQL = f"""WITH typed AS ({TYPED_TRIPS_SQL})
SELECT *, {_DURATION} AS trip_duration FROM typed"""

PLAUSIBLE_TYPED_TRIPS_SQL = f"""WITH typed AS ({TYPED_TRIPS_SQL}),
timed AS (SELECT *, {_DURATION} AS trip_duration FROM typed)
SELECT * FROM timed
WHERE (trip_duration < 10 AND trip_distance < 10 AND fare_amount > 100) IS NOT DISTINCT FROM FALSE"""

FARE_RANGE_SQL = f"WITH typed AS ({TYPED_TRIPS_SQL})\nSELECT * FROM typed WHERE fare_amount > 0 AND fare_amount <= 300"
DISTANCE_RANGE_SQL = (f"WITH typed AS ({TYPED_TRIPS_SQL})\n"
                      "SELECT * FROM typed WHERE trip_distance > 0 AND trip_distance <= 300")
CARD_AND_CASH_SQL = f"WITH typed AS ({TYPED_TRIPS_SQL})\nSELECT * FROM typed WHERE payment_type IN (1, 2)"
UNUSED_DROPPED_SQL = (f"WITH typed AS ({TYPED_TRIPS_SQL})\n"
                      f"SELECT {', '.join(KEPT)} FROM typed")
RENAMED_RAW_SQL = "SELECT " + ", ".join(
    f'"{c}" AS "{TRIP_RENAMES.get(c, c)}"' for c in RAW_TRIP_COLUMNS) + " FROM raw_trips"

DUPLICATE_KEYS_SQL = f"""WITH {_CHAIN}
SELECT pickup_datetime, dropoff_datetime, trip_distance, pickup_location_id, dropoff_location_id,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT index) AS BIGINT) AS distinct_index,
       CAST(min(index) AS INTEGER) AS kept_index
FROM filtered GROUP BY {_KEY} HAVING count(*) >= 2"""

OUTLIER_FEATURES_SQL = f"""WITH {_CHAIN}
SELECT index, fare_amount, trip_distance, trip_duration FROM cleaned"""

ENCODED_MESSAGES_SQL = "SELECT encode(concat_ws(',', " + ", ".join(
    f"coalesce(\"{c}\", '')" for c in RAW_TRIP_COLUMNS) + ")) AS value FROM raw_trips"

QUOTED_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"coalesce(\"{c}\", '') AS \"{c}\"" for c in RAW_TRIP_COLUMNS) + " FROM raw_trips"

RAW_ROWS_SQL = "SELECT * FROM raw_trips"

CLEANED_BY_DAY_SQL = f"""WITH {_CHAIN}
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM cleaned"""


# --- messages -----------------------------------------------------------------

_FIELDS = ", ".join(f'f[{i + 1}] AS "{c}"' for i, c in enumerate(RAW_TRIP_COLUMNS))
_MESSAGES = f"""hdr AS (
  SELECT decode(value) AS h FROM trip_messages WHERE "offset" = 0 ORDER BY "partition" LIMIT 1),
msgs AS (
  SELECT "partition", "offset", value, try(decode(coalesce(value, ''::BLOB))) AS txt FROM trip_messages),
cls AS (
  SELECT m.*, string_split(txt, ',') AS f,
         CASE WHEN txt IS NULL THEN 'reject' WHEN txt = hdr.h THEN 'header'
              WHEN len(string_split(txt, ',')) = {len(RAW_TRIP_COLUMNS)} THEN 'row'
              ELSE 'reject' END AS kind
  FROM msgs m, hdr),
decoded AS (SELECT {_FIELDS} FROM cls WHERE kind = 'row')"""

DECODED_MESSAGES_SQL = f"""WITH {_MESSAGES}
SELECT "partition", "offset", {_FIELDS} FROM cls WHERE kind = 'row'"""

DECODED_ROWS_SQL = f"WITH {_MESSAGES}\nSELECT * FROM decoded"

REJECTED_MESSAGES_SQL = f"""WITH {_MESSAGES}
SELECT "partition", "offset", value,
       CASE WHEN txt IS NULL THEN 'invalid_utf8' ELSE 'field_count' END AS reason,
       CAST(CASE WHEN txt IS NULL THEN NULL ELSE len(f) END AS INTEGER) AS field_count
FROM cls WHERE kind = 'reject'"""

_FREE_TEXT = RAW_TRIP_COLUMNS.index("store_and_fwd_flag")
_EXTRA = f"len(f) - {len(RAW_TRIP_COLUMNS)}"
_RECOVERED_FIELDS = ", ".join(
    f"CASE WHEN {_EXTRA} > 0 THEN " + (
        f"f[{i + 1}]" if i < _FREE_TEXT else f"f[{i + 1} + {_EXTRA}]" if i > _FREE_TEXT
        else f"array_to_string(f[{i + 1}:{i + 1} + {_EXTRA}], ',')") + f' END AS "{c}"'
    for i, c in enumerate(RAW_TRIP_COLUMNS))

RECOVERED_MESSAGES_SQL = f"""WITH {_MESSAGES}
SELECT "partition", "offset", coalesce({_EXTRA} > 0, false) AS recovered, {_RECOVERED_FIELDS}
FROM cls WHERE kind = 'reject'"""

INGEST_COUNTS_SQL = f"""WITH {_MESSAGES}
SELECT CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS header_messages,
       CAST(count(*) FILTER (WHERE kind = 'row') AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE kind = 'reject') AS BIGINT) AS rejected_messages
FROM cls"""

MESSAGE_HEADER_SQL = f"""WITH {_MESSAGES}
SELECT CAST(i AS INTEGER) AS position, string_split(h, ',')[i] AS raw_name,
       lower(string_split(h, ',')[i]) AS column_name, 'string' AS data_type
FROM hdr, range(1, len(string_split(h, ',')) + 1) t(i)"""

RAW_TABLE_COLUMNS_SQL = f"""WITH {_MESSAGES}
SELECT CAST(i AS INTEGER) AS position, lower(string_split(h, ',')[i]) AS column_name,
       'string' AS data_type
FROM hdr, range(1, len(string_split(h, ',')) + 1) t(i)"""

RAW_PLUS_DECODED_SQL = f"""WITH {_MESSAGES}
SELECT * FROM raw_trips UNION ALL SELECT * FROM decoded"""

TOPIC_MESSAGES_SQL = 'SELECT "partition", "offset", ts, value FROM trip_messages'

STREAM_CLEANED_TRIPS_SQL = f"WITH {_MESSAGES},\n{_chain('decoded')}\nSELECT * FROM cleaned"

STREAM_RIDES_PER_HOUR_SQL = f"""WITH {_MESSAGES},
{_chain('decoded')}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(count(index) AS BIGINT) AS rides
FROM cleaned GROUP BY 1"""

STREAM_REVENUE_PER_VENDOR_SQL = f"""WITH {_MESSAGES},
{_chain('decoded')}
SELECT vendor_id,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue
FROM cleaned WHERE vendor_id IS NOT NULL GROUP BY vendor_id"""

# --- CSV lines --------------------------------------------------------------------

# Every field is matched together with the comma before it, on the line with
# one comma put in front, so empty fields need no special case.
_UNQUOTE = ("lambda x: CASE WHEN length(x) >= 2 AND x LIKE '\"%\"' "
            "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END")
_CSV = f"""lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM trip_csv_lines),
recs AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1), {_UNQUOTE}) AS f
  FROM lines WHERE line_no > 1 AND l <> ''),
first_header AS (
  SELECT regexp_replace(l, '^\\x{{FEFF}}', '') AS h FROM lines WHERE line_no = 1
  ORDER BY file_name LIMIT 1)"""

CSV_RECORDS_SQL = f"""WITH {_CSV}
SELECT {", ".join(f"coalesce(f[{i + 1}], '') AS \"{c}\"" for i, c in enumerate(RAW_TRIP_COLUMNS))}
FROM recs"""

PUBLISHED_MESSAGES_SQL = f"""WITH {_CSV}
SELECT encode(h) AS value FROM first_header
UNION ALL
SELECT encode(array_to_string(f, ',')) AS value FROM recs"""

INGESTED_CSV_SQL = f"""WITH {_CSV},
joined AS (SELECT string_split(array_to_string(f, ','), ',') AS f,
                  array_to_string(f, ',') AS txt FROM recs)
SELECT {_FIELDS} FROM joined, first_header
WHERE len(f) = {len(RAW_TRIP_COLUMNS)} AND txt <> h"""

# --- quality reports -----------------------------------------------------------------


def _failure_counts() -> str:
    parts = []
    for raw in RAW_TRIP_COLUMNS:
        name = TRIP_RENAMES.get(raw, raw)
        target = TRIP_TYPES.get(name, "string")
        cast = _cast(raw, target)
        nan = f"isnan({cast})" if target == "double" else "false"
        failed = (f'"{raw}" IS NOT NULL AND trim("{raw}") <> \'\' AND ({cast}) IS NULL'
                  if target != "string" else "false")
        parts.append(
            f"SELECT '{raw}' AS column_name, '{target}' AS target_type, "
            f"CAST(count(*) FILTER (WHERE \"{raw}\" IS NULL) AS BIGINT) AS null_values, "
            f"CAST(count(*) FILTER (WHERE trim(\"{raw}\") = '') AS BIGINT) AS empty_values, "
            f"CAST(count(*) FILTER (WHERE {nan}) AS BIGINT) AS nan_values, "
            f"CAST(count(*) FILTER (WHERE {failed}) AS BIGINT) AS failed_values FROM raw_trips")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURES_SQL = _failure_counts()


def _removal_reasons() -> str:
    raw_cols = ", ".join(f'"{c}"' for c in RAW_TRIP_COLUMNS)
    typed = ",\n    ".join(
        f'{_cast(c, TRIP_TYPES.get(TRIP_RENAMES.get(c, c), "string"))} AS "t_{TRIP_RENAMES.get(c, c)}"'
        for c in RAW_TRIP_COLUMNS)
    complete = " AND ".join([f'"t_{c}" IS NOT NULL' for c in TYPED] + [f'NOT isnan("t_{c}")' for c in DOUBLES])
    key = ", ".join(f"t_{k}" for k in _KEY.split(", "))
    tie = ", ".join(f"t_{k}" for k in _TIE.split(", "))
    duration = _DURATION.replace("dropoff_datetime", "t_dropoff_datetime").replace(
        "pickup_datetime", "t_pickup_datetime")
    return f"""WITH tagged AS (
  SELECT {raw_cols},
    {typed}
  FROM raw_trips),
staged AS (
  SELECT *, CASE WHEN NOT ({complete}) THEN 'incomplete'
                 WHEN NOT (t_fare_amount > 0 AND t_fare_amount <= 300) THEN 'fare'
                 WHEN NOT (t_payment_type IN (1, 2)) THEN 'payment'
                 WHEN NOT (t_trip_distance > 0 AND t_trip_distance <= 300) THEN 'distance'
            END AS reason
  FROM tagged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {tie}, {raw_cols}) AS rn,
         {duration} AS dur
  FROM staged WHERE reason IS NULL)
SELECT {raw_cols}, reason FROM staged WHERE reason IS NOT NULL
UNION ALL
SELECT {raw_cols}, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'implausible' END AS reason
FROM ranked
WHERE rn > 1 OR (dur < 10 AND t_trip_distance < 10 AND t_fare_amount > 100)"""


REMOVAL_REASONS_SQL = _removal_reasons()


# --- schema check -------------------------------------------------------------------

_RENAMES = ", ".join(f"('{k}', '{v}')" for k, v in TRIP_RENAMES.items())
_TYPES = ", ".join(f"('{k}', '{v}')" for k, v in TRIP_TYPES.items())
RAW_SCHEMA_CHECK_SQL = f"""WITH cols AS (
  SELECT lower(column_name) AS raw, ordinal_position AS pos
  FROM information_schema.columns WHERE table_name = 'raw_trips'),
renames(raw, name) AS (VALUES {_RENAMES}),
types(name, t) AS (VALUES {_TYPES}),
tbl AS (SELECT coalesce(r.name, c.raw) AS name FROM cols c LEFT JOIN renames r ON c.raw = r.raw)
SELECT tbl.name AS column_name, true AS in_table, types.name IS NOT NULL AS in_map,
       coalesce(types.t, 'string') AS target_type
FROM tbl LEFT JOIN types ON tbl.name = types.name
UNION ALL
SELECT name, false, true, t FROM types WHERE name NOT IN (SELECT name FROM tbl)"""

# --- added trip reports -------------------------------------------------------------

PICKUP_ZONE_SUMMARY_SQL = f"""WITH {_CHAIN}
SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS fares,
       {_MEAN_DISTANCE} AS mean_distance, {_MEAN_MINUTES} AS mean_duration
FROM cleaned GROUP BY pickup_location_id"""

DAILY_TRIP_SUMMARY_SQL = f"""WITH {_CHAIN}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue,
       CAST(count(DISTINCT pickup_location_id) AS BIGINT) AS pickup_zones,
       {_MEAN_DISTANCE} AS mean_distance
FROM cleaned GROUP BY 1"""
