"""The trip preset: column names, types and thresholds of the cleaning job.

The operators in ``fareline.operators`` work on any table; this module holds
the values that make them the taxi-trip job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 20 raw columns of a trip record, in file order.
RAW_TRIP_COLUMNS = [
    "unnamed0", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "ratecodeid", "store_and_fwd_flag",
    "pulocationid", "dolocationid", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee",
]

# Raw column name -> cleaned column name (seven renames; others keep their name).
TRIP_RENAMES = {
    "unnamed0": "index",
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# Target type of every renamed column; a column missing here stays text.
TRIP_TYPES = {
    "index": "int",
    "vendor_id": "int",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "int",
}

# Columns removed after the completeness check, in the order they are dropped.
UNUSED_TRIP_COLUMNS = [
    "store_and_fwd_flag", "congestion_surcharge", "airport_fee",
    "improvement_surcharge", "extra", "mta_tax", "tolls_amount", "tip_amount",
]

# The five columns that identify one trip.
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "trip_distance",
            "pickup_location_id", "dropoff_location_id"]

# Features of the isolation forest, in feature-number order 0, 1, 2.
OUTLIER_FEATURES = ["fare_amount", "trip_distance", "trip_duration"]


@dataclass(frozen=True)
class TripRules:
    """Thresholds of the rule-based cleaning, with the job's preset values."""

    fare_range: tuple[float, float] = (0.0, 300.0)          # (low, high]
    payment_types: tuple[int, ...] = (1, 2)                  # card, cash
    distance_range: tuple[float, float] = (0.0, 300.0)       # (low, high]
    # Reject a trip shorter than this many minutes AND miles that costs more
    # than max_short_fare.
    short_minutes: float = 10.0
    short_miles: float = 10.0
    max_short_fare: float = 100.0
    renames: dict = field(default_factory=lambda: dict(TRIP_RENAMES))
    types: dict = field(default_factory=lambda: dict(TRIP_TYPES))
    unused: tuple[str, ...] = tuple(UNUSED_TRIP_COLUMNS)
    key: tuple[str, ...] = tuple(TRIP_KEY)
    order_by: str = "index"


DEFAULT_RULES = TripRules()

# Chart settings: the scatter viewport, the duration colour scale in minutes
# and the grid cell size used when the points are binned.
VIEWPORT_DISTANCE = (0.0, 200.0)
VIEWPORT_FARE = (0.0, 300.0)
DURATION_SCALE = (0.0, 120.0)
GRID_CELL = 5.0

# Outlier removal: share of rows labelled as outliers, and forest size.
CONTAMINATION = 0.05
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_SEED = 42
