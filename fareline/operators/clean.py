"""Rule-based cleaning operators and the trip cleaning chain.

Each operator is a plain function from DataFrame to DataFrame, built only
from Column expressions, so a chain of them compiles into one whole-stage
codegen pipeline.  The only shuffle of the chain is the deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.casts import cast_as
from fareline.functions.time import whole_second_minutes
from fareline.preset import DEFAULT_RULES, TripRules

CASTS_AT_ONCE = 5  # columns


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail when two names would collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: dict[str, str], default: str = "string",
                 only: Sequence[str] | None = None) -> DataFrame:
    """Cast every column (or ``only`` some) by the type map in one projection, keeping order.

    Columns missing from the map get ``default``; map entries missing from the
    table are ignored.  Casts are lenient (see ``fareline.functions.casts``).
    """
    cast = df.columns if only is None else only
    return df.select(*[cast_as(F.col(c), types.get(c, default)).alias(c) if c in cast else F.col(c)
                       for c in df.columns])


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed here exactly once.

    Catalyst pushes a filter below the projection that computes the columns
    it tests, copying their expressions: a completeness check over 20 cast
    columns would run every cast twice for the rows that pass.  A one-row
    generator over a struct of the columns is a boundary filters are not
    pushed through, so the casts run once per row and the filters above read
    their results.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or ``subset``); NaN counts as
    missing in float and double columns, an empty string does not."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*columns)


def in_range(col: Column, low: float, high: float) -> Column:
    """low < col <= high; NULL and NaN are out of range."""
    return (col > F.lit(low)) & (col <= F.lit(high)) & ~F.isnan(col)


def keep_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows whose value lies in the half-open range (low, high]."""
    return df.filter(in_range(F.col(column), low, high))


def keep_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values``; NULL is dropped."""
    return df.filter(F.col(column).isin(list(values)))


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """Keep one row per key.

    With ``order_by`` the row with the lowest value of that column wins (ties
    broken by the remaining columns, so the choice is repeatable).  It is an
    aggregation of ``min(struct(order_by, ...))`` per key, which Spark combines
    partially before the shuffle: a key holding a large share of the rows
    sends one row per map task, not all its copies.
    """
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_kept")
    kept = df.groupBy(*keys).agg(packed)
    return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c)
                         for c in df.columns])


def with_duration(df: DataFrame, start: str, end: str, name: str = "trip_duration") -> DataFrame:
    """Add ``name``: minutes from ``start`` to ``end`` on whole seconds."""
    return df.withColumn(name, whole_second_minutes(F.col(start), F.col(end)))


def reject_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` holds or is unknown (NULL)."""
    return df.filter(F.coalesce(~condition, F.lit(False)))


# --- the trip chain ---------------------------------------------------------

def typed_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Raw text trips renamed and cast by the preset type map (each cast
    evaluated once per row, see ``evaluate_once``).

    A few columns are cast at a time: the code generated for all 20 casts
    together is too long for the JVM to compile, and runs at half the speed.
    """
    df = rename_columns(raw, rules.renames)
    for k in range(0, len(df.columns), CASTS_AT_ONCE):
        df = evaluate_once(cast_columns(df, rules.types, only=df.columns[k:k + CASTS_AT_ONCE]))
    return df


def short_expensive(rules: TripRules = DEFAULT_RULES) -> Column:
    """The implausible combination: short in time and distance, yet expensive."""
    return ((F.col("trip_duration") < F.lit(rules.short_minutes))
            & (F.col("trip_distance") < F.lit(rules.short_miles))
            & (F.col("fare_amount") > F.lit(rules.max_short_fare)))


def stage_filters(rules: TripRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The row filters before deduplication, in order, as (stage, keep-condition)
    pairs over typed trips (before the unused columns are dropped)."""
    return [
        ("fare", in_range(F.col("fare_amount"), *rules.fare_range)),
        ("payment", F.coalesce(F.col("payment_type").isin(list(rules.payment_types)), F.lit(False))),
        ("distance", in_range(F.col("trip_distance"), *rules.distance_range)),
    ]


def pre_dedup_trips(typed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Typed trips that are complete and pass the fare, payment and distance
    rules, with the unused columns dropped: the input of the deduplication.

    The completeness check runs before the columns are dropped, so a missing
    value in a dropped column still removes the row.
    """
    df = drop_columns(drop_incomplete(typed), rules.unused)
    for _, keep in stage_filters(rules):
        df = df.filter(keep)
    return df


def finish_trips(pre: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate, add the duration and reject implausible trips."""
    df = deduplicate(pre, rules.key, order_by=rules.order_by)
    df = with_duration(df, "pickup_datetime", "dropoff_datetime")
    return reject_where(df, short_expensive(rules))


def clean_trip_rules(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The whole rule-based cleaning of raw text trips (no outlier removal).

    Order matters and is kept: completeness before dropping columns; the fare,
    payment and distance rules before the dedup, so an invalid copy cannot
    displace a valid one; the dedup before the plausibility rule, whose fare
    is not part of the trip key.
    """
    return finish_trips(pre_dedup_trips(typed_trips(raw, rules), rules), rules)
