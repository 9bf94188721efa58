"""Merging the many small loads of a load-partitioned table into fewer files.

Readers use a view of the table, which names the loads that count: merged ones
that are complete, and all others that no merge has taken in.  A merge writes
its rows as a new load that the view doesn't know yet.  Then a single catalog
change replaces the view, so readers see the old loads or the merged one, and
a merge that breaks off has changed nothing for them.

The view also remembers up to which batch each stream's loads are merged.  A
batch that is retried later still writes its own load, which no longer counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.sources.tables import LOAD_ID, partitions_of, qualified, register_partitions, retire_partitions

MERGED = "merged-"
LARGE_LOAD = 50_000_000  # rows; larger merged loads are left as they are


@dataclass(frozen=True)
class Merges:
    """What a table's view knows: per stream the first batch that is not merged, and the rows of each merged load."""

    batches: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def batch(self, load_id: str) -> tuple[str, int] | None:
        """A load's stream and batch number; None when it is no stream's batch."""
        stream, _, number = load_id.rpartition("-")
        return (stream, int(number)) if number.isdigit() and stream != MERGED[:-1] else None

    def condition(self) -> str:
        """SQL for the loads that count."""
        number = f"try_cast(substring_index({LOAD_ID}, '-', -1) AS BIGINT)"
        gone = [f"{LOAD_ID} LIKE '{MERGED}%'"]
        gone += [f"(substring({LOAD_ID}, 1, {len(s) + 1}) = '{s}-' AND coalesce({number} < {n}, false))"
                 for s, n in self.batches.items()]
        merged = ", ".join(f"'{load}'" for load in self.loads)
        return (f"{LOAD_ID} IN ({merged}) OR " if merged else "") + f"NOT ({' OR '.join(gone)})"


def merges_of(spark: SparkSession, view: str) -> Merges:
    """What the view knows; nothing if there is no such view yet."""
    if not spark.catalog.tableExists(view):
        return Merges()
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(view)}").collect()}
    return Merges(**json.loads(found["merges"]))


def show_loads(spark: SparkSession, table: str, view: str, merges: Merges) -> None:
    """Point the readers' view at the loads that count, in one catalog change."""
    state = json.dumps({"batches": merges.batches, "loads": merges.loads})
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(view)} TBLPROPERTIES ('merges' = '{state}') AS "
              f"SELECT * FROM {qualified(table)} WHERE {merges.condition()}")


def write_merged(rows: DataFrame, table: str, location: str) -> dict[str, int]:
    """Write rows of the table as one new load in evenly sized files; returns its name and row count."""
    load, count = f"{MERGED}{uuid.uuid4().hex[:12]}", Observation()
    path = f"{location}_merged/{load}"
    rows.drop(LOAD_ID).hint("rebalance").observe(count, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    register_partitions(rows.sparkSession, table, [({LOAD_ID: load}, path)])
    return {load: int(count.get["rows"])}


def merge_loads(spark: SparkSession, table: str, location: str, view: str, stream: str, finished: int,
                large: int = LARGE_LOAD) -> None:
    """Merge the stream's loads of all batches under ``finished``, together
    with earlier merged loads that are still small.

    Every row is kept, repeats included.  Nothing happens while there is
    nothing new to merge.  Loads that an earlier merge replaced leave the
    catalog now, as their readers had until this merge to end; the files stay
    for the table's owner to remove.  One merge at a time.
    """
    before = merges_of(spark, view)
    loads = [p[LOAD_ID] for p in partitions_of(spark, table)]
    known = {load: before.batch(load) for load in loads}
    old = [load for load, b in known.items() if b and b[1] < before.batches.get(b[0], 0)]
    new = [load for load, b in known.items() if b and b[0] == stream and before.batches.get(stream, 0) <= b[1] < finished]
    if not new:
        if not spark.catalog.tableExists(view):
            show_loads(spark, table, view, before)
        return
    small = [load for load, rows in before.loads.items() if rows < large]
    merged = write_merged(spark.table(table).where(F.col(LOAD_ID).isin(new + small)), table, location)
    kept = {load: rows for load, rows in before.loads.items() if load not in small}
    show_loads(spark, table, view, Merges(before.batches | {stream: finished}, kept | merged))
    gone = [load for load in loads if load.startswith(MERGED) and load not in before.loads]
    retire_partitions(spark, table, [{LOAD_ID: load} for load in old + gone])


def rewrite_loads(spark: SparkSession, table: str, location: str, view: str, loads: Sequence[str],
                  keep: str) -> None:
    """Replace merged loads by one that holds only their rows that satisfy the SQL condition ``keep``."""
    before = merges_of(spark, view)
    if not set(loads) <= set(before.loads):
        raise ValueError("only merged loads can be rewritten")
    left = write_merged(spark.table(table).where(F.col(LOAD_ID).isin(list(loads))).where(keep), table, location)
    kept = {load: rows for load, rows in before.loads.items() if load not in loads}
    show_loads(spark, table, view, Merges(before.batches, kept | left))
