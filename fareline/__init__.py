"""fareline: ingest, clean and summarise taxi trip records with Spark.

The package is a set of DataFrame operators and jobs:

* ``fareline.sources``   read CSV text, encode and decode trip messages, and
  read or write the raw and cleaned tables (Parquet catalog tables or JDBC).
* ``fareline.functions`` Column expressions: lenient casts, whole-second
  durations, colour scales and grid bins.
* ``fareline.operators`` the cleaning rules, data-quality reports, chart
  datasets and a distributed isolation forest.
* ``fareline.streaming`` Structured Streaming ingest and incremental reports.
* ``fareline.plans``     end-to-end jobs and ready-made queries over a folder
  of tables.
"""

__version__ = "0.1.0"
