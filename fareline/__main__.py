"""Run one job over a folder of trip tables and write its result.

    python -m fareline RUN FOLDER OUTPUT [--master local[8]]

RUN is the name of a function of ``fareline.plans.runs`` or
``fareline.plans.topic_runs`` (for example ``clean_trips``,
``outlier_removal_report`` or ``run_trip_batch``); the result is written to
OUTPUT as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fareline.plans import runs, topic_runs
from fareline.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("run")
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = getattr(runs, args.run, None) or getattr(topic_runs, args.run, None)
    if job is None or args.run.startswith("_"):
        parser.error(f"unknown run {args.run!r}")
    running = SparkSession.getActiveSession()
    spark = running or build_session(args.master)
    job(spark, args.folder).write.mode("errorifexists").parquet(args.output)
    print(spark.read.parquet(args.output).count(), "rows written to", args.output)
    if running is None:
        spark.stop()


if __name__ == "__main__":
    main()
