"""The command line runs a job over a folder and writes its result."""

from __future__ import annotations

import os

import pytest

from fareline.__main__ import main


def test_cli_writes_the_run_result(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    main(["trip_removal_report", sf001, out, "--master", spark.sparkContext.master])
    row = spark.read.parquet(out).collect()[0]
    assert row["raw_rows"] - row["clean_rows"] == row["removed_rows"]


def test_cli_rejects_unknown_runs(sf001, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_run", sf001, os.path.join(scratch, "x")])
