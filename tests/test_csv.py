"""CSV lines and CSV files read with the same rules as Python's csv module."""

from __future__ import annotations

import csv
import io
import os

from fareline.sources.csv_text import parse_csv_lines, read_csv_text
from fareline.sources.topic import csv_messages

HEADER = "﻿Id,Name,Note"
# Made-up records: quoted commas, doubled quotes, spaces, a short record, an
# empty line and a carriage return.
LINES = [HEADER, '1,plain, spaced ', '"2","with, comma","say ""hi"""', '3,short', '',
         '4,cr,end\r', '5,,']


def lines_frame(spark):
    rows = [("f_00.csv", i + 1, line) for i, line in enumerate(LINES)]
    rows += [("f_01.csv", 1, "Id,Name,Note"), ("f_01.csv", 2, "6,next,file")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def python_records():
    out = []
    for line in LINES[1:] + ["6,next,file"]:
        line = line.rstrip("\r")
        if not line:
            continue
        rec = next(csv.reader(io.StringIO(line)))
        out.append(tuple((rec + ["", "", ""])[:3]))
    return out


def test_parse_lines_matches_python_csv(spark):
    got = parse_csv_lines(lines_frame(spark))
    assert got.columns == ["id", "name", "note"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(python_records())


def test_read_csv_files_matches_python_csv(spark, scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    with open(os.path.join(path, "f_00.csv"), "w", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    with open(os.path.join(path, "f_01.csv"), "w", newline="") as f:
        f.write("Id,Name,Note\n6,next,file\n")
    got = read_csv_text(spark, path, ["id", "name", "note"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(python_records())


def test_published_messages_header_first(spark):
    msgs = csv_messages(lines_frame(spark)).orderBy("partition", "offset").collect()
    assert bytes(msgs[0]["value"]) == b"Id,Name,Note"
    bodies = [bytes(m["value"]).decode() for m in msgs[1:]]
    assert bodies[1] == "2,with, comma,say \"hi\""
    assert bodies[2] == "3,short"
    assert len(bodies) == 6
