"""Boilerplate lines against counting their sites in plain Python, by lookup and by join."""

from __future__ import annotations

import collections
import random

import pytest

from fareline.llm.line_spread import remove_boilerplate


@pytest.mark.parametrize("table_lines", [200_000, 0])
def test_equals_plain_counting(spark, table_lines):
    rng = random.Random(4)
    pool = [f"line {i}" for i in range(60)] + ["", "  ", "\t", "é", "Menu | Home"]
    rows = [(i, rng.choice([None, *(f"site{k}" for k in range(9))]), "\n".join(rng.choice(pool[:rng.randint(5, 65)]) for _ in range(rng.randint(1, 12))))
            for i in range(150)]
    rows += [(200, "s", None), (201, "s", ""), (None, "site1", "Menu | Home\nline 1"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, gone string, kept int")
    sites = collections.defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites[line].add(site or "")
    want = []
    for i, _, text in rows:
        lines = text.split("\n") if text is not None else []
        full = [x for x in lines if x.strip(" ")]
        left = [x for x in lines if i is None or not x.strip(" ") or len(sites[x]) < 5]
        want.append((i, len(full), len(lines) - len(left), None if text is None else "\n".join(left)))
    found = remove_boilerplate(docs.repartition(4), min_sites=5, table_lines=table_lines)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 100
    assert remove_boilerplate(docs.limit(0), table_lines=table_lines).collect() == []
