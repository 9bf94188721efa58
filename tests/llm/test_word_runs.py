"""Periodic runs against a search of every period, and the digest of a few texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from fareline.llm.runs import run_digest
from fareline.llm.word_runs import find_runs


def expected(words, times, least):
    found = set()
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if len(run) >= max(least, times * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((start, len(run), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("times,least", [(4, 6), (3, 2)])
def test_equals_a_search_of_every_period(spark, times, least):
    rng = random.Random(times)
    rows = []
    for i in range(400):
        words = []
        for _ in range(rng.randint(0, 8)):
            period = [rng.choice("ab" if i % 2 else "abcdefgh") for _ in range(rng.randint(1, 7))]
            words += (period * rng.randint(1, 9))[:rng.randint(1, 60)]
        rows.append((i, words))
    docs = spark.createDataFrame([(i, "\n ".join(w), 0) for i, w in rows], "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in find_runs(docs, times, least).collect()}
    for i, words in rows:
        runs = expected(words, times, least)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i]["n_words"] == len(words)


def test_odd_texts(spark):
    long = "w " * 300_000
    rows = [(1, None), (2, " \n "), (None, "a a a a a a"), (4, long), (4, long), (5, "a a a a a b b b b b b b")]
    found = sorted((tuple(r) for r in run_digest(find_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()),
                   key=lambda r: r[0] or 0)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    blank = (0, None, None, None, None, sha(""), sha(""))
    once = (1, 0, 300_000, 1, 300_000_000, sha("0,300000,1\n"), sha("w"))
    assert found == [(None, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("a")), (1, *blank), (2, *blank), (4, *once), (4, *once),
                     (5, 1, 5, 7, 1, 7000, sha("5,7,1\n"), sha("a a a a a b"))]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
