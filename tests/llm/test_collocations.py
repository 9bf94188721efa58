"""Phrase collocations against counting in plain Python."""

from __future__ import annotations

import collections
import random
import re

from fareline.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, count int, phrase string"


def expected(rows, longest, min_count, covered, top):
    langs = collections.defaultdict(lambda: [0] + [collections.Counter() for _ in range(longest)])
    for _, lang, text, *_ in rows:
        seen = langs[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen[0] += len(words)
            for n in range(1, longest + 1):
                seen[n].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, seen in langs.items():
        often = {p: a for n in range(2, longest + 1) for p, a in seen[n].items() if a >= min_count}
        gone = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= covered * often[p[i:i + n]]}
        scored = []
        for p, a in often.items():
            parts = [(k, seen[k][p[:k]], seen[len(p) - k][p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, x, y in parts)
            if p not in gone:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, x, y, seen[0], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "?", "\v"]
    rows = [(i, rng.choice(["en", "de", None]),
             "".join(rng.choice(["The", "the", "cat", "sat", "Éa", "on", "a-b", "mat's"]) + rng.choice(marks) for _ in range(rng.randint(0, 80))),
             1, "x") for i in range(120)]
    rows += [(200, "en", None, 1, None), (201, "en", "", 1, None), (202, "xx", " ,. ", 1, None), (203, "en", "x\x00y z " * 9, 1, None)]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for longest, covered, top in ((3, 50, 2000), (4, 40, 7), (2, 50, 3)):
        found = collocations(docs, longest=longest, min_count=4, covered=covered, top=top)
        assert sorted(map(tuple, found.collect())) == expected(rows, longest, 4, covered, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
