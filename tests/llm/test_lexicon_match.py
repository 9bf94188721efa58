"""I-Match fingerprints: the lexicon's band, equal texts, and how likeness follows edits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fareline.llm.lexicon_match import fingerprint, fingerprint_documents, fit_lexicon, likeness


def test_lexicon_is_the_band_of_document_frequencies(spark):
    rows = [(f"all all t{i % 10} u{i % 50} only{i}",) for i in range(100)] + [(None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    lexicon = fit_lexicon(docs, min_share=0.05, max_share=0.5)
    words = ["all", "ALL", "t3", "u3", "only3"]
    known = spark.createDataFrame([(w,) for w in words], "w string").select(
        "w", (F.size(lexicon.members(F.array(F.xxhash64(F.lower("w"))))) > 0).alias("held"))
    assert {r["w"] for r in known.collect() if r["held"]} == {"t3"}


def test_likeness_follows_the_share_of_common_words(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    texts = [rng.sample(words, rng.choice([40, 300])) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    lexicon = fit_lexicon(docs, max_share=0.2)
    edited = [(" ".join(t), " ".join(t[:len(t) * 9 // 10] + rng.sample(words, len(t) // 10)), " ".join(t[:len(t) // 2] + rng.sample(words, len(t) // 2)),
               " ".join(rng.sample(words, len(t))), ", ".join(reversed(t)).upper() + "!") for t in texts]
    marks = [fingerprint(F.col(c), lexicon).alias(c) for c in "abcde"]
    found = spark.createDataFrame(edited, "a string, b string, c string, d string, e string").select(*marks)
    means = found.select(*(F.avg(likeness(F.col("a"), F.col(c))).alias(c) for c in "bcde")).first()
    assert means["e"] == 1.0  # order, case and punctuation don't matter
    assert means["b"] > 0.7 and 0.2 < means["c"] < 0.5 and means["d"] < 0.12


def test_odd_documents(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "zq xv", "c"), (3, "zq xv", "c"), (4, "zz yy", None), (5, "long " * 400_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = fingerprint_documents(docs).select("doc.doc_id", "fingerprint").collect()
    marks = {r[0]: r[1] for r in found}
    assert len(found) == 6 and marks[1] == marks[2] and len({marks[i] for i in (1, 3, 4, 5)}) == 4
    assert fingerprint_documents(docs.limit(0)).collect() == []
