"""The whole pipeline over a few documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from fareline.llm.quality_model import assess_quality, fit_quality


def test_all_stages(spark, sf001, scratch):
    rng = random.Random(1)
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [" ".join(rng.choice(["river", "stone", "bread", "light", "window", "garden"]) + str(rng.randint(0, 99)) for _ in range(120)) for _ in range(60)]
    rows = [(10_000 + i, t, "en", f"site{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(10_100 + i, texts[0], None, None, 1) for i in range(5)] + [(10_200, None, "en", "site1", 0), (10_201, "", "en", "site1", 0)]
    docs = given.union(spark.createDataFrame(rows, given.schema)).selectExpr("*", "doc_id % 7 AS shard", "source AS Slot", "1 AS mix")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*docs.columns, "shard_", "slot_"]
    rows = found.collect()
    assert rows and all(r["text"] for r in rows) and len({r["doc_id"] for r in rows if r["text"] == texts[0]}) <= 1
    original = {r["doc_id"]: tuple(r) for r in docs.collect()}
    assert all(tuple(r)[:-2] == original[r["doc_id"]] for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard_"], []).append(r["slot_"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_probabilities_do_not_depend_on_the_sample(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    known = docs.join(labels.where("quality is not null").select("doc_id"), "doc_id", "left_semi")
    true = labels.where("quality is not null").selectExpr("avg(quality)").first()[0]
    for sample in (800, 1_000_000):
        mean = assess_quality(known, fit_quality(docs, labels, sample=sample)).selectExpr("avg(quality)").first()[0]
        assert abs(mean - true) < 0.05, (sample, mean, true)
