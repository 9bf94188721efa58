"""Corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import (chat_tokens, decontaminate, licences, line_spread, mixing, quality_model, repeats, secret_links,
                          sharding, simhash_trie)

DOCS = "doc_id long, text string, source string, fingerprint int, kept string, component_id string"


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source(i), 1, "x", "y") for i, t in enumerate(texts)], DOCS)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "é" * 3000, words(1, 4000), words(2, 50), words(2, 50)]


def test_weak_parts_need_their_complement(spark):
    # Credentials made up for the test.
    alone, pair = "see user: marta about it", "user: marta\npwd: hunter2x"
    apart = "user: marta\n\npwd: hunter2x"
    base = "x token = abcdefgh1 AKIA" + "A" * 12 + " " + "0a" * 16
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in secret_links.find_secrets(frame(spark, [alone, pair, apart, base, *ODD])).collect()}
    assert found[0] == [] and found[2] == []
    assert [k for k, _, _ in found[1]] == ["identifier", "weak_secret"]
    assert found[3] == [("assign", 2, 19), ("access", 20, 36), ("hex", 37, 69)]
    assert all(found[i] == [] for i in range(4, 4 + len(ODD)))


def test_escaping_is_reversible():
    rng = random.Random(3)
    parts = [*chat_tokens.CONTROLS, "\\", "<", "[", "|", ">", "a", "</", "INST]"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(7)))
        safe = chat_tokens.escape(text)
        assert chat_tokens.unescape(safe) == text
        assert not any(c in safe for c in chat_tokens.CONTROLS)


def test_chats_read_back_exactly(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", None),
             (1, 3, "assistant", "é" * 500), (2, 0, None, ""), (None, 1, "assistant", "x")]
    turns += [(3, i, "assistant", f"long {i} ") for i in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    vocab = chat_tokens.vocabulary(spark)
    chats = chat_tokens.format_chats(df, vocab, row_tokens=200)
    assert chats.where("conv_id = 3").count() > 3
    got = {r.conv_id: r for r in chat_tokens.read_chats(chats, vocab).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


@pytest.mark.parametrize("leaves", [8, 1024])
def test_trie_join_finds_every_link(spark, leaves):
    rng = np.random.default_rng(5)
    hub = int(rng.integers(2**63))
    prints = [int(x) for x in rng.integers(2**63, size=300)] + [0, 1, 2**63, 2**64 - 1]
    prints += [hub ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(64, size=(250, 2))]
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash_trie.fingerprint_links(df, 3, leaves).collect()]
    x, y = (np.array(v) for v in zip(*((i, j) for i in range(len(prints)) for j in range(i)
                                       if (prints[i] ^ prints[j]).bit_count() <= 3)))
    want = simhash_trie.smallest_reachable(len(prints), x, y)
    a, b = (np.array(v) for v in zip(*links))
    assert (simhash_trie.smallest_reachable(len(prints), a, b) == want).all()
    assert len(links) < 20 * len(prints)


def test_near_duplicates_of_odd_rows(spark):
    docs = frame(spark, ODD)
    got = {r.doc_id: r.component_id for r in simhash_trie.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = simhash_trie.keep_one_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]
    assert simhash_trie.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        found = [str(rng.randrange(3)).encode() for _ in range(rng.randrange(60))]
        grams = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        cover = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
        assert quality_model.repeated_words(found, quality_model.word_codes(found)) == len(cover)


def test_classifier_separates_held_out_documents(spark):
    good = [words(i, 60) for i in range(120)]
    bad = [words(i, 60).upper().replace(" ", "!! ") for i in range(120)]
    docs = frame(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 2], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_model.assess_quality(docs, model).collect()}
    assert sum(kept[i] == (i < 120) for i in range(0, 240, 2)) >= 118
    assert quality_model.fit_quality(docs, labels.where("quality = 1")) is None
    odd = {r.doc_id: r for r in quality_model.assess_quality(frame(spark, ODD), model).collect()}
    assert odd[0].base_failed and odd[0].n_words == 0 and odd[4].word_chars == 3000


def test_leaks_survive_small_edits_only(spark):
    item = words(9, 40)
    edited = item.replace("w", "W").replace(" ", ", ", 5)
    changed = item[:50] + "zz" + item[53:]
    docs = frame(spark, [f"{words(1, 90)} {x} {words(2, 90)}" for x in (item, edited, changed, words(8, 40))] + ODD)
    tests = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r.distance for r in decontaminate.find_leaks(docs, tests).collect()}
    assert set(found) == {0, 1, 2} and found[0] == found[1] == 0 < found[2]
    clean = decontaminate.remove_leaks(docs, tests)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3


def test_short_items_may_have_edits_in_proportion(spark):
    # Benchmark items made up for the test.
    item = "which river flows through old quebek"
    texts = [item.replace("river", "rivar"), f"ask: {item.title()}?", f"sub{item}ish", item.replace("old", "the new"), "river flows"]
    tests = spark.createDataFrame([(7, item), (8, words(3, 30)), (9, words(4, 30))], "item_id long, text string")
    for block_chars in (1_000_000, 50):
        found = decontaminate.find_leaks(frame(spark, texts), tests, block_chars=block_chars).collect()
        assert {r.doc_id: r.distance for r in found} == {0: 1, 1: 0}
        assert decontaminate.remove_leaks(frame(spark, texts), tests, block_chars=block_chars).count() == 3


def test_overlapping_spans_do_not_hide_a_link(spark):
    # Credentials made up for the test.
    text = "token=" + "Zz" * 8 + "0a" * 16 + "Q" * 60 + " and so on " * 12 + "user: marta"
    for t in (text, text.replace("0a" * 16, "xY" * 16)):
        found = secret_links.find_secrets(frame(spark, [t])).first()
        assert "marta" in t[found.spans[-1].start:found.spans[-1].end]


def test_very_long_runs_of_one_kind_read_back(spark):
    # Chat turns made up for the test.
    texts = [" " * 2_000_000, "\n" * 1_000_500 + "x", "a" * 1_000_000]
    df = spark.createDataFrame([(i, 0, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    vocab = chat_tokens.vocabulary(spark)
    got = {r.conv_id: r for r in chat_tokens.read_chats(chat_tokens.format_chats(df, vocab), vocab).collect()}
    assert {i: got[i].loss_chars for i in got} == {i: len(t) for i, t in enumerate(texts)}


def test_short_items_match_as_whole_words(spark, caplog):
    # Benchmark items made up for the test.
    docs = frame(spark, ["quiz: Who wrote Hamlet? Shakespeare", "who wrote hamlets", "\u201cWho wrote Hamlet\u201d", "who wrote",
                         "\u95ee\u9898\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\u5417", "yes", None])
    tests = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc"), (3, "Yes."),
                                   (4, " "), (5, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_leaks(docs, tests).collect()}
    assert found == {(0, 1, 0), (2, 1, 0), (4, 2, 0), (None, 3, None)}
    assert sorted(r.doc_id for r in decontaminate.remove_leaks(docs, tests).collect()) == [1, 3, 5, 6]
    assert "1 benchmark items are too short to search for: [3]" in caplog.text


def test_removed_repeats_equal_brute_force(spark):
    shared = words(100, 40)
    texts = [f"{words(i, 30)} {shared[:150 + i]} {words(i + 50, 20)}" for i in range(12)] + ODD
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        own = (text or "").split()
        gone = set()
        for j in range(len(own) - 12):
            if first.setdefault(tuple(own[j:j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        assert got[i] == (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))


def test_lines_on_many_sites_go(spark):
    texts = [f"all sites\nfew sites {i % 3}\n\nown {i}" for i in range(9)] + [None, ""]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(
        frame(spark, texts, lambda i: None if i == 4 else f"site{i}"), min_sites=5).collect()}
    assert got[0].text == "few sites 0\n\nown 0" and got[0].n_lines == 3 and got[0].n_removed == 1
    assert got[9].text is None and got[9].n_lines == 0 and got[10].text == ""


def test_licence_notices_are_told_from_prose(spark):
    texts = [words(i, 30) + "\n" + words(i + 99, 12) for i in range(60)]
    texts += ["Released under the MIT License.", "The license to print money is free, says the general public.",
              "intro\nLicensed under the Apache License, Version 2.0.", None, ""]
    got = {(r.doc_id, r.place): r.family for r in licences.find_licences(frame(spark, texts)).collect()}
    assert got == {(60, 0): "MIT", (62, 1): "Apache"}


def test_similar_licence_families_are_told_apart(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as\n"
           "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
           "the above\ncopyright notice and this permission notice appear in all copies.")
    texts = {gnu.format("program", ""): "GPL", gnu.format("library", "Lesser "): "LGPL", gnu.format("program", "Affero "): "AGPL", isc: "ISC",
             "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)": "Boost",
             "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0": "Eclipse",
             "SPDX-License-Identifier: LGPL-3.0": "LGPL", "SPDX-License-Identifier: ISC": "ISC"}
    plain = [words(i, 30) + "\n" + words(i + 99, 12) for i in range(60)]
    got = {r.doc_id: r.family for r in licences.find_licences(frame(spark, [*texts, *plain])).collect()}
    assert got == dict(enumerate(texts.values()))


def test_wrapped_notices_titles_and_identifiers_are_found(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n"
           "(at your option) any later version.")
    around = words(5, 12)
    texts = [f"MIT License\n\n{mit}", f"{around}\n{bsd}\n{around}", f"{around}\n\n{gpl}\n\n{around}",
             "// SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: GPL-2.0-or-later\n" + around,
             "SPDX-License-Identifier: ISC", "Apache License\nVersion 2.0, January 2004",
             "Released under the MIT License.\nLicensed under CC BY-NC 4.0.", mit.replace(" ", "\n", 12),
             "SPDX-License-Identifier: Unlisted-1.0"]
    texts += [words(i, 30) + "\n" + words(i + 99, 12) for i in range(60)]
    got = sorted((r.doc_id, r.place, r.family) for r in licences.find_licences(frame(spark, texts)).collect())
    assert got == [(0, 0, "MIT"), (0, 2, "MIT"), (1, 1, "BSD"), (2, 2, "GPL"), (3, 0, "MIT"), (4, 0, "GPL"),
                   (5, 0, "ISC"), (6, 0, "Apache"), (7, 0, "MIT"), (7, 1, "Creative Commons"), (8, 0, "MIT")]


def test_mix_meets_its_targets(spark):
    docs = frame(spark, [words(i, 5 + i % 40) for i in range(900)] + [None], lambda i: [None, "a", "b", "c"][min(i % 7, 3)])
    rows = mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "mix.*").collect()
    again = mixing.mix_sources(docs.repartition(5)).select("doc.doc_id", "mix.shards").collect()
    assert {r.doc_id: r.shards for r in rows} == {r.doc_id: r.shards for r in again} and len(rows) == 901
    size = {s: sum(r.size for r in rows if r.source == s) for s in (None, "a", "b", "c")}
    level = next(x / 10 for x in range(10**7) if sum(
        min(2 * size[s], w * x / 10) for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 5))) >= 1.5 * sum(size.values()))
    for s, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        target = next(r.target for r in rows if r.source == s)
        assert target == pytest.approx(min(2 * size[s], weight * level), rel=0.01)
        assert sum(r.size * len(r.shards) for r in rows if r.source == s) == pytest.approx(target, rel=0.02)
    assert max(len(r.shards) for r in rows) <= 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    docs = frame(spark, [words(i, 5 + i % 11) for i in range(9000)], lambda i: f"s{i % 150}")
    rows = mixing.mix_sources(docs, parts=128).groupBy("doc.source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("mix.size") * F.size("mix.shards")).alias("taken")).collect()
    assert len(rows) == 150 and all(r.taken == pytest.approx(r.target, rel=0.05) for r in rows)


def test_every_part_of_the_mix_holds_all_sources(spark):
    docs = frame(spark, [words(i, 5 + i % 11) for i in range(4000)], lambda i: f"s{i // 1000}")
    mixed = mixing.mixed_documents(docs)
    parts = mixed.groupBy(F.spark_partition_id()).agg(F.count_distinct("source").alias("n")).collect()
    assert mixed.columns == docs.columns and {r.n for r in parts} == {4}


def test_many_slots_are_split_evenly_in_groups(spark):
    slots = spark.range(20000).select((F.col("id") % 50).cast("string").alias("source"), F.col("id").alias("slot"))
    counts = [r["count"] for r in mixing.split_over_shards(slots, 3, 7, at_once=2000).groupBy("shard").count().collect()]
    assert len(counts) == 8 and sum(counts) == 20000 and max(counts) - min(counts) <= 3 * 11


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = frame(spark, [words(i, 1 + i % 50) for i in range(2000)] + ["the same text"] * 1000 + [None, ""])
    rows = sharding.shard_documents(docs, 8).select("doc.doc_id", F.octet_length("doc.text").alias("n"), "shard", "slot").collect()
    assert len(rows) == 3002
    sizes = [sum((r.n or 0) + 8 for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.1 * min(sizes)
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_documents(docs.limit(0), 8).count() == 0


def test_repeats_across_blocks_leave_texts_in_place(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 2000)
    shared, long = words(200, 60), words(201, 700)
    texts = [f"{words(300 + i, 40)} {shared} {words(400 + i, 30)}" for i in range(30)] + [long, long, *ODD]
    docs = frame(spark, texts).union(frame(spark, texts[:2])).union(frame(spark, [shared]).withColumn("doc_id", F.lit(None)))
    found = repeats.remove_repeats(docs, hashed=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the answers; texts are read by block
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()), key=str)
    first, want = {}, [(None, 60, 0, hashlib.sha256(shared.encode()).hexdigest())]
    for i, text in enumerate(texts):
        own, gone = (text or "").split(), set()
        for j in range(len(own) - 12):
            if first.setdefault(tuple(own[j:j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        want += [(i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())] * (2 if i < 2 else 1)
    assert got == sorted(want, key=str)
