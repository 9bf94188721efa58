"""Phrases whose words stand together more often than their parts would suggest.

All phrases up to a few words are counted, as streams of (phrase, count).  The
frequent ones are laid out twice: as cuts into a first part and the rest, in the
order of the first parts and in the order of the rests.  Each layout is merged
in lockstep with the stream of counts, which gives every cut the counts of both
parts, and every shorter phrase those of its extensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, staged, utf8

BREAKS = bytes.maketrans(b".;:!?\n\v\f\r", b"," * 9)  # phrases don't cross these marks; a comma stands for all
BLOCK = 3 << 20  # bytes of text that are counted at a time
PART_BYTES = 4 << 20  # bytes of text for each part of the phrases
STREAM = "part int, lang string, phrases string, counts array<long>"


def count_block(texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Phrases of 1 to ``longest`` words of some texts, their hashes and counts; the empty phrase counts all words."""
    marked = pa.array([b", " + t.lower().translate(BREAKS).replace(b",", b" , ") + b" ," for t in texts]).cast(pa.string())
    found = pc.ascii_split_whitespace(marked).flatten().dictionary_encode()
    words, word = found.dictionary, found.indices.to_numpy().astype(np.int64)
    code = np.fromiter((xxhash.xxh64_intdigest(w.as_buffer()) for w in words), np.uint64, len(words))
    inside = word != pc.index(words, ",").as_py()
    at = np.flatnonzero(inside)  # where phrases of the current length start
    phrase, shorter, mixed = word[at], pa.array([""]), np.zeros(1, np.uint64)
    phrases, hashes, counts = [shorter], [mixed], [np.array([inside.sum()])]
    for size in range(1, longest + 1):
        key, which, count = np.unique(phrase, return_inverse=True, return_counts=True)
        first, last = np.divmod(key, len(words))
        shorter = pc.binary_join_element_wise(shorter.take(pa.array(first)), words.take(pa.array(last)), " ") if size > 1 else words.take(pa.array(last))
        mixed = (mixed[first] ^ code[last]) * np.uint64(0x9E3779B97F4A7C15)
        phrases.append(shorter)
        hashes.append(mixed)
        counts.append(count)
        longer = inside[at + size]  # every text ends with a mark
        at = at[longer]
        phrase = which[longer] * len(words) + word[at + size]
    return pa.concat_arrays(phrases), np.concatenate(hashes), np.concatenate(counts)


def phrase_counts(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """lang, phrase and count of the phrases that occur ``min_count`` times; the empty phrase counts all words.

    Phrases are dealt to parts by their hash.  What a task finds for a part
    travels as one row, a phrase a line beside the list of counts.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def streams(held: dict[str, list[bytes]]):
        for lang, texts in held.items():
            phrases, hashes, counts = count_block(texts, longest)
            part = ((hashes >> np.uint64(16)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            used, start = np.unique(part[order], return_index=True)
            cuts = pa.array(np.append(start, len(order)).astype(np.int32))
            lines = pc.binary_join(pa.ListArray.from_arrays(cuts, phrases.take(pa.array(order))), "\n")
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.repeat(lang, len(used)), lines,
                                              pa.ListArray.from_arrays(cuts, pa.array(counts[order]))],
                                             names=["part", "lang", "phrases", "counts"])
        pa.default_memory_pool().release_unused()

    def count(batches):
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text")):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size > BLOCK:
                    yield from streams(held)
                    held, size = {}, 0
        yield from streams(held)

    def merged(tables: list[pa.Table], lang: str) -> pa.RecordBatch:
        total = pa.concat_tables(tables).group_by("phrase").aggregate([("count", "sum")])
        often = pc.or_(pc.greater_equal(total["count_sum"], min_count), pc.equal(total["phrase"], ""))
        total = total.filter(often).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(total)), *(pa.concat_arrays(total[c].chunks) if len(total) else pa.array([], t)
                                                                         for c, t in (("phrase", pa.string()), ("count_sum", pa.int64())))],
                                          names=["lang", "phrase", "count"])

    def merge(batches):
        held, key = [], None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                now = row.column("part")[0].as_py(), row.column("lang")[0].as_py()
                if held and now != key:
                    yield merged(held, key[1])
                    held = []
                    pa.default_memory_pool().release_unused()
                key = now
                lines = pc.split_pattern(row.column("phrases"), "\n").flatten()
                held.append(pa.table({"phrase": lines, "count": row.column("counts").flatten()}))
        if held:
            yield merged(held, key[1])

    dealt = map_batches(docs, count, STREAM).repartition(parts, "part").sortWithinPartitions("part", "lang")
    return map_batches(dealt, merge, "lang string, phrase string, count long")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, by score.

    Words are runs of anything but spaces and tabs, A-Z lower-cased; phrases lie
    between punctuation marks and line ends.  A phrase that occurs a times,
    min_count or more, scores 1,000,000 * a * a / (l * r), rounded down, where l
    and r are the counts of its first words and of its other words, at the cut
    that gives the lowest score (of several, the first).  Phrases that stand in a
    longer one in ``covered`` percent of all cases or more are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score;
    ties go to the more frequent phrase, then to the first in byte order.  NULL
    texts are empty and a NULL language is 'und'.  Repeated rows count each.
    Arithmetic is exact up to counts of 15 digits.  Other columns are ignored.
    """
    counts = staged(phrase_counts(docs, longest, min_count), "phrases")
    n = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    size = F.size(F.split("phrase", " "))
    head = F.expr("substring_index(phrase, ' ', k)")
    cuts = (counts.withColumn("words", size).where("words > 1").withColumnRenamed("count", "a")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn("head", head)
            .withColumn("rest", F.substring(F.col("phrase"), F.length("head") + 2, F.length("phrase"))))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l")).hint("merge")
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")).hint("merge")
    both = staged(cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]), "cuts")

    # A phrase in a much longer one also stands, at least as often, in one that is a single word longer.
    often = F.col("a") * 100
    within = (both.where((F.col("k") == F.col("words") - 1) & (often >= F.col("l") * covered)).select("lang", F.col("head").alias("phrase"))
              .union(both.where((F.col("k") == 1) & (often >= F.col("r") * covered)).select("lang", F.col("rest").alias("phrase"))))
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({exact['a']} * {exact['a']})) DIV ({exact['l']} * {exact['r']})")
    lowest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = lowest.join(within, ["lang", "phrase"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(n, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
