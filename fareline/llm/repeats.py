"""Removal of passages that an earlier document already has.

Texts are kept once, in blocks of a few megabytes, and stay where they are.
Blocks ask each other by hashes instead, dealt to tasks by their first bits,
and an answer is one bit per hash:

1. Which anchors do other blocks have?  A window's anchor is the smallest hash
   of ANCHOR consecutive words in it, which equal windows have in common.  So
   a window can only be repeated if its anchor is.
2. Which windows with such anchors start in an earlier document?

Each block asks once for each different hash, however often it has it.  Copies
of a whole text are settled before, by their hash.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, staged, utf8
from fareline.plans.workspace import Workspace
from fareline.workers import ship_by_value

ANCHOR = 8  # words
BLOCK = 4 << 20  # bytes of text
FACTORS = np.array([xxhash.xxh64_intdigest(b"factor", i) | 1 for i in range(128)], np.uint64)
ASKED = np.dtype([("hash", "<u8"), ("check", "<u4"), ("doc", "<i8")])  # a window and the block's first document with it
NOTES = "block long, step int, part int, doc_id long, bits binary"
COPIES, ANCHORS, WINDOWS = range(3)  # what a note is about


def runs(hashes: np.ndarray, size: int, first: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size if len(total) else 0):
        total += hashes[i:i + len(total)] * FACTORS[first + i]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0x9E3779B97F4A7C15)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Which places start a group of equal neighbouring keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def blocks(docs: DataFrame) -> DataFrame:
    """Store the documents in numbered blocks, bucketed so that later steps find a block without moving texts."""
    def number(batches):
        size, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = size + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            size = int(ends[-1]) if len(ends) else size
            yield pa.RecordBatch.from_arrays([pa.array(first + ends // BLOCK), *batch.columns], names=["block", "doc_id", "text"])

    spark = docs.sparkSession
    ws = Workspace.create(spark, "repeats")
    (map_batches(docs, number, "block long, doc_id long, text string")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortBy("block")
     .option("path", ws.path("texts")).option("compression", "zstd").saveAsTable(ws.table("texts")))
    return spark.table(ws.table("texts"))


def later_copies(texts: DataFrame) -> DataFrame:
    """Notes of every document whose whole text an earlier one has."""
    keys = texts.where("doc_id is not null").select("block", "doc_id", F.xxhash64("text").alias("k1"),
                                                    F.xxhash64(F.lit(1), "text").alias("k2"))
    first = keys.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, ["k1", "k2"]).where("doc_id > first").select(
        "block", F.lit(COPIES).alias("step"), F.lit(0).alias("part"), "doc_id", F.lit(None).cast("binary").alias("bits"))


class Windows:
    """The windows of a block's documents, without copies of earlier ones, and what the notes say of them."""

    def __init__(self, table: pa.Table, notes: pa.Table, window: int, deal: int):
        self.size, self.deal = window, deal
        self.notes = {(n["step"], n["part"]): n["bits"] for n in notes.to_pylist() if n["step"] != COPIES}
        self.copies = {n["doc_id"] for n in notes.to_pylist() if n["step"] == COPIES}
        self.ids, self.words = table.column("doc_id").to_pylist(), [t.split() for t in utf8(table, "text")]
        sizes = [0 if d is None or d in self.copies else len(w) for d, w in zip(self.ids, self.words)]
        self.ends = np.cumsum(sizes)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(w for w, n in zip(self.words, sizes) if n)),
                                  np.uint64, sum(sizes))
        doc = np.repeat(np.arange(len(sizes)), sizes)
        self.start = np.flatnonzero(doc[window - 1:] == doc[:max(0, len(doc) - window + 1)])
        self.doc = doc[self.start]
        found = runs(self.hashes, ANCHOR)
        anchor = np.minimum.reduce([found[self.start + i] for i in range(window - ANCHOR + 1)])
        new = changes(anchor, self.doc)
        self.anchors, place, count = np.unique(anchor[new], return_inverse=True, return_counts=True)
        self.anchor, self.several = place[np.cumsum(new) - 1], count > 1

    def parts(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Number, start and end of the parts that sorted hashes are dealt to."""
        ends = np.searchsorted(hashes, np.arange(1, 1 << self.deal, dtype=np.uint64) << np.uint64(64 - self.deal))
        cuts = [0, *ends.tolist(), len(hashes)]
        return [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]

    def answers(self, step: int, hashes: np.ndarray) -> np.ndarray:
        """The answers to sorted hashes."""
        bits = [np.unpackbits(np.frombuffer(self.notes[step, k], np.uint8), count=b - a) for k, a, b in self.parts(hashes)]
        return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)

    def candidates(self) -> None:
        """Find the windows whose anchors are repeated, sorted by hash and document."""
        at = np.flatnonzero((self.several | self.answers(ANCHORS, self.anchors))[self.anchor])
        value, check = (runs(self.hashes, self.size, first)[self.start[at]] for first in (0, 64))
        doc = np.array([0 if d is None else d for d in self.ids], np.int64)[self.doc[at]]
        order = np.lexsort((doc, check, value))
        self.open, doc, value, check = at[order], doc[order], value[order], check[order]
        new = changes(value, check)
        self.asked = np.empty(int(new.sum()), ASKED)
        self.asked["hash"], self.asked["check"], self.asked["doc"] = value[new], check[new] >> np.uint64(32), doc[new]
        self.group = np.cumsum(new) - 1
        self.later = doc > self.asked["doc"][self.group]

    def repeated(self) -> np.ndarray:
        """Which words a window covers that also starts in an earlier document."""
        found = self.start[self.open[self.later | self.answers(WINDOWS, self.asked["hash"])[self.group]]]
        step = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(step, found, 1)
        np.subtract.at(step, found + self.size, 1)
        return np.cumsum(step[:-1]) > 0


def short(hashes: np.ndarray, deal: int) -> bytes:
    """The 40 bits of each hash after those by which it is dealt."""
    return (hashes << np.uint64(deal)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def in_several(rows: list[bytes]) -> np.ndarray:
    """Which shortened anchors occur more than once."""
    wide = np.zeros((sum(map(len, rows)) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 5)
    _, place, count = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True, return_counts=True)
    return count[place] > 1


def in_earlier(rows: list[bytes]) -> np.ndarray:
    """Which windows a smaller document has."""
    asked = np.frombuffer(b"".join(rows), ASKED)
    order = np.lexsort((asked["doc"], asked["check"], asked["hash"]))
    new = changes(asked["hash"][order], asked["check"][order])
    later = np.empty(len(asked), bool)
    later[order] = asked["doc"][order] > asked["doc"][order][new][np.cumsum(new) - 1]
    return later


def by_block(texts: DataFrame, notes: DataFrame, fn, schema: str) -> DataFrame:
    """Give each block's texts and notes to ``fn``."""
    ship_by_value()
    return texts.groupBy("block").cogroup(notes.groupBy("block")).applyInArrow(fn, schema)


def ask(texts: DataFrame, notes: DataFrame, step: int, window: int, deal: int) -> DataFrame:
    """Notes with the other blocks' answers about all blocks' anchors or windows."""
    width = 5 if step == ANCHORS else ASKED.itemsize

    def questions(table, notes):
        own = Windows(table, notes, window, deal)
        if step == ANCHORS:
            rows = [(k, short(own.anchors[a:b], deal)) for k, a, b in own.parts(own.anchors)]
        else:
            own.candidates()
            rows = [(k, own.asked[a:b].tobytes()) for k, a, b in own.parts(own.asked["hash"])]
        block = table.column("block")[0].as_py() if len(table) else 0
        return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "part": pa.array([k for k, _ in rows], pa.int32()),
                         "hashes": pa.array([h for _, h in rows], pa.binary())})

    def answer(table):
        rows = table.column("hashes").to_pylist()
        found = (in_several if step == ANCHORS else in_earlier)(rows)
        cuts = np.cumsum([len(r) // width for r in rows])[:-1]
        n = len(rows)
        return pa.table({"block": table.column("block"), "step": pa.array([step] * n, pa.int32()), "part": table.column("part"),
                         "doc_id": pa.nulls(n, pa.int64()),
                         "bits": pa.array([np.packbits(f).tobytes() for f in np.split(found, cuts)], pa.binary())})

    return by_block(texts, notes, questions, "block long, part int, hashes binary").groupBy("part").applyInArrow(answer, NOTES)


def remaining(words: list[bytes], removed: np.ndarray, hashed: bool) -> tuple[int, int, bytes]:
    """Numbers of words and removed words, and the kept text or its SHA-256."""
    kept = [w for w, gone in zip(words, removed.tolist()) if not gone] if removed.any() else words
    text = b" ".join(kept)
    return len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest().encode() if hashed else text


def remove_repeats(docs: DataFrame, window: int = 13, hashed: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every document.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller doc_id; windows are judged on the input.  Kept
    words are joined by one space, in a column kept_text; with ``hashed`` there
    is its SHA-256 in kept_sha256 instead.  NULL and blank texts have no words.
    A doc_id names one text: repeated rows repeat in the result.  Rows without
    a doc_id have no place in the order and lose nothing.  Other columns are
    ignored.
    """
    texts = blocks(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    # As blocks grow in number, so do the parts; each holds the hashes of a few blocks' size.
    deal = max(4, (texts.select("block").distinct().count() // 4).bit_length())
    notes = staged(later_copies(texts), "copies")
    for step in (ANCHORS, WINDOWS):
        notes = notes.union(staged(ask(texts, notes, step, window, deal), "answers"))

    def cut(table, notes):
        own = Windows(table, notes, window, deal)
        own.candidates()
        gone, rows, start = own.repeated(), [], 0
        for doc, words, end in zip(own.ids, own.words, own.ends.tolist()):
            removed = gone[start:end] if end > start else np.full(len(words), doc in own.copies and len(words) >= window)
            rows.append(remaining(words, removed, hashed))
            start = end
        n, removed, kept = zip(*rows) if rows else ((),) * 3
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), name: pa.array(kept, pa.binary()).cast(pa.string())})

    name = "kept_sha256" if hashed else "kept_text"
    return by_block(texts, notes, cut, f"doc_id long, n_words long, n_removed long, {name} string")
