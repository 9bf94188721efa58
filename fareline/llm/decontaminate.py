"""Benchmark decontamination by pigeonhole edit matching.

If a test item occurs in a text with at most k edits, one of k + 1 pieces of
the item occurs there unchanged.  One automaton finds the pieces of all items
in a single pass over each text, and Myers' bit-parallel algorithm computes the
edit distance around each hit.  Short items must occur as whole words.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, staged, strings

log = logging.getLogger(__name__)

# ASCII punctuation and control characters count as word gaps.
GAPS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
# Shorter items, such as "yes" or "in the end", occur in texts that have nothing to do with them.
PHRASE_BYTES = 16


def normal(text: str) -> str:
    """Lower-case words without ASCII punctuation, set apart by one space."""
    return b" ".join(text.lower().encode().translate(GAPS).split()).decode()


class Part:
    """A stretch of a test item with its error budget and character masks."""

    def __init__(self, text: str, begin: int, budget: int):
        self.begin, self.length, self.budget = begin, len(text), budget
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def distance(self, text: str) -> int:
        """Fewest edits that turn the stretch into some part of the text (Myers, 1999)."""
        full, top, masks = (1 << self.length) - 1, 1 << self.length - 1, self.masks
        up, down, best = full, 0, self.length
        now = best
        for c in text:
            match = masks.get(c, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            rise, fall = down | ~(diagonal | up) & full, up & diagonal
            if rise & top:
                now += 1
            elif fall & top:
                now -= 1
                if now < best:
                    best = now
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        return best

    def near(self, text: str, start: int) -> int:
        """The distance at the place that an item starting at ``start`` gives this stretch."""
        begin = start + self.begin
        return self.distance(text[max(0, begin - self.budget):begin + self.length + self.budget])


def inside_word(outer: str, inner: str) -> bool:
    """Whether two neighbouring characters belong to one word; from U+2E80 on, scripts have no word gaps."""
    return outer.isalnum() and inner.isalnum() and max(outer, inner) < "\u2e80"


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one):
        last, row[0] = row[0], i + 1
        for j, b in enumerate(other):
            last, row[j + 1] = row[j + 1], min(last + (a != b), row[j] + 1, row[j + 1] + 1)
    return row[-1]


class Whole:
    """A short item as whole words: its first and last character are unchanged, without letters or digits beside them."""

    def __init__(self, item: str, budget: int):
        self.item, self.budget = item, budget

    def near(self, text: str, start: int) -> int:
        """The distance of the closest such place that begins and ends within the budget of the expected one."""
        def places(at: int) -> range:
            return range(max(0, at - self.budget), min(len(text), at + self.budget + 1))

        first = [a for a in places(start) if text[a] == self.item[0] and not (a and inside_word(text[a - 1], text[a]))]
        last = [b for b in places(start + len(self.item) - 1)
                if text[b] == self.item[-1] and not (b + 1 < len(text) and inside_word(text[b + 1], text[b]))]
        return min((edit_distance(self.item, text[a:b + 1]) for a in first for b in last if a <= b), default=self.budget + 1)


def automaton(items: list[tuple], edits: float, min_chars: int):
    """The automaton of all items' pieces.

    Items under ``min_chars`` must also be whole words.

    Each piece knows where it lies and the ever longer stretches around it, up
    to the whole item.  n pieces together may have n - 1 edits; if a stretch
    stays within its budget, so does one of its halves.  So some unchanged
    piece of every true match lies in stretches that all match, and the others
    are given up after a short comparison.
    """
    pieces: dict[str, list] = {}

    def grow(item_id, text, cuts, i, j, around):
        """Halve a stretch down to single pieces; ``around`` holds the stretches that it lies in."""
        if j - i == 1:
            pieces.setdefault(text[cuts[i]:cuts[j]], []).append((item_id, cuts[i], around))
            return
        around = (Part(text[cuts[i]:cuts[j]], cuts[i], j - i - 1), *around)
        grow(item_id, text, cuts, i, (i + j) // 2, around)
        grow(item_id, text, cuts, (i + j) // 2, j, around)

    for item_id, text in items:
        n = int(len(text) * edits) + 1
        grow(item_id, text, [len(text) * i // n for i in range(n + 1)], 0, n,
             (Whole(text, n - 1),) if len(text) < min_chars else ())
    found = ahocorasick.Automaton()
    for piece, places in pieces.items():
        found.add_word(piece, (len(piece), places))
    found.make_automaton()
    return found


def leaks(text: str, pieces) -> dict:
    """Each item that the text holds, with its fewest edits."""
    text, found = normal(text), {}
    for end, (length, places) in pieces.iter(text):
        for item, at, around in places:
            if found.get(item) == 0:
                continue
            start, edits = end + 1 - length - at, 0
            for part in around:
                edits = part.near(text, start)
                if edits > part.budget:
                    break
            else:
                found[item] = min(edits, found.get(item, edits))
    return found


def too_short(text: str) -> bool:
    """Whether a normalised item is hard to tell from a common phrase.

    Bytes are counted, since a character of a script with long codes says more.
    """
    return len(text.encode()) < PHRASE_BYTES


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """item_id of the items that are too short to search for; NULL and blank ones don't count."""
    def short(batches):
        for batch in batches:
            yield batch.filter(pa.array([bool(t.strip()) and too_short(normal(t)) for t in strings(batch, "text")], pa.bool_()))

    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    return map_batches(items, short, items.schema).select("item_id").distinct()


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The normalised items in blocks of bounded size, without those too short to search for."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = normal(row.text)
        if too_short(text):
            continue
        if size + len(text) > block_chars and block:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, min_chars: int = 40,
               block_chars: int = 1_000_000) -> DataFrame:
    """doc_id, item_id and distance for every test item that a document contains.

    An item may differ by ``edits`` times its length in letters, digits and
    word gaps; case and punctuation don't count.  The item set is matched in
    blocks of at most ``block_chars`` characters, each a pass over the texts
    whose results are written before the next one is broadcast.  Items under
    ``min_chars`` characters must occur as whole words.  Items too short to
    tell from common phrases are not searched for: each has a row whose doc_id
    and distance are NULL.  NULL and empty texts match nothing.  Repeated
    documents repeat; repeated items count once; other columns are ignored.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = {"doc_id": dict(source.dtypes)["doc_id"], "item_id": dict(benchmark.dtypes)["item_id"]}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, distance int"
    out = unsearched_items(benchmark).select(F.lit(None).cast(kinds["doc_id"]).alias("doc_id"), "item_id",
                                             F.lit(None).cast("int").alias("distance"))
    blocks = item_blocks(benchmark, block_chars)
    block = next(blocks, None)
    while block:
        shared, block = docs.sparkSession.sparkContext.broadcast(block), next(blocks, None)

        def match(batches, shared=shared):
            pieces = automaton(shared.value, edits, min_chars)
            for batch in batches:
                rows = [(i, item, n) for i, text in enumerate(strings(batch, "text"))
                        for item, n in leaks(text, pieces).items()]
                at, items, edit = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(items, item_type),
                     pa.array(edit, pa.int32())], names=["doc_id", "item_id", "distance"])

        item_type = pa.string() if kinds["item_id"] == "string" else pa.int64()
        found = map_batches(source, match, schema.replace("item_id int,", "item_id long,"))
        if block:
            found = staged(found, "leaks")
            shared.unpersist()
        out = out.union(found)
    return out


def remove_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, min_chars: int = 40,
                 block_chars: int = 1_000_000) -> DataFrame:
    """The documents without any test item, all columns, filtered where they are read.

    Items match as in ``find_leaks``.  Those too short to search for are logged
    as a warning; ``unsearched_items`` lists them.
    """
    unsearched = unsearched_items(benchmark).where("item_id is not null")
    number = unsearched.count()
    if number:
        some = [r.item_id for r in unsearched.orderBy("item_id").limit(20).collect()]
        log.warning("%d benchmark items are too short to search for: %s", number, some)
    blocks = item_blocks(benchmark, block_chars)
    block = next(blocks, None)
    while block:
        shared, block = docs.sparkSession.sparkContext.broadcast(block), next(blocks, None)

        def clean(batches, shared=shared):
            pieces = automaton(shared.value, edits, min_chars)
            for batch in batches:
                yield batch.filter(pa.array([not leaks(t, pieces) for t in strings(batch, "text")], pa.bool_()))

        docs = map_batches(docs, clean, docs.schema)
        if block:
            docs = staged(docs, "clean")
            shared.unpersist()
    return docs
