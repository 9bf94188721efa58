"""Near-duplicate detection: SimHash fingerprints joined through binary tries.

Two fingerprints with at most k differing bits agree on at least one of k + 1
blocks of bits.  For each block, fingerprints are keyed with that block first,
and every distinct block value roots one trie.  Joining a trie with itself
walks pairs of nodes down together, adds up the bits in which the two paths
differ, and drops a pair as soon as the sum exceeds k.  Tries with too many
leaves are split into pairs of subtries by the same rule, as DataFrame rows,
so no task ever holds more than one bounded pair of subtries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import components
from fareline.llm.text import map_batches, staged, utf8

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Bits set in each byte value; row v of BITS is v's binary digits, low first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

SPLIT_BITS = 4  # a heavy pair of subtries is split by so many bits at once


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(flat[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(ends), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as two's complement) per document."""
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return map_batches(source, hashed, "doc_id long, fingerprint long")


def bit_count(v: np.ndarray) -> np.ndarray:
    return np.bitwise_count(v).astype(np.int64)


def trie_links(keys: np.ndarray, lo: np.ndarray, mid: np.ndarray, hi: np.ndarray, spent: np.ndarray,
               depth: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves within the budget, over many small tries at once.

    Trie t's leaves are keys[lo[t]:hi[t]], sorted.  If lo < mid it is a pair of
    subtries, [lo, mid) against [mid, hi), whose paths already differ in
    spent[t] bits; else one trie against itself.  All node pairs walk down one
    bit per step.
    """
    own = lo == mid
    a0, a1 = lo, np.where(own, hi, mid)
    b0, b1 = np.where(own, lo, mid), hi
    left, right = [], []
    bit = depth.copy()
    while len(a0):
        # A node with one leaf needs no further walk: its remaining bits are compared at once.
        single = ((a1 - a0) * (b1 - b0) <= 4) | (bit >= 64)
        if single.any():
            n = ((a1 - a0) * (b1 - b0))[single]
            width = np.repeat((b1 - b0)[single], n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            x, y = np.repeat(a0[single], n) + step // width, np.repeat(b0[single], n) + step % width
            # spent covers bits above the subtries' roots; the keys hold all 64, so compare them whole.
            close = (x < y) & (bit_count(keys[x] ^ keys[y]) <= budget)
            left.append(x[close])
            right.append(y[close])
            a0, a1, b0, b1, spent, bit = (v[~single] for v in (a0, a1, b0, b1, spent, bit))
            if not len(a0):
                break
        a, b = split_at(keys, a0, a1, bit), split_at(keys, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, a, b0, b, spent, bit, True), (a, a1, b, b1, spent, bit, True),
                    (a0, a, b, b1, spent + 1, bit, True), (a, a1, b0, b, spent + 1, bit, ~same)]
        parts = []
        for p0, p1, q0, q1, s, d, wanted in children:
            alive = (p1 > p0) & (q1 > q0) & (s <= budget) & wanted
            parts.append([v[alive] for v in (p0, p1, q0, q1, s, d + 1)])
        a0, a1, b0, b1, spent, bit = (np.concatenate(v) for v in zip(*parts))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def split_at(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where each sorted range of keys, equal above the given bit, turns from 0 to 1 in it."""
    shift = (63 - bit).astype(np.uint64)
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        middle = (lo + hi) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] >> shift) & np.uint64(1) == 1
        hi = np.where(open_ & one, middle, hi)
        lo = np.where(open_ & ~one, middle + 1, lo)
    return lo


def smallest_reachable(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For 0..n-1, the smallest number reachable over the links (x, y)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def subtries(distinct: DataFrame, budget: int, leaves: int) -> DataFrame:
    """Deal distinct fingerprints (id, fingerprint) to bounded pairs of subtries.

    Returns unit (binary key of the pair), side (0 or 1), spent, depth, id and
    key: the fingerprint rotated so that the unit's block of bits comes first.
    A unit with more than ``leaves`` rows is replaced by pairs of its subtries,
    SPLIT_BITS deeper, until all fit or no bits are left.
    """
    blocks, width = budget + 1, 64 // (budget + 1)
    start = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = (distinct.select("id", "fingerprint", start.alias("block"))
            .withColumn("turn", F.col("block") * width)
            .withColumn("key", F.when(F.col("turn") == 0, F.col("fingerprint"))
                        .otherwise(F.expr("shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)")))
            .select(F.concat_ws(":", "block", F.expr(f"shiftrightunsigned(key, {64 - width})")).alias("unit"),
                    F.lit(0).alias("side"), F.lit(True).alias("own"), F.lit(0).alias("spent"),
                    F.lit(width).alias("depth"), "id", "key"))
    done = None
    while True:
        rows = staged(rows, "tries")
        heavy = (rows.where(f"depth < 64").groupBy("unit").count().where(F.col("count") > leaves).select("unit"))
        heavy = staged(heavy, "heavy")
        light = rows.join(heavy, "unit", "left_anti")
        done = light if done is None else done.unionByName(light)
        if heavy.isEmpty():
            return done
        rows = split(rows.join(heavy, "unit"), budget)


def split(rows: DataFrame, budget: int) -> DataFrame:
    """Replace pairs of subtries by the pairs of their children, SPLIT_BITS deeper."""
    top = 1 << SPLIT_BITS
    step = F.least(F.lit(SPLIT_BITS), 64 - F.col("depth"))
    return (rows.withColumn("step", step)
            .withColumn("path", F.expr("shiftrightunsigned(shiftleft(key, depth), 64 - step)").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(top - 1))))
            .where("other < shiftleft(1, step)")
            .withColumn("far", F.col("spent") + F.bit_count(F.col("path").bitwiseXOR(F.col("other"))))
            .where(F.col("far") <= budget)
            # Of a trie against itself, each unordered pair of children is taken once.
            .withColumn("near_side", F.when(F.col("own"), (F.col("path") > F.col("other")).cast("int"))
                        .otherwise(F.col("side")))
            .withColumn("mine", F.col("near_side") == 0)
            .select(F.concat_ws(":", "unit", F.when(F.col("mine"), F.col("path")).otherwise(F.col("other")),
                                F.when(F.col("mine"), F.col("other")).otherwise(F.col("path"))).alias("unit"),
                    F.col("near_side").alias("side"), (F.col("own") & (F.col("path") == F.col("other"))).alias("own"),
                    F.col("far").alias("spent"), (F.col("depth") + F.col("step")).alias("depth"), "id", "key"))


def fingerprint_links(distinct: DataFrame, budget: int = 3, leaves: int = 1024) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the budget of each other.

    ``distinct`` has id (long) and fingerprint (long), one row per fingerprint.
    Each pair of subtries returns a spanning star per group of linked leaves
    instead of all pairs, so thousands of near copies give thousands of links.
    """
    def join(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            last = table.column("unit")[len(table) - 1]
            ready = int(np.flatnonzero(pa.compute.equal(table.column("unit"), last).to_numpy())[0])
            held = table.slice(ready)  # the last unit may go on in the next batch
            if ready:
                yield from solved(table.slice(0, ready))
        if held is not None and len(held):
            yield from solved(held)

    def solved(table):
        unit = table.column("unit").combine_chunks().dictionary_encode()
        unit = (unit.combine_chunks() if isinstance(unit, pa.ChunkedArray) else unit).indices.to_numpy()
        side, spent, depth, ids, keys = (table.column(c).to_numpy() for c in ("side", "spent", "depth", "id", "key"))
        keys = keys.view(np.uint64)
        lo = np.flatnonzero(np.diff(unit, prepend=-1))
        hi = np.append(lo[1:], len(unit))
        ones = np.add.reduceat(side, lo)
        own = table.column("own").to_numpy()[lo]
        mid = np.where(own, lo, hi - ones)
        useful = (hi - lo > 1) & (own | ((ones > 0) & (ones < hi - lo)))
        lo, mid, hi = lo[useful], mid[useful], hi[useful]
        # As many tries at once as have a few million pairs of leaves in the worst case.
        weight = np.cumsum((hi - lo) ** 2) // 2_000_000
        for w in np.unique(weight):
            t = weight == w
            x, y = trie_links(keys, lo[t], mid[t], hi[t], spent[lo[t]].astype(np.int64),
                              depth[lo[t]].astype(np.int64), budget)
            if len(x):
                touched, place = np.unique(np.concatenate([x, y]), return_inverse=True)
                root = smallest_reachable(len(touched), place[:len(x)], place[len(x):])
                far = root != np.arange(len(touched))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[touched[far]]), pa.array(ids[touched[root[far]]])], names=["a", "b"])

    units = subtries(distinct, budget, leaves)
    # Keys are compared unsigned: flipping the sign bit makes Spark's signed order fit.
    dealt = (units.repartition("unit")
             .sortWithinPartitions("unit", "side", F.col("key").bitwiseXOR(F.lit(-2**63).cast("long"))))
    return map_batches(dealt.select("unit", "side", "own", "spent", "depth", "id", "key"), join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 3, leaves: int = 1024,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    component_id is the smallest doc_id reachable over links of at most
    ``budget`` differing bits.  NULL and blank texts have fingerprint zero and
    link like any other.  Repeated rows and doc_ids repeat in the result; a
    NULL doc_id never names a component (NULL if no other member has an id).
    Other columns are ignored.
    """
    prints = staged(with_fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct")
    named = distinct.where("id is not null")
    group = components(fingerprint_links(named, budget, leaves))
    label = (distinct.join(group, "id", "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(label, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, **options) -> DataFrame:
    """The documents, all columns, reduced to the one with the smallest doc_id of each group.

    Of repeated rows with that doc_id, one stays.  Rows without a doc_id all
    stay, as they can't be told apart.
    """
    found = near_duplicates(docs, **options)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct()
    nameless = docs.where(F.col(options.get("doc_id", "doc_id")).isNull())
    packed = docs.select(F.col(options.get("doc_id", "doc_id")).cast("long").alias("__id"), F.struct("*").alias("__row"))
    kept = packed.join(first, "__id").groupBy("__id").agg(F.first("__row").alias("__row")).select("__row.*")
    return kept.unionByName(nameless)
