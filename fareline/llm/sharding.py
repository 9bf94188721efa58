"""Shards of near-equal bytes by range partitioning with sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareline.llm.text import staged


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds that are at most the key, by binary search."""
    steps = max(1, len(bounds).bit_length())
    padded = F.array(*map(F.lit, bounds + [2**63 - 1] * ((1 << steps) - len(bounds))))
    jumps = F.array(*(F.lit(1 << s) for s in reversed(range(steps))))
    inside = F.element_at
    return F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(
        inside(padded, at + jump) <= key, at + jump).otherwise(at))


def splitters(records: DataFrame, ranges: int, per_range: int = 32) -> list[int]:
    """Range boundaries that cut a size-weighted sample of the keys into equal parts.

    A record is drawn with a chance in proportion to its size, about
    ranges * per_range of them at any input size.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    luck = F.xxhash64("key", "id", F.lit("splitters")) / F.lit(2.0**64) + 0.5
    drawn = records.where(luck < F.col("size") * F.lit(ranges * per_range / total))
    cuts = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 20 * ranges)).first()[0] or []
    return sorted(set(found))


def shard_records(records: DataFrame, shards: int = 24, ranges_per_shard: int = 64) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (from 0, without gaps) to every record.

    ``records`` has key (long: equal keys are kept together as far as sizes
    allow), id (orders equal keys) and size, besides any columns but range, sub,
    cell_start and first_slot.  Sampled splitters cut the keys into many ranges.
    A range with more than its share, such as one very frequent key, is
    subdivided by a hash of id.  The resulting cells, a bounded table, are laid
    end to end and dealt to the shards by bytes; slots continue from cell to
    cell, so records are numbered within small cells only.
    """
    ranges = shards * ranges_per_shard
    split = records.withColumn("range", range_of(F.col("key"), splitters(records, ranges)))
    sizes = staged(split.groupBy("range").agg(F.sum("size").alias("bytes")), "ranges")
    share = F.greatest(F.sum("bytes").over(W.partitionBy()) / ranges, F.lit(1))
    parts = F.broadcast(sizes.select("range", F.greatest(F.lit(1), F.ceil(F.col("bytes") / share)).alias("parts")))
    sub = F.when(F.col("parts") < 2, 0).otherwise(F.pmod(F.xxhash64("id", F.lit("sub")), F.col("parts"))).cast("int")
    dealt = split.join(parts, "range").withColumn("sub", sub).drop("parts")

    cells = dealt.groupBy("range", "sub").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    along = W.orderBy("range", "sub")
    middle = F.sum("bytes").over(along) - F.col("bytes") / 2
    shard = F.least(F.floor(middle * shards / F.greatest(F.sum("bytes").over(W.partitionBy()), F.lit(1))),
                    F.lit(shards - 1)).cast("int")
    start = F.sum("rows").over(W.partitionBy("shard").orderBy("range", "sub")) - F.col("rows")
    table = staged(cells.withColumn("shard", shard).withColumn("first_slot", start)
                   .select("range", "sub", "shard", "first_slot"), "cells")
    within = F.row_number().over(W.partitionBy("range", "sub").orderBy("key", "id")) - 1
    return (dealt.join(F.broadcast(table), ["range", "sub"])  # at most about twice as many cells as ranges
            .withColumn("slot", (F.col("first_slot") + within).cast("long"))
            .drop("range", "sub", "first_slot"))


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_documents(docs: DataFrame, shards: int = 24, **options) -> DataFrame:
    """Whole documents with their shard and slot, equal texts side by side.

    Sizes are UTF-8 bytes plus 8 per row.  NULL texts have size 8.  Input
    columns come back unchanged in a struct ``doc``, so no name can clash.
    """
    records = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"), F.col("doc_id").alias("id"),
                          (utf8_bytes(F.col("text")) + 8).alias("size"))
    return shard_records(records, shards, **options).select("doc", "shard", "slot")


def shard_digest(docs: DataFrame, shards: int = 24, **options) -> DataFrame:
    """Where each document goes, without moving its text: sizes, checksum, shard and slot."""
    records = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"),
                          (utf8_bytes(F.col("text")) + 8).alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shard_records(staged(records, "records"), shards, **options)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
