"""Mix sources to target weights, with the draw balanced over output shards.

Documents are dealt to blocks by hash.  Each source's quota is a number of its
blocks; the quotas are split over the output shards by a tree of multivariate
hypergeometric draws, and each shard then takes its own stretch of the source's
permuted blocks.  Only the block table, whose size depends on the number of
sources alone, is planned globally.  Documents meet it in a broadcast join,
unless there are many sources, and are not shuffled to be counted or chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareline.llm.text import WORD, staged

WEIGHTS = (5, 2, 1)
LEAST_BLOCKS = 64  # of a source that is not taken whole; a power of two


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets per source: source, source_size and target.

    Sources in code point order (NULL last) have the weights in turn and share
    ``total`` times the summed size.  No target exceeds ``most`` times its
    source's size; what is cut off is shared again by weight.  The result is
    the level at which each source gets weight times level, or its limit:
    sources reach their limits in the order of limit per weight, so running
    sums give the level at which the rest is used up.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    order = W.orderBy("reach", F.col("source").asc_nulls_last())
    up_to = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = (F.lit(total) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("limit").over(up_to), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                    (place % len(weights) + 1).cast("int")))
            .withColumn("limit", F.lit(most) * F.col("source_size"))
            .withColumn("reach", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), "limit")).alias("target")))


def split_over_shards(slots: DataFrame, depth: int, seed: int, at_once: int = 65536) -> DataFrame:
    """Split (source, slot) rows over 2 ** depth shards of equal counts.

    Each node of the tree sends a random half of its slots left, so the
    sources' counts there follow the multivariate hypergeometric law and the
    quotas add up exactly.  More than ``at_once`` slots are halved in random
    groups of about that size, each by its own task; a group's halves differ by
    one slot at most.
    """
    groups = slots.count() // at_once + 1
    group = F.pmod(F.xxhash64("source", "slot", F.lit(seed), F.lit("group")), F.lit(groups))
    slots = slots.withColumn("shard", F.lit(0)).withColumn("group", group)
    for level in range(depth):
        node = W.partitionBy("shard", "group")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "slot", F.lit(seed), F.lit(level)), "source", "slot"))
        slots = (slots.withColumn("right", (rank * 2 > F.count("*").over(node)).cast("int"))
                 .select("source", "slot", "group", (F.col("shard") * 2 + F.col("right")).alias("shard")))
    return slots.drop("group")


def mix_plan(sized: DataFrame, weights: tuple = WEIGHTS, total: float = 1.5, most: float = 2.0,
             blocks: int = 4096, depth: int = 4, tries: int = 32, seed: int = 7) -> DataFrame:
    """The block table of a mix: which blocks of each source go where, how often.

    ``sized`` has source, part (0 to blocks - 1, a hash) and size.  Returns
    source, source_size, target, n_blocks, block and shards, an array with one
    shard per copy taken of that block; at most ``blocks`` rows plus
    LEAST_BLOCKS per source.  Of ``tries`` permutations per source, the one is used whose whole
    blocks come closest to the target.
    """
    parts = staged(sized.groupBy("source", "part").agg(F.sum("size").alias("size")), "parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(W.partitionBy()), F.lit(1))
    # Powers of two, so that a document's block follows from its part alone.
    whole = F.col("target") % F.greatest("source_size", F.lit(1)) == 0
    least = F.when(whole, 1.0).otherwise(float(min(LEAST_BLOCKS, blocks)))
    count = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(share * blocks, least)))).cast("int")
    targets = staged(targets.withColumn("n_blocks", count), "targets")
    same = F.col("p.source").eqNullSafe(F.col("t.source"))
    table = (parts.alias("p").join(targets.alias("t"), same)
             .groupBy("t.source", "source_size", "target", "n_blocks", (F.col("part") % F.col("n_blocks")).alias("block"))
             .agg(F.sum("size").alias("size")))
    table = staged(table, "blocks")

    source = ["source", "try"]
    order = W.partitionBy(*source).orderBy(F.xxhash64("block", "source", "try", F.lit(seed)), "block")
    # Whole passes over the source come first; the rest is cut from the permuted blocks.
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    tried = (table.withColumn("try", F.explode(F.sequence(F.lit(0), F.lit(tries - 1))))
             .withColumn("passes", passes)
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
             .withColumn("slot", F.row_number().over(order) - 1)
             .withColumn("until", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)))
             .withColumn("extra", (F.col("until") - F.col("size") / 2 < F.col("rest")).cast("int"))
             .withColumn("miss", F.abs(F.sum(F.col("extra") * F.col("size")).over(W.partitionBy(*source)) - F.col("rest"))))
    best = F.min(F.struct("miss", "try")).over(W.partitionBy("source"))
    drawn = (tried.withColumn("best", best).where("try = best.try")
             .withColumn("copy", F.explode(F.expr("if(passes + extra > 0, sequence(1, passes + extra), array())")))
             .withColumn("slot", F.col("slot") + (F.col("copy") - 1) * F.col("n_blocks")))
    drawn = staged(drawn.select("source", "source_size", "target", "n_blocks", "block", "slot"), "drawn")
    shards = split_over_shards(drawn.select("source", "slot"), depth, seed)
    placed = (drawn.alias("d").join(shards.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                    & (F.col("d.slot") == F.col("s.slot")))
              .groupBy("d.source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    return (table.alias("t").join(placed.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source"))
                                  & (F.col("t.block") == F.col("p.block")), "left")
            .select("t.source", "source_size", "target", "n_blocks", "t.block",
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def mix_sources(docs: DataFrame, parts: int = 4096, seed: int = 7, **options) -> DataFrame:
    """Every document with its mixing figures in a struct column ``mix``.

    Sizes are words (NULL text: 0).  mix holds size, source_size, target and
    shards: one output shard per copy that the mix takes of the document, at
    most two copies by default.  All input columns are returned in a struct
    ``doc``.  A NULL source is a source; rows with equal doc_id and source fall
    in the same block and are taken alike.  The same input gives the same mix.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts)).cast("int")
    sized = docs.select("source", part.alias("part"), word_count(F.col("text")).alias("size"))
    plan = staged(mix_plan(sized, blocks=parts, seed=seed, **options), "mix")
    rows = plan.count()
    sources = plan.select("source", "source_size", "target", "n_blocks").distinct()
    blocks = plan.select("source", "block", "shards")
    if rows <= 4 * parts:  # always, unless there are hundreds of sources
        sources, blocks = F.broadcast(sources), F.broadcast(blocks)
    rowed = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), part.alias("part"),
                        word_count(F.col("text")).alias("size"))
    return (rowed.join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("at", F.col("part") % F.col("n_blocks"))
            .join(blocks, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("block")))
            .select("doc", F.struct("size", "source_size", "target", "shards").alias("mix")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns unchanged.

    Rows are moved to their output shards and shuffled there by hash.  A shard
    is a stretch of the partitions in order, so a large one spans several tasks.
    """
    taken = mix_sources(docs, **options).select("doc", F.posexplode("mix.shards").alias("copy", "shard"))
    order = ["shard", F.xxhash64("doc.doc_id", "copy")]
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")
