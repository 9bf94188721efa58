"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per line estimates on how many distinct sites it stands;
partial sketches merge, so a line that every document has costs one row per
task.  Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.lookup import HashTable, once
from fareline.llm.text import staged


def line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(1), line).alias("k2"))


def filled(lines: Column) -> Column:
    return F.filter(lines, lambda x: F.length(F.trim(x)) > 0)


def site_lines(docs: DataFrame) -> DataFrame:
    """site and line key, once per distinct non-blank line of a document."""
    keys = F.array_distinct(F.transform(filled(F.split("text", "\n")), line_key))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.explode(keys).alias("key"))


def boilerplate(lines: DataFrame, min_sites: int = 5, lg_k: int = 10, margin: float = 0.5) -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` distinct sites.

    Estimates within ``margin`` of the threshold are replaced by exact counts.
    With 2 ** lg_k registers an estimate is off by about 3 percent, so those
    outside are on the right side.
    """
    spread = (lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - margin)))
    spread = staged(spread, "spread")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + margin)).select("key")
    exact = (lines.select("key", "site").join(unsure, "key", "left_semi").distinct()
             .groupBy("key").count().where(F.col("count") >= min_sites).select("key"))
    return spread.where(F.col("sites") > min_sites * (1 + margin)).select("key").union(exact)


def lines_to_remove(docs: DataFrame, lines: DataFrame, found: DataFrame, table_lines: int) -> DataFrame:
    """Add ``gone``, the keys of the boilerplate lines of each document, if it has any.

    Up to ``table_lines`` keys go to every task as a table, in which the lines
    are looked up where the text is read.  More keys are joined with the lines,
    and the result with the documents, which moves all texts once.
    """
    if found.count() <= table_lines:
        keys = found.select("key.*").toPandas()
        first, second = (HashTable(keys[k].to_numpy(np.int64)) for k in ("k1", "k2"))
        own = F.transform(filled(F.split("text", "\n")), line_key)
        known = second.members(first.members(own, lambda k: k["k1"]), lambda k: k["k2"])
        return docs.withColumn("gone", F.when(F.col("doc_id").isNotNull(), known))
    marks = lines.join(found, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("key").alias("gone"))
    return docs.join(marks, "doc_id", "left")


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, table_lines: int = 200_000, **options) -> DataFrame:
    """doc_id, n_lines, n_removed and the text without boilerplate lines.

    ``source`` names the site; NULL is one site.  Lines are compared exactly;
    blank lines are neither counted nor removed.  NULL texts stay NULL.  A
    doc_id names one text: repeated rows repeat in the result.  Rows without
    a doc_id are counted, but keep their lines.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "source", F.col("text").cast("string").alias("text"))
    lines = staged(site_lines(docs), "lines")
    marked = lines_to_remove(docs, lines, staged(boilerplate(lines, min_sites, **options), "boilerplate"), table_lines)
    split = F.split("text", "\n")

    def cut(gone: Column) -> Column:
        left = F.filter(split, lambda x: (F.length(F.trim(x)) == 0) | ~F.array_contains(gone, line_key(x)))
        return F.when(F.coalesce(F.size(gone), F.lit(0)) == 0, split).otherwise(left)

    return (marked.withColumn("kept", once(F.col("gone"), cut))
            .select("doc_id", F.coalesce(F.size(filled(split)), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size(split) - F.size("kept"), F.lit(0)).alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))
