"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept.  They are written
as Parquet in between, so a failed run can go on from the last stage.

NULL and blank texts have no words: the quality rules drop them.  Repeated rows
count as near-duplicates of each other.  Further columns, whatever their names,
are carried along.  Without documents every stage returns an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontaminate import remove_leaks
from fareline.llm.mixing import mixed_documents
from fareline.llm.quality_model import fit_quality, keep_quality
from fareline.llm.sharding import shard_documents
from fareline.llm.simhash_trie import keep_one_each
from fareline.session import shared_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules, by a classifier fitted on the folder's labels."""
    return keep_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    return keep_one_each(docs, shingle=3, budget=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its weight."""
    return mixed_documents(docs)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard and a slot, in two last columns.

    They are called shard and slot, or shard_ and slot_ if the documents have
    columns of those names.  Equal texts lie side by side.
    """
    return shard_documents(docs).select("doc.*", *(F.col(c).alias(free_name(docs, c)) for c in ("shard", "slot")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources to target weights", mix_to_target_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns them with shard and slot."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{shared_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
