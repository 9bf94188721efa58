"""Ready-made runs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (chat_tokens, collocations, decontaminate, licences, line_spread, mixing, quality_model, repeats,
                          secret_links, sharding, simhash_trie)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with linked credential parts."""
    return secret_links.secret_digest(secret_links.find_secrets(table(spark, folder, "documents")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as tokens and read turns and trained text back from them."""
    vocab = chat_tokens.vocabulary(conversations.sparkSession)
    return chat_tokens.read_chats(chat_tokens.format_chats(conversations, vocab), vocab)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand on many sites."""
    return line_spread.remove_boilerplate(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_trie.near_duplicates(table(spark, folder, "documents"), shingle=3, budget=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, by a classifier trained on the labels."""
    docs = table(spark, folder, "documents")
    found = quality_model.assess_quality(docs, quality_model.fit_quality(docs, table(spark, folder, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "quality")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return licences.find_licences(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document after passages of earlier documents are removed."""
    return repeats.remove_repeats(table(spark, folder, "documents"), window=13, hashed=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards of near-equal bytes."""
    return sharding.shard_digest(table(spark, folder, "documents"), shards=24)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that stand together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def run_digest(found: DataFrame) -> DataFrame:
    """Figures of every document's runs: their number, the one with most periods, and checksums."""
    def ahead(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, F.signum(-more)).otherwise(F.coalesce(
            F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)), F.signum(a["period"] - b["period"]))).cast("int")

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("top", F.get(F.array_sort("runs", ahead), F.lit(0)))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("top.length * 1000 DIV top.period").alias("exponent_milli"),
                        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
