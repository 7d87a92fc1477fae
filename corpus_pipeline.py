"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and encode documents.

Each stage takes the documents that the one before it kept, with their columns,
and its result is written before the next one starts, so a lost executor repeats
part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm import byte_bpe, decontamination, quality_rules, secret_scan, similarity_join
from reviewforge.llm.jobs import tokenizer_file
from reviewforge.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, among them those without text."""
    return quality_rules.good_texts(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word n-grams: the one with the smallest id.

    A document without an id is kept only if its whole group has none. Of rows with equal ids and texts one
    stays. Where rows repeat an id, each is judged by its own text.
    """
    linked = similarity_join.link_similar(docs, words=5, percent=80)
    # A text without words is linked with nothing, so it is a group of its own with each id.
    alone = F.when(F.col("component_key").isNull(), F.struct("doc_id", "text_hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_hash")))
    kept = linked.groupBy("component_key", alone.alias("alone")).agg(first.alias("first")).select("first.*")
    row = {"_no_id": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)), "_hash": F.xxhash64("text")}
    return docs.withColumns(row).dropDuplicates(list(row)).join(kept, list(row), "left_semi").drop(*row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), out="_leaks")
    return found.filter(F.size("_leaks") == 0).drop("_leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of passwords, keys and tokens, and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    codec = byte_bpe.BytePairCodec.from_text(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, codec)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stages write to the session's shared folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
