"""Jobs over a folder of landing tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm import byte_bpe, class_lm, decontamination, fill_middle, language_id, neighbours, page_text, quality_rules, secret_scan, similarity_join, token_counts


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """A row's fold, from a checksum of its id; rows without an id are in fold 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, from a model that has not seen one document in five."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (fold(5) == 0).alias("held_out"))
    segmenter = language_id.Segmenter.from_text(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    langs, p = language_id.learn_languages(docs.filter(~F.col("held_out")), segmenter)
    return language_id.identify(docs.select("doc_id", "text", "held_out"), segmenter, langs, p)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of each document under word frequencies and the class model, learned without one in seven."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    model, counts = class_lm.learn(docs.filter(~F.col("held_out")))
    scored = class_lm.score(docs, model, counts)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str, most_tokens: int = 2048) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of `most_tokens`."""
    sized = documents(spark, data_dir).select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    )
    counted = token_counts.count_tokens(sized, tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    codec = byte_bpe.BytePairCodec.from_text(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), codec)
    return byte_bpe.decode_ids(encoded, codec).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text, whether it is too short or repeats itself, and whether it is kept."""
    measured = quality_rules.measures(documents(spark, data_dir).select("doc_id", "text"))
    failed = (F.col("_m.n_words") < 50) | (100 * F.col("_m.n_repeat_words") > 50 * F.col("_m.n_words"))
    return measured.select(
        "doc_id",
        *[f"_m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & quality_rules.passes()).alias("kept"),
        "_m.n_stop_words",
        quality_rules.ratio("stop_ratio").alias("stop_ratio"),
        quality_rules.ratio("symbol_ratio").alias("symbol_ratio"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage: a row for each document and item, with the edits between them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of each document under links between texts that share most of their four-word n-grams."""
    return similarity_join.link_similar(documents(spark, data_dir)).drop("component_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, and its length in characters."""
    texts = page_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, and digests of the output and of the text restored from it."""
    made = fill_middle.rearrange(documents(spark, data_dir).select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product to each vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")
