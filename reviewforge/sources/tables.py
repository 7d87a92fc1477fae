"""Readers for the typed landing tables and the raw JSON Lines feeds.

The landing tables are Parquet: a folder or file per table, named after the
table. Readers only resolve paths and schemas; every projection and filter a
caller applies afterwards is pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_RECORDS = "review_records"
CATALOG_RECORDS = "catalog_records"
REVIEW_LINES = "review_lines"
CATALOG_LINES = "catalog_lines"
REVIEW_LOG_LINES = "review_log_lines"

REVIEW_RECORDS_SCHEMA = (
    "rating double, title string, text string, asin string, parent_asin string, user_id string, "
    "timestamp bigint, verified_purchase boolean, helpful_vote int, received_at timestamp"
)
CATALOG_RECORDS_SCHEMA = (
    "parent_asin string, main_category string, title string, average_rating double, rating_number bigint, "
    "price string, store string, features array<string>, description array<string>, "
    "categories array<string>, details string"
)
FEED_LINES_SCHEMA = "line_no bigint, value string"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landing table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered review, stored in landing order."""
    return read_table(spark, data_dir, REVIEW_RECORDS)


def read_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered catalogue record; keys may repeat."""
    return read_table(spark, data_dir, CATALOG_RECORDS)


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review feed: (line_no, value) with one JSON Lines line per row."""
    return read_table(spark, data_dir, REVIEW_LINES)


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue feed: (line_no, value) with one JSON Lines line per row."""
    return read_table(spark, data_dir, CATALOG_LINES)


def read_review_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines as several collectors logged them; line_no restarts in each file, received_at gives the landing order."""
    return read_table(spark, data_dir, REVIEW_LOG_LINES)


def read_jsonl_text(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw text, one ``value`` row per line.

    Parsing happens in the JVM afterwards (see :mod:`reviewforge.sources.json_lines`),
    so malformed lines never fail the scan and no schema inference pass is made.
    """
    return spark.read.text(path)


def table_stream_path(data_dir: str, name: str) -> str:
    """A glob naming a landing table, usable as a streaming file source.

    The streaming file source wants a folder or a glob; the glob matches the
    table whether it is stored as a single Parquet file or as a folder of files.
    """
    return os.path.join(data_dir, f"{name}.parquet*")
