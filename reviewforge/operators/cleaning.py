"""Normalisation and validation of reviews and catalogue records.

Reviews get the job's nine typed columns with defaults, then the validity test
(user, product and an in-range single-precision rating) and their UTC day.
Catalogue rows are loaded when their price converts, kept when they have a
product key, and get a cleaned price. Everything is a single projection or
filter, so Catalyst pushes the filters into the scan and fuses the rest into
one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import (
    clean_price,
    join_list,
    price_as_float,
    price_converts,
    single_precision,
    utc_day,
)

REVIEW_COLUMNS = [
    "rating",
    "title",
    "text",
    "asin",
    "parent_asin",
    "user_id",
    "timestamp",
    "verified_purchase",
    "helpful_vote",
]
CLEAN_REVIEW_COLUMNS = REVIEW_COLUMNS + ["review_date"]

METADATA_COLUMNS = [
    "main_category",
    "title",
    "average_rating",
    "rating_number",
    "price",
    "store",
    "parent_asin",
    "features_text",
    "description_text",
]
CLEAN_METADATA_COLUMNS = METADATA_COLUMNS + ["price_clean"]


def review_defaults() -> list[Column]:
    """The nine review columns with the job's types; NULLs take the defaults.

    rating 0.0, title and text '', timestamp 0, verified_purchase false and
    helpful_vote 0. The three ids keep NULL.
    """
    return [
        F.coalesce(single_precision("rating"), F.lit(0.0).cast("float")).alias("rating"),
        F.coalesce(F.col("title").cast("string"), F.lit("")).alias("title"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col("asin").cast("string").alias("asin"),
        F.col("parent_asin").cast("string").alias("parent_asin"),
        F.col("user_id").cast("string").alias("user_id"),
        F.coalesce(F.col("timestamp").cast("bigint"), F.lit(0).cast("bigint")).alias("timestamp"),
        F.coalesce(F.col("verified_purchase").cast("boolean"), F.lit(False)).alias("verified_purchase"),
        F.coalesce(F.col("helpful_vote").cast("int"), F.lit(0)).alias("helpful_vote"),
    ]


def normalize_reviews(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project review records to the nine typed, defaulted review columns.

    ``keep`` names extra columns (for example ``received_at`` or ``line_no``) to
    carry through unchanged after the nine.
    """
    return records.select(*review_defaults(), *[F.col(c) for c in keep])


def is_valid_review(config: FeatureConfig = DEFAULT_CONFIG) -> Column:
    """Validity of a normalised review: user and product present, rating within bounds."""
    return (
        F.col("user_id").isNotNull()
        & F.col("parent_asin").isNotNull()
        & F.col("rating").isNotNull()
        & (F.col("rating") >= F.lit(config.min_rating))
        & (F.col("rating") <= F.lit(config.max_rating))
    )


def filter_valid_reviews(reviews: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    return reviews.filter(is_valid_review(config))


def add_review_date(reviews: DataFrame) -> DataFrame:
    """Add review_date: the UTC day of the timestamp, 1970-01-01 when it is not positive."""
    return reviews.withColumn("review_date", utc_day("timestamp"))


def clean_reviews(records: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, keep: Iterable[str] = ()) -> DataFrame:
    """The reviews table: valid, normalised reviews with their day."""
    keep = list(keep)
    normalized = normalize_reviews(records, keep)
    cleaned = add_review_date(filter_valid_reviews(normalized, config))
    return cleaned.select(*CLEAN_REVIEW_COLUMNS, *keep)


def load_catalog(records: DataFrame) -> DataFrame:
    """Typed catalogue records whose price converts, in the metadata columns.

    average_rating and price become single precision (NULL 0.0), rating_number
    int (NULL 0). Strings stay as stored, NULL included; the feature and
    description lists are joined with single spaces.
    """
    return records.filter(price_converts("price")).select(
        F.col("main_category").cast("string").alias("main_category"),
        F.col("title").cast("string").alias("title"),
        F.coalesce(single_precision("average_rating"), F.lit(0.0).cast("float")).alias("average_rating"),
        F.coalesce(F.col("rating_number").try_cast("int"), F.lit(0)).alias("rating_number"),
        price_as_float("price").alias("price"),
        F.col("store").cast("string").alias("store"),
        F.col("parent_asin").cast("string").alias("parent_asin"),
        join_list("features").alias("features_text"),
        join_list("description").alias("description_text"),
    )


def filter_keyed_products(metadata: DataFrame) -> DataFrame:
    return metadata.filter(F.col("parent_asin").isNotNull())


def add_clean_price(metadata: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    return metadata.withColumn("price_clean", clean_price("price", config.max_price))


def clean_metadata(metadata: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyed catalogue rows with price_clean; repeated keys stay repeated."""
    return add_clean_price(filter_keyed_products(metadata), config)


def clean_catalog(records: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The metadata table from typed catalogue records: load, key-filter, price-clean."""
    return clean_metadata(load_catalog(records), config).select(*CLEAN_METADATA_COLUMNS)


def cleaning_audit(
    review_records: DataFrame, catalog_records: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rows loaded, kept, removed and malformed per input, as a two-row table.

    Each input is scanned once by a single global aggregate that counts every
    condition at the same time, so map-side partial counts are all that moves.
    """
    reviews = normalize_reviews(review_records).agg(
        F.lit("reviews").alias("input_name"),
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(is_valid_review(config)).alias("kept"),
        F.lit(0).cast("bigint").alias("malformed"),
    )
    converts = price_converts("price")
    metadata = catalog_records.agg(
        F.lit("metadata").alias("input_name"),
        F.count_if(converts).alias("loaded"),
        F.count_if(converts & F.col("parent_asin").isNotNull()).alias("kept"),
        F.count_if(~converts).alias("malformed"),
    )
    return audit_rows(reviews.unionByName(metadata))


def audit_rows(counts: DataFrame) -> DataFrame:
    """Order the audit columns and derive removed = loaded - kept."""
    return counts.select(
        "input_name",
        "loaded",
        "kept",
        (F.col("loaded") - F.col("kept")).alias("removed"),
        "malformed",
    )
