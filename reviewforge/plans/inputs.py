"""The clean inputs every report starts from, read from a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.operators.cleaning import clean_catalog, clean_reviews
from reviewforge.sources.tables import read_catalog_records, read_review_records


def clean_review_table(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean reviews (the ``reviews`` table) from ``review_records``."""
    return clean_reviews(read_review_records(spark, data_dir), config)


def clean_catalog_table(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept catalogue rows (the ``metadata`` table) from ``catalog_records``."""
    return clean_catalog(read_catalog_records(spark, data_dir), config)


def stored_review_is_valid(config: FeatureConfig = DEFAULT_CONFIG) -> Column:
    """The clean-review test applied to a stored review row without changing its columns."""
    rating = F.col("rating").cast("float")
    return (
        F.col("user_id").isNotNull()
        & F.col("parent_asin").isNotNull()
        & rating.isNotNull()
        & (rating >= F.lit(config.min_rating))
        & (rating <= F.lit(config.max_rating))
    )


def valid_review_records(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored review rows, columns unchanged, that pass the clean-review test."""
    return read_review_records(spark, data_dir).filter(stored_review_is_valid(config))
