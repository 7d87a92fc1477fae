"""The product feature table and the joins behind it.

Statistics are aggregated per product before any join, so the only join of the
feature table is catalogue rows against one statistics row per product: a
product holding a large share of reviews is still a single row on the
statistics side and cannot skew the join. The TF-IDF vector is computed on the
catalogue rows themselves, so a key listed k times gives k feature rows rather
than the k x k of a key-on-key join. Spark chooses the join strategy at run
time (AQE); nothing is forced to broadcast because both sides grow with the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig

PRODUCT_FEATURE_COLUMNS = [
    "parent_asin",
    "title",
    "main_category",
    "store",
    "average_rating",
    "rating_number",
    "price_clean",
    "avg_user_rating",
    "review_count",
    "avg_helpful_votes",
    "recency_score",
    "popularity_score",
]

CATALOG_FEATURE_COLUMNS = ["parent_asin", "title", "main_category", "store", "average_rating", "rating_number", "price_clean"]


def join_review_stats(metadata: DataFrame, review_stats: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Left-join per-product statistics onto catalogue rows by parent_asin."""
    left = metadata.select(*CATALOG_FEATURE_COLUMNS, *carry)
    return left.join(review_stats, "parent_asin", "left")


def fill_cold_products(features: DataFrame) -> DataFrame:
    """Products without reviews get zero for all four review statistics."""
    return features.na.fill({"avg_user_rating": 0.0, "review_count": 0, "avg_helpful_votes": 0.0, "recency_score": 0.0})


def add_popularity_score(features: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """popularity_score = review_count x avg_user_rating x popularity_scale, in double."""
    return features.withColumn(
        "popularity_score",
        F.col("review_count").cast("double") * F.col("avg_user_rating") * F.lit(float(config.popularity_scale)),
    )


def product_features(
    metadata: DataFrame,
    review_stats: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    carry: list[str] = (),
) -> DataFrame:
    """Every kept catalogue row with its review statistics and popularity score.

    ``carry`` lists extra metadata columns (such as a TF-IDF vector computed on
    the same rows) to keep beside the features.
    """
    joined = fill_cold_products(join_review_stats(metadata, review_stats, list(carry)))
    # Carried columns sit just before popularity_score, where the job's table keeps its vector.
    return add_popularity_score(joined, config).select(*PRODUCT_FEATURE_COLUMNS[:-1], *carry, "popularity_score")


def join_text_features(metadata: DataFrame, text_vectors: DataFrame, vector_col: str = "tfidf_features") -> DataFrame:
    """Attach separately computed (parent_asin, vector) pairs to catalogue rows.

    Plain left equi-join semantics: a key listed k times on both sides gives
    k x k rows.
    """
    return metadata.join(text_vectors.select("parent_asin", vector_col), "parent_asin", "left")
