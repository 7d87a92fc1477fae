"""Per-product and per-user review statistics.

Each statistic is a single-key hash aggregate. Spark splits it into a map-side
partial aggregate and a final one, so a product or reviewer holding a large
share of all rows sends one partial row per map task through the shuffle, not
its rows.

The statistics are also kept in additive form (counts and sums) so that new
reviews can be folded into stored statistics without rescanning history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import recency_weight

PRODUCT_STATS_COLUMNS = ["parent_asin", "avg_user_rating", "review_count", "avg_helpful_votes", "recency_score"]
PRODUCT_PARTIAL_COLUMNS = ["parent_asin", "review_count", "rating_sum", "helpful_sum", "recency_sum"]
USER_STATS_COLUMNS = ["user_id", "user_review_count", "user_avg_rating"]
USER_PARTIAL_COLUMNS = ["user_id", "user_review_count", "rating_sum"]


def _recency(config: FeatureConfig):
    return recency_weight("timestamp", config.recency_cutoff_ms, config.recent_weight, config.old_weight)


def product_review_stats(clean_reviews: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product: mean rating, review count, mean helpful votes and recency score."""
    return clean_reviews.groupBy("parent_asin").agg(
        F.avg("rating").alias("avg_user_rating"),
        F.count("rating").alias("review_count"),
        F.avg(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("avg_helpful_votes"),
        F.avg(_recency(config)).alias("recency_score"),
    )


def user_stats(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer: number of clean reviews and mean rating."""
    return clean_reviews.groupBy("user_id").agg(
        F.count("rating").alias("user_review_count"),
        F.avg("rating").alias("user_avg_rating"),
    )


def product_partial_sums(clean_reviews: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Additive per-product statistics: count and the sums behind each mean."""
    return clean_reviews.groupBy("parent_asin").agg(
        F.count("rating").alias("review_count"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.sum(F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("double")).alias("helpful_sum"),
        F.sum(_recency(config)).alias("recency_sum"),
    )


def merge_product_partials(*partials: DataFrame) -> DataFrame:
    """Add several partial-sum tables key by key."""
    stacked = partials[0]
    for p in partials[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("parent_asin").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("helpful_sum").alias("helpful_sum"),
        F.sum("recency_sum").alias("recency_sum"),
    )


def finalize_product_partials(partials: DataFrame) -> DataFrame:
    """Turn partial sums into the product statistics columns."""
    n = F.col("review_count")
    return partials.select(
        "parent_asin",
        (F.col("rating_sum") / n).alias("avg_user_rating"),
        n.alias("review_count"),
        (F.col("helpful_sum") / n).alias("avg_helpful_votes"),
        (F.col("recency_sum") / n).alias("recency_score"),
    )


def user_partial_sums(clean_reviews: DataFrame) -> DataFrame:
    return clean_reviews.groupBy("user_id").agg(
        F.count("rating").alias("user_review_count"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def merge_user_partials(*partials: DataFrame) -> DataFrame:
    stacked = partials[0]
    for p in partials[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("user_id").agg(
        F.sum("user_review_count").alias("user_review_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def finalize_user_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "user_id",
        "user_review_count",
        (F.col("rating_sum") / F.col("user_review_count")).alias("user_avg_rating"),
    )
