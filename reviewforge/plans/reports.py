"""Report queries over a folder of landing tables.

Each function takes a session and the folder holding ``review_records`` and
``catalog_records`` and returns a lazy DataFrame; nothing runs until the caller
acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewforge.operators import analytics, quality
from reviewforge.plans.inputs import clean_catalog_table, clean_review_table, valid_review_records
from reviewforge.sources.tables import read_catalog_records, read_review_records


def category_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and mean rating by category and store, with subtotals and a total."""
    return analytics.category_store_rollup(clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular products of each category."""
    return analytics.top_products_per_category(
        clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir)
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most helpful clean reviews of each product."""
    return analytics.most_helpful_reviews(clean_review_table(spark, data_dir))


def price_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue and review activity per price band."""
    return analytics.price_band_stats(clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, reviews, mean rating and mean valid price per store."""
    return analytics.store_summary(clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir))


def product_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product and rating value, with their share."""
    return analytics.product_rating_histogram(clean_review_table(spark, data_dir))


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews, mean rating and running total per product."""
    return analytics.monthly_product_trend(clean_review_table(spark, data_dir))


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified minus unverified mean rating per product."""
    return analytics.verified_rating_gap(clean_review_table(spark, data_dir))


def catalog_vs_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displayed catalogue rating beside the clean reviews' mean."""
    return analytics.catalog_vs_review_rating(
        clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir)
    )


def user_rating_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reviewer rates above or below product means."""
    return analytics.user_rating_deviation(clean_review_table(spark, data_dir))


def user_review_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last review day, active days and products per reviewer."""
    return analytics.user_review_span(clean_review_table(spark, data_dir))


def daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers, products and mean rating per review day."""
    return analytics.daily_review_counts(clean_review_table(spark, data_dir))


def distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per product."""
    return analytics.distinct_reviewers_approx(clean_review_table(spark, data_dir))


def review_length_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review length per year."""
    return analytics.review_length_percentiles_approx(clean_review_table(spark, data_dir))


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept catalogue rows without any clean review."""
    return analytics.unreviewed_products(clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products missing from the kept catalogue."""
    return analytics.orphan_reviews(clean_review_table(spark, data_dir), clean_catalog_table(spark, data_dir))


def review_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    return quality.review_redeliveries(read_review_records(spark, data_dir))


def dedup_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every review after repeats and edits."""
    return quality.dedup_review_edits(valid_review_records(spark, data_dir))


def suspect_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per kind of timestamp problem."""
    return quality.suspect_timestamps(read_review_records(spark, data_dir))


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys listed more than once and whether their rows agree."""
    return quality.catalog_duplicate_keys(read_catalog_records(spark, data_dir))


def reviewer_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of reviewers and products, labelled by their smallest product key."""
    from reviewforge.operators.graph import product_components

    return product_components(clean_review_table(spark, data_dir))


def rating_from_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out clean reviews scored by a text model of 'rating 4 or more'."""
    from reviewforge.operators.models import rating_from_text

    return rating_from_text(clean_review_table(spark, data_dir))


def product_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept catalogue rows grouped into topical clusters by their TF-IDF vectors."""
    from reviewforge.operators.models import product_text_clusters as clusters

    return clusters(clean_catalog_table(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs reviewed by at least three of the same reviewers."""
    from reviewforge.operators.pairs import co_reviewed_products as pairs

    return pairs(clean_review_table(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviews by different users with nearly the same text."""
    from reviewforge.operators.near_duplicates import near_duplicate_reviews as pairs

    return pairs(clean_review_table(spark, data_dir))


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per reviewer they have not reviewed, from a latent-factor model of clean ratings."""
    from reviewforge.operators.models import als_recommendations as recommend

    return recommend(clean_review_table(spark, data_dir))
