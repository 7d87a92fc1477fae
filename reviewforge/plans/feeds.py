"""Queries over the raw JSON Lines feeds and the folding of feeds into stored tables."""

from __future__ import annotations

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG
from reviewforge.operators import text, upserts
from reviewforge.operators.cleaning import clean_reviews
from reviewforge.plans import feature_job
from reviewforge.plans.inputs import clean_catalog_table, clean_review_table
from reviewforge.session import scratch_path
from reviewforge.sources import json_lines
from reviewforge.sources.tables import read_catalog_lines, read_review_lines, read_review_records


def scan_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank review line with its nine typed, defaulted review fields."""
    return json_lines.parse_review_fields(read_review_lines(spark, data_dir))


def parse_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable catalogue lines as typed product records."""
    return json_lines.parse_catalog_lines(read_catalog_lines(spark, data_dir))


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines that yield no clean review, with the first reason."""
    status = json_lines.quarantine_review_lines(read_review_lines(spark, data_dir))
    return status.select("line_no", "value", "reason")


def quarantine_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that yield no kept product, with the first reason."""
    return json_lines.quarantine_catalog_lines(read_catalog_lines(spark, data_dir))


def review_feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, nulls and JSON types of each top-level key of the review feed."""
    return json_lines.review_field_profile(read_review_lines(spark, data_dir))


def _feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_lines.parse_catalog_lines(read_catalog_lines(spark, data_dir))


def _feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_lines.kept_feed_reviews(read_review_lines(spark, data_dir))


def catalog_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept catalogue, stored as a table, with the catalogue feed applied by key."""
    from reviewforge.operators.stored import CatalogTable

    table = CatalogTable(scratch_path(spark, "catalogue"))
    table.initialize(clean_catalog_table(spark, data_dir))
    table.apply(read_catalog_lines(spark, data_dir), "catalog_lines")
    return table.read(spark)


def review_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean reviews merged with the review feed by natural key."""
    from reviewforge.operators.stored import ReviewTable

    table = ReviewTable(scratch_path(spark, "reviews"))
    table.initialize(clean_reviews(read_review_records(spark, data_dir), keep=["received_at"]))
    table.apply(_feed_reviews(spark, data_dir), "review_lines")
    return table.read(spark)


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which normalised fields each catalogue feed line changes for a known product."""
    return upserts.catalog_change_log(clean_catalog_table(spark, data_dir), _feed_products(spark, data_dir))


def _stats_store_with_feed(spark: SparkSession, data_dir: str):
    """A new statistics store started from the stored reviews with the review feed folded in."""
    from reviewforge.operators.incremental import StatsStore

    store = StatsStore(scratch_path(spark, "stats-store"))
    store.initialize(clean_review_table(spark, data_dir))
    store.fold(_feed_reviews(spark, data_dir), "review_lines")
    return store


def incremental_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-product partial sums merged by key with the review feed's, as statistics."""
    store = _stats_store_with_feed(spark, data_dir)
    return store.product_stats(spark).select(
        "parent_asin", "review_count", "avg_user_rating", "avg_helpful_votes", "recency_score"
    )


def incremental_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-user partial sums merged by key with the review feed's, as statistics."""
    return _stats_store_with_feed(spark, data_dir).user_stats(spark)


def tfidf_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF cells of feed products with IDF weights fitted on the typed catalogue.

    The fitted model is saved under the shared folder and loaded back before
    scoring, as a separate scoring job would do; it is never refitted on the feed.
    """
    catalog_terms = text.product_term_frequencies(clean_catalog_table(spark, data_dir), DEFAULT_CONFIG)
    model_path = scratch_path(spark, "idf-model")
    text.fit_idf(catalog_terms).save(model_path)
    model = IDFModel.load(model_path)
    feed = _feed_products(spark, data_dir).filter(F.col("parent_asin").isNotNull())
    scored = model.transform(text.product_term_frequencies(feed, DEFAULT_CONFIG))
    return text.vector_cells(scored, "tfidf_features", ["line_no", "parent_asin"], "bucket", "weight")


def feature_tables_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole feature job on the raw JSON Lines feeds into a new folder; return its summary."""
    out_dir = scratch_path(spark, "feature-tables-json")
    return feature_job.run_json_job(
        spark,
        read_review_lines(spark, data_dir),
        read_catalog_lines(spark, data_dir),
        out_dir,
    )


def feature_tables_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product review features after a daily refresh with both feeds.

    The stored tables are built from the landing tables, then the review and
    catalogue feeds are folded in; only products the feeds touch are recomputed.
    """
    from reviewforge.plans.incremental_job import IncrementalFeatures
    from reviewforge.sources.tables import read_catalog_records

    job = IncrementalFeatures(scratch_path(spark, "incremental-features"))
    job.initialize(read_review_records(spark, data_dir), read_catalog_records(spark, data_dir))
    job.refresh(read_review_lines(spark, data_dir), read_catalog_lines(spark, data_dir), "review_lines")
    return job.product_features(spark)
