"""Daily refresh of the feature tables from the review and catalogue feeds.

State kept under one folder, with a part for each feed:

* stored per-product and per-user partial sums (:class:`StatsStore`);
* the catalogue with feed lines applied (:class:`CatalogTable`);
* the clean reviews with feed reviews merged by natural key (:class:`ReviewTable`);
* the product feature rows.

A refresh folds a review feed batch into the sums, applies the catalogue feed,
merges the feed reviews, and recomputes product feature rows only for the
products either feed touched; every other row stays as written. A refresh that
runs again replaces the parts it wrote, so nothing counts twice. Feeds are named,
and later ones must have names that sort after earlier ones, such as landing days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.operators.cleaning import clean_catalog, clean_reviews
from reviewforge.operators.incremental import StatsStore
from reviewforge.operators.products import add_popularity_score, fill_cold_products
from reviewforge.operators.stored import CatalogTable, ReviewTable
from reviewforge.sources import json_lines
from reviewforge.sources.parts import PartedTable

FEATURE_COLUMNS = [
    "parent_asin",
    "review_count",
    "avg_user_rating",
    "avg_helpful_votes",
    "recency_score",
    "popularity_score",
]


class IncrementalFeatures:
    def __init__(self, path: str, config: FeatureConfig = DEFAULT_CONFIG):
        self.config = config
        self.stats = StatsStore(os.path.join(path, "stats"))
        self.catalogue = CatalogTable(path, config)
        self.reviews = ReviewTable(path)
        self.features = PartedTable(os.path.join(path, "product_features"))

    def _feature_rows(self, spark: SparkSession, keys: DataFrame | None) -> DataFrame:
        catalogue = self.catalogue.read(spark).select("parent_asin")
        product_stats = self.stats.product_stats(spark)
        if keys is not None:
            catalogue = catalogue.join(keys, "parent_asin", "left_semi")
            product_stats = product_stats.join(keys, "parent_asin", "left_semi")
        rows = catalogue.join(product_stats, "parent_asin", "left")
        return add_popularity_score(fill_cold_products(rows), self.config).select(*FEATURE_COLUMNS)

    def initialize(self, review_records: DataFrame, catalog_records: DataFrame) -> None:
        """Build every table from the stored inputs when the folder is new."""
        spark = review_records.sparkSession
        reviews = clean_reviews(review_records, self.config, keep=["received_at"])
        self.stats.initialize(reviews)
        self.catalogue.initialize(clean_catalog(catalog_records, self.config))
        self.reviews.initialize(reviews)
        if not self.features.has(spark, "start"):
            self.features.write("start", self._feature_rows(spark, None).withColumn("feed", F.lit("")))

    def refresh(self, review_lines: DataFrame, catalog_lines: DataFrame, feed: str) -> None:
        """Fold in one day's feeds, known by the name ``feed``; only the product rows of touched keys are recomputed."""
        spark = review_lines.sparkSession
        fed_reviews = json_lines.kept_feed_reviews(review_lines, self.config)
        self.stats.fold(fed_reviews, feed)
        self.reviews.apply(fed_reviews, feed)
        self.catalogue.apply(catalog_lines, feed)
        fed_products = json_lines.parse_catalog_lines(catalog_lines).filter(F.col("parent_asin").isNotNull())
        touched = (
            fed_reviews.select("parent_asin").unionByName(fed_products.select("parent_asin")).distinct()
        ).checkpoint(eager=True)
        self.features.write(f"feed {feed}", self._feature_rows(spark, touched).withColumn("feed", F.lit(feed)))

    def product_features(self, spark: SparkSession) -> DataFrame:
        """The rows that the last feed to touch a product wrote for it."""
        rows = self.features.read(spark)
        newest = rows.filter("feed <> ''").groupBy("parent_asin").agg(F.max("feed").alias("newest"))
        current = rows.join(newest, "parent_asin", "left").filter("feed = coalesce(newest, '')")
        return current.select(*FEATURE_COLUMNS)
