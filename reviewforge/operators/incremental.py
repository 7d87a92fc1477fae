"""Stored statistics that new reviews are added to without reading the old ones again.

The store keeps additive sums per product and per reviewer, one part for each feed.
Reading adds them up. Every feed needs a name of its own, such as its file name or
landing day. Folding a feed again replaces its part, so a rerun after a stop at any
point neither loses nor double-counts a feed; feeds may be folded in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewforge.operators import stats
from reviewforge.sources.parts import PartedTable


class ProductSums:
    """Per-product statistics of clean reviews added part by part."""

    def __init__(self, path: str):
        self.parts = PartedTable(path)

    def add(self, part: str, clean_reviews: DataFrame) -> None:
        self.parts.write(part, stats.product_partial_sums(clean_reviews))

    def read(self, spark: SparkSession) -> DataFrame:
        return stats.finalize_product_partials(stats.merge_product_partials(self.parts.read(spark)))


class UserSums:
    """Per-reviewer statistics of clean reviews added part by part."""

    def __init__(self, path: str):
        self.parts = PartedTable(path)

    def add(self, part: str, clean_reviews: DataFrame) -> None:
        self.parts.write(part, stats.user_partial_sums(clean_reviews))

    def read(self, spark: SparkSession) -> DataFrame:
        return stats.finalize_user_partials(stats.merge_user_partials(self.parts.read(spark)))


class StatsStore:
    def __init__(self, path: str):
        self.products = ProductSums(os.path.join(path, "products"))
        self.users = UserSums(os.path.join(path, "users"))

    def initialize(self, clean_reviews: DataFrame) -> None:
        """Start the store from historical clean reviews when it is empty."""
        for sums in (self.products, self.users):
            if not sums.parts.has(clean_reviews.sparkSession, "history"):
                sums.add("history", clean_reviews)

    def fold(self, clean_feed_reviews: DataFrame, feed: str) -> None:
        """Add the clean reviews of the feed named ``feed`` to the stored sums, once."""
        self.products.add(f"feed {feed}", clean_feed_reviews)
        self.users.add(f"feed {feed}", clean_feed_reviews)

    def product_stats(self, spark: SparkSession) -> DataFrame:
        return self.products.read(spark)

    def user_stats(self, spark: SparkSession) -> DataFrame:
        return self.users.read(spark)
